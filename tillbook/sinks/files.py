"""Table and CSV writers. Every writer replaces its target with Spark's own overwrite modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import plain_text

# CSV options giving conventional quoting: a field is quoted only when it holds the
# separator, a quote or a line break; quotes are doubled; null and empty are empty;
# no white space is trimmed.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_table(
    df: DataFrame,
    path: str,
    name: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace a Parquet table at ``path``, stored in a folder per value of ``partition_by``; also register it as ``name`` in the
    session catalog when given. With ``jdbc_url``, replace table ``name`` in that
    database instead, written in parallel by the executors."""
    if jdbc_url is not None:
        if not name:
            raise ValueError("a JDBC write needs a table name")
        df.write.mode("overwrite").jdbc(jdbc_url, name, properties=jdbc_properties or {})
        return
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer.option("path", path).saveAsTable(name)
    else:
        writer.save(path)


def write_rejects(rejects: DataFrame, path: str, single_file: bool = False) -> None:
    """Rejected lines as comma-separated UTF-8 CSV with a header, replacing earlier
    output. Part files are written in parallel, each with the header, as Spark's CSV
    reader expects; prices are unrounded, in plain digits. ``single_file`` funnels them into one (for small outputs only).
    With no rejects the output is one header-only file."""
    out = rejects.withColumn("item_unit_price", plain_text(F.col("item_unit_price")))
    out = out.coalesce(1) if single_file else out
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", ",").csv(path)
