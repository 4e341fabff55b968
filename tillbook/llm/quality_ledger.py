"""Quality rules for documents, evaluated once and kept as a ledger of bits.

``ledger`` measures each text and stores which rules it fails as the bits of one number.
Policies are named sets of rules, so a new policy is a comparison with a stored number, not
another pass over the texts, and ``ablations`` says what each rule of a policy costs. All
steps are native Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\x0c\r"
_WHITE_RUN = r"[ \t\n\x0B\f\r]+"

#: A document fails a rule when its condition holds. The order gives the bits: only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "duplicate_lines": "10 * n_dup_lines > 6 * n_lines",
    "symbols": "n_symbols > n_words",
    "word_length": "word_chars > 25 * n_words or 2 * word_chars < 3 * n_words",
}
#: Versioned policies. A published version never changes; a new one gets a new name.
POLICIES = {
    "basic-1": ("few_words", "repeated_words"),
    "web-1": ("few_words", "repeated_words", "duplicate_lines", "symbols", "word_length"),
}


def policy_bits(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _held(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as often as they like: behind a generator the
    optimizer can't repeat their computation for each use."""
    for name, column in columns.items():
        df = df.select("*", F.explode(F.array(column)).alias(name))
    return df


def _repeated_words(windows: str) -> Column:
    """Words covered by windows of three that occur more than once. ``windows`` holds
    (hash, place) pairs, sorted."""
    pairs = F.col(windows)
    last = F.size(pairs) - 1

    def repeated(pair: Column, i: Column) -> Column:
        before = (i > 0) & (F.get(pairs, i - 1)["h"] == pair["h"])
        return before | ((i < last) & (F.get(pairs, i + 1)["h"] == pair["h"]))

    places = F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["at"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        places,
        start,
        lambda seen, at: F.struct(at.alias("last"), (seen["n"] + F.least(at - seen["last"], F.lit(3))).alias("n")),
        lambda seen: seen["n"],
    )


def ledger(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the measurements ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` and
    ``n_dup_lines`` (lines with a word, and those of them equal to an earlier one),
    ``n_repeat_words`` (words in windows of three that occur twice or more), and ``failed``, a
    bit for each rule of ``RULES`` that the document fails.

    Words are separated by white space. A null or empty text measures 0 everywhere. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    measured = _held(
        docs.select("doc_id", F.col("text")),
        words=F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WHITE_RUN)),
        full_lines=full_lines,
    ).select(
        "doc_id",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("full_lines").cast("long").alias("n_lines"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long").alias("n_dup_lines"),
    )
    starts = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(
        F.array().cast("array<int>")
    )
    hashes = F.transform(
        starts, lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    )
    pairs = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
    )
    measured = _held(_held(measured, hashes=hashes).drop("words"), pairs=pairs).withColumn(
        "n_repeat_words", F.coalesce(_repeated_words("pairs"), F.lit(0)).cast("long")
    )
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.drop("hashes", "pairs").withColumn("failed", reduce(Column.bitwiseOR, bits))


def passes(policy: str) -> Column:
    """Whether a document of the ledger fails no rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: ``n_failed``, the documents that fail it, and ``n_only``,
    those that fail no other rule and would be kept without it. The ledger is first reduced
    to one row per combination of bits."""
    bits = policy_bits(policy)
    combined = entries.groupBy(F.col("failed").bitwiseAND(F.lit(bits)).alias("bits")).count()
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(1 << k).alias("bit"))
            for k, name in enumerate(RULES)
            if bits >> k & 1
        )
    )
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        combined.select("bits", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.sum(F.when(fails, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
