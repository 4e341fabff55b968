"""Session settings the jobs rely on, and the shared folder for checkpoints.

Nothing here starts a session: callers bring their own. ``work_dir`` reads the
folder the cluster names in ``spark.checkpoint.dir`` (set in the session conf or
on the SparkContext) and hands out a fresh sub-folder per use, so concurrent
runs never collide and lineage can be cut by writing there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``, or the
    SparkContext's checkpoint folder). On a cluster an unset folder is an error. In local
    mode, where one machine is the whole cluster, a folder of this process's own is
    created and set as the checkpoint folder."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder (HDFS, S3, NFS) "
                "visible to every executor"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's scratch output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def ensure_checkpointing(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder when it is not yet set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: survives executor loss, unlike a local one."""
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


# Runtime settings the jobs are designed for: adaptive execution (runtime broadcast
# decisions from measured sizes, skewed-partition splitting, partition coalescing),
# UTC session time, and dynamic partition overwrite for per-day outputs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set each of ``RECOMMENDED_CONF`` that the session leaves unset."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
