"""A SparkSession configured for the billing jobs.

The settings favour large inputs: adaptive execution re-plans joins and
partition counts from runtime sizes, splits skewed shuffle partitions, and
lets small lookups join by broadcast; shuffle partitions default to a size
that keeps each task's share of a shuffle in memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def billing_session(app_name: str = "tierfare", shuffle_partitions: int | None = None, **settings: str) -> SparkSession:
    """Get or create a session with the recommended settings (explicit settings win)."""
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(settings)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """True when the session names a checkpoint folder (setting or SparkContext)."""
    if spark.conf.get("spark.checkpoint.dir", None):
        return True
    try:
        return bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        return False
