"""Intermediate results kept as tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def keep(df: DataFrame) -> DataFrame:
    """Write df as Parquet in the session's checkpoint folder and return it read back.

    Unlike a checkpoint, the table read back has its true size, so the planner
    judges the joins of a long loop rightly instead of multiplying estimates.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all workers share")
    path = f"{base.rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
