"""Batches in which Python workers get their rows, bounded by size.

Spark counts rows and allows 64 MB a batch.  With long texts each task then holds
several such batches at once, in the JVM's buffers and in its Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000  # of the rows that a Python worker holds at once


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside use batches of BATCH_BYTES; the session's own setting holds again afterwards."""
    before = spark.conf.get(BATCH_SETTING, None)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_SETTING)
        else:
            spark.conf.set(BATCH_SETTING, before)


def prefer_small_batches(spark: SparkSession) -> None:
    """Use batches of BATCH_BYTES from now on, unless the session has a setting of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
