"""The current-state table kept between deliveries: extract files and corrections are merged into it.

The table has one row per tracking id and is read through a catalog view that
each merge replaces in one step (see sinks.published).  A merge reads the lines
that arrived and the table, never earlier files, and merging the same files or
corrections again changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.operators.current_state import current_rows, merge_current_state
from tierfare.sinks.published import replace_table

CORRECTION = "struct<order_granular_status:string,billing_weight:decimal(18,6),updated_at_ts:timestamp_ntz,result_id:bigint,row_index:int>"


def state_table(folder: str) -> str:
    """Name of the state table that belongs to a folder of extracts."""
    return f"parcel_state_{hashlib.sha256(folder.rstrip('/').encode('utf-8')).hexdigest()[:12]}"


def merge_into_state(lines: DataFrame, root: str, table: str) -> DataFrame:
    """Upsert extract lines by tracking id; corrections merged before stay with their parcels."""
    spark = lines.sparkSession
    if not spark.catalog.tableExists(table):
        return replace_table(merge_current_state(None, lines).withColumn("correction", F.lit(None).cast(CORRECTION)), root, table)
    stored = spark.table(table)
    merged = merge_current_state(stored.drop("correction"), lines)
    return replace_table(merged.join(stored.select("tracking_id", "correction"), "tracking_id", "left"), root, table)


def merge_corrections(corrections: DataFrame, root: str, table: str) -> DataFrame:
    """Keep each parcel's newest correction in the table; return the corrections of unknown parcels.

    `corrections` has one row per tracking id, with the fields of CORRECTION as `correction`.
    """
    spark = corrections.sparkSession
    stored = spark.table(table)
    newest = corrections.select("tracking_id", F.col("correction").cast(CORRECTION).alias("_new"))

    def order(c: str):
        return F.struct(f"{c}.updated_at_ts", f"{c}.result_id", f"{c}.row_index")

    replaces = F.col("correction").isNull() | (order("_new") > order("correction"))
    kept = F.when(F.col("_new").isNotNull() & replaces, F.col("_new")).otherwise(F.col("correction"))
    merged = stored.join(newest, "tracking_id", "left").withColumn("correction", kept).drop("_new")
    unknown = corrections.join(stored.select("tracking_id"), "tracking_id", "left_anti")
    replace_table(merged, root, table)
    return unknown


def stored_state(spark: SparkSession, table: str) -> DataFrame:
    """The table as one flat row per tracking id, with its newest correction beside it."""
    state = spark.table(table)
    return current_rows(state, "correction")
