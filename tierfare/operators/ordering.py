"""Row numbers in a total order without gathering the rows in one task.

A window ordered over a whole table (or over one huge group) runs in a
single task.  Here the rows are sorted by a distributed range-partitioned
sort instead; each sorted partition is numbered locally, and a small table
of per-partition counts (one row per partition and group) gives every
partition its starting offset.  The sorted, numbered rows are checkpointed
to the cluster's checkpoint folder first, so both passes see one fixed copy
and a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(
    df: DataFrame, order: list[Column], group: str | None = None, name: str = "position", keep: list[str] | None = None
) -> DataFrame:
    """Add `name`: the 1-based place of each row in `order` (within `group` when given).

    Only the columns named in `keep` (all by default) are written to the checkpoint.
    """
    keys = ([F.col(group).asc_nulls_first()] if group else []) + list(order)
    ids = df.orderBy(*keys).select(*(keep or df.columns), F.monotonically_increasing_id().alias("_id")).checkpoint()
    ids = ids.withColumn("_part", F.shiftright(F.col("_id"), PARTITION_BITS)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    )
    group_cols = [group] if group else []
    stats = ids.groupBy(*group_cols, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    spec = Window.partitionBy(*group_cols) if group else Window.partitionBy(F.lit(0))
    before = spec.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = ids.join(F.broadcast(stats.select(*group_cols, "_part", "_offset", "_first")), [*group_cols, "_part"])
    position = F.col("_offset") + F.col("_local") - F.col("_first") + 1
    return placed.withColumn(name, position).drop("_id", "_part", "_local", "_offset", "_first")


def ranked(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number the rows in a total order from 1 as an int column."""
    return number_rows(df, order, name=name).withColumn(name, F.col(name).cast("int"))
