"""Input profile: row count, and type, non-null and distinct counts per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column of df.

    Values travel as narrow pairs (column, value) that each task has counted
    first, so no row is multiplied at its full width.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(df.columns, 1)])
    values = df.select(F.inline(cells)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    found = values.groupBy("position").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
        F.count("value").alias("distinct_values"),
    )
    columns = [(name, c, i, t) for i, (c, t) in enumerate(df.dtypes, 1)]
    listed = df.sparkSession.createDataFrame(columns, "table_name string, column_name string, position int, type string")
    return listed.join(found, "position", "left").select(
        "table_name",
        "column_name",
        "position",
        "type",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "non_null", "distinct_values")],
    )


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [profile_table(name, df) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
