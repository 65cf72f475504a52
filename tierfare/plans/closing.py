"""Closing a month: every parcel once, in its latest corrected state, priced anew.

Lines come from the extract and from files that were ingested as text.  Only the
columns that pricing needs travel, and each tracking id is grouped once, so a line
that was delivered twice, or in two kinds of files, counts as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.plans.monthly import CHARGE_TYPE, billed_amount

# What decides between two lines of a parcel, in this order: the greater wins, nulls are lowest.
VERSION = (
    "last_calculated_date",
    "extract_file",
    "order_granular_status",
    "billing_weight",
    "legacy_shipper_id",
    "from_city",
    "l2_name",
)


def ingested_lines(rows: DataFrame) -> DataFrame:
    """Ingested text rows in the columns of the closing; ids and times that do not read as such are null."""

    def read(name: str, pattern: str, kind: str) -> Column:
        return F.when(F.col(name).rlike(pattern), F.col(name).try_cast(kind)).alias(name)

    typed = {
        "last_calculated_date": read("last_calculated_date", r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", "timestamp_ntz"),
        "legacy_shipper_id": read("legacy_shipper_id", r"\A[0-9]+\z", "bigint"),
        "extract_file": F.col("file_name").alias("extract_file"),
    }
    return rows.select("tracking_id", *[typed.get(c, F.col(c)) for c in VERSION])


def final_lines(lines: DataFrame, corrections: DataFrame) -> DataFrame:
    """One line per tracking id, its latest, with a later correction applied; lines without an id all stay.

    `corrections` has one row per tracking id.  Any correction is later than a
    line without a calculation date, and it changes only what it carries.
    """
    lines = lines.select("tracking_id", *VERSION)
    latest = lines.filter(F.col("tracking_id").isNotNull()).groupBy("tracking_id").agg(F.max(F.struct(*VERSION)).alias("_line"))
    latest = latest.select("tracking_id", "_line.*").join(corrections, "tracking_id", "left")
    calculated, corrected = F.col("last_calculated_date"), F.col("correction.updated_at_ts")
    applies = corrected.isNotNull() & (calculated.isNull() | F.coalesce(corrected > calculated, F.lit(False)))
    for name in ("order_granular_status", "billing_weight"):
        latest = latest.withColumn(name, F.when(applies, F.coalesce(f"correction.{name}", name)).otherwise(F.col(name)))
    return latest.drop("correction").unionByName(lines.filter(F.col("tracking_id").isNull()))


def amounts_due(lines: DataFrame, rated: DataFrame) -> DataFrame:
    """Per shipper: parcel lines, rated rows without a price, and the amount of all others.

    A line may be rated more than once (a city in two regions), so lines are counted apart.
    """
    counted = lines.groupBy("legacy_shipper_id").agg(F.count(F.lit(1)).alias("parcels"))
    billed = rated.groupBy(F.col("legacy_shipper_id").alias("_shipper")).agg(
        F.count("reject_reason").alias("unpriced"), F.sum(billed_amount()).cast(CHARGE_TYPE).alias("amount_due")
    )
    joined = counted.join(billed, F.col("legacy_shipper_id").eqNullSafe(F.col("_shipper")))
    return joined.select("legacy_shipper_id", "parcels", "unpriced", "amount_due")
