"""Lookup sheets reduced to the keys and values the billing joins use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfare.functions.rates import parse_rate
from tierfare.functions.tiers import THRESHOLD_COLUMNS, thresholds_missing

RATE_TEXT_COLUMNS = ("existing_rate", "tier_1_rate", "tier_2_rate", "tier_3_rate", "tier_4_rate", "tier_5_rate")
RATE_COLUMNS = ("rate_0", "rate_1", "rate_2", "rate_3", "rate_4", "rate_5")


def region_pairs(area_regions: DataFrame) -> DataFrame:
    """Distinct (l2_name, region_group) pairs of the destination-to-region sheet.

    Several sheet rows per city (one per district) repeat the same pair; only
    identical pairs collapse, so a city mapped to two regions keeps both.
    """
    return area_regions.select("l2_name", "region_group").distinct()


def region_pairs_with_counts(area_regions: DataFrame) -> DataFrame:
    """Region pairs with the number of regions paired with the same city."""
    pairs = region_pairs(area_regions)
    per_city = (
        pairs.groupBy("l2_name")
        .agg(F.count(F.lit(1)).cast("int").alias("regions"))
        .withColumnRenamed("l2_name", "_city")
    )
    return pairs.join(per_city, pairs["l2_name"].eqNullSafe(per_city["_city"])).drop("_city")


def typed_lanes(lane_rates: DataFrame) -> DataFrame:
    """The rate card with its six rates read as numbers.

    Text columns stay as written ('' stays ''); bad_rates names the rate
    columns whose text is unreadable, in order rate_0 to rate_5.
    """
    parsed = [parse_rate(F.col(c)).alias(r) for c, r in zip(RATE_TEXT_COLUMNS, RATE_COLUMNS)]
    out = lane_rates.select(
        "lane_code",
        F.col("ori_l2_name").alias("origin"),
        F.col("dest_l2_name").alias("destination"),
        F.col("region_grouping").alias("lane_region"),
        "intra_island",
        *parsed,
    )
    bad = F.filter(
        F.array(*[F.when(F.col(r).isNull(), F.lit(r)) for r in RATE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return out.withColumn("bad_rates", bad)


def threshold_rows(volume_tiers: DataFrame) -> DataFrame:
    """Threshold sheet with flags: missing thresholds, increasing, duplicate region."""
    t = [F.col(c) for c in THRESHOLD_COLUMNS]
    increasing = F.coalesce((t[0] < t[1]) & (t[1] < t[2]) & (t[2] < t[3]) & (t[3] < t[4]), F.lit(False))
    per_region = (
        volume_tiers.groupBy("dest_island")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumnRenamed("dest_island", "_island")
    )
    return (
        volume_tiers.join(per_region, volume_tiers["dest_island"].eqNullSafe(per_region["_island"]), "left")
        .select(
            "dest_island",
            *THRESHOLD_COLUMNS,
            thresholds_missing(t).alias("thresholds_missing"),
            increasing.alias("increasing"),
            (F.col("_rows") > 1).alias("duplicate"),
        )
    )
