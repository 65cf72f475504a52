"""Rate card checks: coverage, gaps, unused and colliding lanes, duplicate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierfare.config import REJECT_BAD_RATE
from tierfare.functions.text import lane_key
from tierfare.operators.lookups import region_pairs, typed_lanes
from tierfare.plans.monthly import BillingRun, with_volume_region
from tierfare.operators.ordering import ranked
from tierfare.sources.tables import BillingInputs


def _lane_keys(inputs: BillingInputs) -> DataFrame:
    keys = inputs.lane_rates.select(
        F.col("ori_l2_name").alias("_lane_origin"), F.col("dest_l2_name").alias("_lane_destination")
    ).distinct()
    return inputs.lookup(keys)


def missing_lanes(inputs: BillingInputs) -> DataFrame:
    """Origin-destination pairs of the extract that the rate card lacks, by lines left unpriced."""
    pairs = inputs.parcels.groupBy("from_city", "l2_name").agg(F.count(F.lit(1)).alias("parcel_lines"))
    keys = _lane_keys(inputs)
    missing = pairs.join(
        keys,
        (pairs["from_city"] == keys["_lane_origin"]) & (pairs["l2_name"] == keys["_lane_destination"]),
        "left_anti",
    )
    return ranked(
        missing,
        [F.desc("parcel_lines"), F.asc_nulls_first("from_city"), F.asc_nulls_first("l2_name")],
    ).select("from_city", "l2_name", "parcel_lines", "rank")


def used_lane_keys(inputs: BillingInputs) -> DataFrame:
    """Distinct (origin, destination) lane keys that some parcel line uses.

    The parcels are semi-joined to the broadcast lane keys first, so the
    distinct step sees at most one row per lane per task.
    """
    keys = _lane_keys(inputs)
    p = inputs.parcels
    return (
        p.join(keys, (p["from_city"] == keys["_lane_origin"]) & (p["l2_name"] == keys["_lane_destination"]), "left_semi")
        .select(F.col("from_city").alias("_used_origin"), F.col("l2_name").alias("_used_destination"))
        .distinct()
    )


def unused_lanes(inputs: BillingInputs) -> DataFrame:
    """Rate card lanes no parcel of the month used."""
    used = used_lane_keys(inputs)
    lanes = inputs.lane_rates
    return lanes.join(
        used,
        (lanes["ori_l2_name"] == used["_used_origin"]) & (lanes["dest_l2_name"] == used["_used_destination"]),
        "left_anti",
    ).select("lane_code", "ori_l2_name", "dest_l2_name", "region_grouping")


def lane_key_collisions(lane_rates: DataFrame) -> DataFrame:
    """Lane keys (origin then destination, no separator) shared by different lanes."""
    keyed = lane_rates.withColumn("lane_key", lane_key(F.col("ori_l2_name"), F.col("dest_l2_name")))
    return (
        keyed.filter(F.col("lane_key").isNotNull())
        .groupBy("lane_key")
        .agg(
            F.count_distinct("ori_l2_name", "dest_l2_name").cast("int").alias("pairs"),
            F.sort_array(F.collect_list("lane_code")).alias("lane_codes"),
        )
        .filter(F.col("pairs") >= 2)
    )


def lane_region_mismatch(run: BillingRun) -> DataFrame:
    """Lines counted in one region's volume but priced by another region's tier."""
    inputs = run.inputs
    regioned = with_volume_region(inputs.parcels, inputs.lookup(region_pairs(inputs.area_regions)))
    lanes = inputs.lookup(
        inputs.lane_rates.select(
            F.col("ori_l2_name").alias("_lane_origin"),
            F.col("dest_l2_name").alias("_lane_destination"),
            F.col("region_grouping").alias("lane_region"),
        )
    )
    joined = regioned.join(
        lanes,
        (regioned["from_city"] == lanes["_lane_origin"]) & (regioned["l2_name"] == lanes["_lane_destination"]),
        "left",
    )
    differ = ~F.col("volume_region").eqNullSafe(F.col("lane_region"))
    return (
        joined.filter(differ)
        .groupBy("volume_region", "lane_region")
        .agg(F.count(F.lit(1)).alias("parcel_lines"), F.count("tracking_id").alias("tracking_ids"))
    )


def rate_card_coverage_by_region(run: BillingRun) -> DataFrame:
    """Per lane region: lanes, unreadable and duplicate lanes, lanes used, lines rejected for bad rates."""
    inputs = run.inputs
    lanes = typed_lanes(inputs.lane_rates)
    dup_keys = (
        lanes.groupBy("origin", "destination")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select(F.col("origin").alias("_dup_origin"), F.col("destination").alias("_dup_destination"), F.lit(True).alias("_dup"))
    )
    used = used_lane_keys(inputs).withColumn("_used", F.lit(True))
    flagged = lanes.join(
        dup_keys,
        (lanes["origin"] == dup_keys["_dup_origin"]) & (lanes["destination"] == dup_keys["_dup_destination"]),
        "left",
    ).join(
        used,
        (lanes["origin"] == used["_used_origin"]) & (lanes["destination"] == used["_used_destination"]),
        "left",
    )
    per_region = flagged.groupBy("lane_region").agg(
        F.count(F.lit(1)).alias("lanes"),
        F.count(F.when(F.size("bad_rates") > 0, 1)).alias("bad_rate_lanes"),
        F.count("_dup").alias("duplicate_lanes"),
        F.count("_used").alias("used_lanes"),
    )
    bad_lines = (
        run.priced.filter(F.col("reject_reason") == REJECT_BAD_RATE)
        .groupBy(F.col("lane_region").alias("_bad_region"))
        .agg(F.count(F.lit(1)).alias("bad_rate_lines"))
    )
    return per_region.join(bad_lines, per_region["lane_region"] == bad_lines["_bad_region"], "left").select(
        "lane_region",
        "lanes",
        "bad_rate_lanes",
        "duplicate_lanes",
        "used_lanes",
        F.coalesce("bad_rate_lines", F.lit(0)).alias("bad_rate_lines"),
    )


def validate_lookup_keys(inputs: BillingInputs) -> DataFrame:
    """Lookup keys that match more than one row and would bill parcels twice."""
    pairs = region_pairs(inputs.area_regions)
    area = pairs.groupBy("l2_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("area_regions").alias("lookup"), F.col("l2_name").alias("key_1"), F.lit(None).cast("string").alias("key_2"), "rows"
    )
    tiers = inputs.volume_tiers.groupBy("dest_island").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("volume_tiers").alias("lookup"), F.col("dest_island").alias("key_1"), F.lit(None).cast("string").alias("key_2"), "rows"
    )
    lanes = inputs.lane_rates.groupBy("ori_l2_name", "dest_l2_name").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("lane_rates").alias("lookup"), F.col("ori_l2_name").alias("key_1"), F.col("dest_l2_name").alias("key_2"), "rows"
    )
    return area.unionByName(tiers).unionByName(lanes).filter(F.col("rows") > 1)


class DuplicateLookupKeys(ValueError):
    """Raised when validation is on and a lookup key matches more than one row."""


def require_unique_lookup_keys(inputs: BillingInputs) -> None:
    """Fail the run before pricing when any lookup key is duplicated."""
    dups = validate_lookup_keys(inputs)
    sample = dups.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r.lookup}:{r.key_1}/{r.key_2} x{r.rows}" for r in sample)
        raise DuplicateLookupKeys(f"duplicate lookup keys, e.g. {shown}")
