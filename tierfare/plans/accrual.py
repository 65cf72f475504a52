"""Charges of the month so far, after each extract file.

A later file may change what earlier lines cost: it can lift a region to another
tier, and a heavier parcel can raise the weight up to which weights are rounded.
Lines are not priced again for every file.  They are summed up once per file,
region and tier, and a line whose weight is rounded only later is summed both
ways; running sums over these few totals then give the month after any file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfare.functions.returns import qualifies_for_surcharge
from tierfare.functions.tiers import THRESHOLD_COLUMNS, assign_tier, select_by_tier
from tierfare.functions.weights import band_floor, rounded_weight
from tierfare.operators.lookups import RATE_COLUMNS, typed_lanes
from tierfare.plans.monthly import CHARGE_TYPE, BillingRun, charge
from tierfare.sources.tables import checked_broadcast


def _until_next(rows: DataFrame, key: str, last: Column) -> DataFrame:
    """Repeat each row for its file and all files after it that bring no row of the same key."""
    following = F.lead("_i").over(Window.partitionBy(key).orderBy("_i"))
    return rows.withColumn("_next", following).withColumn("_file", F.explode(F.sequence("_i", F.coalesce(F.col("_next") - 1, last))))


def _line_amount(weight: Column, rate: Column, run: BillingRun) -> Column:
    base = charge(weight, rate)
    surcharged = (base * F.lit(run.terms.return_multiplier)).cast(CHARGE_TYPE)
    qualifies = qualifies_for_surcharge(F.col("order_granular_status"), F.col("intra_island"), run.terms)
    return F.coalesce(F.when(qualifies, surcharged), base, F.lit(0).cast(CHARGE_TYPE))


def _tiers_by_file(run: BillingRun, counts: DataFrame, last: Column) -> DataFrame:
    """Tier of each region after each file: _region, _file, tier (one row per threshold row of the region)."""
    so_far = Window.partitionBy("volume_region").orderBy("_i")
    volumes = counts.filter(F.col("volume_region").isNotNull()).withColumn("_volume", F.sum("_n").over(so_far))
    volumes = _until_next(volumes, "volume_region", last)
    thresholds = run.inputs.lookup(run.inputs.volume_tiers.select("dest_island", *THRESHOLD_COLUMNS))
    tier = assign_tier(F.col("_volume"), [F.col(c) for c in THRESHOLD_COLUMNS], run.terms)
    tiered = volumes.join(thresholds, volumes["volume_region"] == thresholds["dest_island"], "left")
    return tiered.select(F.col("volume_region").alias("_region"), F.col("_file").alias("_tier_file"), tier.alias("tier"))


def accrued_charges(run: BillingRun) -> DataFrame:
    """Per extract file and pricing region: charges to date, those of the file's own lines, and the change on earlier ones.

    Files count in name order.  After each file the month is priced as if it
    ended there, with the volumes, tiers and heaviest weight reached by then.
    """
    terms = run.terms
    per_file = run.regioned.groupBy("volume_region", "extract_file").agg(
        F.count("tracking_id").alias("_n"), F.max("billing_weight").alias("_heaviest")
    ).checkpoint()
    in_order = Window.orderBy("extract_file")  # one row per file
    files = per_file.groupBy("extract_file").agg(F.max("_heaviest").alias("_heaviest")).select(
        "extract_file",
        F.row_number().over(in_order).alias("_i"),
        F.coalesce(band_floor(F.max("_heaviest").over(in_order)), F.lit(0)).alias("_floor"),
    ).checkpoint()
    last = files.agg(F.max("_i")).scalar()
    files = checked_broadcast(files, terms.broadcast_row_limit)

    lanes = run.inputs.lookup(typed_lanes(run.inputs.lane_rates).filter(F.col("lane_region").isNotNull()))
    lines = run.regioned.join(lanes, (F.col("from_city") == lanes["origin"]) & (F.col("l2_name") == lanes["destination"]))
    lines = lines.join(files, "extract_file")
    weight, rounded = F.col("billing_weight"), rounded_weight(F.col("billing_weight"), terms)
    # a weight is rounded once the heaviest parcel reaches this whole number
    reach = F.greatest(F.lit(1), F.ceil(weight - F.lit(terms.tolerance))).cast("bigint")
    waits = F.lit(False) if terms.top_band == "round" else F.coalesce(reach > F.col("_floor"), F.lit(False))
    sums = []
    for k, rate in enumerate(RATE_COLUMNS):
        first = _line_amount(F.when(waits, weight).otherwise(rounded), F.col(rate), run)
        change = F.when(waits, _line_amount(rounded, F.col(rate), run) - first).otherwise(F.lit(0))
        sums += [F.sum(first).cast(CHARGE_TYPE).alias(f"_new_{k}"), F.sum(change).cast(CHARGE_TYPE).alias(f"_change_{k}")]
    totals = lines.groupBy("lane_region", "_i", F.when(waits, reach).alias("_reach")).agg(*sums).checkpoint()

    tiers = range(len(RATE_COLUMNS))
    none = F.lit(0).cast(CHARGE_TYPE)
    own = totals.select("lane_region", "_i", *[F.col(f"_new_{k}") for k in tiers], *[F.col(f"_new_{k}").alias(f"_sum_{k}") for k in tiers])
    steps = files.groupBy("_floor").agg(F.min("_i").alias("_from")).select(F.col("_floor").alias("_step"), "_from")
    rounded_later = totals.filter(F.col("_reach").isNotNull()).join(F.broadcast(steps), F.col("_step") >= F.col("_reach"))
    rounded_later = rounded_later.groupBy("lane_region", "_i", "_reach").agg(
        F.min("_from").alias("_at"), *[F.first(f"_change_{k}").alias(f"_sum_{k}") for k in tiers]
    ).select("lane_region", F.col("_at").alias("_i"), *[none.alias(f"_new_{k}") for k in tiers], *[f"_sum_{k}" for k in tiers])
    events = own.unionByName(rounded_later).groupBy("lane_region", "_i").agg(
        *[F.sum(f"{c}_{k}").alias(f"{c}_{k}") for c in ("_new", "_sum") for k in tiers]
    )
    so_far = Window.partitionBy("lane_region").orderBy("_i")
    events = events.withColumns({f"_sum_{k}": F.sum(f"_sum_{k}").over(so_far) for k in tiers})
    months = _until_next(events, "lane_region", last)

    tiered = _tiers_by_file(run, per_file.join(files, "extract_file"), last)
    priced = months.join(tiered, (F.col("lane_region") == F.col("_region")) & (F.col("_file") == F.col("_tier_file")), "left")
    to_date = F.coalesce(select_by_tier(F.col("tier"), [F.col(f"_sum_{k}") for k in tiers], terms), none)
    new = F.coalesce(F.when(F.col("_file") == F.col("_i"), select_by_tier(F.col("tier"), [F.col(f"_new_{k}") for k in tiers], terms)), none)
    out = priced.groupBy("lane_region", "_file").agg(
        F.sum(to_date).cast(CHARGE_TYPE).alias("amount_to_date"), F.sum(new).cast(CHARGE_TYPE).alias("new_amount")
    )
    before = F.coalesce(F.lag("amount_to_date").over(Window.partitionBy("lane_region").orderBy("_file")), none)
    out = out.withColumn("repriced", (F.col("amount_to_date") - F.col("new_amount") - before).cast(CHARGE_TYPE))
    return out.join(files, out["_file"] == files["_i"]).select("extract_file", "lane_region", "amount_to_date", "new_amount", "repriced")
