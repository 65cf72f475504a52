"""Volume reports per destination region, and reports over the current parcel states.

Every report joins the parcels to the region pairs by broadcast (exact
text, a null city matching a null city) and aggregates once.  Region is a
low-cardinality key, so the partial aggregates that cross the shuffle are
tiny even when one destination dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms
from tierfare.functions.returns import is_return, is_return_spelled_any_way
from tierfare.functions.text import fold_text
from tierfare.functions.tiers import THRESHOLD_COLUMNS, assign_tier
from tierfare.operators.current_state import current_state, version_key
from tierfare.operators.lookups import region_pairs
from tierfare.plans.monthly import BillingRun, with_volume_region
from tierfare.operators.ordering import ranked
from tierfare.sources.tables import BillingInputs

def regioned(inputs: BillingInputs, parcels: DataFrame | None = None) -> DataFrame:
    """Parcels (or the given rows) with their volume region; unmatched rows keep a null region."""
    rows = inputs.parcels if parcels is None else parcels
    return with_volume_region(rows, inputs.lookup(region_pairs(inputs.area_regions))).withColumnRenamed(
        "volume_region", "region"
    )


def region_volume(inputs: BillingInputs) -> DataFrame:
    return (
        regioned(inputs)
        .filter(F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count("tracking_id").alias("volume"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("tracking_id").isNull(), 1)).alias("null_tracking"),
            F.count_distinct("tracking_id").alias("distinct_tracking"),
        )
    )


def approx_distinct_parcels_by_region(inputs: BillingInputs, log_size: int = 14) -> DataFrame:
    """Distinct tracking ids per region from one HyperLogLog sketch of 2^log_size cells.

    The sketch merges partially in every task.  It lists the first few
    hundred ids of a region one by one, so small regions are exact.
    """
    sketch = F.hll_sketch_agg("tracking_id", log_size)
    regions = regioned(inputs).filter(F.col("region").isNotNull()).groupBy("region")
    out = regions.agg(F.count("tracking_id").alias("volume"), F.hll_sketch_estimate(sketch).alias("distinct_estimate"))
    return out.withColumn("inflation", F.try_divide(F.col("volume").cast("double"), F.col("distinct_estimate")))


def approx_weight_quantiles_by_region(inputs: BillingInputs, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile weight per region from mergeable quantile summaries."""
    rows = regioned(inputs).filter(F.col("region").isNotNull() & F.col("billing_weight").isNotNull())
    q = F.percentile_approx("billing_weight", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "region",
        "n",
        *[F.col("_q")[i].cast("decimal(18,6)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def daily_region_volume(inputs: BillingInputs) -> DataFrame:
    daily = (
        regioned(inputs)
        .filter(F.col("region").isNotNull())
        .groupBy("region", F.to_date("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count("tracking_id").alias("volume"))
    )
    running = Window.partitionBy("region").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_volume", F.sum("volume").over(running))


def status_mix_by_region(inputs: BillingInputs) -> DataFrame:
    mix = regioned(inputs).groupBy("region", "order_granular_status").agg(F.count(F.lit(1)).alias("lines"))
    region_total = F.sum("lines").over(Window.partitionBy("region"))
    return mix.withColumn("share", F.col("lines") / region_total)


def top_destinations_per_region(inputs: BillingInputs, top: int = 10) -> DataFrame:
    per_city = (
        regioned(inputs)
        .filter(F.col("region").isNotNull())
        .groupBy("region", "l2_name")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    by_region = Window.partitionBy("region")
    order = Window.partitionBy("region").orderBy(F.desc("lines"), F.asc_nulls_first("l2_name"))
    out = per_city.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "share", F.col("lines") / F.sum("lines").over(by_region)
    )
    return out.filter(F.col("rank") <= top).select("region", "rank", "l2_name", "lines", "share")


def cod_summary_by_region(inputs: BillingInputs, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    cod = F.col("cod_value").isNotNull() & (F.col("cod_value") > 0)
    return regioned(inputs).groupBy("region").agg(
        F.count(F.when(cod, 1)).alias("cod_lines"),
        F.coalesce(F.sum(F.when(cod, F.col("cod_value"))), F.lit(0)).cast("decimal(38,2)").alias("cod_value"),
        F.coalesce(F.sum(F.when(cod, F.col("cod_fee"))), F.lit(0)).cast("decimal(38,2)").alias("cod_fee"),
        F.count(F.when(cod & is_return(F.col("order_granular_status"), terms), 1)).alias("returned_cod"),
    )


def delivery_lead_time_by_region(inputs: BillingInputs) -> DataFrame:
    """Creation-to-delivery hours per region over the current parcel states."""
    rows = regioned(inputs, current_state(inputs.parcels)).filter(F.col("region").isNotNull())
    delivered = F.col("delivery_date").isNotNull()
    negative = delivered & (F.col("delivery_date") < F.col("create_time"))
    # the difference of two wall times, whatever the session's time zone
    took = F.col("delivery_date") - F.col("create_time")
    seconds = F.extract(F.lit("DAY"), took) * 86400 + F.extract(F.lit("HOUR"), took) * 3600 + F.extract(F.lit("MINUTE"), took) * 60
    hours = (seconds + F.extract(F.lit("SECOND"), took)).cast("double") / 3600
    ok_hours = F.when(delivered & ~negative, hours)
    return rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("parcels"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(negative, 1)).alias("negative"),
        F.avg(ok_hours).alias("mean_hours"),
        F.max(ok_hours).alias("max_hours"),
    )


def destination_text_variants(inputs: BillingInputs) -> DataFrame:
    """Destination spellings that miss the region sheet only by case or white space."""
    sheet = inputs.area_regions.filter(F.col("l2_name").isNotNull()).select("l2_name").distinct()
    folded_sheet = sheet.select(F.col("l2_name").alias("_sheet_city"), fold_text(F.col("l2_name")).alias("_fold"))
    cities = (
        inputs.parcels.filter(F.col("l2_name").isNotNull())
        .groupBy("l2_name")
        .agg(F.count(F.lit(1)).alias("parcel_lines"))
    )
    unmatched = cities.join(inputs.lookup(sheet.withColumnRenamed("l2_name", "_exact")), F.col("l2_name") == F.col("_exact"), "left_anti")
    matched = unmatched.withColumn("_fold", fold_text(F.col("l2_name"))).join(inputs.lookup(folded_sheet), "_fold")
    return matched.groupBy("l2_name", "parcel_lines").agg(
        F.sort_array(F.collect_set("_sheet_city")).alias("candidates")
    ).select("l2_name", "candidates", "parcel_lines")


def unmapped_destinations(inputs: BillingInputs) -> DataFrame:
    """Destination cities no region-sheet row names: billed but never counted."""
    sheet = inputs.lookup(inputs.area_regions.select(F.col("l2_name").alias("_sheet_city")).distinct())
    lanes = inputs.lookup(inputs.lane_rates.select(F.col("dest_l2_name").alias("_lane_dest")).distinct())
    cities = inputs.parcels.groupBy("l2_name").agg(
        F.count(F.lit(1)).alias("parcel_lines"), F.count("tracking_id").alias("tracking_ids")
    )
    unmapped = cities.join(sheet, cities["l2_name"].eqNullSafe(sheet["_sheet_city"]), "left_anti")
    return unmapped.join(lanes, unmapped["l2_name"] == lanes["_lane_dest"], "left").select(
        "l2_name", "parcel_lines", "tracking_ids", F.col("_lane_dest").isNotNull().alias("has_lane")
    )


def suggest_missing_regions(inputs: BillingInputs) -> DataFrame:
    """A volume region for each destination city that the region sheet lacks, by the province of its parcels.

    The province is the one most of the city's lines name, and the region the one
    with most cities of that province in the sheet; ties go to the smaller text.
    `uncounted` is what the region's volume would gain.
    """
    sheet = inputs.lookup(inputs.area_regions.select(F.col("l2_name").alias("_sheet_city")).distinct())
    lines = inputs.parcels.filter(F.col("l2_name").isNotNull()).groupBy("l2_name", "l1_name").agg(
        F.count(F.lit(1)).alias("_lines"), F.count("tracking_id").alias("_ids")
    )
    missing = lines.join(sheet, lines["l2_name"] == sheet["_sheet_city"], "left_anti")
    named = F.when(F.col("l1_name").isNotNull(), F.struct(-F.col("_lines"), F.col("l1_name").alias("province")))
    cities = missing.groupBy("l2_name").agg(F.min(named)["province"].alias("province"), F.sum("_ids").alias("uncounted"))
    regions = inputs.area_regions.groupBy(F.col("l1_name").alias("_province"), "region_group").agg(F.count_distinct("l2_name").alias("_cities"))
    regions = regions.groupBy("_province").agg(F.min(F.struct(-F.col("_cities"), F.col("region_group").alias("region")))["region"].alias("region"))
    found = cities.join(inputs.lookup(regions), cities["province"] == regions["_province"], "left")
    return found.select("l2_name", "province", "region", "uncounted")


def parcel_current_state(state: DataFrame) -> DataFrame:
    """The report's columns of current-state rows."""
    return state.select(
        "tracking_id",
        "legacy_shipper_id",
        "order_granular_status",
        "billing_weight",
        "from_city",
        "l2_name",
        "create_time",
        "last_calculated_date",
        "extract_file",
        "versions",
        "first_seen",
    )


def restated_parcels(parcels: DataFrame) -> DataFrame:
    """Parcels recalculated within the month, with first and last status and weight."""
    rows = parcels.filter(F.col("tracking_id").isNotNull())
    # of one calculation, the greatest file, status and weight stand
    version = F.struct("extract_file", "order_granular_status", "billing_weight")
    per_calc = rows.groupBy("tracking_id", "last_calculated_date").agg(F.max(version).alias("_v"))
    out = per_calc.groupBy("tracking_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("last_calculated_date").alias("first_calculated"),
        F.max("last_calculated_date").alias("last_calculated"),
        F.min_by("_v", "last_calculated_date").alias("_first"),
        F.max_by("_v", "last_calculated_date").alias("_last"),
    ).filter(F.col("versions") >= 2)
    return out.select(
        "tracking_id",
        "versions",
        "first_calculated",
        "last_calculated",
        F.col("_first.order_granular_status").alias("first_status"),
        F.col("_last.order_granular_status").alias("last_status"),
        F.col("_first.billing_weight").alias("first_weight"),
        F.col("_last.billing_weight").alias("last_weight"),
        ~F.col("_first.order_granular_status").eqNullSafe(F.col("_last.order_granular_status")).alias("status_changed"),
        ~F.col("_first.billing_weight").eqNullSafe(F.col("_last.billing_weight")).alias("weight_changed"),
    )


def return_rate_by_lane(parcels: DataFrame, min_parcels: int = 20, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Lanes ranked by their share of current parcels returned to sender."""
    returned = is_return_spelled_any_way(F.col("order_granular_status"), terms)
    lanes = (
        current_state(parcels)
        .groupBy("from_city", "l2_name")
        .agg(F.count(F.lit(1)).alias("parcels"), F.count(F.when(returned, 1)).alias("returned"))
        .filter(F.col("parcels") >= min_parcels)
        .withColumn("return_rate", F.col("returned") / F.col("parcels"))
    )
    return ranked(
        lanes,
        [F.desc("return_rate"), F.desc("parcels"), F.asc_nulls_first("from_city"), F.asc_nulls_first("l2_name")],
    )


def repeat_billing_exposure(run: BillingRun) -> DataFrame:
    """What the run bills per shipper for repeated tracking ids beyond the current version.

    The current version of a tracking id is one copy of its parcel line with
    the greatest ordering key; its rated lines are current and every other
    rated line of the tracking id is extra.  Identical copies of the winning
    line price identically, so the current share of the winning group is its
    total divided by the number of copies.  All steps are aggregations keyed
    by tracking id, so no parcel's lines are ever gathered in one task, and
    only the lines of ids that stand on two lines or more are grouped at all.
    """
    parcels = run.inputs.parcels.filter(F.col("tracking_id").isNotNull())
    repeated = parcels.groupBy("tracking_id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("tracking_id")
    per_key = parcels.join(repeated, "tracking_id", "left_semi").groupBy("tracking_id", version_key().alias("_key")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = per_key.groupBy(F.col("tracking_id").alias("_tid")).agg(
        F.max("_key").alias("_best"), F.max_by("_n", "_key").alias("_copies")
    )
    priced = run.priced.filter(F.col("tracking_id").isNotNull()).withColumn("_key", version_key())
    tagged = priced.join(best, priced["tracking_id"] == best["_tid"])
    current = F.col("_key").eqNullSafe(F.col("_best"))
    groups = tagged.groupBy("legacy_shipper_id", "tracking_id", current.alias("_current"), "_copies").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.coalesce(F.sum("base_charge"), F.lit(0)).alias("_charge"),
        F.coalesce(F.sum("return_charge"), F.lit(0)).alias("_returns"),
    )

    def extra(c: str):
        share = F.when(F.col("_current"), F.col(c) / F.col("_copies")).otherwise(F.lit(0))
        return F.col(c) - share

    out = groups.groupBy("legacy_shipper_id").agg(
        F.sum(extra("_lines")).alias("extra_lines"),
        F.sum(extra("_charge")).alias("extra_charge"),
        F.sum(extra("_returns")).alias("extra_returns"),
    )
    return out.filter(F.col("extra_lines") > 0).select(
        "legacy_shipper_id",
        F.round("extra_lines").cast("bigint").alias("extra_lines"),
        F.col("extra_charge").cast("decimal(38,6)").alias("extra_charge"),
        F.col("extra_returns").cast("decimal(38,6)").alias("extra_returns"),
    )


def month_to_date_tiers(run: BillingRun) -> DataFrame:
    """Each region's volume and tier after every extract file of the month.

    Files are numbered in name order; each region gets one row per file from
    its first file on (generated per region with sequence + explode, never a
    cross product), and a running sum over the per-file counts gives the
    month-to-date volume.
    """
    inputs = run.inputs
    rows = regioned(inputs).filter(F.col("region").isNotNull())
    files = inputs.parcels.select("extract_file").distinct()
    numbered = files.withColumn("_i", F.row_number().over(Window.orderBy("extract_file")))
    per_file = rows.groupBy("region", "extract_file").agg(F.count("tracking_id").alias("_n"))
    per_file = per_file.join(F.broadcast(numbered), "extract_file")
    n_files = numbered.agg(F.max("_i")).scalar()
    spans = per_file.groupBy("region").agg(F.min("_i").alias("_first"))
    grid = spans.select("region", F.explode(F.sequence(F.col("_first"), n_files)).alias("_i"))
    filled = grid.join(per_file.select("region", "_i", "_n"), ["region", "_i"], "left").join(
        F.broadcast(numbered), "_i"
    )
    running = Window.partitionBy("region").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    filled = filled.withColumn("volume", F.sum(F.coalesce("_n", F.lit(0))).over(running))
    filled = filled.filter(F.col("volume") > 0)
    # the volume before is taken per region, since a region may have two threshold rows
    filled = filled.withColumn("_before", F.lag("volume").over(Window.partitionBy("region").orderBy("_i")))
    thresholds = inputs.lookup(inputs.volume_tiers).select("dest_island", *THRESHOLD_COLUMNS)
    tiered = filled.join(thresholds, filled["region"] == thresholds["dest_island"], "left")
    tiered = tiered.withColumn(
        "tier", assign_tier(F.col("volume"), [F.col(c) for c in THRESHOLD_COLUMNS], run.terms)
    )
    earlier = assign_tier(F.col("_before"), [F.col(c) for c in THRESHOLD_COLUMNS], run.terms)
    changed = F.col("_before").isNotNull() & (earlier != F.col("tier"))
    return tiered.select("extract_file", "region", "volume", "tier", changed.alias("tier_changed"))
