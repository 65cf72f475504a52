"""Checks and summaries over the parcel extract itself.

These reports read only the parcels (and, where named, a lookup sheet).  Each
is a single aggregation or filter over a pruned scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms
from tierfare.functions.returns import is_return
from tierfare.functions.weights import WEIGHT_TYPE, band_floor, billable_weight, rounded_weight, rounding_limit
from tierfare.sources.tables import checked_broadcast

MONEY_SUM_TYPE = "decimal(38,2)"
KG_SUM_TYPE = "decimal(38,6)"
FEE_COLUMNS = ("delivery_fee", "cod_fee", "insurance_fee", "rts_fee", "handling_fee")


def batch_band_floor(parcels: DataFrame) -> Column:
    """Integer part of the batch's heaviest weight, as a scalar subquery."""
    return parcels.agg(band_floor(F.max("billing_weight"))).scalar()


def max_billing_weight(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """The heaviest weight, where rounding stops, and how many rows lie above it."""
    floor_col = batch_band_floor(parcels)
    limit = rounding_limit(floor_col, terms)
    w = F.col("billing_weight")
    return parcels.agg(
        F.max(w).alias("max_weight"),
        F.count(F.when(w > limit, 1)).alias("rows_above"),
        F.count(F.when(w.isNull(), 1)).alias("null_weights"),
    ).select(
        F.col("max_weight").cast(WEIGHT_TYPE),
        band_floor(F.col("max_weight")).alias("band_floor"),
        rounding_limit(band_floor(F.col("max_weight")), terms).alias("rounding_limit"),
        "rows_above",
        "null_weights",
    )


def weight_band_table(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Billable weight under both rounding modes for every distinct raw weight."""
    weights = parcels.filter(F.col("billing_weight").isNotNull()).groupBy("billing_weight").agg(
        F.count(F.lit(1)).alias("rows")
    )
    floor_col = weights.agg(band_floor(F.max("billing_weight"))).scalar()
    w = F.col("billing_weight")
    return weights.select(
        "billing_weight",
        "rows",
        billable_weight(w, floor_col, terms.with_options(top_band="keep")).alias("billable_keep"),
        rounded_weight(w, terms).alias("billable_round"),
    )


def top_band_unrounded(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Lines above the last rounding band, billed at their raw weight."""
    floor_col = batch_band_floor(parcels)
    limit = rounding_limit(floor_col, terms)
    w = F.col("billing_weight")
    above = F.when(limit.isNull(), w.isNotNull()).otherwise(w > limit)
    return parcels.filter(above).select(
        "tracking_id",
        "extract_file",
        "last_calculated_date",
        "billing_weight",
        rounded_weight(w, terms).alias("rounded_weight"),
    )


def invalid_weights(parcels: DataFrame) -> DataFrame:
    w = F.col("billing_weight")
    problem = F.when(w.isNull(), "missing").when(w == 0, "zero").when(w < 0, "negative")
    return parcels.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select(
        "tracking_id", "extract_file", "last_calculated_date", "legacy_shipper_id", "billing_weight", "problem"
    )


def fee_total_mismatch(parcels: DataFrame) -> DataFrame:
    """Lines whose old total differs from the sum of their fees (a null fee counts as 0)."""
    fee_sum = sum((F.coalesce(F.col(c), F.lit(0)) for c in FEE_COLUMNS[1:]), F.coalesce(F.col(FEE_COLUMNS[0]), F.lit(0)))
    out = parcels.withColumn("fee_sum", fee_sum.cast(MONEY_SUM_TYPE))
    out = out.filter(F.col("total").isNull() | (F.col("total") != F.col("fee_sum")))
    return out.select(
        "tracking_id",
        "extract_file",
        "last_calculated_date",
        "total",
        "fee_sum",
        (F.col("total") - F.col("fee_sum")).cast(MONEY_SUM_TYPE).alias("difference"),
    )


def late_arrivals(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Lines created outside the billing month, with whole days outside it."""
    start, end = (F.lit(x).cast("timestamp_ntz") for x in terms.month_bounds)
    ct = F.col("create_time")
    side = F.when(ct < start, "before").when(ct >= end, "after")
    days = F.when(ct < start, F.timestamp_diff("DAY", ct, start)).otherwise(F.timestamp_diff("DAY", end, ct))
    return (
        parcels.withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select(
            "tracking_id",
            "extract_file",
            "create_time",
            "last_calculated_date",
            "l2_name",
            "side",
            days.cast("int").alias("days_outside"),
        )
    )


def duplicate_tracking_ids(parcels: DataFrame) -> DataFrame:
    """Tracking ids on two or more lines, which the tier volume counts more than once."""
    return (
        parcels.filter(F.col("tracking_id").isNotNull())
        .groupBy("tracking_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.size(F.collect_set("extract_file")).cast("bigint").alias("files"),
            F.size(F.collect_set("last_calculated_date")).cast("bigint").alias("calculations"),
            F.sort_array(F.collect_set("order_granular_status")).alias("statuses"),
        )
        .filter(F.col("lines") >= 2)
    )


# Repeated-line hashes are shipped to every task when there are at most this
# many (8 bytes each); beyond that the candidate filter becomes a shuffle join.
REPEATED_HASH_LIMIT = 5_000_000


def _row_hash(cols: list[str]) -> Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def exact_repeat_lines(parcels: DataFrame) -> DataFrame:
    """Lines delivered twice in identical form (all columns equal, nulls equal).

    Rows are first grouped by a 64-bit hash of all columns, which shuffles
    8 bytes per row; the repeated hashes then filter the rows in place (by
    broadcast when their number is checked to be small), and only those
    candidate rows are grouped exactly.
    """
    cols = parcels.columns
    hashed = parcels.withColumn("_h", _row_hash(cols))
    # materialised once in the checkpoint folder: the size check and the filter read the same copy
    repeated = (
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h").checkpoint()
    )
    candidates = hashed.join(checked_broadcast(repeated, REPEATED_HASH_LIMIT), "_h", "left_semi")
    return (
        candidates.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("tracking_id", "extract_file", "last_calculated_date", "copies")
    )


def overlapping_extract_lines(parcels: DataFrame) -> DataFrame:
    """Lines that arrive identically in two or more extract files."""
    cols = [c for c in parcels.columns if c != "extract_file"]
    hashed = parcels.withColumn("_h", _row_hash(cols))
    spread = (
        hashed.groupBy("_h")
        .agg(F.count_distinct("extract_file").alias("_files"))
        .filter(F.col("_files") >= 2)
        .select("_h")
        .checkpoint()
    )
    candidates = hashed.join(checked_broadcast(spread, REPEATED_HASH_LIMIT), "_h", "left_semi")
    return (
        candidates.groupBy(*cols)
        .agg(
            F.sort_array(F.collect_set("extract_file")).alias("files"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.size("files") >= 2)
        .select("tracking_id", "last_calculated_date", "files", "copies")
    )


def hub_volume(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    return parcels.groupBy("origin_hub", "destination_hub").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tracking_id").alias("parcels"),
        F.count(F.when(is_return(F.col("order_granular_status"), terms), 1)).alias("returns"),
        F.sum("billing_weight").cast(KG_SUM_TYPE).alias("billable_kg"),
    )


def billing_zone_matrix(parcels: DataFrame) -> DataFrame:
    out = parcels.groupBy("from_billing_zone", "to_billing_zone").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("delivery_fee"), F.lit(0)).cast(MONEY_SUM_TYPE).alias("delivery_fee"),
        F.coalesce(F.sum("billing_weight"), F.lit(0)).cast(KG_SUM_TYPE).alias("kg"),
    )
    return out.withColumn(
        "fee_per_kg",
        F.when(F.col("kg") != 0, F.col("delivery_fee").cast("double") / F.col("kg").cast("double")),
    )


def heavy_hitter_shippers(parcels: DataFrame, share: float = 0.01) -> DataFrame:
    """Shippers holding at least `share` of all parcel lines.

    Counts are exact: each task combines its shipper counts before the
    shuffle, so the pass costs one partial row per shipper per task and the
    estimate equals the true count (within any error bound, never above).
    """
    counts = parcels.groupBy("legacy_shipper_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    # the total is summed from the same per-shipper counts, so the shuffle
    # stage is shared and the parcels are read once
    total = counts.agg(F.sum("lines_estimate")).scalar()
    return counts.filter(F.col("lines_estimate") >= total * F.lit(share))


def extract_file_summary(parcels: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Per delivered extract file: lines, parcels, time span, late, repeated and incomplete lines.

    seen_before is counted without joining lines back on tracking_id (which
    would send every null id to one task): lines are first counted per
    (tracking_id, file), the earliest file per id is taken over those pairs,
    and the per-file sums join the per-file totals, both one row per file.
    """
    start = F.lit(terms.month_bounds[0]).cast("timestamp_ntz")
    totals = parcels.groupBy("extract_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tracking_id").alias("parcels"),
        F.count(F.when(F.col("tracking_id").isNull(), 1)).alias("null_tracking"),
        F.min("create_time").alias("first_created"),
        F.max("create_time").alias("last_created"),
        F.count(F.when(F.col("create_time") < start, 1)).alias("late"),
        F.count(F.when(F.col("billing_weight").isNull(), 1)).alias("null_weight"),
    )
    pairs = (
        parcels.filter(F.col("tracking_id").isNotNull())
        .groupBy("tracking_id", "extract_file")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first_file = F.min("extract_file").over(Window.partitionBy("tracking_id"))
    seen = (
        pairs.withColumn("_first", first_file)
        .filter(F.col("extract_file") > F.col("_first"))
        .groupBy(F.col("extract_file").alias("_file"))
        .agg(F.sum("_n").alias("seen_before"))
    )
    return totals.join(seen, totals["extract_file"].eqNullSafe(seen["_file"]), "left").select(
        "extract_file",
        "lines",
        "parcels",
        "null_tracking",
        "first_created",
        "last_created",
        "late",
        F.coalesce("seen_before", F.lit(0)).alias("seen_before"),
        "null_weight",
    )
