"""Reports over the rated parcels of a monthly run.

Each report is one aggregation of the priced lines.  Aggregations combine
partially in every task before the shuffle, so a bucket, shipper or lane
holding a third of all lines sends one partial row per task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfare.config import BUCKET_TOTAL, BillingTerms
from tierfare.functions.returns import is_return, is_return_spelled_any_way, qualifies_for_surcharge
from tierfare.functions.tiers import THRESHOLD_COLUMNS, next_tier, select_by_tier, threshold_of
from tierfare.plans.monthly import CHARGE_TYPE, BillingRun, charge


def zero_charge() -> Column:
    return F.lit(0).cast(CHARGE_TYPE)


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), zero_charge()).cast(CHARGE_TYPE)


def rejected_parcels(run: BillingRun) -> DataFrame:
    """Rated lines that cannot be priced, with the reason."""
    return run.priced.filter(F.col("reject_reason").isNotNull()).select(
        "tracking_id",
        "extract_file",
        "last_calculated_date",
        "from_city",
        "l2_name",
        "volume_region",
        "lane_region",
        "tier",
        "reject_reason",
    )


def bucket_names(run: BillingRun) -> DataFrame:
    """Every export bucket, as a one-column DataFrame."""
    spark = run.inputs.parcels.sparkSession
    return spark.createDataFrame([(b,) for b in run.terms.bucket_names], "bucket string")


def bucket_reconciliation(run: BillingRun) -> DataFrame:
    """Rows, base and return charges per export bucket, zeros included, and their total.

    One rollup computes the per-bucket rows and the grand total in the same
    aggregation, so the total is counted from exactly the rows that were
    split; the (small) bucket list is then joined on to show empty buckets.
    """
    sums = run.priced.rollup("bucket").agg(
        F.grouping("bucket").alias("_is_total"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("base_charge").cast(CHARGE_TYPE).alias("billed"),
        F.sum("return_charge").cast(CHARGE_TYPE).alias("returns_billed"),
    )
    keyed = sums.select(
        F.when(F.col("_is_total") == 1, F.lit(BUCKET_TOTAL)).otherwise(F.col("bucket")).alias("_key"),
        "rows",
        "billed",
        "returns_billed",
    )
    spark = run.inputs.parcels.sparkSession
    names = spark.createDataFrame([(b,) for b in (*run.terms.bucket_names, BUCKET_TOTAL)], "bucket string")
    return names.join(F.broadcast(keyed), names["bucket"] == keyed["_key"], "left").select(
        "bucket", F.coalesce("rows", F.lit(0)).alias("rows"), "billed", "returns_billed"
    )


def billable_weight_distribution(run: BillingRun) -> DataFrame:
    return run.priced.groupBy("bucket", "billable_weight").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("base_charge").cast(CHARGE_TYPE).alias("base_charge"),
    )


def region_charge_summary(run: BillingRun) -> DataFrame:
    return run.priced.groupBy("lane_region", "tier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("reject_reason").alias("rejected"),
        F.sum("billable_weight").cast(CHARGE_TYPE).alias("billable_weight"),
        F.sum("base_charge").cast(CHARGE_TYPE).alias("base_charge"),
        F.sum("return_charge").cast(CHARGE_TYPE).alias("return_charge"),
        F.count("return_charge").alias("returns"),
    )


def shipper_invoice(run: BillingRun) -> DataFrame:
    """Each shipper's re-priced bill.

    One pass aggregates per (shipper, name); the second, much smaller pass
    rolls those up per shipper and picks the most frequent name (ties to the
    smallest) from the same rows.
    """
    amount = F.coalesce(F.col("return_charge"), F.col("base_charge"), zero_charge())
    by_name = run.priced.groupBy("legacy_shipper_id", "shipper_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("base_charge").alias("billed_lines"),
        F.sum("base_charge").alias("base_charge"),
        F.sum("return_charge").alias("return_charge"),
        F.sum(amount).alias("amount_due"),
        F.count("reject_reason").alias("rejected"),
    )
    name_rank = F.struct(-F.col("lines"), F.col("shipper_name").isNull(), F.col("shipper_name"))
    return by_name.groupBy("legacy_shipper_id").agg(
        F.min_by("shipper_name", name_rank).alias("shipper_name"),
        F.sum("lines").alias("lines"),
        F.sum("billed_lines").alias("billed_lines"),
        _sum_or_zero(F.col("base_charge")).alias("base_charge"),
        _sum_or_zero(F.col("return_charge")).alias("return_charge"),
        _sum_or_zero(F.col("amount_due")).alias("amount_due"),
        F.sum("rejected").alias("rejected"),
    )


def priced_ok(run: BillingRun) -> DataFrame:
    """Rated lines that were priced (no reject reason)."""
    return run.priced.filter(F.col("reject_reason").isNull())


def lane_charge_summary(run: BillingRun) -> DataFrame:
    weight_sum = F.coalesce(F.sum("billable_weight"), zero_charge()).cast(CHARGE_TYPE)
    out = priced_ok(run).groupBy("from_city", "l2_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("tracking_id").alias("tracking_ids"),
        weight_sum.alias("billable_weight"),
        _sum_or_zero(F.col("base_charge")).alias("base_charge"),
        _sum_or_zero(F.col("return_charge")).alias("return_charge"),
    )
    return out.withColumn(
        "mean_rate",
        F.when(F.col("billable_weight") != 0, F.col("base_charge").cast("double") / F.col("billable_weight").cast("double")),
    )


def tier_discount_vs_existing(run: BillingRun) -> DataFrame:
    rows = priced_ok(run).filter(F.col("existing_rate_value").isNotNull())
    existing = (F.col("billable_weight") * F.col("existing_rate_value")).cast(CHARGE_TYPE)
    out = rows.groupBy("lane_region").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_or_zero(F.col("base_charge")).alias("base_charge"),
        _sum_or_zero(existing).alias("existing_charge"),
    )
    out = out.withColumn("discount", (F.col("existing_charge") - F.col("base_charge")).cast(CHARGE_TYPE))
    return out.withColumn(
        "discount_share",
        F.when(F.col("existing_charge") != 0, F.col("discount").cast("double") / F.col("existing_charge").cast("double")),
    )


def old_vs_new_billing_by_shipper(run: BillingRun) -> DataFrame:
    out = priced_ok(run).groupBy("legacy_shipper_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_or_zero(F.col("delivery_fee")).alias("old_fee"),
        _sum_or_zero(F.col("base_charge")).alias("new_charge"),
    )
    return out.withColumn("difference", (F.col("new_charge") - F.col("old_fee")).cast(CHARGE_TYPE))


def intra_island_share(run: BillingRun) -> DataFrame:
    flag = F.col("intra_island")
    out = priced_ok(run).groupBy("lane_region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(flag == "Yes", 1)).alias("intra_lines"),
        F.count(F.when(~flag.isin("Yes", "No") | flag.isNull(), 1)).alias("other_flag_lines"),
    )
    return out.withColumn("intra_share", (F.col("intra_lines") / F.col("lines")).cast("double"))


def return_surcharge_by_region(run: BillingRun) -> DataFrame:
    terms = run.terms
    status = F.col("order_granular_status")
    exact = is_return(status, terms)
    qualifying = qualifies_for_surcharge(status, F.col("intra_island"), terms)
    variant = is_return_spelled_any_way(status, terms) & ~exact
    surcharge = F.when(qualifying, F.col("return_charge") - F.col("base_charge"))
    return priced_ok(run).groupBy("lane_region").agg(
        F.count(F.when(qualifying, 1)).alias("qualifying"),
        F.count(F.when(exact & ~qualifying, 1)).alias("flag_exempt"),
        F.count(F.when(variant, 1)).alias("spelling_variant"),
        _sum_or_zero(surcharge).alias("surcharge"),
    )


def weight_rounding_uplift(run: BillingRun) -> DataFrame:
    rows = priced_ok(run).filter(F.col("billing_weight").isNotNull())
    uplift_charge = ((F.col("billable_weight") - F.col("billing_weight")) * F.col("rate")).cast(CHARGE_TYPE)
    out = rows.groupBy("lane_region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("billing_weight").cast(CHARGE_TYPE).alias("raw_kg"),
        F.sum("billable_weight").cast(CHARGE_TYPE).alias("billable_kg"),
        F.sum(uplift_charge).cast(CHARGE_TYPE).alias("uplift_charge"),
    )
    return out.select(
        "lane_region",
        "lines",
        "raw_kg",
        "billable_kg",
        (F.col("billable_kg") - F.col("raw_kg")).cast(CHARGE_TYPE).alias("uplift_kg"),
        "uplift_charge",
    )


def top_shippers(run: BillingRun, top: int = 20) -> DataFrame:
    """The shippers with most parcel lines, with share and re-priced charges.

    Line counts come from the parcels themselves; charges from the rated
    lines of the top shippers only.  The ranking keeps the best rows of each
    task before merging (take-ordered), so only a few rows reach the final sort.
    """
    parcels = run.inputs.parcels
    order = (F.desc("lines"), F.asc_nulls_first("legacy_shipper_id"))
    counts = parcels.groupBy("legacy_shipper_id").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    ranked = counts.orderBy(*order).limit(top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    top_ids = F.broadcast(ranked.select(F.col("legacy_shipper_id").alias("_top_id")))
    priced = run.priced
    charges = (
        priced.join(top_ids, priced["legacy_shipper_id"].eqNullSafe(top_ids["_top_id"]), "left_semi")
        .groupBy(F.col("legacy_shipper_id").alias("_charged_id"))
        .agg(_sum_or_zero(F.col("base_charge")).alias("base_charge"))
    )
    return ranked.join(
        F.broadcast(charges), ranked["legacy_shipper_id"].eqNullSafe(charges["_charged_id"]), "left"
    ).select(
        "rank",
        "legacy_shipper_id",
        "lines",
        (F.col("lines") / total).cast("double").alias("share"),
        F.coalesce(F.col("base_charge"), zero_charge()).alias("base_charge"),
    )


def tier_headroom(run: BillingRun) -> DataFrame:
    terms: BillingTerms = run.terms
    th = [F.col(c) for c in THRESHOLD_COLUMNS]
    nxt = next_tier(F.col("tier"), terms)
    report = run.tier_report_full
    out = report.select(
        "region",
        "volume",
        "tier",
        nxt.alias("next_tier"),
        threshold_of(nxt, th, terms).alias("next_threshold"),
    )
    return out.withColumn("parcels_needed", F.col("next_threshold") - F.col("volume"))


def shipper_tier_exposure(run: BillingRun) -> DataFrame:
    """Per shipper, pricing region and tier: what the next tier up and down would change."""
    lines = run.priced.filter(F.col("base_charge").isNotNull())
    labels = run.terms.tier_labels
    rates = [F.get("tier_rates", F.lit(k)) for k in range(len(labels))]
    nothing = F.lit(None).cast("bigint")
    lines = lines.withColumns(
        {
            "rate_above": select_by_tier(F.col("tier"), [*rates[1:], nothing], run.terms),
            "rate_below": select_by_tier(F.col("tier"), [nothing, *rates[:-1]], run.terms),
        }
    )

    def difference(rate: str) -> Column:
        return F.sum(charge(F.col("billable_weight"), F.col(rate)) - F.col("base_charge")).cast(CHARGE_TYPE)

    def unreadable(rate: str, last: str) -> Column:
        return F.count(F.when(F.col(rate).isNull() & (F.col("tier") != last), 1))

    return lines.groupBy("legacy_shipper_id", "lane_region", "tier").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("base_charge").cast(CHARGE_TYPE).alias("base_charge"),
        difference("rate_above").alias("up_difference"),
        unreadable("rate_above", labels[-1]).alias("up_unreadable"),
        difference("rate_below").alias("down_difference"),
        unreadable("rate_below", labels[0]).alias("down_unreadable"),
    )
