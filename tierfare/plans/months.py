"""Comparisons of two billing months, each rated from its own tables.

Volumes, tiers and the heaviest weight never mix between months: every month is
a run of its own, and only rated lines or their totals meet.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.functions.text import fold_text
from tierfare.functions.tiers import THRESHOLD_COLUMNS, assign_tier
from tierfare.operators.current_state import current_state
from tierfare.operators.lookups import region_pairs
from tierfare.plans.monthly import CHARGE_TYPE, BillingRun, billed_amount, with_volume_region
from tierfare.sources.tables import checked_broadcast


def _ids(run: BillingRun) -> DataFrame:
    return run.inputs.parcels.select("tracking_id").filter(F.col("tracking_id").isNotNull())


def double_billed(old: BillingRun, new: BillingRun) -> DataFrame:
    """Tracking ids billed in both months, with the rated lines and the amount of each.

    Few parcels stand in two months.  Their ids are found first, from the id
    column alone, and only their lines are priced and grouped.
    """
    both = _ids(new).distinct().join(_ids(old).distinct(), "tracking_id", "left_semi").checkpoint()
    both = checked_broadcast(both, new.terms.broadcast_row_limit)

    def amounts(run: BillingRun, name: str) -> DataFrame:
        lines = run.price_lines(run.inputs.parcels.join(both, "tracking_id", "left_semi"))
        return lines.groupBy("tracking_id").agg(
            F.count(F.lit(1)).alias(f"{name}_lines"), F.sum(billed_amount()).cast(CHARGE_TYPE).alias(f"{name}_amount")
        )

    joined = amounts(old, "old").join(amounts(new, "new"), "tracking_id")
    return joined.select("tracking_id", "old_lines", "new_lines", "old_amount", "new_amount")


def charge_change_by_region(old: BillingRun, new: BillingRun) -> DataFrame:
    """The change of each pricing region's charges, split into volume, weight and rates.

    Charges are lines x weight per line x charge per kilogram; the factors
    change one after the other in that order, so the effects add up exactly.
    """
    measures = {"lines": F.lit(1).cast("bigint"), "weight": F.col("billable_weight"), "charge": F.col("base_charge")}
    types = {"lines": "bigint", "weight": CHARGE_TYPE, "charge": CHARGE_TYPE}

    def totals(run: BillingRun, own: str, other: str) -> DataFrame:
        sums = [F.sum(value).cast(types[m]).alias(f"{own}_{m}") for m, value in measures.items()]
        regions = run.priced.filter(F.col("base_charge").isNotNull()).groupBy("lane_region").agg(*sums)
        return regions.select("*", *[F.lit(0).cast(t).alias(f"{other}_{m}") for m, t in types.items()])

    both = totals(old, "old", "new").unionByName(totals(new, "new", "old")).groupBy("lane_region")
    out = both.agg(*[F.sum(f"{when}_{m}").cast(t).alias(f"{when}_{m}") for m, t in types.items() for when in ("old", "new")])
    old_lines, new_lines, old_weight, new_weight, old_charge, new_charge = [F.col(c).cast("double") for c in out.columns[1:]]
    comparable = (F.col("old_lines") != 0) & (F.col("old_weight") != 0)

    def effect(value: Column) -> Column:
        return F.when(comparable, value)

    by_lines, by_weight = F.try_divide(new_lines, old_lines), F.try_divide(new_weight, old_weight)
    return out.select(
        *out.columns,
        (F.col("new_charge") - F.col("old_charge")).cast(CHARGE_TYPE).alias("charge_change"),
        effect(old_charge * (by_lines - 1)).alias("volume_effect"),
        effect(old_charge * (by_weight - by_lines)).alias("weight_effect"),
        effect(new_charge - old_charge * by_weight).alias("rate_effect"),
    )


def _daily_volume(run: BillingRun, name: str) -> DataFrame:
    """Per region: entries (day of the month, parcels created then); earlier creation counts as day 1, later as none."""
    first, after = [F.lit(b).cast("timestamp_ntz") for b in run.terms.month_bounds]
    created = F.col("create_time")
    day = F.when(created < first, F.lit(1)).when(created < after, F.dayofmonth(created))
    rows = with_volume_region(run.inputs.parcels, run.pairs).filter(day.isNotNull() & F.col("volume_region").isNotNull())
    daily = rows.groupBy("volume_region", day.alias("day"), (created < first).alias("late")).agg(F.count("tracking_id").alias("n"))
    return daily.groupBy(F.col("volume_region").alias(f"{name}_region")).agg(F.collect_list(F.struct("day", "late", "n")).alias(name))


def month_end_tier_forecast(run: BillingRun, prior: BillingRun) -> DataFrame:
    """Each region's forecast month-end volume and tier on every day, from how last month's volume built up.

    The parcels of a region that are still to come are those that came after
    the same day of the month before, scaled by how the months compare so far.
    """
    start, end = [F.lit(b).cast("timestamp_ntz").cast("date") for b in run.terms.month_bounds]
    days = F.date_diff(end, start)
    prior_start, prior_end = [F.lit(b).cast("timestamp_ntz").cast("date") for b in prior.terms.month_bounds]
    prior_days = F.date_diff(prior_end, prior_start)
    report = run.tier_report_full
    rows = report.join(_daily_volume(run, "now"), report["region"] == F.col("now_region"), "left")
    rows = rows.join(_daily_volume(prior, "before"), report["region"] == F.col("before_region"), "left")
    rows = rows.withColumn("_d", F.explode(F.sequence(F.lit(1), days)))

    def total(entries: str, chosen) -> Column:
        return F.coalesce(F.aggregate(F.filter(entries, chosen), F.lit(0).cast("bigint"), lambda a, e: a + e["n"]), F.lit(0))

    rows = rows.select(
        F.date_add(start, F.col("_d") - 1).alias("day"),
        "region",
        total("now", lambda e: e["day"] <= F.col("_d")).alias("so_far"),
        total("before", lambda e: e["day"] <= F.col("_d")).alias("_same"),
        # as many last days of the month before as this month has left
        total("before", lambda e: ~e["late"] & (e["day"] > prior_days - (days - F.col("_d")))).alias("_rest"),
        *THRESHOLD_COLUMNS,
        F.col("tier").alias("final_tier"),
    )
    scaled = F.col("so_far").cast("decimal(19,0)") * F.col("_rest").cast("decimal(19,0)")
    come = F.call_function("div", scaled, F.nullif(F.col("_same"), F.lit(0)).cast("decimal(19,0)"))
    rows = rows.withColumn("forecast", F.col("so_far") + come)
    tier = assign_tier(F.col("forecast"), [F.col(c) for c in THRESHOLD_COLUMNS], run.terms)
    return rows.select(
        "day", "region", "so_far", "forecast", F.when(F.col("forecast").isNotNull(), tier).alias("forecast_tier"), "final_tier"
    )


def tier_dispute_check(run: BillingRun) -> DataFrame:
    """Each threshold row's volume and tier, as counted and as counted once per parcel with clean spelling.

    Cities and regions are matched in folded form, so a city may match several
    spellings of the sheet; pairs that read the same count once.
    """
    thresholds = run.inputs.volume_tiers.select("dest_island", *THRESHOLD_COLUMNS)
    volumes = run.volumes.select(F.col("region").alias("_region"), "volume")
    pairs = region_pairs(run.inputs.area_regions)
    folded = pairs.select(fold_text(F.col("l2_name")).alias("l2_name"), fold_text(F.col("region_group")).alias("region_group")).distinct()
    state = current_state(run.inputs.parcels)
    cities = state.groupBy(fold_text(F.col("l2_name")).alias("l2_name")).agg(F.count(F.lit(1)).alias("_n"))
    clean = with_volume_region(cities, run.inputs.lookup(folded)).groupBy(F.col("volume_region").alias("_clean_region"))
    clean = clean.agg(F.sum("_n").alias("clean_volume"))
    out = thresholds.join(volumes, F.col("dest_island") == F.col("_region"), "left")
    out = out.join(clean, fold_text(F.col("dest_island")) == F.col("_clean_region"), "left").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("volume", "clean_volume")}
    )
    bounds = [F.col(c) for c in THRESHOLD_COLUMNS]
    out = out.withColumns({t: assign_tier(F.col(v), bounds, run.terms) for t, v in (("tier", "volume"), ("clean_tier", "clean_volume"))})
    changed = (F.col("tier") != F.col("clean_tier")).alias("tier_changed")
    return out.select(F.col("dest_island").alias("region"), "volume", "tier", "clean_volume", "clean_tier", changed)


def _by_creation(old: BillingRun, new: BillingRun) -> tuple[BillingRun, BillingRun]:
    """Both months with every parcel in the month it was created in.

    Parcels of the new month's extract that were created before it move to the old
    month, unless they stand there already.  They are few: only their ids are looked up.
    """
    start = F.lit(new.terms.month_bounds[0]).cast("timestamp_ntz")
    before, after = F.col("create_time") < start, F.col("create_time") >= start
    late = new.inputs.parcels.filter(before)
    late_ids = checked_broadcast(late.select("tracking_id").filter(F.col("tracking_id").isNotNull()).distinct(), new.terms.broadcast_row_limit)
    known = old.inputs.parcels.select("tracking_id").join(late_ids, "tracking_id", "left_semi").distinct()
    moved = late.join(known, "tracking_id", "left_anti")
    return (
        BillingRun(replace(old.inputs, parcels=old.inputs.parcels.filter(before).unionByName(moved))),
        BillingRun(replace(new.inputs, parcels=new.inputs.parcels.filter(after).unionByName(old.inputs.parcels.filter(after)))),
    )


def bill_by_creation_month(old: BillingRun, new: BillingRun) -> DataFrame:
    """Per month and region: volume, tiers and charges as delivered, and with every parcel in its month of creation.

    A region that only one of the two versions has counts as empty in the other.
    """

    def regions(run: BillingRun, prefix: str) -> DataFrame:
        report = run.tier_report_full.groupBy("region").agg(
            F.max("volume").alias(f"{prefix}volume"), F.array_sort(F.collect_set("tier")).alias(f"{prefix}tiers")
        )
        amounts = run.priced.groupBy("lane_region").agg(F.sum(billed_amount()).cast(CHARGE_TYPE).alias(f"{prefix}amount"))
        month = F.lit(run.terms.billing_month).alias("billing_month")
        return report.join(amounts, report["region"] == amounts["lane_region"], "left").select(month, *report.columns, f"{prefix}amount")

    created_old, created_new = _by_creation(old, new)
    delivered = regions(old, "").unionByName(regions(new, ""))
    created = regions(created_old, "created_").unionByName(regions(created_new, "created_"))
    both = delivered.join(created, ["billing_month", "region"], "full_outer")
    empty = {"volume": F.lit(0).cast("bigint"), "tiers": F.array().cast("array<string>"), "amount": F.lit(0).cast(CHARGE_TYPE)}
    columns = [F.coalesce(f"{p}{c}", value).alias(f"{p}{c}") for c, value in empty.items() for p in ("", "created_")]
    return both.select("billing_month", "region", *columns)
