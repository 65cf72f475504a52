"""The monthly billing run: tier report and rated parcels.

Plan shape (one scan of the parcels per pass, no shuffle of parcel rows):

    parcels --broadcast join--> region pairs --partial count--> region stats
                                                  |   (one row per region)
                                                  v
                                  thresholds --> tier report
    parcels --broadcast join--> region pairs --broadcast join--> lanes
            --broadcast join--> tier report --> rate, weight, charges, bucket

The region statistics are the only shuffle: each task sends one partial row
per region, so a destination holding a third of all parcels costs no more
than any other.  The heaviest weight rides along in the same aggregate and
reaches the pricing pass as a scalar subquery.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.config import (
    BUCKET_BLANK,
    BUCKET_REJECTED,
    BUCKET_UNLISTED,
    REJECT_BAD_RATE,
    REJECT_NO_LANE,
    REJECT_NO_TIER,
    BillingTerms,
)
from tierfare.functions.rates import parse_rate
from tierfare.functions.returns import qualifies_for_surcharge
from tierfare.functions.text import lane_key
from tierfare.functions.tiers import THRESHOLD_COLUMNS, assign_tier, select_by_tier, thresholds_missing
from tierfare.functions.weights import band_floor, billable_weight
from tierfare.operators.lookups import RATE_TEXT_COLUMNS, region_pairs
from tierfare.session import has_checkpoint_dir
from tierfare.sources.tables import BillingInputs

CHARGE_TYPE = "decimal(38,6)"

TIER_REPORT_COLUMNS = (
    "region",
    "volume",
    "tier_1",
    "tier_2",
    "tier_3",
    "tier_4",
    "tier_5",
    "contract_code",
    "tier",
    "thresholds_missing",
)

RATED_COLUMNS = (
    "tracking_id",
    "extract_file",
    "last_calculated_date",
    "order_granular_status",
    "from_city",
    "l2_name",
    "billing_weight",
    "volume_region",
    "lane_key",
    "lane_region",
    "intra_island",
    "tier",
    "rate",
    "billable_weight",
    "base_charge",
    "return_charge",
    "bucket",
    "reject_reason",
)


def with_volume_region(parcels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left join parcels to region pairs on the destination city.

    The match is exact text, and a null city matches a null city; a city in
    two pairs yields two rows.  Parcels with no pair keep a null region.
    """
    right = pairs.select(F.col("l2_name").alias("_pair_city"), F.col("region_group").alias("volume_region"))
    return parcels.join(right, parcels["l2_name"].eqNullSafe(right["_pair_city"]), "left").drop("_pair_city")


def region_statistics(regioned: DataFrame) -> DataFrame:
    """Per volume region (null included): tier volume, lines and heaviest weight."""
    return regioned.groupBy("volume_region").agg(
        F.count("tracking_id").alias("volume"),
        F.count(F.lit(1)).alias("lines"),
        F.max("billing_weight").alias("max_weight"),
    )


def tier_report_from_volumes(volumes: DataFrame, thresholds: DataFrame, terms: BillingTerms) -> DataFrame:
    """Join region volumes to their threshold rows and assign the tier.

    A region with no threshold row keeps one row with null thresholds and
    falls through to the top tier; dest_island keeps the threshold row's key
    (null when there is none) for the export bucket.
    """
    t = thresholds.select(
        "dest_island",
        *THRESHOLD_COLUMNS,
        "contract_code",
    )
    joined = volumes.join(t, volumes["region"] == t["dest_island"], "left")
    th = [F.col(c) for c in THRESHOLD_COLUMNS]
    return joined.select(
        "region",
        "volume",
        *THRESHOLD_COLUMNS,
        "contract_code",
        assign_tier(F.col("volume"), th, terms).alias("tier"),
        thresholds_missing(th).alias("thresholds_missing"),
        "dest_island",
    )


def export_bucket(reject_reason: Column, dest_island: Column, terms: BillingTerms) -> Column:
    """Export folder of a rated line.

    Rejected lines go to 'rejected'; lines whose region has no threshold row
    to 'blank'; listed regions to their own folder ('_' for spaces); any other
    region to 'unlisted', so every line lands in exactly one bucket.
    """
    return (
        F.when(reject_reason.isNotNull(), F.lit(BUCKET_REJECTED))
        .when(dest_island.isNull(), F.lit(BUCKET_BLANK))
        .when(dest_island.isin(*terms.export_regions), F.regexp_replace(dest_island, " ", "_"))
        .otherwise(F.lit(BUCKET_UNLISTED))
    )


def charge(weight: Column, rate: Column) -> Column:
    return (weight * rate).cast(CHARGE_TYPE)


def with_charges(lines: DataFrame, terms: BillingTerms) -> DataFrame:
    """Add base_charge and return_charge from each line's billable weight, rate, status and lane flag."""
    out = lines.withColumn("base_charge", charge(F.col("billable_weight"), F.col("rate")))
    qualifies = qualifies_for_surcharge(F.col("order_granular_status"), F.col("intra_island"), terms)
    surcharged = (F.col("base_charge") * F.lit(terms.return_multiplier)).cast(CHARGE_TYPE)
    return out.withColumn("return_charge", F.when(qualifies, surcharged))


def billed_amount() -> Column:
    """What a rated line costs: its return charge, else its base charge, else nothing."""
    return F.coalesce(F.col("return_charge"), F.col("base_charge"), F.lit(0).cast(CHARGE_TYPE))


class BillingRun:
    """One monthly run over a set of inputs.

    Intermediate results are built lazily and shared, so reports that need
    the same rated parcels reuse one plan.
    """

    def __init__(self, inputs: BillingInputs, terms: BillingTerms | None = None):
        self.inputs = inputs
        self.terms = terms or inputs.terms

    @cached_property
    def pairs(self) -> DataFrame:
        return self.inputs.lookup(region_pairs(self.inputs.area_regions))

    @cached_property
    def regioned(self) -> DataFrame:
        """Parcels with their volume region (one row per region match)."""
        return with_volume_region(self.inputs.parcels, self.pairs)

    @cached_property
    def stats(self) -> DataFrame:
        """Region statistics, computed once and kept in the checkpoint folder.

        The table has one row per region; both the tier report and the
        batch's band floor read this copy, so the parcels are scanned once
        for the counts and once for pricing, and the pricing plan does not
        carry the counting plan in its lineage.
        """
        stats = region_statistics(self.regioned)
        if has_checkpoint_dir(self.inputs.parcels.sparkSession):
            stats = stats.checkpoint()
        return stats

    @cached_property
    def volumes(self) -> DataFrame:
        """Tier volume per non-null region."""
        return self.stats.filter(F.col("volume_region").isNotNull()).select(
            F.col("volume_region").alias("region"), "volume", "lines"
        )

    @cached_property
    def tier_report_full(self) -> DataFrame:
        """Tier report with the threshold row key kept as dest_island."""
        return tier_report_from_volumes(self.volumes, self.inputs.lookup(self.inputs.volume_tiers), self.terms)

    @cached_property
    def tier_report(self) -> DataFrame:
        return self.tier_report_full.select(*TIER_REPORT_COLUMNS).orderBy("region")

    @cached_property
    def max_weight(self) -> Column:
        """Heaviest non-null weight of the batch, as a scalar subquery."""
        return self.stats.agg(F.max("max_weight").alias("max_weight")).scalar()

    @cached_property
    def band_floor(self) -> Column:
        """Integer part of the heaviest weight, computed inside one scalar subquery."""
        return self.stats.agg(band_floor(F.max("max_weight")).alias("band_floor")).scalar()

    def tier_lookup(self) -> DataFrame:
        """The tier report as the pricing lookup, broadcast when its bound is checked.

        It has at most one row per region of the region sheet times the
        threshold rows per region, so it is small whenever the sheets are.
        """
        tr = self.tier_report_full.select(
            F.col("region").alias("_tier_region"),
            "tier",
            "dest_island",
            F.lit(True).alias("_tier_hit"),
        )
        return F.broadcast(tr) if self.inputs.lookups_are_small else tr

    def lane_lookup(self) -> DataFrame:
        lanes = self.inputs.lane_rates.select(
            F.col("ori_l2_name").alias("_lane_origin"),
            F.col("dest_l2_name").alias("_lane_destination"),
            F.col("region_grouping").alias("lane_region"),
            "intra_island",
            *[F.col(c).alias(f"_rate_text_{k}") for k, c in enumerate(RATE_TEXT_COLUMNS)],
            F.col("lane_code"),
            F.lit(True).alias("_lane_hit"),
        )
        return self.inputs.lookup(lanes)

    @cached_property
    def priced(self) -> DataFrame:
        """Every parcel line with lane, tier, rate, weight, charges and bucket.

        Keeps all parcel columns, so per-shipper and per-hub reports can read
        them from the same rows.  With validate_keys set, a lookup key that
        matches more than one row stops the run here, before any pricing.
        """
        if self.terms.validate_keys:
            from tierfare.plans.lanes import require_unique_lookup_keys

            require_unique_lookup_keys(self.inputs)
        return self.price_with(self.tier_lookup())

    def price_lines(self, parcels: DataFrame) -> DataFrame:
        """Price other parcel rows by this month's tiers, rates and heaviest weight."""
        return self.price_with(self.tier_lookup(), with_volume_region(parcels, self.pairs))

    def price_with(self, tiers: DataFrame, regioned: DataFrame | None = None) -> DataFrame:
        """Price the lines with a given tier lookup (_tier_region, tier, dest_island, _tier_hit)."""
        terms = self.terms
        lanes = self.lane_lookup()
        base = (self.regioned if regioned is None else regioned).join(
            lanes,
            (F.col("from_city") == lanes["_lane_origin"]) & (F.col("l2_name") == lanes["_lane_destination"]),
            "left",
        )
        base = base.join(tiers, base["lane_region"] == tiers["_tier_region"], "left")

        rate_texts = [F.col(f"_rate_text_{k}") for k in range(6)]
        rate_value = parse_rate(select_by_tier(F.col("tier"), rate_texts, terms))
        reject = (
            F.when(F.col("_lane_hit").isNull(), F.lit(REJECT_NO_LANE))
            .when(F.col("_tier_hit").isNull(), F.lit(REJECT_NO_TIER))
            .when(rate_value.isNull(), F.lit(REJECT_BAD_RATE))
        )
        base = base.withColumn("_band_floor", self.band_floor)
        weight = billable_weight(F.col("billing_weight"), F.col("_band_floor"), terms)
        out = base.withColumns(
            {
                "lane_key": lane_key(F.col("from_city"), F.col("l2_name")),
                "reject_reason": reject,
                "billable_weight": weight,
                "existing_rate_value": parse_rate(F.col("_rate_text_0")),
                # the lane's rates in the order of the tiers, for pricing at another tier
                "tier_rates": F.array(*[parse_rate(t) for t in rate_texts]),
            }
        )
        out = out.withColumn("rate", F.when(F.col("reject_reason").isNull(), rate_value))
        out = with_charges(out, terms)
        out = out.withColumn("bucket", export_bucket(F.col("reject_reason"), F.col("dest_island"), terms))
        return out.drop(
            "_lane_origin",
            "_lane_destination",
            "_lane_hit",
            "_tier_region",
            "_tier_hit",
            "_band_floor",
            *[f"_rate_text_{k}" for k in range(6)],
        )

    @cached_property
    def rated(self) -> DataFrame:
        """The rated parcels in their published columns."""
        return self.priced.select(*RATED_COLUMNS)
