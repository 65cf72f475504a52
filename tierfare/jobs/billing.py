"""Jobs of the monthly billing run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfare.config import DEFAULT_TERMS, BillingTerms
from tierfare.plans.monthly import BillingRun
from tierfare.sources.tables import BillingInputs


def billing_run(spark: SparkSession, tables_dir: str, terms: BillingTerms = DEFAULT_TERMS) -> BillingRun:
    return BillingRun(BillingInputs.from_folder(spark, tables_dir, terms))


def prior_run(spark: SparkSession, tables_dir: str, terms: BillingTerms = DEFAULT_TERMS) -> BillingRun:
    """The run of the month before, from its own parcels, thresholds and rate card (tables named prior_)."""
    terms = terms.with_options(billing_month=terms.month_before)
    return BillingRun(BillingInputs.from_folder(spark, tables_dir, terms, "prior_"))


def tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume per destination region and the price tier it earns, ordered by region."""
    return billing_run(spark, tables_dir).tier_report


def rated_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parcel line priced for its lane and tier, with bucket and reject reason."""
    return billing_run(spark, tables_dir).rated


def rated_parcels_round_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As rated_parcels, but the top weight band is rounded too."""
    run = billing_run(spark, tables_dir, DEFAULT_TERMS.with_options(top_band="round"))
    return run.rated.select(
        "tracking_id",
        "extract_file",
        "last_calculated_date",
        "billing_weight",
        "lane_key",
        "tier",
        "rate",
        "billable_weight",
        "base_charge",
        "return_charge",
        "bucket",
        "reject_reason",
    )
