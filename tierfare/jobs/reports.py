"""Jobs that report on the rated parcels of the month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfare.jobs.billing import billing_run
from tierfare.plans import reports


def rejected_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines that cannot be priced, with the reason, for fixing the lookup sheets."""
    return reports.rejected_parcels(billing_run(spark, tables_dir))


def bucket_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and charges per export bucket, zeros included, beside the total."""
    return reports.bucket_reconciliation(billing_run(spark, tables_dir))


def billable_weight_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated lines per export bucket and billable weight."""
    return reports.billable_weight_distribution(billing_run(spark, tables_dir))


def region_charge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, weight, charges and rejects per pricing region and tier."""
    return reports.region_charge_summary(billing_run(spark, tables_dir))


def shipper_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shipper's re-priced monthly bill."""
    return reports.shipper_invoice(billing_run(spark, tables_dir))


def lane_charge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced volume and revenue per origin-destination lane."""
    return reports.lane_charge_summary(billing_run(spark, tables_dir))


def tier_discount_vs_existing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the volume tiers save against the existing rate, per pricing region."""
    return reports.tier_discount_vs_existing(billing_run(spark, tables_dir))


def old_vs_new_billing_by_shipper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old extract delivery fees against re-priced base charges, per shipper."""
    return reports.old_vs_new_billing_by_shipper(billing_run(spark, tables_dir))


def intra_island_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of priced volume on intra-island lanes, per pricing region."""
    return reports.intra_island_share(billing_run(spark, tables_dir))


def return_surcharge_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned parcels per pricing region: qualifying, exempt, misspelt, and the surcharge."""
    return reports.return_surcharge_by_region(billing_run(spark, tables_dir))


def weight_rounding_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilograms and charges that weight rounding adds, per pricing region."""
    return reports.weight_rounding_uplift(billing_run(spark, tables_dir))


def top_shippers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty shippers with most parcel lines, with share and charges."""
    return reports.top_shippers(billing_run(spark, tables_dir))


def tier_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels each region needs to reach its next tier."""
    return reports.tier_headroom(billing_run(spark, tables_dir))


def shipper_tier_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each shipper's destination regions would cost more or less one price tier up or down."""
    return reports.shipper_tier_exposure(billing_run(spark, tables_dir))
