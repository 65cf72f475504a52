"""Jobs that check the rate card against the month's parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfare.jobs.billing import billing_run
from tierfare.plans import lanes
from tierfare.sources.tables import LANE_RATES, BillingInputs, read_table


def missing_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination pairs the rate card lacks, by lines left unpriced."""
    return lanes.missing_lanes(BillingInputs.from_folder(spark, tables_dir))


def unused_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate card lanes no parcel of the month used."""
    return lanes.unused_lanes(BillingInputs.from_folder(spark, tables_dir))


def lane_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes whose joined origin and destination read like another lane's."""
    return lanes.lane_key_collisions(read_table(spark, tables_dir, LANE_RATES))


def lane_region_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted in one region's volume but priced by another region's tier."""
    return lanes.lane_region_mismatch(billing_run(spark, tables_dir))


def rate_card_coverage_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How complete and readable the rate card is per lane region."""
    return lanes.rate_card_coverage_by_region(billing_run(spark, tables_dir))


def validate_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup keys that match more than one row."""
    return lanes.validate_lookup_keys(BillingInputs.from_folder(spark, tables_dir))
