"""Jobs that check and summarise the parcel extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierfare.operators.stored_state import merge_into_state, state_table, stored_state
from tierfare.plans import parcel_checks, regions
from tierfare.sinks.storage import output_root
from tierfare.sources.tables import PARCELS, read_table


def _parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PARCELS)


def max_billing_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch's heaviest weight, where weight rounding stops, and the rows above it."""
    return parcel_checks.max_billing_weight(_parcels(spark, tables_dir))


def weight_band_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable weight under both rounding modes for every distinct raw weight."""
    return parcel_checks.weight_band_table(_parcels(spark, tables_dir))


def top_band_unrounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines above the last rounding band, billed at their raw weight."""
    return parcel_checks.top_band_unrounded(_parcels(spark, tables_dir))


def invalid_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines with a missing, zero or negative weight."""
    return parcel_checks.invalid_weights(_parcels(spark, tables_dir))


def fee_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines whose old total differs from the sum of their fees."""
    return parcel_checks.fee_total_mismatch(_parcels(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines created outside the billing month."""
    return parcel_checks.late_arrivals(_parcels(spark, tables_dir))


def duplicate_tracking_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking ids on more than one extract line."""
    return parcel_checks.duplicate_tracking_ids(_parcels(spark, tables_dir))


def exact_repeat_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines delivered twice in identical form."""
    return parcel_checks.exact_repeat_lines(_parcels(spark, tables_dir))


def overlapping_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel lines that arrive identically in more than one extract file."""
    return parcel_checks.overlapping_extract_lines(_parcels(spark, tables_dir))


def hub_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, parcels, returns and kilograms per origin and destination hub."""
    return parcel_checks.hub_volume(_parcels(spark, tables_dir))


def billing_zone_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and old fees per origin and destination billing zone."""
    return parcel_checks.billing_zone_matrix(_parcels(spark, tables_dir))


def approx_heavy_hitter_shippers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shippers holding at least one percent of the month's parcel lines."""
    return parcel_checks.heavy_hitter_shippers(_parcels(spark, tables_dir))


def extract_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: lines, parcels, time span, late, repeated and incomplete lines."""
    return parcel_checks.extract_file_summary(_parcels(spark, tables_dir))


def parcel_current_state(spark: SparkSession, tables_dir: str, root: str | None = None, table: str | None = None) -> DataFrame:
    """One current row per tracking id, the latest calculation winning, merged into a stored table.

    The table is named after the tables folder unless `table` is given.
    """
    table = table or state_table(tables_dir)
    merge_into_state(_parcels(spark, tables_dir), root or output_root(spark, "parcel_state"), table)
    return regions.parcel_current_state(stored_state(spark, table))


def restated_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels recalculated within the month, with first and last status and weight."""
    return regions.restated_parcels(_parcels(spark, tables_dir))


def return_rate_by_lane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lanes ranked by their share of current parcels returned to sender."""
    return regions.return_rate_by_lane(_parcels(spark, tables_dir))
