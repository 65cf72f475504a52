"""Jobs that write the month's outputs and report what they wrote.

Output goes under the folder named by the tierfare.output.dir setting, or
beside the cluster's checkpoint folder when that setting is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.jobs.billing import billing_run
from tierfare.plans import export
from tierfare.sinks.published import publish_month
from tierfare.sinks.storage import output_root


def monthly_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Whole monthly run: tier report, capped bucket files, rows per bucket against the total."""
    return export.monthly_export(billing_run(spark, tables_dir), root or output_root(spark, "monthly_export"))


def export_bucket_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rated parcels as capped CSV files per bucket, one row per written file."""
    return export.export_files_report(billing_run(spark, tables_dir), root or output_root(spark, "monthly_export"))


def write_tier_report(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The tier report written as one ordered file, read back with positions."""
    return export.tier_report_written(billing_run(spark, tables_dir), root or output_root(spark, "tier_report"))


def monthly_export_strict(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The monthly export, refused when a lookup key repeats or a line cannot be priced."""
    return export.monthly_export_strict(billing_run(spark, tables_dir), root or output_root(spark, "monthly_export_strict"))


def publish_rated_table(
    spark: SparkSession, tables_dir: str, root: str | None = None, table: str = "rated_parcels_by_month"
) -> DataFrame:
    """Publish the month's rated parcels partitioned by billing month and bucket; rows per partition."""
    run = billing_run(spark, tables_dir)
    month = run.terms.billing_month
    publish_month(run.rated, root or output_root(spark, "rated_table"), month, table)
    stored = spark.table(table).filter(F.col("billing_month") == month)
    return stored.groupBy("billing_month", "bucket").agg(F.count(F.lit(1)).alias("rows"))


def monthly_export_from_raw_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The whole month from raw CSV lines: ingest with quarantine, tiers, pricing, files, reconciliation."""
    from tierfare.plans.monthly import BillingRun
    from tierfare.plans.reports import bucket_reconciliation
    from tierfare.sources.extract_files import ExtractIngest, as_parcels
    from tierfare.sources.tables import EXTRACT_LINES, BillingInputs, read_table

    lines = read_table(spark, tables_dir, EXTRACT_LINES)
    ingest = ExtractIngest(lines)
    tables = BillingInputs.from_folder(spark, tables_dir)
    # the parsed lines feed several passes (volumes, pricing, files), so they
    # are parsed once and kept in the cluster's checkpoint folder
    tables.parcels = as_parcels(ingest.rows).checkpoint()
    run = BillingRun(tables)
    export.export_run(
        run,
        root or output_root(spark, "monthly_export_from_raw_files"),
        parcel_source=lines,
        extra_outputs={"_quarantine": lambda path: ingest.quarantine.write.parquet(path)},
    )
    return bucket_reconciliation(run)
