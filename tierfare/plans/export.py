"""The monthly export: tier report, capped bucket files and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierfare.plans.lanes import validate_lookup_keys
from tierfare.plans.monthly import RATED_COLUMNS, TIER_REPORT_COLUMNS, BillingRun
from tierfare.sinks.bucket_files import (
    bucket_counts,
    export_bucket_files,
    file_manifest,
    read_csv,
    recorded_counts,
    run_key,
    write_csv,
)
from tierfare.sinks.storage import Storage, VersionedOutput

TIER_REPORT_FOLDER = "tier_report"


def _schema_without(df: DataFrame, drop: str) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != drop])


def write_tier_report_file(run: BillingRun, path: str) -> None:
    """The tier report as one headed CSV file, rows ordered by region, no index column."""
    report = run.tier_report_full.select(*TIER_REPORT_COLUMNS)
    write_csv(report.repartition(1).sortWithinPartitions("region"), path)


def read_tier_report_file(run: BillingRun, path: str) -> DataFrame:
    """Rows of a written tier report, with their place in the file from 1."""
    spark = run.inputs.parcels.sparkSession
    schema = run.tier_report_full.select(*TIER_REPORT_COLUMNS).schema
    rows = read_csv(spark, path, schema).coalesce(1).withColumn("_seq", F.monotonically_increasing_id())
    return rows.withColumn("position", F.row_number().over(Window.orderBy("_seq")).cast("bigint")).drop("_seq")


def export_run(
    run: BillingRun, root: str, parcel_source: DataFrame | None = None, extra_outputs: dict | None = None
) -> str:
    """Write (or resume) the month's export under root and return its version folder.

    When the parcels were derived, parcel_source is the table they come from:
    a run is known by its files.
    extra_outputs are written beside the tier report, by folder name.
    """
    spark = run.inputs.parcels.sparkSession
    inputs = run.inputs
    key = run_key(
        spark, [parcel_source or inputs.parcels, inputs.area_regions, inputs.volume_tiers, inputs.lane_rates], run.terms, "monthly_export, rows counted"
    )
    return export_bucket_files(
        run.rated,
        root,
        key,
        run.terms.file_cap,
        extra_outputs={TIER_REPORT_FOLDER: lambda path: write_tier_report_file(run, path), **(extra_outputs or {})},
        terms=run.terms,
    )


def monthly_export(run: BillingRun, root: str, verify: bool = False) -> DataFrame:
    """Run the whole monthly export and reconcile rows per bucket with the total.

    The rows were counted as they were written.  With verify they are counted
    anew by reading all files back.
    """
    spark = run.inputs.parcels.sparkSession
    version_dir = export_run(run, root)
    if not verify:
        return bucket_counts(spark, recorded_counts(spark, version_dir), run.terms)
    manifest = file_manifest(spark, version_dir, _schema_without(run.rated, "bucket"))
    return bucket_counts(spark, manifest, run.terms)


def export_files_report(run: BillingRun, root: str) -> DataFrame:
    """One row per file of the month's export: bucket, relative path and data rows."""
    spark = run.inputs.parcels.sparkSession
    version_dir = export_run(run, root)
    return file_manifest(spark, version_dir, _schema_without(run.rated, "bucket"))


def tier_report_written(run: BillingRun, root: str) -> DataFrame:
    """Write the tier report as a new published version and return it read back."""
    spark = run.inputs.parcels.sparkSession
    out = VersionedOutput(spark, root)
    version = VersionedOutput.new_version_id()
    path = out.version_path(version)
    write_tier_report_file(run, path)
    out.publish(version)
    return read_tier_report_file(run, out.current_path()).select(
        "position",
        "region",
        "volume",
        "tier_1",
        "tier_2",
        "tier_3",
        "tier_4",
        "tier_5",
        "tier",
        "thresholds_missing",
    )


def monthly_export_strict(run: BillingRun, root: str) -> DataFrame:
    """Export only when no lookup key is duplicated and every line is priced; otherwise write nothing."""
    spark = run.inputs.parcels.sparkSession
    duplicate_keys = validate_lookup_keys(run.inputs).count()
    rejected = run.priced.filter(F.col("reject_reason").isNotNull()).count()
    outcome = "written" if duplicate_keys == 0 and rejected == 0 else "refused"
    if outcome == "written":
        export_run(run, root)
    return spark.createDataFrame(
        [(outcome, duplicate_keys, rejected)], "outcome string, duplicate_keys bigint, rejected_lines bigint"
    )


def rated_files(run: BillingRun, root: str) -> DataFrame:
    """The rated rows as read back from the current export (bucket taken from the folder)."""
    spark = run.inputs.parcels.sparkSession
    out = VersionedOutput(spark, root)
    path = out.current_path()
    schema = _schema_without(run.rated, "bucket")
    storage = Storage(spark)
    frames = []
    for name in storage.list_names(path):
        if name.startswith("bucket="):
            frames.append(read_csv(spark, f"{path}/{name}", schema).withColumn("bucket", F.lit(name.split("=", 1)[1])))
    if not frames:
        return spark.createDataFrame([], run.rated.schema)
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select(*RATED_COLUMNS)
