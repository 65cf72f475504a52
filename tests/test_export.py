"""The bucket export: capped, headed files that hold every rated row once."""

import csv
import glob
import os

from tierfare.config import DEFAULT_TERMS
from tierfare.plans.export import export_files_report, monthly_export, rated_files
from tierfare.plans.monthly import BillingRun
from tierfare.sinks.storage import VersionedOutput
from tierfare.sources.tables import BillingInputs


def test_files_hold_every_rated_row_once(spark, sf001, scratch_dir):
    inputs = BillingInputs.from_folder(spark, sf001, DEFAULT_TERMS.with_options(file_cap=700))
    inputs.parcels = inputs.parcels.repartition(6)
    run = BillingRun(inputs)
    root = f"{scratch_dir}/export"
    manifest = export_files_report(run, root).collect()
    assert all(1 <= r.rows <= 700 for r in manifest)
    per_bucket = {}
    for r in manifest:
        per_bucket[r.bucket] = per_bucket.get(r.bucket, 0) + r.rows
    expected = {r.bucket: r["count"] for r in run.rated.groupBy("bucket").count().collect()}
    assert per_bucket == expected
    back = rated_files(run, root)
    assert back.exceptAll(run.rated).count() == 0 and run.rated.exceptAll(back).count() == 0
    version = VersionedOutput(spark, root).current_path().replace("file:", "")
    for path in glob.glob(f"{version}/bucket=*/*.csv"):
        with open(path, newline="", encoding="utf-8") as f:
            header = next(csv.reader(f))
        assert header[0] == "tracking_id"
    # the number of files follows the rows, not the six tasks that read the parcels
    for bucket, rows in expected.items():
        assert sum(r.bucket == bucket for r in manifest) <= -(-rows // 700) + 1


def test_rerun_is_a_no_op_and_keeps_the_published_version(spark, sf0001, scratch_dir):
    run = BillingRun(BillingInputs.from_folder(spark, sf0001))
    root = f"{scratch_dir}/again"
    first = {r.bucket: r.rows for r in monthly_export(run, root).collect()}
    version = VersionedOutput(spark, root).current()["version"]
    second = {r.bucket: r.rows for r in monthly_export(run, root).collect()}
    assert first == second
    assert VersionedOutput(spark, root).current()["version"] == version
    assert first["total"] == sum(v for k, v in first.items() if k != "total")
    assert len(os.listdir(root.replace("file:", ""))) >= 2


def test_unverified_counts_equal_verified_counts(spark, sf0001, scratch_dir):
    run = BillingRun(BillingInputs.from_folder(spark, sf0001))
    verified = {r.bucket: r.rows for r in monthly_export(run, f"{scratch_dir}/v", verify=True).collect()}
    quick = {r.bucket: r.rows for r in monthly_export(run, f"{scratch_dir}/q").collect()}
    assert verified == quick


def test_a_month_without_parcels_counts_zero_in_every_bucket(spark, sf0001, scratch_dir):
    inputs = BillingInputs.from_folder(spark, sf0001)
    inputs.parcels.limit(0).write.parquet(f"{scratch_dir}/parcels.parquet")
    inputs.parcels = spark.read.parquet(f"{scratch_dir}/parcels.parquet")
    run = BillingRun(inputs)
    counts = [tuple(r) for r in monthly_export(run, f"{scratch_dir}/out").collect()]
    assert len(counts) == 15 and all(rows == 0 for _, rows in counts)


def test_files_resolve_from_the_output_root_and_buckets_are_recorded(spark, sf0001, scratch_dir):
    run = BillingRun(BillingInputs.from_folder(spark, sf0001))
    files = export_files_report(run, f"{scratch_dir}/out").collect()
    assert files and all(os.path.exists(f"{scratch_dir}/out/{r.file}") or "%" in r.file for r in files)
    version = VersionedOutput(spark, f"{scratch_dir}/out").current_path().replace("file:", "")
    assert len([n for n in os.listdir(f"{version}/_done") if not n.startswith(".")]) == len({r.bucket for r in files})


def test_changed_raw_lines_are_exported_anew(spark, sf0001, scratch_dir):
    from pyspark.sql import functions as F

    from tierfare.jobs.export import monthly_export_from_raw_files
    from tierfare.sources.tables import read_table

    for name in ("parcels", "area_regions", "volume_tiers", "lane_rates"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    lines = read_table(spark, sf0001, "extract_lines")
    totals, versions = [], set()
    for part in (lines, lines.filter(F.col("line_number") <= 8)):
        part.write.mode("overwrite").parquet(f"{scratch_dir}/extract_lines.parquet")
        found = {r.bucket: r.rows for r in monthly_export_from_raw_files(spark, scratch_dir, f"{scratch_dir}/out").collect()}
        out = VersionedOutput(spark, f"{scratch_dir}/out")
        versions.add(out.current()["version"])
        totals.append(found["total"])
        assert os.path.exists(f"{out.current_path().replace('file:', '')}/_quarantine")
    assert totals[0] > totals[1] and len(versions) == 2
