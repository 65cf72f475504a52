"""Rated parcels written as headed CSV files, one folder per export bucket.

The whole month is written by one Spark job partitioned by bucket, with
maxRecordsPerFile as the file cap.  Rows are dealt by bucket first, in pieces
of even size: a large bucket is split over many tasks and a small one comes
out as one file, so the number of files follows the rows and the cap, not the
number of tasks that read the input.

The export is restartable.  A run writes into a version folder named after
its run key (a fingerprint of the inputs and terms).  Each attempt writes
the buckets that are not yet in place into a private attempt folder; once
Spark has committed the attempt, each bucket folder is moved into the
version folder with one atomic rename and recorded as done.  A stopped
attempt leaves hidden files and at most one unrecorded bucket folder, and a
restart writes just the buckets without a record.  When every bucket is in place the
version is published as the current output.
"""

from __future__ import annotations

import hashlib
import json
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierfare.config import BUCKET_TOTAL, DEFAULT_TERMS, BillingTerms
from tierfare.sinks.storage import Storage, VersionedOutput

# timestamps keep their microseconds through a write and a read back
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    # an unquoted empty field is null and a quoted one ("") is empty text,
    # so a text cell holding '' reads back as '' and a null as null
    "nullValue": "\u0000",
    "timestampNTZFormat": TIMESTAMP_PATTERN,
    "timestampFormat": TIMESTAMP_PATTERN,
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
}


def run_key(spark: SparkSession, inputs: list[DataFrame], terms: BillingTerms, label: str) -> str:
    """Deterministic identity of a run: its input files (name, size, time) and its terms."""
    files: list[str] = []
    for df in inputs:
        names = df.inputFiles()
        if not names:
            raise ValueError("a run is known by its input files, and one of its inputs has none")
        files.extend(names)
    fingerprint = Storage(spark).file_fingerprint(sorted(set(files)))
    digest = hashlib.sha256(json.dumps([label, fingerprint, repr(terms)]).encode("utf-8")).hexdigest()
    return digest[:20]


def write_csv(df: DataFrame, path: str, cap: int | None = None, partition_by: str | None = None) -> None:
    writer = df.write.options(**CSV_WRITE_OPTIONS)
    if cap:
        writer = writer.option("maxRecordsPerFile", cap)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def bucket_folders(storage: Storage, folder: str) -> dict[str, str]:
    """bucket name -> folder path, for the bucket folders directly under a folder."""
    out = {}
    for name in storage.list_names(folder):
        if name.startswith("bucket="):
            out[name.split("=", 1)[1]] = f"{folder}/{name}"
    return out


def export_bucket_files(
    rated: DataFrame,
    root: str,
    key: str,
    cap: int,
    extra_outputs: dict | None = None,
    terms: BillingTerms = DEFAULT_TERMS,
) -> str:
    """Write (or finish writing) the bucket files of run `key` under `root`; return the version folder.

    extra_outputs maps a sub-folder name to a callable(path) that writes
    one more output of the run (such as the tier report) if it is missing.
    The rows of each bucket are counted as they are written and kept in the
    bucket's record (see `recorded_counts`).
    """
    spark = rated.sparkSession
    out = VersionedOutput(spark, root)
    storage = out.storage
    version_dir = out.version_path(key)
    for name, write in (extra_outputs or {}).items():
        target = f"{version_dir}/{name}"
        if not storage.exists(target):
            staged = f"{version_dir}/_attempts/{VersionedOutput.new_version_id()}-{name}"
            write(staged)
            storage.rename(staged, target)
    # a bucket is complete once its record stands in _done, written after its folder was moved
    done = {unquote(name) for name in storage.list_names(f"{version_dir}/_done")}
    complete_marker = f"{version_dir}/_buckets_complete"
    if not storage.exists(complete_marker):
        todo = rated.filter(~F.col("bucket").isin(*sorted(done))) if done else rated
        counted = Observation()
        counts = [F.count(F.when(F.col("bucket") == b, 1)).alias(b) for b in terms.bucket_names]
        todo = todo.hint("rebalance", "bucket").observe(counted, *counts)
        attempt = f"{version_dir}/_attempts/{VersionedOutput.new_version_id()}"
        write_csv(todo, attempt, cap=cap, partition_by="bucket")
        for bucket, folder in bucket_folders(storage, attempt).items():
            target = f"{version_dir}/bucket={bucket}"
            if storage.exists(target):
                # left by a run that stopped before it recorded the bucket
                storage.rename(target, f"{attempt}-unrecorded/bucket={bucket}")
            storage.rename(folder, target)
            storage.write_text(f"{version_dir}/_done/{quote(bucket)}", str(counted.get[bucket]))
        storage.write_text(complete_marker, "")
    current = out.current()
    if current is None or current.get("version") != key:
        out.publish(key)
    return version_dir


def recorded_counts(spark: SparkSession, version_dir: str) -> DataFrame:
    """Rows written per bucket (bucket, rows), from the records of the run."""
    storage, records = Storage(spark), f"{version_dir}/_done"
    counts = [(unquote(name), int(storage.read_text(f"{records}/{name}"))) for name in storage.list_names(records)]
    return spark.createDataFrame(counts, "bucket string, rows bigint")


def file_manifest(spark: SparkSession, version_dir: str, schema: T.StructType) -> DataFrame:
    """One row per written file: bucket, path relative to the output root, data rows."""
    if not bucket_folders(Storage(spark), version_dir):
        return spark.createDataFrame([], "bucket string, file string, rows bigint")
    files = read_csv(spark, f"{version_dir}/bucket=*", schema).select(F.input_file_name().alias("_file"))
    rel = F.regexp_extract(F.col("_file"), r"([^/]+/bucket=[^/]+/[^/]+)$", 1)
    return files.groupBy("_file").agg(F.count(F.lit(1)).alias("rows")).select(
        F.regexp_extract(rel, r"/bucket=([^/]+)/", 1).alias("bucket"), rel.alias("file"), "rows"
    )


def bucket_counts(spark: SparkSession, manifest: DataFrame, terms: BillingTerms = DEFAULT_TERMS) -> DataFrame:
    """Rows per bucket from recorded counts or a file manifest, every bucket listed (zeros included), plus the total."""
    names = spark.createDataFrame([(b,) for b in terms.bucket_names], "bucket string")
    per_bucket = manifest.groupBy("bucket").agg(F.sum("rows").alias("rows"))
    listed = names.join(per_bucket, "bucket", "left").select(
        "bucket", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    total = per_bucket.agg(F.lit(BUCKET_TOTAL).alias("bucket"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"))
    return listed.unionByName(total)
