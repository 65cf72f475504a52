"""Append-only loading of delivered extract files into the month's parcel table.

The table keeps one folder per extract file (<root>/data/extract_file=<f>/).
A load writes the rows of every file not yet in the table into a private
attempt folder with one Spark job, then moves each file's folder into the
table with one atomic rename.  A file folder in the table is therefore
complete; a stopped load leaves only hidden attempt files, and the next load
writes the files that are still missing.  Loading again with no new file
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.sinks.storage import Storage, VersionedOutput

FILE_PREFIX = "extract_file="


def _unescape(spark: SparkSession, name: str) -> str:
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return str(utils.unescapePathName(name))


def loaded_files(spark: SparkSession, root: str) -> dict[str, str]:
    """extract_file value -> folder name, for the files already in the table."""
    out = {}
    for name in Storage(spark).list_names(f"{root.rstrip('/')}/data"):
        if name.startswith(FILE_PREFIX):
            out[_unescape(spark, name[len(FILE_PREFIX):])] = name
    return out


def load_new_files(delivered: DataFrame, root: str) -> list[str]:
    """Append the rows of every delivered file not yet loaded; return the files added."""
    spark = delivered.sparkSession
    storage = Storage(spark)
    root = root.rstrip("/")
    done = loaded_files(spark, root)
    todo = delivered.filter(~F.col("extract_file").isin(*sorted(done))) if done else delivered
    if done and todo.isEmpty():  # reads no column but the file names
        return []
    attempt = f"{root}/_attempts/{VersionedOutput.new_version_id()}"
    # each file's rows meet in a few tasks; else every task would write a piece of every file
    todo.hint("rebalance", "extract_file").write.mode("errorifexists").partitionBy("extract_file").parquet(attempt)
    added = []
    for name in storage.list_names(attempt):
        if name.startswith(FILE_PREFIX) and not storage.exists(f"{root}/data/{name}"):
            storage.rename(f"{attempt}/{name}", f"{root}/data/{name}")
            added.append(_unescape(spark, name[len(FILE_PREFIX):]))
    return added


def loaded_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/data")


def rows_per_file(spark: SparkSession, root: str) -> DataFrame:
    return loaded_table(spark, root).groupBy("extract_file").agg(F.count(F.lit(1)).alias("rows"))
