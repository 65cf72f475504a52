"""Streams and loads over a backlog of several files."""

import datetime as dt

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierfare.sinks.incremental import load_new_files, rows_per_file
from tierfare.streaming.ingest import LINE_SCHEMA, ingest_stream

PARCEL = StructType([StructField(c, StringType()) for c in ("extract_file", "tracking_id", "l2_name")])


@pytest.fixture
def areas(spark):
    return spark.createDataFrame([("Aster", "North"), ("Briar", "South")], "l2_name string, region_group string")


def land(spark, folder, files, schema):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def batches(folder):
    from pathlib import Path

    return len(list(Path(folder).glob("batch=*")))


def test_files_of_one_batch_keep_their_own_headers(spark, scratch_dir):
    files = [
        [("a.csv", 1, "Tracking ID,L2 Name"), ("a.csv", 2, "p1,Aster")],
        [("b.csv", 1, "L2 Name,Tracking ID"), ("b.csv", 2, "Briar,p2"), ("b.csv", 3, "one,cell,more")],
    ]
    land(spark, f"{scratch_dir}/in", files, LINE_SCHEMA)
    rows, quarantine = ingest_stream(spark, f"{scratch_dir}/in", f"{scratch_dir}/state", f"{scratch_dir}/out")
    got = {tuple(r) for r in rows.select("file_name", "tracking_id", "l2_name").collect()}
    assert got == {("a.csv", "p1", "Aster"), ("b.csv", "p2", "Briar")}
    assert [(r.file_name, r.line_number) for r in quarantine.collect()] == [("b.csv", 3)]
    assert batches(f"{scratch_dir}/out/rows") == 1


def test_rows_of_a_file_are_written_together(spark, scratch_dir):
    from pathlib import Path

    parcels = spark.range(40).selectExpr("concat('f', id % 2) AS extract_file", "id").repartition(10)
    assert load_new_files(parcels, scratch_dir) == ["f0", "f1"]
    assert len(list(Path(scratch_dir).glob("data/*/*.parquet"))) == 2
    assert load_new_files(parcels, scratch_dir) == []
    assert {tuple(r) for r in rows_per_file(spark, scratch_dir).collect()} == {("f0", 20), ("f1", 20)}
