"""Delivered CSV files and exported lookup sheets, read from a folder.

Files are read with Spark's splittable line reader, so a large file is
spread over many tasks.  Each line keeps the name of its file and its line
number; the number is rebuilt from the file's blocks: within a block the
lines come in order, and a small table of per-block line counts gives every
block its starting line.  The lines then go through the same header-aware
parse as raw extract lines (sources.extract_files), so every file is read
with its own header and unreadable lines are quarantined rather than
shifted into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.config import DEFAULT_TERMS, BillingTerms, snake_case
from tierfare.functions.csv_fields import field_values, is_blank, raw_fields
from tierfare.sources.csv_records import records
from tierfare.sources.extract_files import ExtractIngest

PARTITION_BITS = 33


def read_lines(spark: SparkSession, paths: str | list[str], line_end: str | None = None) -> DataFrame:
    """One row per physical line: file_name (base name), line_number (from 1), line.

    Lines end with LF, CRLF or CR unless `line_end` is given.
    """
    text = spark.read.text(paths, lineSep=line_end)
    lines = text.select(
        F.url_decode(F.regexp_extract(F.input_file_name(), r"[^/]*$", 0)).alias("file_name"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(F.broadcast(blocks.select("file_name", "_block", "_offset", "_first")), ["file_name", "_block"])
    line_number = F.col("_offset") + F.col("_id") - F.col("_first") + 1
    out = numbered.select("file_name", line_number.alias("line_number"), "line")
    # a byte-order mark belongs to the file, not to its first header name
    return out.withColumn(
        "line", F.when(F.col("line_number") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    )


def scan_csv_folder(
    spark: SparkSession, folder: str, terms: BillingTerms = DEFAULT_TERMS, cells_hold_line_breaks: bool = False
) -> ExtractIngest:
    """Every *.csv file directly in a folder, each with its own header, aligned by column name.

    Returns the ingest, whose .rows are the parcel rows and .quarantine the
    lines that could not be read.  An empty folder is an error.  Large files
    are split over many tasks either way; with `cells_hold_line_breaks`, lines
    are first put together to records (see sources.csv_records).
    """
    files = f"{folder.rstrip('/')}/*.csv"
    if cells_hold_line_breaks:
        return ExtractIngest(records(read_lines(spark, files, "\n")), terms)
    return ExtractIngest(read_lines(spark, files), terms)


def keep_positions(df: DataFrame, positions: list[int]) -> DataFrame:
    """Keep columns by their 0-based position; a position past the last column is an error."""
    missing = [i for i in positions if i >= len(df.columns)]
    if missing:
        raise ValueError(f"no columns at positions {missing}: the table has {len(df.columns)}")
    return df.select(*[df.columns[i] for i in positions])


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every cell is null."""
    return df.na.drop(how="all")


def read_sheet(
    spark: SparkSession,
    path: str,
    header_line: int = 1,
    blank_as_null: bool = True,
    types: dict[str, str] | None = None,
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """An exported sheet as a table whose header is on `header_line`.

    Lines above the header (a banner, a title) and blank lines are dropped.
    Columns are named by the snake-case of their header (or `rename`);
    blank cells are null, or '' when blank_as_null is False, as a text
    sheet keeps them.  `types` casts named columns; text that does not read
    as the type becomes null.
    """
    lines = read_lines(spark, path)
    header_row = lines.filter(F.col("line_number") == header_line).select(
        field_values(raw_fields(F.col("line"))).alias("h")
    ).first()
    if header_row is None:
        raise ValueError(f"{path} has no line {header_line}")
    names = [(rename or {}).get(h, snake_case(h)) for h in header_row.h]
    body = lines.filter(F.col("line_number") > header_line).withColumn("_raw", raw_fields(F.col("line")))
    body = body.filter(~is_blank(F.col("_raw"))).withColumn("_values", field_values(F.col("_raw")))
    cols = []
    for i, name in enumerate(names):
        cell = F.get(F.col("_values"), F.lit(i))
        cell = F.when(cell != "", cell) if blank_as_null else F.coalesce(cell, F.lit(""))
        t = (types or {}).get(name)
        cols.append((cell.try_cast(t) if t else cell).alias(name))
    return body.select(*cols)
