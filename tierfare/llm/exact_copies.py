"""Exact duplicates of whole texts, found by two passes over a Bloom filter.

The first pass lets every text mark its bits and keeps those marked more than
once: texts whose bits are all kept may be repeated.  The second pass tests all
rows against that filter.  Only rows that pass are shuffled and grouped by their
full hash; all others have no copy and go straight through.

The filter is split into blocks of 32,768 bits, and a text's bits lie in one
block, so a row is tested by one broadcast join.  It grows with the number of
rows up to MAX_BLOCKS; beyond that more rows are shuffled, with the same result.
A text that fills a large part of the table does not gather in one task: tasks
add up their own rows first, and the few groups that hold more than one row in
HOT_SHARE travel to their rows instead of the other way round.

Defined cases: a null text counts as empty; texts are equal when they are after
every run of ASCII white space became one space; of equal texts the row with the
smallest key stays, a row without a key only if all are without; of rows equal
in both, exactly one stays; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.llm.kept import keep
from tierfare.llm.text import GAP, whole
from tierfare.sources.tables import read_table

BLOCK_BITS = 1 << 15  # bits of one bitmap of Spark's bitmap functions
MAX_BLOCKS = 1 << 15  # 128 MB at most are broadcast
BITS_PER_ROW = 16
MARKS = 2  # bits that a text marks
HOT_SHARE = 1_000


def text_hash(text: Column | str) -> Column:
    """SHA-256 of a text whose runs of white space are single spaces, as binary."""
    return F.unhex(F.sha2(F.regexp_replace(whole(text), GAP, " ").cast("binary"), 256))


def _block(value: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(blocks))


def _marks(value: Column) -> list[Column]:
    """Places of a hash's bits within its block."""
    return [F.pmod(F.xxhash64(value, F.lit(i)), F.lit(BLOCK_BITS)) for i in range(MARKS)]


def repeat_filter(rows: DataFrame, value: str, blocks: int) -> DataFrame:
    """The bits that more than one row marked: (block, bits)."""
    marked = rows.select(_block(F.col(value), blocks).alias("block"), F.explode(F.array(*_marks(F.col(value)))).alias("mark"))
    again = marked.groupBy("block", "mark").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    return again.groupBy("block").agg(F.bitmap_construct_agg("mark").alias("bits"))


def _is_set(bits: Column, mark: Column) -> Column:
    byte = F.hex(F.substring(bits, (F.shiftright(mark, 3) + 1).cast("int"), F.lit(1)))
    return F.getbit(F.conv(byte, 16, 10).cast("int"), (mark % 8).cast("int")) == 1


def with_repeat_flag(rows: DataFrame, value: str, into: str) -> DataFrame:
    """Add `into`: false for rows whose hash no other row has, true for the others and a few more."""
    blocks = min(MAX_BLOCKS, rows.count() * BITS_PER_ROW // BLOCK_BITS + 1)
    bits = F.broadcast(keep(repeat_filter(rows, value, blocks)))  # at most MAX_BLOCKS bitmaps
    found = rows.withColumn("_block", _block(F.col(value), blocks)).join(bits.toDF("_block", "_bits"), "_block", "left")
    hit = F.lit(True)
    for mark in _marks(F.col(value)):
        hit = hit & _is_set(F.col("_bits"), mark)
    return found.withColumn(into, F.coalesce(hit, F.lit(False))).drop("_block", "_bits")


def copy_groups(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per row of `docs`: (`key`, keep_id, group_size, kept, sha256).

    keep_id is the key of the row that stays of all equal texts.
    """
    rows = keep(docs.select(F.col(key).alias("key"), text_hash(text).alias("sha"), F.monotonically_increasing_id().alias("row")))
    flagged = with_repeat_flag(rows, "sha", "repeats")
    single = flagged.filter(~F.col("repeats"))
    possible = keep(flagged.filter("repeats"))
    first = F.min(F.struct(F.col("key").isNull(), "key", "row"))
    groups = keep(possible.groupBy("sha").agg(first.alias("first"), F.count(F.lit(1)).alias("size")))
    hot = F.col("size") * HOT_SHARE > possible.count()
    large = F.broadcast(groups.filter(hot))  # fewer than HOT_SHARE groups
    in_large = possible.join(large, "sha")
    others = possible.join(large, "sha", "left_anti").join(groups.filter(~hot), "sha")
    itself = F.struct(F.col("key").isNull(), "key", "row").alias("first")
    alone = single.select("sha", "key", "row", itself, F.lit(1).cast("long").alias("size"))
    columns = ["sha", "key", "row", "first", "size"]
    return alone.unionByName(in_large.select(columns)).unionByName(others.select(columns)).select(
        F.col("key").alias(key),
        F.col("first.key").alias("keep_id"),
        F.col("size").alias("group_size"),
        (F.col("first.row") == F.col("row")).alias("kept"),
        F.lower(F.hex("sha")).alias("sha256"),
    )


def one_of_equal_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The rows that stay, with all their columns; rows without a copy are never shuffled."""
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), text_hash(text).alias("sha"))
    flagged = with_repeat_flag(rows, "sha", "repeats")
    order = F.struct(F.col(f"doc.`{key}`").isNull(), F.col(f"doc.`{key}`"))
    firsts = flagged.filter("repeats").groupBy("sha").agg(F.min_by("doc", order).alias("doc"))
    return flagged.filter(~F.col("repeats")).select("doc.*").unionByName(firsts.select("doc.*"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    found = copy_groups(read_table(spark, tables, "documents"), "doc_id", "text")
    return found.withColumnRenamed("sha256", "text_sha256")
