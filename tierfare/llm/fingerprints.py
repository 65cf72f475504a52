"""Document fingerprints: bottom-k sketches of word shingles.

A text's fingerprint is the `size` smallest distinct 48-bit hashes of its
five-word shingles, so two fingerprints tell how much their texts share
without the texts.  Sketches of parts merge into the sketch of the whole.
Everything is built from DataFrame functions.

Defined cases: a null text counts as empty; an empty text has an empty
fingerprint; a text of fewer than five words is one shingle; two empty
fingerprints resemble each other fully, an empty and a filled one not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.llm.text import whole, words
from tierfare.sources.tables import read_table

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASH_BITS = 48
HASH_HEX = HASH_BITS // 4
# Ranges of neighbouring documents per shuffle partition, so that hashing the ranges deals rows evenly.
RANGES_PER_PARTITION = 8


def sketch(word_list: Column, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of a column of words, as sorted hashes (array<long>).

    `word_list` must be a column of the frame, not an expression: each shingle reads it.
    """
    mask = F.lit((1 << HASH_BITS) - 1)
    starts = F.sequence(F.lit(0), F.greatest(F.size(word_list) - width, F.lit(0)))
    hashes = F.transform(
        starts, lambda i: F.xxhash64(*[F.get(word_list, i + j) for j in range(width)]).bitwiseAND(mask)
    )
    smallest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)
    return F.when(F.size(word_list) == 0, F.array().cast("array<bigint>")).otherwise(smallest)


def to_text(hashes: Column) -> Column:
    """A sketch as a short string: base64 of its hashes, six bytes each."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h), HASH_HEX, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))


def from_text(fingerprint: Column) -> Column:
    """The sketch that `to_text` wrote."""
    digits = F.regexp_extract_all(F.hex(F.unbase64(fingerprint)), F.lit(f"(.{{{HASH_HEX}}})"), F.lit(1))
    return F.transform(digits, lambda d: F.conv(d, 16, 10).cast("bigint"))


def merged(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the two texts' distinct shingles that both have (0 to 1)."""
    both = F.size(F.array_intersect(merged(a, b, size), F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(
        both / F.greatest(F.size(merged(a, b, size)), F.lit(1))
    )


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below `size`."""
    kth = F.get(a, F.lit(size - 1))
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / (kth / F.lit(float(1 << HASH_BITS))))


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of a's distinct shingles that b has too (0 to 1); 1 for an empty a."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def merge_groups(parts: DataFrame, keys: list[str], hashes: str, size: int = SKETCH_SIZE) -> DataFrame:
    """One sketch per group of parts, such as a source or a book split into chapters.

    Each task keeps only the smallest hashes of a group before the shuffle, so a
    group that holds most of the rows stays as cheap as any other.
    """
    single = parts.select(*keys, F.explode(hashes).alias("_hash")).distinct()
    lowest = Window.partitionBy(*keys).orderBy("_hash")
    kept = single.withColumn("_rank", F.row_number().over(lowest)).filter(F.col("_rank") <= size)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(hashes))


def with_next(docs: DataFrame, key: str, text: str, into: str) -> tuple[DataFrame, Window]:
    """Add the text of the next document in descending `key`; the last is followed by the first.

    Rows are dealt to ranges of keys between approximate quantiles, and each range
    also gets the row that follows it, marked in `_guide`: one shuffle, no global window.
    Rows of equal key are ordered by text; rows without a key come last.
    Returns the frame and the window it is sorted by.  Drop the `_guide` rows in the end.
    """
    ranges = RANGES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges + 1)]
    found = docs.agg(F.percentile_approx(key, shares, 100 * ranges).alias("at"), F.max(key).alias("last")).first()
    bounds = sorted({*(found["at"] or []), *([] if found["last"] is None else [found["last"]])})
    ends = F.array(*[F.lit(b).cast("bigint") for b in bounds]) if bounds else F.array().cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))]) if bounds else F.array(F.lit(1))
    # binary search: how many bounds lie below the key
    below = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(ends, at + step - 1) < F.col(key), at + step).otherwise(at)
    )
    placed = docs.withColumn("_range", below)
    follows = F.get(ends, F.col("_range")) == F.col(key)
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guide"))
    guide = F.struct(((F.col("_range") + 1) % F.lit(max(len(bounds), 1))).alias("range"), F.lit(True).alias("guide"))
    dealt = placed.withColumn("_to", F.explode(F.when(follows, F.array(own, guide)).otherwise(F.array(own))))
    dealt = dealt.withColumn("_range", F.col("_to.range")).withColumn("_guide", F.col("_to.guide")).drop("_to")
    order = Window.partitionBy("_range").orderBy("_guide", F.col(key).desc_nulls_last(), F.col(text).desc_nulls_last())
    return dealt.withColumn(into, F.lead(text).over(order)), order


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy of it, with their likeness.

    The edited copy ends in the beginning of the next document, which shows how
    the fingerprint follows a half-changed text.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", whole("text").alias("text"))
    pairs, order = with_next(docs, "doc_id", "text", "next_text")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half),
    )
    drafts = pairs.select("doc_id", "text", "_range", "_guide", edited.alias("edited"), words("text").alias("words"))
    sketched = drafts.withColumn("sketch", sketch(F.col("words"))).withColumn("next_sketch", F.lead("sketch").over(order))
    changed = sketched.filter(~F.col("_guide")).withColumn("words", words("edited"))
    changed = changed.withColumn("edited_sketch", sketch(F.col("words")))
    nothing = F.array().cast("array<bigint>")
    return changed.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        to_text(F.col("sketch")).alias("fingerprint"),
        to_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.coalesce("next_sketch", nothing)).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )
