"""Near-duplicate documents by order min-hash and banded alignment.

A text's k-mers are its five-word shingles, labelled with their occurrence so
that repeats count.  Each of UNITS random orders picks the PICKED smallest and
keeps them as they stand in the text: texts agree in a unit only if they share
these shingles in the same order, which follows edit similarity rather than
set overlap.  Texts that agree in two units close to each other meet in a
bucket: of pairs just at SIMILARITY about 99.8% do, and few of those below.

A pair is linked when an alignment within a band keeps the share SIMILARITY of
all shingles.  Linked texts form classes.  In a bucket all texts first meet one
hub.  A bucket that then holds several classes may owe that to a passage that
many unlike texts share.  So its texts are dealt anew, by their rarest shingles:
two texts at SIMILARITY must share one of the rarest fifth of each, in any fixed
order of all shingles, and a common passage is not among those.  There, more and
more texts become hubs, those with most links first, and meet the texts of other
classes, until any two texts that share a rare shingle are in one class, were
compared, or cannot be similar: of two texts with m and n shingles, as many must
be common as SIMILARITY asks for, so a text with many shingles of its own before
the shared one in that order is spared the comparison.

Defined cases: texts with equal words are one text from the start, null and
blank ones included, however many copies there are; a text of fewer than five
words is one shingle; rows without a key take part, and the class is named by
its smallest key; texts are told apart by 64-bit hashes.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tierfare.llm.batches import small_batches
from tierfare.llm.kept import keep
from tierfare.llm.text import words
from tierfare.sources.tables import checked_broadcast, read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
UNITS = 16
PICKED = 3
TOGETHER = 3  # each unit makes a bucket with as many of the units after it
BROADCAST_ROWS = 1_000_000
MORE_HUBS = 4  # a bucket's hubs grow by this factor from round to round
FREQUENT = 500_000  # shingles whose frequency is told to every task at most
MIX = np.uint64(0x9E3779B97F4A7C15)
ORDERS = np.arange(1, UNITS + 1, dtype=np.uint64) * MIX


def scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(word_ids: np.ndarray) -> np.ndarray:
    """Hashes of a text's five-word shingles in order."""
    width = min(SHINGLE_WORDS, len(word_ids))
    rolled = np.zeros(len(word_ids) - width + 1, np.uint64)
    for i in range(width):
        rolled = rolled * MIX + word_ids[i : len(word_ids) - width + 1 + i]
    return scrambled(rolled)


def labelled(hashes: np.ndarray) -> np.ndarray:
    """Shingles with their occurrence: the second of two equal ones differs from the first."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return hashes
    nth = np.arange(len(hashes)) - np.maximum.accumulate(np.where(new, np.arange(len(hashes)), 0))
    out = hashes.copy()
    out[order] = scrambled(ranked + nth.astype(np.uint64))
    return out


def order_min_hash(word_ids: np.ndarray) -> list[int]:
    """Buckets of a text: each unit hashes its smallest labelled shingles in text order, and two units make a bucket."""
    if not len(word_ids):
        return []
    grams = labelled(shingles(word_ids))
    buckets = []
    for unit in range(UNITS):
        value = scrambled(grams + ORDERS[unit])
        least = np.sort(np.argpartition(value, PICKED - 1)[:PICKED]) if len(value) > PICKED else np.arange(len(value))
        buckets.append(hash((unit, *grams[least].tolist())))
    drawn = np.array(buckets).view(np.uint64)
    met = [scrambled(drawn * MIX + np.roll(drawn, -apart)) for apart in range(1, TOGETHER + 1)]
    return np.concatenate(met).view(np.int64).tolist()


def aligned(at: np.ndarray) -> int:
    """Length of the longest rising run of places: shingles that both texts hold in the same order."""
    if (np.diff(at) > 0).all():
        return len(at)
    ends: list[int] = []
    for place in at.tolist():
        i = bisect_left(ends, place)
        ends[i : i + 1] = [place]
    return len(ends)


def similarity(a: bytes, b: bytes) -> float:
    """Share of the two texts' shingles that an alignment keeps, within the band that SIMILARITY allows.

    Labelled shingles occur once in a text, so the best alignment is a longest rising run.
    """
    known: dict[bytes, int] = {}
    first, second = (np.array([known.setdefault(w, len(known)) for w in t.split()], np.uint64) for t in (a, b))
    if not len(first) or not len(second):
        return float(len(first) == len(second))
    grams = [labelled(shingles(x)) for x in (first, second)]
    total, least = len(grams[0]) + len(grams[1]), min(map(len, grams))
    _, i, j = np.intersect1d(*grams, assume_unique=True, return_indices=True)
    # similar texts lack a quarter of their common shingles at most, so no shingle moves farther
    near = np.abs(i - j) <= least * (1 - SIMILARITY) / SIMILARITY
    i, j = i[near], j[near]
    if len(i) < SIMILARITY * (total - len(i)):
        return 0.0
    kept = aligned(j[np.argsort(i)])
    return kept / (total - kept)


@F.arrow_udf(ArrayType(LongType()))
def buckets_of(hashes: pa.Array) -> pa.Array:
    ends, flat = hashes.offsets.to_numpy(), hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    return pa.array([order_min_hash(flat[i:j]) for i, j in zip(ends[:-1], ends[1:])], pa.list_(pa.int64()))


@F.arrow_udf(DoubleType())
def similarity_of(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(x.as_py().encode(), y.as_py().encode()) for x, y in zip(a, b)], pa.float64())


@F.arrow_udf(ArrayType(LongType()))
def shingles_of(hashes: pa.Array) -> pa.Array:
    """All labelled shingles of texts given as word hashes."""
    ends, flat = hashes.offsets.to_numpy(), hashes.values.to_numpy(zero_copy_only=False).view(np.uint64)
    found = [labelled(shingles(flat[i:j])) if j > i else flat[:0] for i, j in zip(ends[:-1], ends[1:])]
    stops = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(stops), pa.array(np.concatenate([flat[:0], *found]).view(np.int64)))


def rare_shingles(texts: DataFrame) -> DataFrame:
    """(bucket, node, size, place): the rarest shingles of each text, one of which any text at SIMILARITY to it shares.

    `place` counts the text's shingles that are rarer than this one.
    """
    grams = shingles_of(F.transform(words("text"), lambda w: F.xxhash64(w)))
    rows = keep(texts.select("node", grams.alias("grams")))
    total = rows.agg(F.sum(F.size("grams"))).first()[0] or 0
    # all shingles together occur `total` times, so at most FREQUENT of them occur this often
    counts = rows.select(F.explode("grams").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    often = counts.filter(F.col("n") > total // FREQUENT + 1).orderBy("gram").toArrow()
    known = [np.append(often.column(c).to_numpy(), 0) for c in ("gram", "n")]
    shared = texts.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf(ArrayType(LongType()))
    def rarest(lists: pa.Array) -> pa.Array:
        frequent, times = shared.value
        found = []
        for own in lists:
            own = own.values.to_numpy()
            at = np.searchsorted(frequent[:-1], own)
            order = np.lexsort((own, np.where(frequent[at] == own, times[at], 0)))
            # a similar text shares at least SIMILARITY of these, so it cannot miss more than the rest
            found.append(own[order[: len(own) - int(np.ceil(SIMILARITY * len(own) - 1e-9)) + 1]])
        return pa.array(found, pa.list_(pa.int64()))

    # as a column of its own, the list would be made twice, by two workers for each task: Spark first drops empty lists
    rows = rows.filter(F.size("grams") > 0)
    return rows.select("node", F.size("grams").alias("size"), F.posexplode(rarest("grams")).alias("place", "bucket"))


def may_be_similar(size_a: Column, place_a: Column, size_b: Column, place_b: Column) -> Column:
    """Whether texts can reach SIMILARITY whose rarest common shingle stands at these places of their rare orders."""
    needed = SIMILARITY / (1 + SIMILARITY) * (size_a + size_b) - 1e-6
    return F.least(size_a - place_a, size_b - place_b) >= needed


def components(links: DataFrame) -> DataFrame:
    """(node, class) for the nodes of (a, b) links; a class is its smallest node.

    Every node joins its smallest neighbour, and chains are followed to their end.  Then only
    links between different classes go on, so the many links within a large class are read once.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = keep(pairs.filter(F.col("a") != F.col("b")).distinct())
    found = pairs.select(F.col("a").alias("node"), F.col("b").alias("class")).limit(0)
    while not pairs.isEmpty():
        joined = keep(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("class")))
        while True:
            up = joined.select(F.col("node").alias("class"), F.col("class").alias("up"))
            moved = keep(joined.join(up, "class", "left").select("node", F.coalesce("up", "class").alias("class"), "up"))
            joined = moved.select("node", "class")
            if moved.filter(F.col("up").isNotNull()).isEmpty():
                break
        up = joined.select(F.col("node").alias("class"), F.col("class").alias("up"))
        found = keep(found.join(up, "class", "left").select("node", F.coalesce("up", "class").alias("class")).union(joined))
        left = joined.select(F.col("node").alias("a"), F.col("class").alias("class_a"))
        right = joined.select(F.col("node").alias("b"), F.col("class").alias("class_b"))
        ends = pairs.join(left, "a").join(right, "b", "left").select("class_a", F.coalesce("class_b", "b").alias("class_b"))
        ends = ends.filter(F.col("class_a") != F.col("class_b"))
        pairs = keep(ends.select(F.greatest("class_a", "class_b").alias("a"), F.least("class_a", "class_b").alias("b")).distinct())
    return keep(found.union(found.select(F.col("class").alias("node"), "class").distinct()))


def classes_of_texts(texts: DataFrame) -> DataFrame:
    """(node, class) for every distinct text that is near another; `texts` has (node, text)."""
    hashes = F.transform(words("text"), lambda w: F.xxhash64(w))
    met = keep(texts.select("node", F.explode(buckets_of(hashes)).alias("bucket")))
    shared = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("bucket")
    members = keep(met.join(shared, "bucket"))
    near = checked_broadcast(members.select("node").distinct(), BROADCAST_ROWS)
    bodies = keep(texts.join(near, "node", "left_semi"))
    # half of the units take the bucket's first text as hub, half its last: two ways into every group
    by_unit = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    hubs = by_unit.select("bucket", F.when(F.col("bucket") % 2 == 0, F.col("low")).otherwise(F.col("high")).alias("hub"))
    left = bodies.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = bodies.select(F.col("node").alias("b"), F.col("text").alias("text_b"))

    def compared(pairs: DataFrame) -> DataFrame:
        """(a, b, linked) for (node, hub) pairs."""
        pairs = pairs.select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        if done is not None:
            pairs = pairs.join(done, ["a", "b"], "left_anti")
        alike = similarity_of("text_a", "text_b") >= SIMILARITY
        return keep(pairs.join(left, "a").join(right, "b").select("a", "b", alike.alias("linked")))

    done = None
    done = compared(members.join(hubs, "bucket").filter(F.col("node") != F.col("hub")))
    found = components(done.filter("linked"))
    several = F.min("class") != F.max("class")
    placed = members.join(found, "node", "left").select("bucket", "node", F.coalesce("class", "node").alias("class"))
    mixed = placed.groupBy("bucket").agg(several.alias("several")).filter("several").select("bucket")
    unsettled = keep(placed.join(mixed, "bucket", "left_semi").select("node").distinct())
    if unsettled.isEmpty():
        return found
    dealt = keep(rare_shingles(bodies.join(unsettled, "node", "left_semi")))
    shared = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("bucket")
    linked = done.filter("linked")
    links = linked.select(F.col("a").alias("node")).union(linked.select("b")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    order = Window.partitionBy("bucket").orderBy(F.desc_nulls_last("links"), "node")
    ranked = dealt.join(shared, "bucket").join(links, "node", "left").withColumn("rank", F.row_number().over(order) - 1)
    ranked = keep(ranked.select("bucket", "node", "size", "place", "rank"))
    low, high = 0, 1  # ranks of the next hubs; those below have met all texts of their buckets
    while True:
        placed = ranked.join(found, "node", "left").select("bucket", "node", "size", "place", "rank", F.coalesce("class", "node").alias("class"))
        mixed = placed.groupBy("bucket").agg(several.alias("several"), F.max("rank").alias("last"))
        mixed = mixed.filter(F.col("several") & (F.col("last") > low)).select("bucket")
        placed = keep(placed.join(mixed, "bucket", "left_semi"))
        if placed.isEmpty():
            return found
        hubs = placed.filter(F.col("rank").between(low, high - 1))
        hubs = hubs.select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("node", "size", "place", "rank", "class")])
        apart = (placed["bucket"] == hubs["bucket"]) & (F.col("rank") > F.col("hub_rank")) & (F.col("class") != F.col("hub_class"))
        apart = apart & may_be_similar(F.col("size"), F.col("place"), F.col("hub_size"), F.col("hub_place"))
        new = compared(placed.join(hubs, apart).select("node", F.col("hub_node").alias("hub")))
        done = done.union(new)
        if not new.filter("linked").isEmpty():
            classes = found.select(F.col("node").alias("a"), F.col("class").alias("b"))
            found = components(classes.union(new.filter("linked").select("a", "b")))
        ranked = placed.select("bucket", "node", "size", "place", "rank")
        low, high = high, high * MORE_HUBS


def near_copy_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(`key`, node, class, class_id, class_size): every row's class, named by the smallest key in it.

    `node` is the hash of the row's words; the size counts rows.  `class` tells classes
    apart whose smallest keys are equal or null.
    """
    joined = F.array_join(words(text), " ")
    rows = keep(docs.select(F.col(key).alias("key"), F.xxhash64(joined).alias("node")))
    firsts = rows.groupBy("node").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    # one row of each distinct text goes on: the one with the smallest key
    bodies = docs.select(F.col(key).alias("key"), joined.alias("text")).withColumn("node", F.xxhash64("text"))
    repeated = checked_broadcast(firsts.filter(F.col("copies") > 1).select("node", "first"), BROADCAST_ROWS)
    marked = bodies.join(repeated, "node", "left")
    single = marked.filter(F.col("first").isNull() | F.col("key").eqNullSafe(F.col("first"))).select("node", "text")
    with small_batches(docs.sparkSession):  # all its jobs end inside
        near = classes_of_texts(single)
    placed = keep(firsts.join(near, "node", "left").withColumn("class", F.coalesce("class", "node")))
    names = placed.groupBy("class").agg(F.min("first").alias("class_id"), F.sum("copies").alias("class_size"))
    named = placed.join(names, "class").select("node", "class", "class_id", "class_size")
    return rows.join(named, "node").select(F.col("key").alias(key), "node", "class", "class_id", "class_size")


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Class of near-duplicates of every document, with its size; a document like no other is its own class."""
    return near_copy_classes(read_table(spark, tables, "documents")).select("doc_id", "class_id", "class_size")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each class: the one with the class's smallest key."""
    found = near_copy_classes(docs, key, text).groupBy("class", "node", F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    first = F.min(F.struct(F.isnull("_key").alias("keyless"), "_key", F.col("node").alias("_kept"), "_rows"))
    kept = keep(found.groupBy("class").agg(first.alias("first")).select("first._key", "first._kept", "first._rows"))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(F.array_join(words(text), " ")).alias("_node"))
    chosen = rows.join(
        checked_broadcast(kept, BROADCAST_ROWS), F.col(f"row.{key}").eqNullSafe(F.col("_key")) & (F.col("_node") == F.col("_kept"))
    )
    # only rows that repeat with their key and words need another look
    unique = chosen.filter(F.col("_rows") == 1).select("row")
    twice = chosen.filter(F.col("_rows") > 1).groupBy("_kept").agg(F.first("row").alias("row")).select("row")
    return unique.union(twice).select("row.*")
