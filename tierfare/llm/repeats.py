"""Remove passages that occurred before, found through a count-min sketch.

A window is WINDOW consecutive words.  The first pass gives every part of the
corpus a count-min sketch of its windows; merged, the sketches never count a
window too low.  The second pass sends only windows estimated to repeat to the
exact grouping, which finds each one's first place, so none is lost.  The
sketch has a fixed size: on a corpus far larger than it, more single windows
pass on to the grouping, and the result stays the same.

Counts matter only up to two, so a sketch is two bitmaps, "seen" and "seen
again".  Within a task a window keeps one row, its earliest; the later ones are
marked at once, so a passage in a third of all documents stays a few rows.

Defined cases: null and blank texts have no words and lose none; texts shorter
than a window lose nothing; rows without a key come first, and rows of equal key
are told apart by their texts; of rows equal in both, one counts as the first and
the others repeat it; windows and rows are the same when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.llm.text import whole, words
from tierfare.sources.tables import checked_broadcast, read_table

WINDOW = 20
CELL_BITS = 29  # cells in each row of the sketch, as a power of two
SLICE_BITS = 23  # cells that are merged together
ROWS = 2
CHUNK = 1_500_000  # windows held at once
SLICE_WORDS = 300_000  # words whose windows are formed at once; a longer text is one slice
BROADCAST_ROWS = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def windows(hashes: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and first word of every window in a column of word hashes."""
    flat = hashes.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = hashes.offsets.to_numpy()
    ends = ends - ends[0]
    counts = np.maximum(np.diff(ends) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    rolled = np.zeros(max(len(flat) - width + 1, 0), np.uint64)
    for i in range(width):
        rolled = rolled * MIX + flat[i : len(flat) - width + 1 + i]
    found = rolled[ends[:-1][row] + start]
    found ^= found >> np.uint64(32)
    found *= MIX
    return found ^ (found >> np.uint64(29)), row, start


def row_id(key: str, text: str) -> Column:
    """Tells rows apart by key and text."""
    return F.xxhash64(F.col(key), whole(text))


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about SLICE_WORDS words."""
    for batch in batches:
        ends = batch.column("hashes").offsets.to_numpy()
        cuts = np.unique(np.searchsorted(ends, np.arange(ends[0], ends[-1], SLICE_WORDS)))
        for start, stop in zip(cuts, [*cuts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def chunks(batches: Iterator[pa.RecordBatch], width: int, places: bool = True) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of many batches, gathered up to CHUNK: (hash, key, row, start), or the hashes alone without `places`."""
    held, size = [], 0
    for batch in slices_of(batches):
        found, row, start = windows(batch.column("hashes"), width)
        if places:
            keys, ids = (np.array(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("key", "row"))
            held.append((found, keys[row], ids[row], start.astype(np.int32)))
        else:
            held.append((found,))
        size += len(found)
        if size >= CHUNK:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def cells(found: np.ndarray, row: int) -> np.ndarray:
    """A window's cell in a row of the sketch."""
    return (found >> np.uint64(row * (64 - CELL_BITS))) & np.uint64((1 << CELL_BITS) - 1)


def _packed(at: np.ndarray) -> bytes:
    """Sorted cells of a slice as compressed gaps."""
    gaps = np.diff(at, prepend=0).astype(np.uint32)
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True) if len(at) else b""


def _bitmap(data: bytes, cells: int) -> np.ndarray:
    """The bitmap of a slice from its packed cells."""
    bits = np.zeros(1 << SLICE_BITS, bool)
    if cells:
        planes = np.frombuffer(pa.decompress(data, 4 * cells, codec="zstd", asbytes=True), np.uint8).reshape(4, cells)
        bits[np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel())] = True
    return np.packbits(bits)


def sketch(rows: DataFrame, width: int) -> list[tuple[bytes, int]]:
    """Merged sketch of all windows: for each slice the cells that count two or more, packed.

    Its size is limited by ROWS and CELL_BITS, whatever the corpus.
    """
    edges = np.arange((1 << CELL_BITS - SLICE_BITS) + 1, dtype=np.uint64) << np.uint64(SLICE_BITS)
    slices = len(edges) - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (found,) in chunks(batches, width, places=False):
            for row in range(ROWS):
                own = np.sort(cells(found, row))
                twice = own[1:] == own[:-1]
                again = np.unique(own[1:][twice])
                seen = own[np.append(True, ~twice)]
                parts = [np.split(x, np.searchsorted(x, edges[1:-1])) for x in (seen, again)]
                packed = {"slice": [row * slices + i for i in range(slices)]}
                for name, part in zip(("seen", "again"), parts):
                    packed[name] = [_packed(x - edge) for x, edge in zip(part, edges)]
                    packed[f"n_{name}"] = [len(x) for x in part]
                yield pa.RecordBatch.from_pydict(packed)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at, seen, n_seen, again, n_again in zip(*[c.to_pylist() for c in batch.columns]):
                seen, again = _bitmap(seen, n_seen), _bitmap(again, n_again)
                if at in merged:
                    before, twice = merged[at]
                    seen, again = seen | before, again | twice | (seen & before)
                merged[at] = seen, again
        for at, (_, again) in merged.items():
            full = np.flatnonzero(np.unpackbits(again))
            yield pa.RecordBatch.from_pydict({"slice": [at], "again": [_packed(full)], "n": [len(full)]})

    parts = rows.select("hashes").mapInArrow(count, "slice bigint, seen binary, n_seen bigint, again binary, n_again bigint").repartition("slice")
    merged = [(b"", 0)] * (ROWS * slices)
    for part in parts.mapInArrow(merge, "slice bigint, again binary, n bigint").toLocalIterator():
        merged[part["slice"]] = bytes(part["again"]), part["n"]
    return merged


def estimated_repeated(found: np.ndarray, table: np.ndarray) -> np.ndarray:
    """True for windows that the sketch counts twice or more."""
    repeated = np.ones(len(found), bool)
    for row in range(ROWS):
        at = cells(found, row)
        repeated &= (table[row][at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return repeated


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """(row, starts): first words of the windows whose word sequence starts earlier too; `row` is the `row_id`."""
    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    lowest = F.lit(-(1 << 63)).cast("bigint")
    rows = docs.select(F.coalesce(F.col(key).cast("bigint"), lowest).alias("key"), row_id(key, text).alias("row"), hashes.alias("hashes"))
    repeated = docs.sparkSession.sparkContext.broadcast(sketch(rows, width))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.empty((len(repeated.value), (1 << SLICE_BITS) // 8), np.uint8)
        for i, part in enumerate(repeated.value):
            table[i] = _bitmap(*part)
        table = table.reshape(ROWS, -1)
        for found, keys, ids, start in chunks(batches, width):
            maybe = estimated_repeated(found, table)
            found, keys, ids, start = found[maybe], keys[maybe], ids[maybe], start[maybe]
            order = np.lexsort((start, ids, keys, found))
            found, keys, ids, start = found[order], keys[order], ids[order], start[order]
            later = np.zeros(len(found), bool)
            later[1:] = found[1:] == found[:-1]
            # equal rows are one place, not a later one
            same = np.zeros(len(found), bool)
            same[1:] = later[1:] & (ids[1:] == ids[:-1]) & (start[1:] == start[:-1])
            # back in the order of the texts, in which the rows compress well
            order = np.argsort(order, kind="stable")
            order = order[~same[order]]
            found, keys, ids, start, later = found[order], keys[order], ids[order], start[order], later[order]
            spread = found + np.where(later, np.arange(len(found), dtype=np.uint64) * MIX, np.uint64(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(spread.view(np.int64)), pa.array(keys), pa.array(ids), pa.array(start.astype(np.int32)), pa.array(later)],
                ["window", "key", "row", "start", "later"],
            )

    places = rows.mapInArrow(candidates, "window bigint, key bigint, row bigint, start int, later boolean")
    # a task sends one undecided row per window, so no window gathers more rows than there are tasks
    place = F.rank().over(Window.partitionBy("window").orderBy("key", "row", "start"))
    again = places.withColumn("place", place).filter(F.col("later") | (F.col("place") > 1))
    return again.groupBy("row").agg(F.collect_set("start").alias("starts"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WINDOW) -> DataFrame:
    """(`key`, n_words, n_removed, kept): each document's words without the repeated passages."""
    found = repeated_windows(docs, key, text, width).withColumnRenamed("row", "_row").checkpoint()
    texts = docs.select(F.col(key), whole(text).alias("text"), row_id(key, text).alias("_row"))
    equal = texts.groupBy("_row").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > 1).checkpoint()
    copies = None
    if not equal.isEmpty():
        equal = checked_broadcast(equal, BROADCAST_ROWS)
        firsts = texts.join(equal, "_row").groupBy("_row").agg(*[F.first(c).alias(c) for c in (key, "text", "_rows")])
        texts = texts.join(equal, "_row", "left_anti").select(key, "text", "_row").union(firsts.select(key, "text", "_row"))
        # all other equal rows repeat the first from end to end
        size, body = F.size(words("text")).cast("long"), F.array_join(words("text"), " ")
        whole_text = F.struct(size.alias("n_words"), F.when(size >= width, size).otherwise(0).alias("n_removed"), F.when(size >= width, "").otherwise(body).alias("kept"))
        copies = firsts.select(key, whole_text.alias("copy"), F.explode(F.sequence(F.lit(2).cast("long"), "_rows"))).select(key, "copy.*")
    # texts without repeats stay where they are; only the others meet their places
    rows_found = checked_broadcast(found.select("_row"), BROADCAST_ROWS)
    clean = texts.join(rows_found, "_row", "left_anti").select(key, "text", F.lit(None).cast("array<int>").alias("starts"))
    rows = texts.join(rows_found, "_row", "left_semi").join(found, "_row").select(key, "text", "starts").union(clean)

    @F.arrow_udf("struct<kept:string,removed:bigint>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, removed = [], []
        for body, at in zip(texts, starts):
            if not at.is_valid:
                kept.append(None)
                removed.append(0)
                continue
            own = body.as_py().encode().split()
            change = np.zeros(len(own) + 1, np.int64)
            first = at.values.to_numpy()
            change[first] += 1
            change[first + width] -= 1
            stay = np.cumsum(change)[:-1] == 0
            kept.append(b" ".join([w for w, s in zip(own, stay.tolist()) if s]).decode())
            removed.append(int(len(own) - stay.sum()))
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.int64())], ["kept", "removed"])

    touched = F.when(F.col("starts").isNotNull(), F.col("text"))
    done = rows.withColumn("cut", cut(touched, "starts")).withColumn("words", words("text"))
    done = done.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        F.col("cut.removed").alias("n_removed"),
        F.coalesce("cut.kept", F.array_join("words", " ")).alias("kept"),
    )
    return done if copies is None else done.union(copies)


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat an earlier passage, and a digest of the rest."""
    cleaned = without_repeats(read_table(spark, tables, "documents"))
    digest = F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)
