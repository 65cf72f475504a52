"""Score texts with an interpolated modified Kneser-Ney bigram model.

Spark counts every word pair of the training texts; nothing is pruned.  Counts
travel as packed blocks of distinct pairs, are merged by the pair's first word,
and end as sorted hash arrays in a folder that all workers share.  Workers map
these files into memory, so a worker holds only the pages that its texts touch.

The folder lies in the session's `spark.checkpoint.dir`, which must be mounted
as a file system on every worker.  The files take about ten bytes per distinct
pair: a 64-bit hash, so that a pair finds only its own count, and the count.

Tokens are words with A-Z in lower case, then one end per text.  Defined cases:
null and blank texts are just their end; words never seen in training share one
word's probability; a model without training texts gives every token 1.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.llm.text import whole
from tierfare.sources.tables import read_table

ID_BITS = 48
END, START = 1, 2  # ids of the end of a text and of the place before its first word
CHUNK = 3_000_000  # tokens counted at once
SCORED = 400_000  # tokens scored at once
KNOWN_WORDS = 500_000
COLUMNS = ("count", "before", "total", "once", "twice", "often")
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordIds(dict):
    """48-bit ids of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = max(xxhash.xxh64_intdigest(word) >> (64 - ID_BITS), START + 1)
        return found


def token_ids(texts: list[str | None], known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts' tokens, and the number of tokens of each."""
    split = [(t or "").encode().lower().split() for t in texts]
    sizes = np.array([len(s) + 1 for s in split], np.int64)
    ids = np.fromiter(chain.from_iterable(chain(map(known.__getitem__, s), (END,)) for s in split), np.uint64, int(sizes.sum()))
    return ids, sizes


def before(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each token, START for the first of a text."""
    left = np.empty_like(ids)
    left[1:] = ids[:-1]
    left[np.cumsum(sizes) - sizes] = START
    return left


def pack(columns: list[np.ndarray], widths: list[int]) -> bytes:
    """Unsigned columns as compressed byte planes."""
    planes = [c.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes() for c, w in zip(columns, widths)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack(data: bytes, rows: int, widths: list[int]) -> list[np.ndarray]:
    raw, columns, at = np.frombuffer(pa.decompress(data, rows * sum(widths), codec="zstd", asbytes=True), np.uint8), [], 0
    for width in widths:
        column = np.zeros((rows, 8), np.uint8)
        column[:, :width] = raw[at : at + rows * width].reshape(width, rows).T
        columns.append(column.view(np.uint64).ravel())
        at += rows * width
    return columns


PAIR = [6, 6, 5]  # bytes of the first word, the second word and their count
WORD = [6, 5, 5]  # bytes of the word, its count and the number of words before it


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * MIX) ^ right
    return (mixed ^ (mixed >> np.uint64(29))) * MIX


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array so that a task run again leaves the same file."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(part, "wb") as f:
        np.save(f, array)
    os.replace(part, os.path.join(folder, f"{name}.npy"))


def runs(ordered: np.ndarray) -> np.ndarray:
    """First places of the runs of equal values."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def gathered(batches: Iterator[pa.RecordBatch], widths: list[int]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """All blocks of each shard in a partition, joined."""
    blocks: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        for shard, rows, data in zip(*[c.to_pylist() for c in batch.columns]):
            blocks.setdefault(shard, []).append(unpack(data, rows, widths))
    for shard in list(blocks):
        yield shard, [np.concatenate(c) for c in zip(*blocks.pop(shard))]


def block(shard: int, columns: list[np.ndarray], widths: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"shard": [shard], "rows": [len(columns[0])], "data": [pack(columns, widths)]})


def train(texts: DataFrame, text: str = "text", folder: str | None = None) -> "Model":
    """Count the pairs of all texts and write the model's arrays."""
    spark = texts.sparkSession
    folder = folder or model_folder(spark)
    os.makedirs(folder, exist_ok=True)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (partitions - 1).bit_length())  # shards by the highest bits of a word's id
    edges = np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(ID_BITS - bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, size = WordIds(), [], 0

        def blocks() -> Iterator[pa.RecordBatch]:
            left, right = (np.concatenate(x) for x in zip(*held))
            ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
            codes, n = np.unique(place[: len(left)] << 32 | place[len(left) :], return_counts=True)
            left, right = ids[codes >> 32], ids[codes & 0xFFFFFFFF]
            at = np.searchsorted(left, edges)
            for shard in np.flatnonzero(np.diff(at)):
                own = slice(at[shard], at[shard + 1])
                yield block(int(shard), [left[own], right[own], n[own]], PAIR)

        for batch in batches:
            bodies = batch.column(0)
            for first in range(0, len(bodies), 1000):
                ids, sizes = token_ids(bodies.slice(first, 1000).to_pylist(), known)
                held.append((before(ids, sizes), ids))
                size += len(ids)
                if size >= CHUNK:
                    yield from blocks()
                    held, size = [], 0
        if size:
            yield from blocks()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (left, right, n) in gathered(batches, PAIR):
            order = np.lexsort((right, left))
            left, right, n = left[order], right[order], n[order].astype(np.int64)
            first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
            n, left, right = np.add.reduceat(n, first), left[first], right[first]
            keys = pair_keys(left, right)
            order = np.argsort(keys, kind="stable")
            save(folder, f"pair-keys-{shard}", keys[order])
            save(folder, f"pair-counts-{shard}", n[order].astype(np.min_scalar_type(int(n.max()))))
            save(folder, f"pair-totals-{shard}", np.array([np.count_nonzero(n == k) for k in (1, 2, 3, 4)]))
            start = runs(left)
            sums = [np.add.reduceat(x.astype(np.int64), start) for x in (n, n == 1, n == 2, n > 2)]
            save(folder, f"contexts-{shard}", np.stack([left[start].astype(np.int64), *sums]))
            ids, place = np.unique(right, return_inverse=True)
            counts = np.bincount(place, n).astype(np.int64)
            kinds = np.bincount(place)
            at = np.searchsorted(ids, edges)
            for to in np.flatnonzero(np.diff(at)):
                own = slice(at[to], at[to + 1])
                yield block(int(to), [ids[own], counts[own], kinds[own]], WORD)

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, (ids, counts, kinds) in gathered(batches, WORD):
            ids, place = np.unique(ids, return_inverse=True)
            counts, kinds = np.bincount(place, counts).astype(np.int64), np.bincount(place, kinds).astype(np.int64)
            save(folder, f"words-{shard}", np.stack([ids.astype(np.int64), counts, kinds]))
            totals = [len(ids), int(counts.sum()), int(kinds.sum()), *[int(np.count_nonzero(kinds == k)) for k in (1, 2, 3, 4)]]
            yield pa.RecordBatch.from_pydict({"totals": [totals]})

    packed = "shard bigint, rows bigint, data binary"
    counted = texts.select(whole(text).alias("text")).mapInArrow(count, packed).repartition(1 << bits, "shard")
    merged = counted.mapInArrow(pairs, packed).repartition(1 << bits, "shard")
    # one row of seven numbers per shard comes to the driver
    rows = [r[0] for r in merged.mapInArrow(vocabulary, "totals array<bigint>").collect()]
    totals = np.array(rows or [[0] * 7]).sum(0)
    files = frozenset(f for f in os.listdir(folder) if f.endswith(".npy") and not f.startswith("."))
    if sum(f.startswith("words-") for f in files) != len(rows):
        raise FileNotFoundError(f"{folder} is not shared: it lacks files that workers wrote")
    pair_totals = np.sum([np.load(f"{folder}/{f}") for f in files if f.startswith("pair-totals-")] or [[0] * 4], axis=0)
    return Model(folder, files, bits, int(totals[0]), int(totals[1]), int(totals[2]), discounts(pair_totals), discounts(totals[3:]))


def model_folder(spark: SparkSession) -> str:
    """A new folder in the session's checkpoint folder."""
    place = urlparse(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or "")
    if place.scheme not in ("", "file") or not place.path:
        raise ValueError("spark.checkpoint.dir must be a mounted folder that all workers share: they map the model's files into memory")
    return os.path.join(unquote(place.path), f"bigrams-{uuid.uuid4().hex}")


def discounts(n: np.ndarray) -> tuple[float, float, float, float]:
    """What is taken from counts of 0, 1, 2 and more, from how many counts are 1 to 4.

    A corpus too small to tell gets fixed discounts, so unseen words keep a chance.
    """
    n1, n2, n3, n4 = (float(x) for x in n)
    if min(n1, n2, n3, n4) > 0:
        share = n1 / (n1 + 2 * n2)
        found = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
        if min(found) > 0:
            return 0.0, *found
    return 0.0, 0.5, 1.0, 1.5


@cache
def opened(path: str) -> np.ndarray:
    """A model file mapped into memory, once per worker."""
    return np.load(path, mmap_mode="r")


@dataclass(frozen=True)
class Model:
    """Where the counts lie, and their totals.  A worker that cannot open one of `files` fails."""

    folder: str
    files: frozenset[str]
    bits: int
    words: int
    tokens: int
    pairs: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]

    def _find(self, name: str, shards: np.ndarray, keys: np.ndarray, values: str | None = None) -> np.ndarray:
        """Rows of values for sorted (shard, key); zeros where there are none."""
        edges = np.searchsorted(shards, np.arange((1 << self.bits) + 1))
        found = None
        for shard in np.flatnonzero(np.diff(edges)):
            if f"{name}-{shard}.npy" not in self.files:
                continue  # no text fell into this shard
            table = opened(f"{self.folder}/{name}-{shard}.npy")
            own = slice(edges[shard], edges[shard + 1])
            have = table if values else table[0]
            data = opened(f"{self.folder}/{values}-{shard}.npy")[None] if values else table[1:]
            at = np.minimum(np.searchsorted(have, keys[own]), len(have) - 1)
            if found is None:
                found = np.zeros((len(data), len(keys)))
            found[:, own] = np.where(have[at] == keys[own], data[:, at], 0)
        return found if found is not None else np.zeros((4, len(keys)))

    def _words(self, name: str, ids: np.ndarray) -> np.ndarray:
        unique, place = np.unique(ids, return_inverse=True)
        return self._find(name, (unique >> np.uint64(ID_BITS - self.bits)).astype(np.int64), unique.astype(np.int64))[:, place]

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Per text: known tokens, log10 of the add-one word probability and of the model's probability."""
        count, kinds = self._words("words", ids)[:2]
        left = before(ids, sizes)
        total, once, twice, often = self._words("contexts", left)
        keys, first, place = np.unique(pair_keys(left, ids), return_index=True, return_inverse=True)
        shards = (left[first] >> np.uint64(ID_BITS - self.bits)).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        counts = np.empty(len(keys))
        counts[order] = self._find("pair-keys", shards[order], keys[order], "pair-counts")[0]
        n = counts[place]
        # the share that discounting took from the words is spread over all words and one unknown
        words, pairs = np.array(self.word_discounts), np.array(self.pair_discounts)
        kept = np.maximum(kinds - words[np.minimum(kinds, 3).astype(int)], 0)
        free = 1 - self._kept_share()
        single = kept / max(self.pairs, 1) + free / (self.words + 1)
        seen = np.maximum(n - pairs[np.minimum(n, 3).astype(int)], 0)
        spread = pairs[1] * once + pairs[2] * twice + pairs[3] * often
        chance = np.where(total > 0, (seen + spread * single) / np.maximum(total, 1), single)
        plain = np.log10((count + 1) / (self.tokens + self.words + 1))
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(count > 0, starts, dtype=np.int64), np.add.reduceat(plain, starts), np.add.reduceat(np.log10(chance), starts)

    def _kept_share(self) -> float:
        """Share of the single-word probability that discounting leaves with the seen words."""
        return _kept_share(self.folder, self.files, self.pairs, self.word_discounts)


@cache
def _kept_share(folder: str, files: frozenset[str], pairs: int, taken: tuple[float, ...]) -> float:
    kept = 0.0
    for name in sorted(f for f in files if f.startswith("words-")):
        kinds = opened(f"{folder}/{name}")[2]
        kept += float(np.maximum(kinds - np.array(taken)[np.minimum(kinds, 3)], 0).sum())
    return kept / pairs if pairs else 0.0


def scorer(model: Model):
    """A column function text -> struct<n_tokens, n_known, base_score, score> of log10 probabilities."""

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        known, parts, first = WordIds(), [], 0
        lengths = np.cumsum(np.append(0, [len(t.as_py() or "") for t in texts]))
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(lengths, lengths[first] + 6 * SCORED)) - 1)
            ids, sizes = token_ids(texts.slice(first, last - first).to_pylist(), known)
            parts.append((sizes, *model.score(ids, sizes)))
            first = last
        columns = [np.concatenate(c) for c in zip(*parts)] or [[], [], [], []]
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "n_known", "base_score", "score"])

    return score


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of every document, by a model of six sevenths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = train(docs.filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), scorer(model)("text").alias("s"))
    return scored.select(
        "doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "s.base_score", "s.score"
    )
