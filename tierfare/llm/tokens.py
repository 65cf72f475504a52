"""Byte-level BPE encoding and decoding with a given rank file.

Each piece of a text is a linked list of byte strings.  Neighbours that the
vocabulary knows wait in the bucket of their merge rank; a bitmap of three
levels marks the buckets in use, so find-first-set gives the lowest rank in
three steps however long the piece is.  Entries whose neighbours have changed
since are skipped.  A piece of n bytes takes O(n log n) steps at most, where
rescanning the list after each merge would take O(n^2).

Most pieces are words.  All new words of a slice of texts share one list and one
queue: a bucket then holds the same merge of many words, which is done at once.
A word takes one merge of a bucket at a time, its leftmost, so merges that this
makes possible at a lower rank come first, as they do in a word on its own.

Defined cases: null texts count as empty and have no ids; decoding gives the
text's bytes back exactly; ids outside the vocabulary cannot be decoded and
raise an error.
"""

from __future__ import annotations

import base64
import os
import sys
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.llm.text import whole
from tierfare.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_PARTS = 200_000  # words remembered per Python worker, some 150 bytes each; beyond, all are forgotten
WORD_BYTES = 100  # longer pieces are encoded one by one and not remembered
SLICE_BYTES = 1_000_000  # texts that are cut at once
SLICE_TEXTS = 500  # texts that are decoded at once

# Kinds of bytes that tell where a piece ends for certain
OTHER, LETTER, SIGN, SPACE, BREAK, HIGH = range(6)
KINDS = np.zeros(256, np.uint8)
KINDS[0x21:0x7F] = SIGN
KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[0x20] = SPACE
KINDS[0x09:0x0E] = BREAK
KINDS[0xC3:] = HIGH  # first bytes of characters, except where white space may begin so
KINDS[0xE1:0xE4] = OTHER


class RankQueue:
    """Linked-list positions in buckets by merge rank; the lowest rank in use is found by its bits."""

    def __init__(self) -> None:
        self.buckets: dict[int, list] = {}
        self.top, self.middle, self.low = 0, {}, {}

    def bucket(self, rank: int) -> list:
        """The bucket of a rank, to add to."""
        bucket = self.buckets.get(rank)
        if bucket is None:
            bucket = self.buckets[rank] = []
            self.low[rank >> 6] = self.low.get(rank >> 6, 0) | 1 << (rank & 63)
            self.middle[rank >> 12] = self.middle.get(rank >> 12, 0) | 1 << (rank >> 6 & 63)
            self.top |= 1 << (rank >> 12)
        return bucket

    def push_all(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add an array of positions to each bucket; negative ranks have none."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else order
        stops = [*starts[1:].tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(), stops):
            if rank >= 0:
                self.bucket(rank).append(positions[start:stop])

    def lowest(self) -> int | None:
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        word = self.middle[high]
        mid = high << 6 | (word & -word).bit_length() - 1
        word = self.low[mid]
        return mid << 6 | (word & -word).bit_length() - 1

    def remove(self, rank: int) -> list:
        """Take a bucket out of the queue."""
        self.low[rank >> 6] &= ~(1 << (rank & 63))
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self.middle[rank >> 12]:
                self.top &= ~(1 << (rank >> 12))
        return self.buckets.pop(rank)


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    rank_at = [-1] * (size + 1)  # rank of the pair that starts at a position; -1: none
    queue = RankQueue()

    def pair(at: int) -> None:
        middle = after[at]
        rank = ranks.get(piece[at : after[middle]], -1) if middle < size else -1
        rank_at[at] = rank
        if rank >= 0:
            heappush(queue.bucket(rank), at)

    for at in range(size - 1):
        pair(at)
    while (rank := queue.lowest()) is not None:
        at = heappop(queue.buckets[rank])
        if not queue.buckets[rank]:
            queue.remove(rank)
        if rank_at[at] != rank:
            continue
        gone = after[at]
        after[at] = after[gone]
        if after[gone] < size:
            before[after[gone]] = at
        rank_at[gone] = -1
        pair(at)
        if before[at] >= 0:
            pair(before[at])
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : after[at]]])
        at = after[at]
    return ids


class Pairs:
    """Rank of the token that two neighbouring tokens make, for arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        found = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array(sorted(found), np.int64)
        self.ranks = np.array([found[k] for k in self.keys.tolist()] + [-1], np.int32)
        self.keys = np.append(self.keys, -1)  # met by keys beyond the last

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1 where the vocabulary lacks the pair or a token is -1."""
        keys = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.ranks[at], np.int32(-1))


def merge_words(words: list[bytes], single: np.ndarray, pairs: Pairs) -> list[bytes]:
    """Token ids of each word, as the bytes of 32-bit numbers; `single` has the id of each byte."""
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes)
    size = int(ends[-1])
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    # position `size` stands for no neighbour
    token = np.append(single[np.frombuffer(b"".join(words), np.uint8)], np.int32(-1))
    after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
    after[ends - 1] = before[ends - sizes] = size
    rank_at = pairs.rank(token, token[after % (size + 1)])
    queue = RankQueue()
    queue.push_all(rank_at, np.arange(size + 1, dtype=np.int32))
    while (rank := queue.lowest()) is not None:
        at = np.sort(np.concatenate(queue.remove(rank)))
        at = at[rank_at[at] == rank]
        if not len(at):
            continue
        owner = word[at]
        leftmost = np.append(True, owner[1:] != owner[:-1])
        if not leftmost.all():
            queue.bucket(rank).append(at[~leftmost])
            at = at[leftmost]
        gone = after[at]
        following, leading = after[gone], before[at]
        after[at], before[following] = following, at
        token[at], token[gone], rank_at[gone] = rank, -1, -1
        changed = np.concatenate([at, leading[leading < size]])
        new = pairs.rank(token[changed], token[after[changed]])
        rank_at[changed] = new
        queue.push_all(new, changed)
    left = token[:size] >= 0
    ids = token[:size][left].astype(np.int32).tobytes()
    stops = [0, *(4 * np.cumsum(np.bincount(word[left], minlength=len(words)))).tolist()]
    return [ids[a:b] for a, b in zip(stops, stops[1:])]


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places where a piece begins, as far as two neighbouring bytes tell, in texts with these bounds; the end comes last.

    Letters end before any sign or white space, signs before white space, and a space
    goes with the character after it.  So the parts split into the same pieces as the whole.
    """
    kinds = KINDS[data]
    word, sign, space = kinds == LETTER, kinds == SIGN, kinds == SPACE
    blank = space | (kinds == BREAK)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = word[:-1] & (blank | sign)[1:] | sign[:-1] & blank[1:]
    follows = np.append(word | sign | (kinds == HIGH), False)
    follows[bounds] = False  # the next text's first character does not follow this text's last
    begins[:-1] |= space & follows[1:]
    begins[bounds] = True
    return np.flatnonzero(begins)


class Vocabulary:
    """A rank file's tokens, with the words a worker has met."""

    def __init__(self, rank_file: bytes):
        self.rank_file = rank_file
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())
        self.has = np.append(self.tokens.is_valid().to_numpy(zero_copy_only=False), False)  # the last stands for all ids beyond
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pairs = Pairs(self.ranks)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall

    def __reduce__(self):
        return Vocabulary, (self.rank_file,)

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids of each piece, as the bytes of 32-bit numbers."""
        coded, words = {}, []
        for piece in pieces:
            text = piece.encode()
            if text in self.ranks:
                coded[piece] = self.ranks[text].to_bytes(4, sys.byteorder)
            elif len(text) <= WORD_BYTES:
                words.append((piece, text))
            else:
                coded[piece] = np.array(merge(text, self.ranks), np.int32).tobytes()
        if words:
            coded.update(zip([p for p, _ in words], merge_words([t for _, t in words], self.single, self.pairs)))
        return coded

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Token ids of different parts of texts; short parts are remembered."""
        ids = list(map(self.known.get, parts))
        new = [i for i, found in enumerate(ids) if found is None]
        if len(self.known) + len(new) > KNOWN_PARTS:
            self.known = {}
        split = {i: self.split(parts[i]) for i in new}
        coded = self._encode_pieces(set().union(*split.values()))
        for i, pieces in split.items():
            ids[i] = coded[pieces[0]] if len(pieces) == 1 else b"".join(map(coded.__getitem__, pieces))
            if len(parts[i]) <= WORD_BYTES:
                self.known[parts[i]] = ids[i]
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; a part that occurs often is looked up once in a slice of texts."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        size = int(ends[-1] - ends[0]) if len(texts) else 0
        found, filled = np.empty(size, np.int32), 0  # no text has more tokens than bytes; memory is taken as it fills
        counts, start = [np.zeros(1, np.int64)], 0
        while start < len(texts):
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + SLICE_BYTES, "right")) - 1)
            first, size = int(ends[start]), int(ends[stop] - ends[start])
            bounds = ends[start : stop + 1] - first
            data = texts.buffers()[2].slice(first, size) if size else pa.py_buffer(b"")
            at = cuts(np.frombuffer(data, np.uint8), bounds)
            parts = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at), data]).dictionary_encode()
            coded = pa.array(self._encode_parts(parts.dictionary.to_pylist()), pa.large_binary()).take(parts.indices)
            stops = np.frombuffer(coded.buffers()[1], np.int64, len(at)) // 4 if len(coded) else np.zeros(1, np.int64)
            if stops[-1]:
                found[filled : filled + stops[-1]] = np.frombuffer(coded.buffers()[2], np.int32, int(stops[-1]))
                filled += int(stops[-1])
            counts.append(np.diff(stops[np.searchsorted(at, bounds)]))
            start = stop
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[:filled]))

    def _decode_slice(self, ids: pa.Array) -> pa.Array:
        flat = ids.flatten()
        if flat.null_count or len(flat) and not self.has[np.clip(flat.to_numpy(), -1, len(self.has) - 1)].all():
            raise KeyError("an id is not in the vocabulary")
        joined = self.tokens.take(flat)
        stops = np.cumsum(np.append(0, ids.value_lengths().fill_null(0).to_numpy()))
        at = np.frombuffer(joined.buffers()[1], np.int64, len(flat) + 1)[stops] if len(flat) else stops
        valid = pa.py_buffer(np.packbits(ids.is_valid().to_numpy(zero_copy_only=False), bitorder="little"))
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [valid, pa.py_buffer(at), joined.buffers()[2]]).cast(pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of token ids stands for; null for null."""
        slices = [self._decode_slice(ids.slice(i, SLICE_TEXTS)) for i in range(0, len(ids), SLICE_TEXTS)]
        return pa.concat_arrays([pa.array([], pa.binary()), *slices])


def read_vocabulary(spark: SparkSession, rank_file: str | None = None) -> Broadcast:
    """The vocabulary of a rank file, read once and sent to the workers; without a path it is RANK_FILE in the folder TOKENIZER_DIR."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(Vocabulary(f.read()))


def coder(spark: SparkSession, rank_file: str | None = None):
    """Column functions (encode: text -> array<int>, decode: array<int> -> binary) for a rank file."""
    vocabulary = read_vocabulary(spark, rank_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return vocabulary.value.encode(texts)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.value.decode(ids)

    return encode, decode


def document_tokens(spark: SparkSession, tables: str, rank_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary(spark, rank_file)

    # decode(encode(text)) beside encode(text) would encode every text twice, or take a second worker for each task
    @F.arrow_udf("ids array<int>, decoded binary")
    def there_and_back(texts: pa.Array) -> pa.Array:
        ids = vocabulary.value.encode(texts)
        return pa.StructArray.from_arrays([ids, vocabulary.value.decode(ids)], ["ids", "decoded"])

    coded = read_table(spark, tables, "documents").select("doc_id", there_and_back(whole("text")).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_tokens(spark: SparkSession, docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """The documents with their token ids in `token_ids`, replacing a column of that name."""
    encode, _ = coder(spark, rank_file)
    return docs.withColumn("token_ids", encode(whole("text")))
