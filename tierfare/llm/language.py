"""Language identification by cross-parsing entropy.

For every language a suffix automaton of a labelled sample accepts exactly the
sample's substrings.  A text is parsed greedily into the longest phrases each
automaton accepts; a phrase costs log2 of the sample's length, the bits that
point at it, and the language needing the fewest bits per letter wins.

The automata are small tables that every task holds.  Whole texts are parsed,
cut into blocks that advance side by side in numpy, so one long text takes no
longer than many short ones.

Defined cases: null texts and texts without a letter are `und` with score 0;
a tie goes to the first language by name; letters no sample holds count as a
phrase each; without any labelled text every text is `und`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.sources.tables import read_table

UNKNOWN = "und"
# Labelled sample per language: passages of at most PASSAGE characters from at most PASSAGES texts.
PASSAGES = 40
PASSAGE = 1_000
LETTERS = 5_000  # distinct letters told apart; rarer ones count as one
GAP, OTHER, NO_LETTER = 0, 1, 0xFFFF
BLOCK = 512
STEP_TEXT = 4_000_000  # characters parsed at once


def codes_of(text: str, alphabet: np.ndarray) -> np.ndarray:
    """Letter codes of a text, every run of other characters read as one gap."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = alphabet[points]
    keep = codes != GAP
    keep[1:] |= codes[:-1] != GAP
    return codes[keep]


def make_alphabet(samples: list[str]) -> np.ndarray:
    """Code of every code point: 0 for what is no letter, letters folded to lower case."""
    counts: dict[str, int] = {}
    for ch in "".join(samples).lower():
        if ch.isalpha():
            counts[ch] = counts.get(ch, 0) + 1
    common = {ch: i + 2 for i, ch in enumerate(sorted(counts, key=lambda c: (-counts[c], c))[:LETTERS])}
    codes = (common.get((ch := chr(p)).lower()[:1], OTHER) if not 0xD800 <= p < 0xE000 and chr(p).isalpha() else GAP for p in range(0x110000))
    return np.fromiter(codes, dtype=np.uint16, count=0x110000)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of `codes`; state 0 is the start."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        state, p = len(moves), last
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while p != -1 and c not in moves[p]:
            moves[p][c] = state
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = state
    return moves


def packed_moves(moves: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The transitions in two flat arrays that interleave the states' rows, so only existing ones take room.

    Every state is known by its place, and its move by letter c lies at place + c
    if that slot's letter is c; places differ, so no other state's move can match.
    Returns the slots' letters, the places they lead to, and every state's place.
    """
    place, used, taken = [0] * len(moves), set(), bytearray(4 * width)
    search = [width, width]  # free slots are sought from here, for states with one move and with more
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        letters = sorted(moves[state]) or [0]
        slot = search[len(letters) > 1]
        while True:
            if slot + 2 * width > len(taken):
                taken.extend(bytes(len(taken)))
            slot = taken.find(0, slot)
            at = slot - letters[0]
            if at not in used and not any(taken[at + c] for c in letters):
                break
            slot += 1
        search[len(letters) > 1] = slot
        place[state] = at
        used.add(at)
        for c in moves[state]:
            taken[at + c] = 1
    slots = max(place) + width
    letters, targets = np.full(slots, NO_LETTER, np.uint16), np.zeros(slots, np.int32)
    for state, by in enumerate(moves):
        for c, to in by.items():
            letters[place[state] + c] = c
            targets[place[state] + c] = place[to]
    return letters, targets, np.array(place)


class Parser:
    """The automata of all languages, packed one behind the other: about a megabyte each."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        self.alphabet = make_alphabet([samples[x] for x in self.languages])
        width = int(self.alphabet.max(initial=OTHER)) + 1
        letters, targets, self.starts, bits, offset = [], [], [], [], 0
        # where a new phrase stands after its first letter
        self.restart = np.zeros((len(samples), width), np.int32)
        for k, name in enumerate(self.languages):
            codes = codes_of(samples[name], self.alphabet).tolist()
            moves = suffix_automaton(codes)
            own_letters, own_targets, place = packed_moves(moves, width)
            letters.append(own_letters)
            targets.append(own_targets + np.int32(offset))
            self.starts.append(offset + place[0])
            self.restart[k] = self.starts[-1]
            for c, to in moves[0].items():
                self.restart[k, c] = offset + place[to]
            bits.append(np.log2(max(len(codes), 2)))
            offset += len(own_letters)
        self.letters = np.concatenate(letters) if letters else np.zeros(0, np.uint16)
        self.targets = np.concatenate(targets) if targets else np.zeros(0, np.int32)
        self.bits = np.array(bits)

    def cost(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits each language needs for each text (texts x languages), and the texts' letters."""
        codes = [codes_of(t, self.alphabet) for t in texts]
        letters = np.array([np.count_nonzero(c) for c in codes])
        sizes = np.array([len(c) for c in codes])
        flat = np.concatenate([*codes, np.zeros(BLOCK, np.uint16)])
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(texts)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        at = (np.cumsum(sizes) - sizes)[owner] + nth * BLOCK
        length = np.minimum(sizes[owner] - nth * BLOCK, BLOCK)
        order = np.argsort(-length, kind="stable")
        at, length, owner = at[order], length[order], owner[order]
        active = np.searchsorted(-length, -np.arange(BLOCK), side="left")  # blocks longer than each step
        state = np.tile(np.array(self.starts, np.int32)[:, None], (1, len(at)))
        phrases = np.ones(state.shape, np.int32)
        for step in range(BLOCK):
            n = active[step]
            if not n:
                break
            letter = flat[at[:n] + step]
            slot = state[:, :n] + letter
            goes_on = self.letters[slot] == letter
            phrases[:, :n] += ~goes_on
            state[:, :n] = np.where(goes_on, self.targets[slot], self.restart[:, letter])
        total = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            total[:, k] = np.bincount(owner, phrases[k], len(texts))
        return total * self.bits, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text; the score is how much fewer bits it needs than the next."""
        names, scores = [], []
        first = 0
        while first < len(texts):
            last, room = first, STEP_TEXT
            while last < len(texts) and (last == first or room > 0):
                room -= len(texts[last] or "")
                last += 1
            bits, letters = self.cost([t or "" for t in texts[first:last]])
            for need, n in zip(bits, letters):
                if not n or not len(need):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(need.argmin())
                rest = np.delete(need, best)
                names.append(self.languages[best])
                scores.append(float(1 - need[best] / rest.min()) if len(rest) else 1.0)
            first = last
        return names, scores


def labelled_samples(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, str]:
    """The bounded sample each language is learnt from: passages of distinct texts in the order of their hash."""
    first = Window.partitionBy("lang").orderBy("order")
    passages = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("order"), F.substring(text, 1, PASSAGE).alias("text")
    )
    # ranks by hash let copies of a text share a rank, so they add nothing
    chosen = passages.withColumn("rank", F.dense_rank().over(first)).filter(F.col("rank") <= PASSAGES)
    chosen = chosen.groupBy("lang", "order").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "order").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return {name: " ".join(parts) for name, parts in samples.items()}


def predictor(spark: SparkSession, samples: dict[str, str]):
    """A column function text -> struct<lang, score> that knows the sampled languages."""
    parser = spark.sparkContext.broadcast(Parser(samples))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = parser.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for rows kept from learning, by a checksum of their key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, tables, "documents")
    predict = predictor(spark, labelled_samples(docs.filter(~held_out("doc_id", 5, 0))))
    guessed = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), predict("text").alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def with_a_language(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that have a language; texts without any letter go.

    Without any labelled text there is no language to tell, and every text with a letter stays.
    """
    samples = labelled_samples(docs)
    if not samples:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predict = predictor(spark, samples)
    rows = docs.select(F.struct("*").alias("row"), predict("text").alias("guess"))
    return rows.filter(F.col("guess.lang") != UNKNOWN).select("row.*")
