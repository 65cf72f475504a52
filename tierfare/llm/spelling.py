"""Group spelling variants: words that differ by one letter from a far more frequent one.

Near words are found by asymmetric q-chunks.  One word is cut into two disjoint
chunks; an edit of one letter leaves one of them whole, at its own place or
moved by one.  The other word gives its grams at all those places, for each
length that the first may have.  As many words share a chunk such as an ending,
each key also holds the half of the other chunk that the edit spares.  Words
that meet on a key are compared letter by letter.

A word has only so many spellings at a distance of one, so near words never pile
up on one row; a word that fills the corpus is one row once counted.

Defined cases: null and empty texts have no words; only A to Z are lower-cased;
equal counts are decided by code-point order; a word without near words, or
whose near words are not frequent enough, has no form and is its own root.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierfare.llm.kept import keep
from tierfare.llm.text import whole

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = 4  # halves of the two chunks


def letter_runs(text: Column | str, least: int = 1) -> Column:
    """Maximal runs of at least `least` letters in a text, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(whole(text), UPPER, LOWER), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))


def count_words(words: DataFrame, word: str, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): distinct words that are long and frequent enough."""
    counts = words.filter(F.char_length(word) >= least_letters).groupBy(F.col(word).alias("word"))
    return counts.agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def _keys(word: Column, length: Column) -> list[Column]:
    """For each part of a word of `length` letters: hash of what stands before and after it.

    `word` may be one letter longer or shorter, and then gives the grams where
    those letters would stand after an edit within the part.
    """
    cuts = [F.floor(length * i / PARTS).cast("int") for i in range(PARTS + 1)]
    own = F.char_length(word)
    keys = []
    for i in range(PARTS):
        after = length - cuts[i + 1]
        before = F.substring(word, F.lit(1), cuts[i])
        keys.append(F.xxhash64(length, F.lit(i), before, F.substring(word, own - after + 1, after)))
    return keys


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs one edit apart, in both directions; a pair may come repeatedly."""
    word, length = F.col("word"), F.char_length("word")
    chunks = counts.select("word", "n", F.explode(F.array(*_keys(word, length))).alias("key"))
    places = [k for shift in (-1, 0, 1) for k in _keys(word, length + shift)]
    grams = counts.select(word.alias("near"), F.col("n").alias("near_n"), F.explode(F.array(*places)).alias("key"))
    one_edit = F.levenshtein("word", "near", 1) == 1
    return chunks.join(grams, (chunks["key"] == grams["key"]) & one_edit).select("word", "n", "near", "near_n")


def _roots(forms: DataFrame, ratio: int, least_count: int) -> DataFrame:
    """(word, root) for words with a form: each round doubles how many forms have been followed."""
    links = keep(forms.filter("form is not null").select("word", F.col("form").alias("root")))
    top = forms.agg(F.max("form_n")).first()[0] or least_count
    # each form is `ratio` times as frequent as the word, which limits the length of a chain
    steps = max(1, math.ceil(math.log(max(top / least_count, 1), ratio)) + 1)
    for _ in range(math.ceil(math.log2(steps))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = keep(links.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return links


def variant_forms(words: DataFrame, word: str, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per counted word: (word, form, root, n, n_near, form_n).

    `words` has one row per occurrence.  The form is the most frequent near word,
    if it is at least `ratio` times (2 or more) as frequent; the root ends the chain of forms.
    """
    counts = keep(count_words(words, word, least_letters, least_count))
    best = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))
    near = near_words(counts).groupBy("word").agg(F.collect_set(best).alias("near"))
    first = F.array_min("near")
    frequent = -first["less"] >= ratio * F.col("n")
    forms = keep(
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce(F.size("near"), F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, first["word"]).alias("form"),
            F.when(frequent, -first["less"]).alias("form_n"),
        )
    )
    roots = _roots(forms, ratio, least_count)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
