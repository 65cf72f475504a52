"""Exact copies, spelling variants and hard negatives against brute force, over small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierfare.llm import exact_copies, spelling
from tierfare.llm.hard_negatives import Index, best_below, best_matches, hard_negatives

SCHEMA = "doc_id long, text string, row string, block long, size int, sha string, word string"


def document_rows():
    many = ["the same text everywhere"] * 40
    texts = [None, "", " ", " \t\n", "a b", "a  b", "a\tb", "a b", "é" * 30_000, "é" * 30_000, *many, *[f"single {i}" for i in range(200)]]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(None, "a b"), (None, "only without a key"), (None, "only without a key"), (3, "twice"), (3, "twice")]
    random.Random(1).shuffle(rows)
    return rows


def normal(text):
    return re.sub(r"[ \t-\r]+", " ", text or "")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*r, "x", 1, 2, "y", "z") for r in document_rows()], SCHEMA).repartition(4)


def test_copy_groups_equal_grouping_by_text(documents):
    groups = defaultdict(list)
    for key, text in document_rows():
        groups[hashlib.sha256(normal(text).encode()).hexdigest()].append(key)
    found = defaultdict(list)
    for r in exact_copies.copy_groups(documents, "doc_id", "text").collect():
        found[r.sha256].append(r)
    assert set(found) == set(groups)
    for sha, keys in groups.items():
        named = [k for k in keys if k is not None]
        assert sorted(map(str, keys)) == sorted(str(r.doc_id) for r in found[sha])
        assert {(r.keep_id, r.group_size) for r in found[sha]} == {(min(named) if named else None, len(keys))}
        kept = [r for r in found[sha] if r.kept]
        assert len(kept) == 1 and kept[0].doc_id == kept[0].keep_id


def test_one_row_of_each_text_stays_with_its_columns(documents):
    kept = exact_copies.one_of_equal_texts(documents, "doc_id", "text")
    assert kept.columns == documents.columns
    assert sorted(normal(r.text) for r in kept.collect()) == sorted({normal(t) for _, t in document_rows()})


def test_filter_lets_single_texts_pass(spark):
    rows = spark.range(20_000).select(F.col("id").alias("n"), F.sha2((F.col("id") % 19_000).cast("string"), 256).alias("value"))
    flagged = exact_copies.with_repeat_flag(rows, "value", "repeats")
    assert flagged.filter("not repeats and (n < 1000 or n >= 19000)").count() == 0
    assert flagged.filter("repeats").count() < 2_000 + 1_000


def test_copies_of_an_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_copies.copy_groups(empty, "doc_id", "text").count() == 0
    assert exact_copies.one_of_equal_texts(empty, "doc_id", "text").count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_letter_runs(spark):
    texts = [(None,), ("",), ("Ünder_ÀB1cd éÿ x",), ("ab" * 20_000,)]
    rows = spark.createDataFrame(texts, "text string").select(spelling.letter_runs("text", 2).alias("w")).collect()
    assert [r.w for r in rows] == [[], [], ["Ünder", "Àb", "cd", "éÿ"], ["ab" * 20_000]]


@pytest.mark.parametrize("least_letters", [3, 6])
def test_forms_equal_comparing_all_words(spark, least_letters):
    rng = random.Random(least_letters)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(least_letters, 9))) for _ in range(60)]
    counts = Counter({w: rng.choice([5, 6, 30, 150, 750]) for w in base})
    for word in base:  # words with an edit at any place
        at, letter = rng.randrange(len(word) + 1), rng.choice("abé")
        counts[rng.choice([word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :], word[:at] + word[at + 1 :]])] += 5
    counts |= {"toorare": 4, "x" * 3000: 5, "x" * 3001: 25, "mistakes": 5, "mistake": 30, "mistak": 200, "mistac": 1000}
    table = spark.createDataFrame(list(counts.items()), "word string, n int").select("word", F.explode(F.sequence(F.lit(1), "n")))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= least_letters}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    wanted = {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(root(w) != form[w] for w in form)
    assert {tuple(r) for r in spelling.variant_forms(table, "word", least_letters).collect()} == wanted


def test_no_words_no_forms(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string"), "word").count() == 0


def vector_rows(seed=3, n=300, width=20):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-60, 60, (4, width))
    labels = rng.choice(4, n, p=[0.7, 0.1, 0.1, 0.1])
    vectors = centres[(labels + (rng.random(n) < 0.3)) % 4] + rng.integers(-25, 25, (n, width))
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    rows += [(n + i, *rows[i][1:]) for i in range(0, 40, 4)]  # copies tie
    return rows


def all_pairs(rows, step, positives=5, negatives=3):
    """Every anchor compared with every row."""
    found = set()
    for a, label, v in rows:
        if a is None or label is None or not v or None in v or a % step:
            continue
        others = [(-int(np.dot(v, w)), i, m) for i, m, w in rows if i is not None and i != a and m is not None and w and None not in w and len(w) == len(v)]
        others.sort()
        for p, positive, _ in [o for o in others if o[2] == label][:positives]:
            inside = [(i, -s) for s, i, m in others if m != label and 50 * -p <= 100 * -s <= 95 * -p][:negatives]
            found |= {(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(inside)}
    return found


def test_hard_negatives_equal_all_pairs(spark, monkeypatch):
    from tierfare.llm import hard_negatives as module

    rows = vector_rows()
    # made up for the test: rows that take no part, another length, nothing but zeros, a label of its own
    rows += [(None, 1, rows[0][2]), (1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * 20), (1030, 1, [])]
    rows += [(1040, 1, [3, 4]), (1050, 1, [4, 4]), (1060, 2, [2, 3]), (1070, 1, [0] * 20), (1080, 99, rows[1][2])]
    table = spark.createDataFrame([(*r, 0, "x") for r in rows], "id long, label int, vector array<int>, block int, anchors string")
    monkeypatch.setattr(module, "BLOCK_ROWS", 60)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 10)
    found = hard_negatives(table.repartition(3), "id", "label", "vector", F.col("id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, 10)
    assert found.count() > 100
    assert hard_negatives(table.limit(0), "id", "label", "vector", F.col("id") % 10 == 0).count() == 0


@pytest.mark.parametrize("width", [1, 8, 13])
def test_threshold_search_loses_no_row(width):
    rng = np.random.default_rng(width)
    rows = rng.integers(-9, 9, (80, width)).astype(float) * (rng.random((80, width)) < 0.4)
    queries = rng.integers(-9, 9, (7, width)).astype(float)
    scores = queries @ rows.T
    for least in (np.full(7, -np.inf), np.zeros(7), np.quantile(scores, 0.9, axis=1), scores.max(1)):
        query, row, score = Index(rows).reaching(queries, least)
        assert set(zip(query, row)) == set(zip(*np.nonzero(scores >= least[:, None])))
        assert (score == scores[query, row]).all()


def test_windows_fill_up_or_take_all():
    rows, ids = np.array([[10.0], [9.0], [5.0], [1.0]]), np.arange(4)
    assert best_matches(Index(rows), ids, np.array([[2.0]]), np.array([0]), 9) == [[(1, 18.0), (2, 10.0), (3, 2.0)]]
    low, none = best_below(Index(rows), ids, np.array([[1.0], [1.0]]), [np.array([10.0]), np.array([-4.0])], 50, 95, 3)
    assert (low, none) == ([[(1, 9.0), (2, 5.0)]], [[]])
