"""Pages, vectors and the whole pipeline, over small rows made up for the tests."""

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tierfare.llm import main_text, neighbours

# A made-up page with most of what surrounds an article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A title</h1><p>First &amp; <b>bold</b>
 text&nbsp;here.<p>Second paragraph, quite a bit longer than the first one.</p><div class="ad">Buy now.</div><script>var a = "</p>";</script>
<p>Third.</p><section class="comments"><h2>Comments</h2><div class="comment"><p>Nice article, thank you for it.</p></div></section></article>
<aside class="sidebar"><h3>Related</h3><p>Other things to read.</p></aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page(spark, scratch_dir):
    pages = [(1, "u", PAGE), (2, "u", None), (3, None, ""), (4, "u", "<p>cut in a tag <a hre"), (5, "u", "<nav><a href=/>Home</a></nav>"), (5, "u", "<<<>>>&#xZ;")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    found = main_text.page_texts(spark, scratch_dir).collect()
    texts = {r.page_id: r.text for r in found}
    assert texts[1] == "A title\n\nFirst & bold text here.\n\nSecond paragraph, quite a bit longer than the first one.\n\nThird."
    assert texts[2] == texts[3] == "" and len(found) == 6 and all(r.n_chars == len(r.text) for r in found)


def test_blocks_after_an_open_head_and_closed_drawings():
    texts = lambda html: [text for text, _ in main_text.blocks(html)]
    assert texts("<head><meta charset=x><title>T</title><style>p{}</style><body><p>One<p>Two") == ["One", "Two"]
    assert texts("<head><title>T</title><p>One") == texts("<head><title>T</title>One") == ["One"]
    assert texts('<div><svg/><p>One</p><svg a="b=c" /><p>Two</p></div>') == ["One", "Two"]
    assert texts("<div><svg><text>no</text></svg><p>One</p></div>") == ["One"]


def test_only_hidden_elements_are_hidden():
    texts = lambda html: [text for text, _ in main_text.blocks(html)]
    assert texts('<p title="The hidden cost of it">One</p><article class="post hidden sm:block"><p>Two</p></article>') == ["One", "Two"]
    assert texts("<p hidden>no</p><p hidden=''>no</p><p class=a HIDDEN>no</p><p style='color:red; display: none'>no</p><p>One</p>") == ["One"]
    assert texts("<p>Take <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> here.</p>") == ["Take x=2 here."]


def test_best_labelling_equals_trying_all():
    field = main_text.Field(np.random.default_rng(1).normal(size=len(main_text.FEATURES)), np.array([[0.7, -0.4], [-0.9, 0.5]]))
    rng = random.Random(2)
    for n in range(1, 9):
        page = [rng.getrandbits(len(main_text.FEATURES)) for _ in range(n)]
        speaks = [sum(w for i, w in enumerate(field.weights) if f >> i & 1) for f in page]

        def worth(labels):
            return sum(s for s, label in zip(speaks, labels) if label) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

        assert tuple(field.labels(page)) == max(itertools.product((0, 1), repeat=n), key=worth)


def test_labelling_of_held_out_pages():
    field = main_text.train(main_text.labelled_pages())
    pages = main_text.labelled_pages(100, seed=99)
    right = [label == guess for page in pages for (_, label), guess in zip(page, field.labels([f for f, _ in page]))]
    assert 0 < sum(label for page in pages for _, label in page) < len(right) and np.mean(right) > 0.98


def test_nearest_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=8) + 3 * np.eye(8)[i % 8]).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 2100)]  # a third of the rows are copies
    odd = [(3000, None), (3020, [0.0] * 8), (3040, [float("nan")] * 8), (3060, [None, *[1.0] * 7]), (None, rows[1][1]), (3080, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>").withColumn("leaf", F.lit(1))
    found = {}
    for r in neighbours.nearest(df, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), "vec_id", "v", 20).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    ids, v = np.array([i for i, _ in rows]), np.array([x for _, x in rows])
    hit = 0
    for q in ids[ids % 20 == 0]:
        near = v @ v[q]
        near[q] = -np.inf
        true = ids[np.lexsort((ids, -near.round(9)))[:20]]
        got = sorted(found[q])
        assert [r for r, _, _ in got] == list(range(1, 21)) and all(abs(s - near[i]) < 1e-9 for _, i, s in got)
        hit += len(set(true) & {i for _, i, _ in got})
    assert len(found) == 105 and hit / (20 * len(found)) >= 0.9
    few = df.filter("vec_id in (0, 1, 2)")
    assert neighbours.nearest(few, F.lit(True), "vec_id", "v", 20).count() == 6
    assert neighbours.nearest(df.limit(0), F.lit(True), "vec_id", "v", 20).count() == 0


def test_pipeline_on_odd_rows(spark, scratch_dir):
    import corpus_pipeline

    rng = random.Random(1)
    make = lambda: " ".join(rng.choice("ab") + rng.choice("cdefg") * rng.randint(1, 3) + str(rng.randint(0, 99)) for _ in range(60))
    body = make()
    rows = [(i, make(), "en", "s" + str(i % 3), 0, "x") for i in range(30)]
    rows += [(40, None, None, None, None, None), (41, "", "en", None, 0, "x"), (42, body, "en", "s1", 0, "x"), (42, body, "en", "s1", 0, "x"), (43, body + " more", None, "s1", 0, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{scratch_dir}/documents.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(30), 42]
    done = corpus_pipeline.run(spark, scratch_dir)
    assert "token_ids" in done.columns and 30 <= done.count() <= 62


def test_vectors_of_another_length_remove_only_themselves(spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(1, 41)]
    df = spark.createDataFrame([(0, [5.0, 5.0]), *rows], "vec_id long, v array<double>")
    found = neighbours.nearest(df, F.col("vec_id") % 20 == 0, "vec_id", "v", 45).collect()
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, i) for q in (20, 40) for i in range(1, 40)]


def test_long_texts_reach_the_workers_in_small_batches(spark, scratch_dir, monkeypatch):
    """The documents are made up: 3,000 texts of 10,000 letters."""
    import corpus_pipeline

    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10_000).alias("text")).coalesce(1)
    rows.write.parquet(f"{scratch_dir}/documents.parquet")
    setting = corpus_pipeline.BATCH_SETTING
    before = spark.conf.get(setting, None)

    @F.arrow_udf("long")
    def together(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("rows", lambda spark, docs, tables: docs.select(together("text").alias("n")))])
    done = corpus_pipeline.run(spark, scratch_dir).agg(F.count("n"), F.max("n")).first()
    assert done[0] == 3000 and done[1] * 10_000 <= corpus_pipeline.BATCH_BYTES + 20_000
    assert spark.conf.get(setting, None) == before


def test_a_stage_by_itself_asks_for_small_batches_too(spark):
    import corpus_pipeline

    docs = spark.createDataFrame([(1, "some text", "en")], "doc_id long, text string, lang string")
    setting, before = corpus_pipeline.BATCH_SETTING, spark.conf.get(corpus_pipeline.BATCH_SETTING, None)
    try:
        for own, then in ((None, str(corpus_pipeline.BATCH_BYTES)), ("5000", "5000")):
            for stage in (corpus_pipeline.identify_language, corpus_pipeline.encode_tokens):
                spark.conf.unset(setting) if own is None else spark.conf.set(setting, own)
                stage(spark, docs, "")
                assert spark.conf.get(setting) == then
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
