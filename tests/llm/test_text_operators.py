"""Operators on documents, over small rows made up for the tests: odd values, ties, copies and empty tables."""

import hashlib
import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tierfare.llm import batches, fingerprints, language, mixing, near_copies, perplexity, personal_data, repeats, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# columns whose names the operators use inside
EXTRA = "row string, size long, key string, words string, copies long"


def prose(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnrst") + str(rng.randint(0, 9)) for _ in range(n)]


def odd_rows():
    long = " ".join(prose(1, 30_000))
    body = prose(2, 300)
    near = [*body[:150], "changed", *body[151:]]
    texts = [None, "", " \t\n", "one", "1234 !!", "a" * 50_000, long, " ".join(body), " ".join(near), "  ".join(body), "ünï © 漢字 😀 text"]
    rows = [(i, t, "en" if i % 2 else None, [None, "s1", "s2"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, "no key here", "de", "s1", 11), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*r, "x", 1, "y", "z", 2) for r in odd_rows()], f"{SCHEMA}, {EXTRA}").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def saved(spark, scratch_dir):
    """Writes a frame as the table `documents` and returns its folder."""

    def save(df):
        df.write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir

    return save


def same(a, b):
    assert sorted(map(repr, a)) == sorted(map(repr, b))


JOBS = [
    fingerprints.document_fingerprints, mixing.mixed_documents, personal_data.personal_data, language.document_languages,
    perplexity.document_scores, near_copies.document_classes, tokens.document_tokens, repeats.documents_without_repeats,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_one_row_per_document_and_none_for_an_empty_table(spark, odd, empty, scratch_dir, job):
    odd.write.parquet(f"{scratch_dir}/odd/documents.parquet")
    empty.write.parquet(f"{scratch_dir}/empty/documents.parquet")
    found = job(spark, f"{scratch_dir}/odd").collect()
    same([r.doc_id for r in found], [r[0] for r in odd_rows()])
    assert job(spark, f"{scratch_dir}/empty").count() == 0


def test_fingerprints_follow_the_edited_text(spark, odd, saved):
    found = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, saved(odd.filter("doc_id is not null"))).collect()}
    texts = {r[0]: r[1] or "" for r in odd_rows() if r[0] is not None}
    after = {i: texts[i - 1 if i else max(texts)] for i in texts}
    for i, text in texts.items():
        half = len(text) // 2
        # document 7 stands there twice: its first row is followed by the second
        follows = [after[i], text] if i == 7 else [after[i]]
        edited = [hashlib.sha256((text[: len(text) - half] + f[:half]).encode()).hexdigest() for f in follows]
        assert found[i].n_chars == len(text) and found[i].edited_sha256 in edited
    assert found[7].fingerprint == found[9].fingerprint and found[0].fingerprint == ""


def test_sketches_estimate_and_merge(spark):
    a, b = prose(3, 4000), prose(4, 2000)
    df = spark.createDataFrame([(a, a[:2000] + b, a[:2002], a[1998:])], "a array<string>, b array<string>, p array<string>, q array<string>")
    s = df.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "abpq"])
    row = s.select(
        fingerprints.resemblance(F.col("a"), F.col("b")).alias("r"), fingerprints.containment(F.col("b"), F.col("a")).alias("c"),
        fingerprints.distinct_shingles(F.col("a")).alias("n"), (fingerprints.merged(F.col("p"), F.col("q")) == F.col("a")).alias("m"),
        (fingerprints.from_text(fingerprints.to_text(F.col("a"))) == F.col("a")).alias("t"),
    ).first()
    assert abs(row.r - 1 / 3) < 0.15 and abs(row.c - 0.5) < 0.25 and abs(row.n / 3996 - 1) < 0.3 and row.m and row.t
    parts = s.select(F.explode(F.array("p", "q")).alias("h")).withColumn("g", F.lit(1))
    assert fingerprints.merge_groups(parts, ["g"], "h").first().h == s.first().a


def test_mix_meets_its_targets_and_repeats_itself(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), "en", ["a", "a", "a", "b", "c", None][i % 6], 0) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    sized = df.select("doc_id", "source", F.regexp_count("text", F.lit("w")).cast("long").alias("n"))
    mixed = mixing.mix(sized, mixing.alternating_weights(df), F.col("n"))
    sums = mixed.groupBy("row.source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    total = 0
    for r in sums.collect():
        assert abs(r.taken - r.target) <= 80 and r.target <= 2 * r["size"]
        total += r.target
    assert math.isclose(total, 1.5 * sum(r[1].count("w") for r in rows))
    again = mixing.mix(sized.repartition(7), mixing.alternating_weights(df), F.col("n"))
    same(mixed.select("row.doc_id", "copies").collect(), again.select("row.doc_id", "copies").collect())


# Invented addresses and numbers for the test; the card number only has a right check digit.
PERSONAL = "a.b@x.org, c@d.e_f@g.hi 1.2.3.4.5 300.1.1.1 0010.0.0.255 x 4111 1111 1111 1111 x 4111111111111112 x +49 (30) 1234-567 +1 2"


def test_personal_data_is_found_like_the_plain_patterns_do(spark, saved):
    texts = [PERSONAL, "ü😀 " + PERSONAL, "x" * 100_000 + "@y.zz", "1" * 100_000, "a@b" + ".c" * 20_000, None]
    found = personal_data.personal_data(spark, saved(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)))
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for r in found.collect():
        text = texts[r.doc_id] or ""
        for kind, pattern in plain.items():
            valid = lambda v: kind == "email" or all(int(x) <= 255 for x in v.split("."))
            want = [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text if len(text) < 1000 or kind == "email" and r.doc_id == 4 else "") if valid(m[0])]
            if len(text) < 1000 or r.doc_id == 4 and kind == "email":
                assert [s for s in r.spans.split(",") if s.startswith(kind)] == want
        if r.doc_id < 2:
            assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == (3, 2, 1, 1)


def test_terms_that_disclose_an_entity_are_replaced(spark):
    # a made-up owner whose name stands beside one made-up number in several texts
    texts = [f"{w} call Zanzibor at +49 30 1234567 {w}" for w in ("red", "blue", "green", "grey")] + ["we call at noon"] * 60
    df = spark.createDataFrame([(i, t, "en", "s", 0, "k") for i, t in enumerate(texts)], f"{SCHEMA}, near string")
    clean = {r.doc_id: r.text for r in personal_data.sanitise(df).collect()}
    assert "Zanzibor" not in clean[0] and "1234567" not in clean[0] and "<PHONE>" in clean[0] and "red" in clean[0]
    assert clean[10] == "we call at noon" and len(clean) == len(texts)


def test_disclosing_terms_are_marked_wherever_they_stand(spark, saved):
    # made-up owners and addresses; "Quillfeather" also stands far from its address and in a text without it
    far = " ".join(["we call at noon"] * 30)
    texts = [f"Write to Quillfeather at q@made.example today. {far} QUILLFEATHER, too" + " again" * i for i in range(4)]
    texts += [f"{far} ask Quillfeather", "Brimstonely at b@made.example"] + [f"{far} write to help@made.example today {i}" for i in range(40)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.spans.split(",") for r in personal_data.personal_data(spark, saved(docs)).collect()}
    marked = {i: {texts[i][int(a) : int(b)].lower() for kind, a, b in (s.split(":") for s in spans if s) if kind in ("remove", "generalise")} for i, spans in found.items()}
    assert marked[0] == marked[3] == marked[4] == {"quillfeather"} and len([s for s in found[0] if s[0] in "rg"]) == 2
    assert marked[5] == {"brimstonely"} and all(not marked[i] for i in range(6, 46))
    assert "uill" not in personal_data.sanitise(docs).filter("doc_id = 4").first().text


def test_languages_of_held_out_texts(spark, odd):
    rng = random.Random(5)
    kinds = {"aa": "ka lo mi su ne".split(), "bb": "thr ing est ow ea".split()}
    make = lambda k, n: " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(n))
    parser = language.Parser({k: make(k, 3000) for k in kinds})
    names, scores = parser.predict([make("aa", 5), make("bb", 4000).upper(), "12 !", None, ""])
    assert names == ["aa", "bb", "und", "und", "und"] and all(0 <= s <= 1 for s in scores)
    kept = language.with_a_language(odd.sparkSession, odd)
    assert kept.columns == odd.columns and kept.count() == sum(bool(re.search(r"[^\W\d_]", r[1] or "")) for r in odd_rows())


def test_documents_stay_when_no_language_is_labelled(spark):
    df = spark.createDataFrame([(1, "some words", None), (2, "été", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in language.with_a_language(spark, df).collect()) == [1, 2]


def test_automaton_accepts_exactly_the_substrings():
    codes = [random.Random(6).choice([1, 2, 3]) for _ in range(60)]
    moves = language.suffix_automaton(codes)

    def accepts(part):
        state = 0
        for c in part:
            if c not in moves[state]:
                return False
            state = moves[state][c]
        return True

    inside = {tuple(codes[i:j]) for i in range(60) for j in range(i, 61)}
    tries = [tuple(random.Random(s).choices([1, 2, 3], k=4)) for s in range(200)]
    assert all(map(accepts, inside)) and all(accepts(t) == (t in inside) for t in tries)


def test_phrases_equal_a_plain_greedy_parse():
    rng = random.Random(8)
    samples = {k: "".join(rng.choices(letters, k=400)) for k, letters in (("aa", "abcd "), ("bb", "abxyz "), ("cc", "жзик "))}
    parser = language.Parser(samples)
    texts = ["".join(rng.choices("abcdxyzжq ", k=n)) for n in (1, 7, 60, 300)]

    def phrases(text, sample):
        found, phrase = 1, ""
        for letter in re.sub(" +", " ", text).lstrip():
            if phrase + letter in sample:
                phrase += letter
            else:
                found, phrase = found + 1, letter if letter in sample else ""
        return found

    bits, _ = parser.cost(texts)
    plain = [[phrases(t, re.sub(" +", " ", samples[k]).lstrip()) for k in parser.languages] for t in texts]
    assert (bits / parser.bits).round(6).tolist() == plain


def test_two_hundred_languages_stay_small():
    rng = random.Random(9)
    sample = lambda k: "".join(rng.choices([chr(0x4E00 + 20 * k + i) for i in range(20)] + [" "], k=300))
    parser = language.Parser({f"l{k:03}": sample(k) for k in range(200)})
    assert parser.letters.nbytes + parser.targets.nbytes < 200 * 100_000  # full rows would take 7 MB a language
    assert parser.predict([sample(k) for k in (0, 77, 199)])[0] == ["l000", "l077", "l199"]


def test_tokens_equal_the_plain_merge_and_decode_back(spark, odd):
    encode, decode = tokens.coder(spark)
    rows = odd.select("text", encode("text").alias("ids")).withColumn("back", decode("ids")).collect()
    assert all(bytes(r.back).decode() == (r.text or "") for r in rows)
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = tokens.Vocabulary(open(f"{__import__('os').environ['TOKENIZER_DIR']}/{tokens.RANK_FILE}", "rb").read())
    plain = tiktoken.Encoding("plain", pat_str=tokens.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    assert all(r.ids == plain.encode_ordinary(r.text or "") for r in rows)


def test_every_text_is_encoded_once(spark, sf0001):
    plan = tokens.document_tokens(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("(coalesce(text") == 1


def test_parts_of_texts_split_as_the_whole(monkeypatch):
    """Texts made up of white space, signs and letters that meet in every way."""
    vocabulary = tokens.Vocabulary(open(f"{__import__('os').environ['TOKENIZER_DIR']}/{tokens.RANK_FILE}", "rb").read())
    rng = random.Random(4)
    signs = [*"  \n\n\t\r'.,(09astlvB\u00df\u00a0\u3000\u0301\u85cf\u201c\x1c\U0001f600", "'s", "'re", " the"]
    texts = ["", None, " ", "x" * 300] + ["".join(rng.choices(signs, k=rng.randrange(30))) for _ in range(3000)]
    plain = [[i for piece in vocabulary.split(t or "") for i in tokens.merge(piece.encode(), vocabulary.ranks)] for t in texts]
    for size in (tokens.SLICE_BYTES, 40):
        monkeypatch.setattr(tokens, "SLICE_BYTES", size)
        found = vocabulary.encode(tokens.pa.array(texts))
        assert found.to_pylist() == plain
        assert [b.decode() for b in vocabulary.decode(found).to_pylist()] == [t or "" for t in texts]


def test_scores_sum_to_one_and_unseen_words_share(spark):
    df = spark.createDataFrame([("a b a b c",), ("a b d",), ("c a B",)], "text string")
    model = perplexity.train(df)
    known = perplexity.WordIds()
    chances = []
    for word in ["a", "b", "c", "d", "unseen"]:
        ids, _ = perplexity.token_ids([f"a {word}"], known)
        two = model.score(ids[:2], perplexity.np.array([2]))[2][0] - model.score(ids[:1], perplexity.np.array([1]))[2][0]
        chances.append(10**two)
    ids, _ = perplexity.token_ids(["a"], known)
    end = 10 ** (model.score(ids, perplexity.np.array([2]))[2][0] - model.score(ids[:1], perplexity.np.array([1]))[2][0])
    assert math.isclose(sum(chances) + end, 1, rel_tol=1e-9) and chances[1] > chances[0]


def test_scores_equal_plain_counting_and_need_every_file(spark):
    texts = ["a b a b c", "a b d", "c a B", None, "a b e"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    model = perplexity.train(df)
    words = [[*(t or "").lower().split(), "</s>"] for t in texts]
    counts = Counter(w for t in words for w in t)
    pairs = Counter(p for t in words for p in zip(["<s>", *t], t))

    def taken(values):
        n = [sum(v == k for v in values) for k in (1, 2, 3, 4)]
        return perplexity.discounts(perplexity.np.array(n))

    kinds = Counter(w for _, w in pairs)
    low, high = taken(kinds.values()), taken(pairs.values())
    free = sum(min(n, low[min(n, 3)]) for n in kinds.values()) / len(pairs)

    def chance(left, word):
        single = max(kinds[word] - low[min(kinds[word], 3)], 0) / len(pairs) + free / (len(kinds) + 1)
        after = [n for (first, _), n in pairs.items() if first == left]
        n = pairs[left, word]
        return (max(n - high[min(n, 3)], 0) + sum(high[min(k, 3)] for k in after) * single) / sum(after) if after else single

    asked = ["a b c", "new words a", None]
    found = [r.s for r in spark.createDataFrame([(t,) for t in asked], "text string").select(perplexity.scorer(model)("text").alias("s")).collect()]
    for text, row in zip(asked, found):
        tokens_of = [*(text or "").split(), "</s>"]
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens_of)
        score = sum(math.log10(chance(a, w)) for a, w in zip(["<s>", *tokens_of], tokens_of))
        assert (row.n_tokens, row.n_known) == (len(tokens_of), sum(w in counts for w in tokens_of))
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)
    elsewhere = replace(model, folder="/nowhere")
    with pytest.raises(FileNotFoundError):
        elsewhere.score(perplexity.token_ids(["a"], perplexity.WordIds())[0], perplexity.np.array([2]))


def test_every_word_pair_has_a_key_of_its_own():
    np = perplexity.np
    left, right = np.divmod(np.arange(1_000_000, dtype=np.uint64), np.uint64(1000))
    ids = np.random.default_rng(15).integers(3, 1 << perplexity.ID_BITS, 1000, dtype=np.uint64)
    assert len(np.unique(perplexity.pair_keys(ids[left], ids[right]))) == len(left)


def test_near_copies_share_a_class(spark, odd):
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(odd).filter("doc_id is not null").collect()}
    assert found[7] == found[8] == found[9] == 7 and found[0] == found[1] == found[2] == 0 and found[6] == 6
    kept = near_copies.one_of_each(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 3, 4, 5, 6, 7, 10]


def test_copies_that_only_resemble_their_original_share_its_class(spark):
    body, rng = prose(12, 400), random.Random(13)
    copies = []
    for i in range(60):
        copy = list(body)
        for place in rng.sample(range(5, 395, 10), 6):
            copy[place] = f"edit{i}"
        copies.append(" ".join(copy))
    original = " ".join(body)
    alike = lambda a, b: near_copies.similarity(a.encode(), b.encode()) >= near_copies.SIMILARITY
    assert all(alike(original, c) for c in copies) and not alike(copies[0], copies[1])
    df = spark.createDataFrame(list(enumerate([*copies, original])), "doc_id long, text string")
    assert {(r.class_id, r.class_size) for r in near_copies.near_copy_classes(df).collect()} == {(0, 61)}


def test_different_texts_without_a_key_or_with_the_same_all_stay(spark):
    texts = [" ".join(prose(i, 40)) for i in range(20, 24)]
    rows = [*zip([None, None, 5, 5], texts), (None, texts[0]), (5, texts[2])]
    kept = near_copies.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    same([tuple(r) for r in kept], rows[:4])


def test_alignment_keeps_the_order_in_mind():
    body = prose(8, 400)
    text = lambda w: " ".join(w).encode()
    assert near_copies.similarity(text(body), text(body[:200] + ["new"] + body[200:])) > 0.97
    assert near_copies.similarity(text(body), text(body[200:] + body[:200])) < 0.8
    assert near_copies.similarity(text(body), text(prose(9, 400))) == 0
    assert near_copies.similarity(b"one two", b"one three") == 0


def test_repeats_equal_brute_force(spark):
    rng, shared = random.Random(10), prose(11, 60)
    texts = [prose(i, 50) + shared[rng.randint(0, 20) :][: rng.randint(15, 40)] + prose(-i, 30) for i in range(1, 30)] + [shared * 3]
    df = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    first = {}
    for i, t in enumerate(texts):
        for s in range(len(t) - 19):
            first.setdefault(tuple(t[s : s + 20]), (i, s))
    for r in repeats.without_repeats(df).collect():
        t = texts[r.doc_id]
        gone = {s + k for s in range(len(t) - 19) if first[tuple(t[s : s + 20])] != (r.doc_id, s) for k in range(20)}
        assert r.kept == " ".join(w for k, w in enumerate(t) if k not in gone) and (r.n_words, r.n_removed) == (len(t), len(gone))


def test_repeats_of_rows_without_a_key_or_with_the_same(spark):
    shared, own = prose(14, 30), [prose(i, 40) for i in range(30, 37)]
    with_shared = [" ".join(own[i] + shared) for i in range(4)]
    rows = [*zip([None, None, 7, 7], with_shared), (None, " ".join(own[4] * 2)), (None, " ".join(own[5] + own[0][:5])), *[(8, " ".join(own[6]))] * 3]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    # the shared passage stays in one of the rows without a key, which come first
    kept = sorted(r.kept for r in found)
    whole = [t for t in with_shared if t in kept]
    assert len(whole) == 1 and whole[0] in with_shared[:2]
    rest = [" ".join(own[i]) for i in range(4) if with_shared[i] != whole[0]]
    assert kept == sorted([*whole, *rest, " ".join(own[4]), rows[5][1], " ".join(own[6]), "", ""])
    assert all(r.n_words - r.n_removed == len(r.kept.split()) for r in found)


def kept_share(a, b):
    """Share of all five-word shingles that the best alignment of two word lists keeps, by trying all of them."""
    def grams(words):
        seen = Counter()
        found = []
        for i in range(len(words) - 4):
            gram = tuple(words[i : i + 5])
            seen[gram] += 1
            found.append((gram, seen[gram]))
        return found

    first, second = grams(a), grams(b)
    row = [0] * (len(second) + 1)
    for x in first:
        before = row
        row = [0]
        for j, y in enumerate(second):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1] / (len(first) + len(second) - row[-1])


def test_links_within_a_large_class_are_read_once(spark, monkeypatch):
    rng = random.Random(5)
    pairs = {tuple(rng.sample(range(100), 2)) for _ in range(3000)}
    links = {(min(p), max(p)) for p in pairs} | {(200, 201), (201, 202)}
    kept, keep = [], near_copies.keep
    monkeypatch.setattr(near_copies, "keep", lambda df: kept.append(keep(df)) or kept[-1])
    found = {r.node: r["class"] for r in near_copies.components(spark.createDataFrame(list(links), "a long, b long")).collect()}
    assert found == {n: 0 for n in range(100)} | {n: 200 for n in (200, 201, 202)}
    assert sum(df.count() for df in kept) < 1.5 * len(links)


def test_near_copy_classes_equal_those_of_all_pairs(spark):
    # made-up texts: edited copies of one text, some too far from all others, and unlike texts around a common passage
    rng = random.Random(5)
    base, passage = prose(11, 90), prose(12, 40)
    texts = []
    for i in range(36):
        words = list(base)
        for _ in range(i % 6):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1, 1])] = [f"new{rng.randrange(10**6)}"]
        texts.append(words)
    texts += [[*prose(100 + i, 25), *passage, *prose(200 + i, 25)] for i in range(12)]
    group = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j in range(i):
            if kept_share(a, texts[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert [found[i] for i in range(len(texts))] == group and 15 < len(set(group)) < 40


def test_rare_shingles_are_ranked_by_one_worker_for_each_task(spark):
    texts = spark.createDataFrame([(1, " ".join(prose(1, 40))), (2, "one"), (3, "")], "node long, text string")
    found = near_copies.rare_shingles(texts)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    # 36 shingles, of which a similar text shares 29 at least
    assert sorted((r.node, r["size"], r.place) for r in found.collect()) == [*((1, 36, i) for i in range(8)), (2, 1, 0)]


def test_texts_are_compared_in_small_batches(spark, odd, monkeypatch):
    used, classes = [], near_copies.classes_of_texts
    setting = lambda: spark.conf.get(batches.BATCH_SETTING, None)
    monkeypatch.setattr(near_copies, "classes_of_texts", lambda texts: used.append(setting()) or classes(texts))
    before = setting()
    near_copies.one_of_each(odd)
    assert used == [str(batches.BATCH_BYTES)] and setting() == before
