"""Find and sanitise personal data by what terms disclose.

Addresses, card and phone numbers are protected entities, found by pattern.
Removing them is not enough where other words still tell whom they belong to, so
the corpus is asked how much.  For a term t that stands near an entity e, n(e,t)
documents show both together and n(t) hold t at all; n(e,t) / (n(t) + 1) estimates
how often someone who knows t would guess e rightly.  The added document keeps a
term seen only once from counting as certain.  A term discloses e if that guess
is right every second time (GUESSED) and tells most of e's own information
log2(N / n(e)), so words beside an address that stands everywhere are harmless.
It must also stand beside e in a fair share of e's documents (COMPANY): what does
so only now and then is there by chance.
Such terms are replaced by their kind of word, and dropped where the guess is
better still (CERTAIN), wherever in the corpus they stand.

Everything is built from DataFrame functions.  The work is linear in the text
and in the entities found: terms are only paired with the entities within REACH
characters of them.

Defined cases: null texts count as empty and have no spans; overlapping spans
are sanitised as one; repeated rows count as documents of their own and get the
same spans; in a corpus without entities the texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierfare.llm.text import spans, whole
from tierfare.sources.tables import checked_broadcast, read_table

# Each pattern starts only where a longer run of its first characters cannot, and never gives
# back what it took, so the matches are the plain pattern's but long runs take linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
TERM = r"[\p{L}\p{N}]+"
REACH = 80
GUESSED = 0.5
COMPANY = 0.5
CERTAIN = 0.7
TOLD = 0.6  # share of the entity's own information
BROADCAST_ROWS = 200_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True when the card number's check digit is right."""
    plain = F.reverse(digits)
    doubled = F.translate(plain, "0123456789", "0246813579")
    digit = lambda i: F.substring(F.when(i % 2 == 1, doubled).otherwise(plain), i + 1, F.lit(1)).cast("int")
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + digit(i)) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(_digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def with_entities(docs: DataFrame, text: str, into: str) -> DataFrame:
    """Add the protected entities: array<struct<kind, start, end, entity>>, by kind and start."""
    # plain substring tests spare most texts the patterns that cannot match
    needs = {"email": F.instr(text, "@") > 0, "phone": F.instr(text, "+") > 0}
    none = F.array().cast("array<string>")
    matches = {
        f"_{kind}": F.when(needs.get(kind, F.lit(True)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        for kind, pattern in PATTERNS.items()
    }
    found = docs.withColumns(matches)

    def of(kind: str) -> Column:
        placed = spans(F.col(text), F.col(f"_{kind}"), PATTERNS[kind])
        valid = F.filter(placed, lambda s: VALID[kind](s["value"]))
        return F.transform(
            valid,
            lambda s: F.struct(
                F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.xxhash64(F.lit(kind), F.lower(s["value"])).alias("entity"),
            ),
        )

    return found.withColumn(into, F.concat(*[of(kind) for kind in PATTERNS])).drop(*matches)


def _near(text: str, entities: str) -> Column:
    """Terms beside each entity: array<struct<entity, term, start, end>>; words cut by the reach are left out."""

    def terms(at: Column, end: Column) -> Column:
        piece = F.substring(text, at + 1, end - at)
        found = spans(piece, F.regexp_extract_all(piece, F.lit(TERM), F.lit(0)), TERM)
        return F.transform(
            found, lambda s: F.struct(F.lower(s["value"]).alias("term"), (s["start"] + at).alias("start"), (s["end"] + at).alias("end"))
        )

    def around(e: Column) -> Column:
        first, last = F.greatest(e["start"] - REACH, F.lit(0)), F.least(e["end"] + REACH, F.char_length(text))
        inner = lambda t: ((t["start"] > first) | (first == 0)) & ((t["end"] < last) | (last == F.char_length(text)))
        free = lambda t: ~F.exists(entities, lambda o: (o["start"] < t["end"]) & (t["start"] < o["end"]))
        both = F.filter(F.concat(terms(first, e["start"]), terms(e["end"], last)), lambda t: inner(t) & free(t))
        return F.transform(
            both, lambda t: F.struct(e["entity"].alias("entity"), t["term"].alias("term"), t["start"].alias("start"), t["end"].alias("end"))
        )

    return F.flatten(F.transform(entities, around))


def _terms_of(text: str) -> Column:
    """The distinct terms of a text."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), "")


def disclosing_terms(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(term, kind) for terms that tell too much of an entity beside them.

    `found` has (entities, near), `texts` the column `text` of the whole corpus.
    """
    total = found.count()
    pairs = F.array_distinct(F.transform("near", lambda n: F.struct(n["entity"].alias("entity"), n["term"].alias("term"))))
    together = found.select(F.explode(pairs).alias("n")).groupBy("n.entity", "n.term").agg(F.count(F.lit(1)).alias("n_both"))
    holders = found.select(F.explode(F.array_distinct("entities.entity")).alias("entity"))
    holders = holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    known = texts.select(F.explode(_terms_of("text")).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    guess = F.col("n_both") / (F.col("n_term") + 1)
    scored = together.join(holders, "entity").join(known, "term").withColumn("guess", guess).filter(F.col("guess") >= GUESSED)
    own = F.log2(total / F.col("n_entity"))
    scored = scored.filter(F.col("n_both") >= COMPANY * F.col("n_entity"))
    scored = scored.filter((own > 0) & (F.log2(F.col("guess")) + own >= TOLD * own))
    kind = F.when(F.max("guess") >= CERTAIN, "remove").otherwise("generalise")
    return scored.groupBy("term").agg(kind.alias("kind"))


def _places_of_terms(texts: DataFrame, telling: DataFrame) -> DataFrame:
    """(_doc, terms): where the disclosing terms stand in the texts that hold any."""
    held = texts.select("_doc", F.explode(_terms_of("text")).alias("term"))
    held = held.join(checked_broadcast(telling, BROADCAST_ROWS), "term")
    held = held.groupBy("_doc").agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("kinds"))
    rows = texts.join(checked_broadcast(held, BROADCAST_ROWS), "_doc")
    # terms are letters and digits, so they can stand in a pattern as they are
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys("kinds"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    rows = rows.withColumn("pattern", pattern)
    placed = spans(F.col("text"), F.regexp_extract_all("text", F.col("pattern"), F.lit(0)), F.col("pattern"))
    named = F.transform(placed, lambda s: F.struct(F.col("kinds")[F.lower(s["value"])].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    terms = F.array_sort(F.filter(named, lambda s: s["kind"].isNotNull()))
    return rows.select("_doc", terms.alias("terms")).groupBy("_doc").agg(F.first("terms").alias("terms"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (`key`, _doc, entities, terms).

    `entities` holds the protected entities and `terms` the disclosing terms, each as
    array<struct<kind, start, end, ...>> in code points.  `_doc` tells rows with equal keys apart.
    """
    rows = docs.select(F.col(key).alias(key), whole(text).alias("text"))
    rows = rows.withColumn("_doc", F.xxhash64(key, "text"))
    scanned = with_entities(rows, "text", "entities")
    nothing = F.array().cast("array<struct<entity:bigint,term:string,start:int,end:int>>")
    near = F.when(F.size("entities") > 0, _near("text", "entities")).otherwise(nothing)
    # the texts are scanned once; what was found is small and read several times
    found = scanned.select(key, "_doc", "entities", near.alias("near")).checkpoint()
    added = _places_of_terms(rows.select("_doc", "text"), disclosing_terms(found, rows).checkpoint())
    free = lambda t: ~F.exists("entities", lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"]))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.drop("near").join(added, "_doc", "left").withColumn("terms", F.coalesce(F.filter("terms", free), empty))


def sanitise(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with entities and disclosing terms replaced or removed in their text."""
    found = find_personal_data(docs, key, text).filter((F.size("entities") > 0) | (F.size("terms") > 0))
    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    marks = F.sort_array(F.concat(F.transform("entities", place), F.transform("terms", place)))
    marks = found.select(F.col("_doc").alias("_found"), marks.alias("_marks")).dropDuplicates(["_found"])
    rows = docs.select(F.struct("*").alias("_row"), F.xxhash64(F.col(key), whole(text)).alias("_doc"))
    rows = rows.join(checked_broadcast(marks, BROADCAST_ROWS), F.col("_doc") == F.col("_found"), "left")
    body = F.col(f"_row.{text}")

    def kind_of(mark: Column) -> Column:
        term = F.substring(body, mark["start"] + 1, mark["end"] - mark["start"])
        general = F.when(term.rlike(r"^\p{N}+$"), "<NUMBER>").when(term.rlike(r"^\p{Lu}"), "<NAME>").otherwise("<WORD>")
        entity = F.concat(F.lit("<"), F.upper(mark["kind"]), F.lit(">"))
        return F.when(mark["kind"] == "remove", "").when(mark["kind"] == "generalise", general).otherwise(entity)

    def replace(state: Column, mark: Column) -> Column:
        kept = F.substring(body, state["at"] + 1, mark["start"] - state["at"])
        parts = F.when(mark["start"] >= state["at"], F.concat(state["parts"], F.array(kept, kind_of(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], mark["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(body, s["at"] + 1, F.char_length(body)))
    clean = F.when(F.col("_marks").isNull(), body).otherwise(F.aggregate("_marks", start, replace, rest))
    return rows.select(*[clean.alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns])


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts per kind and the places of all spans."""
    found = find_personal_data(read_table(spark, tables, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.transform("entities", place)
    return found.select(
        "doc_id",
        *[count(kind) for kind in PATTERNS],
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(base, F.transform("terms", place)), ",").alias("spans"),
    )
