"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order.  A document's
virtual finish time is the source's words up to and with it, divided by the
source's target; all queues are merged by finish time and the merged order is
cut where the word budget is used up.  A source whose target exceeds its size
is queued again, up to `repeats` times.

Running totals never need a whole source in one task: each source is cut into
blocks of its shuffled order, blocks are summed, and only block totals are
accumulated per source.

Defined cases: a null source is a source of its own; a document without words
takes nothing and is kept; an empty table gives an empty mix; repeated rows
are separate documents.  The order depends on the rows alone, so a rerun
gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.llm.text import word_count
from tierfare.operators.ordering import number_rows
from tierfare.sources.tables import checked_broadcast, read_table

SHARE = 1.5
REPEATS = 2
WEIGHTS = (3, 1, 2)
BLOCK_ROWS = 50_000
BROADCAST_ROWS = 200_000


def fair_targets(sources: DataFrame, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add `target` to (source, weight, source_size): words each source should give.

    The targets share `share` times all words by weight; none exceeds `repeats`
    times its source's size, and what is cut off is shared again by weight.
    """
    cap = F.col("source_size") * repeats
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        capped = F.col("weight") * level >= cap
        sums = sources.agg(
            F.sum(F.when(capped, cap).otherwise(0)).alias("full"), F.sum(F.when(~capped, F.col("weight"))).alias("open")
        ).first()
        raised = (budget - (sums["full"] or 0)) / sums["open"] if sums["open"] else level
        if raised <= level:
            return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))
        level = raised


def _queued(docs: DataFrame, sources: DataFrame, blocks: DataFrame | None) -> DataFrame:
    """Place documents in blocks of their source's shuffled order; with `blocks`, add the words up to each."""
    same = F.col("_source").eqNullSafe(F.col("source"))
    place = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("n_blocks"))
    dealt = docs.join(checked_broadcast(sources, BROADCAST_ROWS), same).withColumn("_block", place)
    if blocks is None:
        return dealt
    queue = Window.partitionBy("_source", "_block").orderBy("_order", "_size").rowsBetween(Window.unboundedPreceding, 0)
    local = dealt.withColumn("_through", F.sum("_size").over(queue))
    starts = blocks.select(F.col("_source").alias("_of"), F.col("_block").alias("_at"), "before")
    return local.join(
        checked_broadcast(starts, BROADCAST_ROWS), F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_at"))
    ).withColumn("_through", F.col("_through") + F.col("before"))


def _finish(copy: int) -> Column:
    """Virtual finish time of a document's copy, counted from 0."""
    words = F.col("_through") + F.col("source_size") * copy
    return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0))


def mix(
    docs: DataFrame, weights: DataFrame, size: Column, source: str = "source", share: float = SHARE, repeats: int = REPEATS
) -> DataFrame:
    """Return every document as `row` with its `size`, `source_size`, `target` and number of `copies` in the mix.

    `weights` holds one row per source: (source, weight).
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("_source"), size.alias("_size"), F.xxhash64(*docs.columns).alias("_order")
    )
    # the sizes are read several times: kept in the checkpoint folder, without the texts
    sizes = rows.select("_source", "_size", "_order").checkpoint()
    totals = sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    known = totals.join(weights, F.col("_source").eqNullSafe(F.col("source"))).select(
        "source", "weight", "source_size", F.ceil(F.col("_rows") / BLOCK_ROWS).alias("n_blocks")
    )
    sources = fair_targets(known.checkpoint(), share, repeats)
    sums = _queued(sizes, sources, None).groupBy("_source", "_block").agg(F.sum("_size").alias("_words"))
    earlier = Window.partitionBy("_source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = sums.withColumn("before", F.coalesce(F.sum("_words").over(earlier), F.lit(0))).checkpoint()

    queued = _queued(sizes, sources, blocks)
    copies = queued.select("_order", "_size", F.explode(F.array(*[_finish(i) for i in range(repeats)])).alias("finish"))
    cut = _cut(copies.checkpoint(), sizes, share)
    queued = _queued(rows, sources, blocks)
    taken = sum((F.struct(_finish(i), F.col("_order")) <= cut).cast("long") for i in range(repeats))
    return queued.select("row", F.col("_size").alias("size"), "source_size", "target", taken.alias("copies"))


def _cut(copies: DataFrame, sizes: DataFrame, share: float) -> Column:
    """The last (finish time, order) within the budget of the merged queues.

    Finish times fall into even ranges; range totals show where the budget runs
    out, and only the rows of that one range are put in order.
    """
    total = sizes.agg(F.sum("_size").alias("words"), F.count(F.lit(1)).alias("rows")).first()
    budget, ranges = share * (total["words"] or 0), max(1, total["rows"] // BLOCK_ROWS)
    ranged = copies.withColumn("range", F.least(F.floor(F.col("finish") * ranges), F.lit(2 * ranges)))
    merged = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    through = ranged.groupBy("range").agg(F.sum("_size").alias("words")).withColumn("through", F.sum("words").over(merged))
    over = through.filter(F.col("through") > budget).orderBy("range").first()
    if over is None:
        return F.struct(F.lit(float("inf")), F.lit(0).cast("bigint"))
    left = budget - (over["through"] - over["words"])
    order = Window.orderBy("finish", "_order").rowsBetween(Window.unboundedPreceding, 0)
    inside = ranged.filter(F.col("range") == over["range"]).withColumn("through", F.sum("_size").over(order))
    last = inside.filter(F.col("through") <= left).agg(F.max(F.struct("finish", "_order")).alias("last")).first()["last"]
    if last is None:
        return F.struct(F.lit(over["range"] / ranges), F.lit(-(1 << 63)).cast("bigint"))
    return F.struct(F.lit(last["finish"]), F.lit(last["_order"]).cast("bigint"))


def alternating_weights(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources the weights in turn, by code point order, a null source last."""
    placed = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    choice = F.get(F.array(*[F.lit(w) for w in weights]), ((F.col("position") - 1) % len(weights)).cast("int"))
    return placed.select("source", choice.alias("weight"))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = read_table(spark, tables, "documents").select("doc_id", "source", "text")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix(sized, alternating_weights(docs), F.col("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("row.doc_id", "size", "source_size", "target", taken)


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, in the input's columns."""
    chosen = mix(docs, alternating_weights(docs), word_count("text"))
    repeated = F.sequence(F.lit(1), F.col("copies"))
    return chosen.filter(F.col("copies") > 0).select("row", F.explode(repeated)).select("row.*")
