"""Hard negatives for contrastive training, mined by threshold joins in the manner of L2AP.

An anchor's positives are the rows of its label with the largest inner product;
its hard negatives are rows of other labels that score a little less than a
positive.  Both are threshold joins: all rows that reach a least score.  A block
of rows is kept as an inverted index, component by component, in which each row
leaves out the last components when their norm is too small to reach the least
score.  Partial scores are accumulated over the index, rows whose partial score
and remaining norm stay below the threshold are pruned, and the others are
scored in full.  The least score starts high and is lowered for the anchors
whose windows are not full yet.

Blocks of anchors meet blocks of rows, all of bounded size, so a label that
holds most of the rows is dealt to many tasks.  Every row is searched: the
result is that of comparing all pairs.

Defined cases: rows without a key, label or vector, or with a null component,
take no part; equal scores are ordered by the smaller key; a row is never its own
positive, nor are rows of its key; vectors meet only vectors of their length;
scores are exact below 2^53; a positive with a negative score has no negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierfare.llm.kept import keep

BLOCK_ROWS = 10_000
BLOCK_ANCHORS = 250
STEP = 8  # components that are accumulated at once
LEVELS = (0.8, 0.5, 0.2, 0.0, -1.0)  # least scores as shares of the largest possible one; the last takes all
PAIRS = 200_000  # pairs that are scored in full at once


def _tails(rows: np.ndarray) -> np.ndarray:
    """Norm of each row's components from every STEP-th one on; the last column is 0."""
    squares = np.add.reduceat(rows**2, np.arange(0, rows.shape[1], STEP), axis=1)
    return np.column_stack([np.sqrt(squares[:, ::-1].cumsum(1)[:, ::-1]), np.zeros(len(rows))])


class Index:
    """A block of rows, searched for all that reach a least score."""

    def __init__(self, rows: np.ndarray):
        self.order = np.argsort(-(rows**2).sum(0), kind="stable")  # heavy components first leave small tails
        self.rows = rows[:, self.order]
        self.tails = _tails(self.rows)
        self.longest = self.tails[:, 0].max()

    def reaching(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of all pairs that score at least `least` of the query."""
        queries = queries[:, self.order]
        tails = _tails(queries)
        # beyond its depth, no query can bring a row to the least score by the rest alone
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where(least[:, None] > 0, least[:, None] / tails, 0).min(0)
        needed[-1] = np.inf
        depth = (self.tails < needed * (1 - 1e-9)).argmax(1)
        by_depth = np.argsort(-depth, kind="stable")
        rows, depth = self.rows[by_depth], depth[by_depth]
        partial = np.zeros((len(queries), len(rows)))
        for step in range(depth[0]):
            indexed = np.searchsorted(-depth, -step)  # the rows whose depth is greater
            at = slice(step * STEP, (step + 1) * STEP)
            partial[:, :indexed] += queries[:, at] @ rows[:indexed, at].T
        rest = tails[:, depth] * self.tails[by_depth, depth]
        query, row = np.nonzero(partial + rest * (1 + 1e-9) >= least[:, None])
        score = np.concatenate(
            [np.zeros(0)]
            + [(queries[query[i : i + PAIRS]] * rows[row[i : i + PAIRS]]).sum(1) for i in range(0, len(row), PAIRS)]
        )
        reached = score >= least[query]
        return query[reached], by_depth[row[reached]], score[reached]


def best_matches(index: Index, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[list[tuple[int, float]]]:
    """The k best other rows of each query, best first; fewer if there are no more."""
    found: list[list[tuple[int, float]]] = [[] for _ in own]
    still = np.arange(len(own))
    largest = np.linalg.norm(queries, axis=1) * index.longest
    for level in LEVELS:
        least = np.where(level < 0, -np.inf, level * largest[still])
        query, row, score = index.reaching(queries[still], least)
        other = ids[row] != own[still][query]
        query, row, score = query[other], row[other], score[other]
        ranked = np.lexsort((ids[row], -score, query))
        ends = np.searchsorted(query[ranked], np.arange(len(still) + 1))
        full = (np.diff(ends) >= k) | (level < 0)
        for q in np.flatnonzero(full):
            best = ranked[ends[q] : ends[q + 1]][:k]
            found[still[q]] = list(zip(ids[row[best]].tolist(), score[best].tolist()))
        still = still[~full]
        if not len(still):
            break
    return found


def best_below(
    index: Index, ids: np.ndarray, queries: np.ndarray, positives: list[np.ndarray], low: int, high: int, k: int
) -> list[list[list[tuple[int, float]]]]:
    """For each query and each of its positives' scores, the k best rows between low and high percent of that score."""
    found: list[list[list[tuple[int, float]]]] = [[[] for _ in p] for p in positives]
    still = np.array([i for i, p in enumerate(positives) if (p >= 0).any()], int)
    floor = np.array([np.ceil(low * p[p >= 0].min() / 100) for p in (positives[i] for i in still)])
    start = np.array([np.floor(high * p[p >= 0].min() / 100) for p in (positives[i] for i in still)])
    for share in (0.1, 0.3, 1.0):
        if not len(still):
            break
        least = np.minimum(start, start - share * (start - floor)) if share < 1 else floor
        query, row, score = index.reaching(queries[still], least)
        ranked = np.lexsort((ids[row], -score, query))
        ends = np.searchsorted(query[ranked], np.arange(len(still) + 1))
        full = np.zeros(len(still), bool)
        for q in range(len(still)):
            hits = ranked[ends[q] : ends[q + 1]]
            scored, windows = 100 * score[hits], []
            for positive in positives[still[q]]:
                inside = hits[(scored >= low * positive) & (scored <= high * positive)][:k]
                windows.append(list(zip(ids[row[inside]].tolist(), score[inside].tolist())))
            full[q] = share == 1 or all(len(w) == k for w in windows)
            if full[q]:
                found[still[q]] = windows
        still, start, floor = still[~full], start[~full], floor[~full]
    return found


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def _packed(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Keys, labels and vectors of a block, and the block."""
    block = rows.values
    return block.field("id").to_numpy(), block.field("label").to_numpy(), _matrix(block.field("vector")), block


FOUND = "array<struct<anchor_id:bigint,positive_id:bigint,positive_score:bigint,id:bigint,score:bigint>>"
FOUND_ARROW = pa.list_(pa.struct([(n, pa.int64()) for n in ("anchor_id", "positive_id", "positive_score", "id", "score")]))


def _search(k: int, low: int = 0, high: int = 0, negatives: bool = False):
    """Column function that searches a block of rows for a block of anchors."""

    @F.arrow_udf(FOUND)
    def search(anchors: pa.Array, rows: pa.Array) -> pa.Array:
        result = []
        for asked, block in zip(anchors, rows):
            own, labels, queries, asking = _packed(asked)
            ids, row_labels, vectors, _ = _packed(block)
            hits = []
            for label in np.unique(labels):
                members = np.flatnonzero(labels == label)
                chosen = (row_labels != label) if negatives else (row_labels == label)
                if not chosen.any():
                    continue
                index = Index(vectors[chosen])
                if negatives:
                    positives = [asking.field("positives")[i].values for i in members.tolist()]
                    scores = [p.field("score").to_numpy().astype(float) for p in positives]
                    windows = best_below(index, ids[chosen], queries[members], scores, low, high, k)
                    for anchor, positive, found in zip(own[members].tolist(), positives, windows):
                        for p, window in zip(positive.to_pylist(), found):
                            hits += [(anchor, p["id"], p["score"], i, int(s)) for i, s in window]
                else:
                    best = best_matches(index, ids[chosen], queries[members], own[members], k)
                    for anchor, found in zip(own[members].tolist(), best):
                        hits += [(anchor, None, None, i, int(s)) for i, s in found]
            result.append([dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), h)) for h in hits])
        return pa.array(result, FOUND_ARROW)

    return search


def hard_negatives(
    rows: DataFrame, key: str, label: str, vector: str, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    For every row that `anchors` selects and each of its `positives` best rows of
    the same label: the `negatives` best rows of other labels that score between
    `low` and `high` percent of the positive.  `vector` holds whole numbers.
    """
    data = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    )
    complete = ~F.exists("vector", lambda x: x.isNull()) & (F.size("vector") > 0)
    data = keep(data.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & complete))
    blocks = data.count() // BLOCK_ROWS + 1
    shares = data.filter("asks").count() // BLOCK_ANCHORS + 1
    place = ["length", "block"]
    dealt = data.withColumn("length", F.size("vector"))
    packed = dealt.groupBy("length", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"))
    packed = packed.agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows"))
    share = F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share")
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")

    def searched(asking: DataFrame, search, *more: str) -> DataFrame:
        asked = asking.groupBy("length", share).agg(F.collect_list(F.struct("id", "label", "vector", *more)).alias("anchors"))
        met = asked.select("length", "anchors", every_block).join(packed, place)
        return met.select(F.explode(search("anchors", "rows")).alias("hit")).select("hit.*")

    def first(hits: DataFrame, k: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    asking = dealt.filter("asks")
    best = first(searched(asking, _search(positives)), positives, "anchor_id")
    best = keep(best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    hits = searched(asking.join(best, "id"), _search(negatives, low, high, negatives=True), "positives")
    return first(hits, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
