"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample.  One extra component makes every row as
long as the longest, so that the largest inner product is the nearest row and
k-means cells fit the search.  A query walks the tree best bin first: the
nearest open branch is taken from a priority queue until enough leaves are
visited.  How many are enough is measured: the visits widen until queries drawn
from the sample find the wanted share of their true neighbours.  Beyond that a
query goes on until its leaves hold as many other rows as it asks for.

Every row is indexed under its leaf, in blocks of bounded size, so a leaf full
of copies is searched by many tasks.  Candidates are scored in double precision
on the original vectors, in the order of their components.

Defined cases: vectors that are null, zero or hold null or non-finite
components take no part, nor do rows without a key or of another length than most vectors
have (of lengths equally frequent, the greatest counts); rows that repeat are rows of their own, but a
query never meets rows of its own key; a query with fewer candidates
than asked for gets all of them.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierfare.sources.tables import checked_broadcast, read_table

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 100  # sampled rows in a leaf at most
RECALL = 0.97
CALIBRATION_QUERIES = 200
BLOCK_ROWS = 4_000
QUERY_BLOCK = 500
BROADCAST_ROWS = 200_000


@dataclass
class Node:
    centre: np.ndarray
    children: list["Node"] = field(default_factory=list)
    leaf: int = -1


def _clusters(rows: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Cluster of each row by Lloyd's k-means."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), k, replace=False)]
    near = np.zeros(len(rows), int)
    for _ in range(12):
        near = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        for j in range(k):
            if (own := near == j).any():
                centres[j] = rows[own].mean(0)
    return near


class Tree:
    """A k-means tree over sampled rows; `longest` is the greatest length of any row."""

    def __init__(self, rows: np.ndarray, longest: float):
        self.longest = longest
        self.leaves = 0
        self.root = self._grow(self.lift(rows), 0)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest**2 - (rows**2).sum(1), 0)
        return np.column_stack([rows, np.sqrt(rest)]) / (self.longest or 1)

    def _grow(self, rows: np.ndarray, depth: int) -> Node:
        node = Node(rows.mean(0))
        near = _clusters(rows, BRANCHES, depth) if len(rows) > LEAF_ROWS else np.zeros(len(rows), int)
        if near.min() == near.max():  # few rows, or copies of one
            node.leaf = self.leaves
            self.leaves += 1
        else:
            node.children = [self._grow(rows[near == j], depth + 1) for j in np.unique(near)]
        return node

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row is kept in."""
        found = np.zeros(len(rows), np.int32)
        lifted = self.lift(rows)

        def down(node: Node, at: np.ndarray) -> None:
            if node.leaf >= 0:
                found[at] = node.leaf
                return
            centres = np.stack([c.centre for c in node.children])
            near = ((centres**2).sum(1) - 2 * lifted[at] @ centres.T).argmin(1)
            for j, child in enumerate(node.children):
                if (own := near == j).any():
                    down(child, at[own])

        down(self.root, np.arange(len(rows)))
        return found

    def visit(self, query: np.ndarray, leaves: int, others: np.ndarray | None = None, k: int = 0) -> list[int]:
        """The first `leaves` leaves of the best-bin-first walk, and more until they hold k of the `others` in each leaf."""
        point = np.append(query / (np.linalg.norm(query) or 1), 0.0)
        found: list[int] = []
        queue = [(0.0, 0, self.root)]
        pushed = 0
        held = 0
        while queue and (len(found) < leaves or held < k):
            _, _, node = heapq.heappop(queue)
            if node.leaf >= 0:
                found.append(node.leaf)
                held += others[node.leaf] if others is not None else 0
                continue
            centres = np.stack([c.centre for c in node.children])
            for distance, child in zip(((centres - point) ** 2).sum(1), node.children):
                pushed += 1
                heapq.heappush(queue, (float(distance), pushed, child))
        return found


def calibrated_visits(tree: Tree, rows: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit so that sampled queries find `recall` of their true neighbours in the sample."""
    leaf = tree.leaf_of(rows)
    queries = rows[:: max(1, len(rows) // CALIBRATION_QUERIES)]
    needed = []
    for query in queries:
        place = np.empty(tree.leaves, int)
        place[tree.visit(query, tree.leaves)] = np.arange(tree.leaves)
        best = np.argsort(-(rows @ query), kind="stable")[:k]
        needed.append(place[leaf[best]])
    visits = 1
    while visits < tree.leaves and np.mean(np.concatenate(needed) < visits) < recall:
        visits = min(tree.leaves, visits + max(1, visits // 4))
    return visits


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, summed component by component: equal vectors score equally wherever they stand."""
    total = np.zeros((len(queries), len(rows)))
    for q, r in zip(queries.T, rows.T):
        total += q[:, None] * r
    return total


def usable(vector: Column) -> Column:
    """True for vectors that can be compared."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.array(vectors.to_pylist(), dtype=float)


def nearest(vectors: DataFrame, queries: Column, key: str, vector: str, k: int, recall: float = RECALL) -> DataFrame:
    """(query_id, rank, `key`, score): the k nearest other rows of every row that `queries` selects."""
    spark = vectors.sparkSession
    data = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    data = data.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x, F.sqrt)
    sizes = data.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        kind = vectors.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"query_id {kind}, rank int, {key} {kind}, score double")
    data = data.filter(F.size("vector") == sizes["size"])
    sample = [r["vector"] for r in data.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).select("vector").collect()]
    rows = np.array(sample)
    tree = Tree(rows, data.agg(F.max(length)).first()[0])
    visits = calibrated_visits(tree, rows, k, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("int")
    def leaf_of(v: pa.Array) -> pa.Array:
        return pa.array(shared.value.leaf_of(_matrix(v)) if len(v) else [], pa.int32())

    @F.arrow_udf("array<struct<query_id:bigint,id:bigint,score:double>>")
    def best(query_ids: pa.Array, query_vectors: pa.Array, ids: pa.Array, candidates: pa.Array) -> pa.Array:
        found = []
        for asked, qs, own, vs in zip(query_ids, query_vectors, ids, candidates):
            asked, own = np.array(asked.as_py()), np.array(own.as_py())
            near, hits = scores(_matrix(qs.values), _matrix(vs.values)), []
            for q, row in zip(asked, near):
                others = np.flatnonzero(own != q)
                if len(others) > k:
                    least = np.partition(row[others], len(others) - k)[len(others) - k]
                    others = others[row[others] >= least]
                top = others[np.lexsort((own[others], -row[others]))][:k]
                hits += [{"query_id": int(q), "id": int(own[i]), "score": float(row[i])} for i in top]
            found.append(hits)
        return pa.array(found, pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])))

    indexed = data.withColumn("leaf", leaf_of("vector")).select("id", "vector", "asks", "leaf").checkpoint()
    # a query finds at least the rows of a leaf with other keys than its own
    others = np.zeros(tree.leaves, int)
    for leaf, keys in indexed.groupBy("leaf").agg(F.count_distinct("id")).collect():
        others[leaf] = keys - 1

    @F.arrow_udf("array<int>")
    def leaves_for(v: pa.Array) -> pa.Array:
        return pa.array([shared.value.visit(q, visits, others, k) for q in _matrix(v)], pa.list_(pa.int32()))

    # a leaf is dealt to as many blocks as it has rows for
    blocks = indexed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    blocks = checked_broadcast(blocks, BROADCAST_ROWS)
    dealt = indexed.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")))
    packed = dealt.groupBy("leaf", "block").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    asked = indexed.filter("asks").select("id", "vector", F.explode(leaves_for("vector")).alias("leaf"))
    asked = asked.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    share = F.pmod(F.hash("id"), F.lit(max(1, indexed.filter("asks").count() // QUERY_BLOCK)))
    asked = asked.groupBy("leaf", "block", share.alias("share")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    met = asked.join(packed, ["leaf", "block"])
    hits = met.select(F.explode(best("queries.id", "queries.vector", "rows.id", "rows.vector")).alias("hit")).select("hit.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest(vectors, F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)), "vec_id", "embedding", 20)
