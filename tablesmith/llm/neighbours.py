"""Approximate nearest neighbours with a tree of k-means centres."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.staging import staged
from tablesmith.session import read_table

SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
LEAF_VECTORS = 512
MAX_LEAVES = 2_048
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 16_384

_BRANCHES = 8
_ROUNDS = 12
_FOUND_SCHEMA = "query long, vec_id long, score double"


class CentreTree:
    """Hierarchical k-means: each inner node has up to eight centres, each leaf is a cell of the space."""

    def __init__(self, sample: np.ndarray, n_leaves: int, seed: int = 0) -> None:
        self.children: list[list[int]] = [[]]
        self.centres = [sample.mean(axis=0) if len(sample) else np.zeros(sample.shape[1])]
        self._random = np.random.default_rng(seed)
        cells = [(-len(sample), 0, sample)]
        leaves = 1
        while cells and leaves < n_leaves:  # the fullest cell is split first
            _, node, members = heapq.heappop(cells)
            for centre, part in self._split(members, min(_BRANCHES, n_leaves - leaves + 1)):
                child = len(self.children)
                self.children.append([])
                self.centres.append(centre)
                self.children[node].append(child)
                if len(part) > 1:
                    heapq.heappush(cells, (-len(part), child, part))
            leaves += max(0, len(self.children[node]) - 1)
        self._centre_rows = [np.array([self.centres[c] for c in kids]) if kids else None for kids in self.children]

    def _split(self, members: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        distinct = np.unique(members, axis=0)
        if len(distinct) < 2:
            return []
        centres = distinct[self._random.choice(len(distinct), min(k, len(distinct)), replace=False)]
        for _ in range(_ROUNDS):
            nearest = _nearest(members, centres)
            filled = np.unique(nearest)
            centres = np.array([members[nearest == c].mean(axis=0) for c in filled])
        nearest = _nearest(members, centres)
        return [(centres[c], members[nearest == c]) for c in np.unique(nearest)]

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf whose cell holds each vector."""
        leaves = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                leaves[rows] = node
                continue
            nearest = _nearest(vectors[rows], self._centre_rows[node])
            waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return leaves

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order of a best-bin-first search.

        A priority queue holds the open branches; the one whose centre has the
        largest inner product with the query comes next, wherever it hangs.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            for score, child in zip(self._centre_rows[node] @ query, self.children[node], strict=True):
                heapq.heappush(queue, (-score, child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows for each query; equal vectors share a row that lists their ids."""
    ids, values = vectors["ids"].tolist(), _matrix(vectors["vector"])
    found = []
    for at in range(0, len(queries), 512):
        part = queries.iloc[at : at + 512]
        for query, scores in zip(part["query"], _matrix(part["vector"]) @ values.T, strict=True):
            # All rows that tie with the k-th stay, so that the smaller ids can win.
            rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else range(len(scores))
            best = sorted((-scores[row], vec_id) for row in rows for vec_id in ids[row])[:k]
            found += [(query, vec_id, -score) for score, vec_id in best]
    return pd.DataFrame(found, columns=["query", "vec_id", "score"])


def _best_lists(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """``_best`` with one row per query: a list that sorts from best to worst."""
    lists: dict[int, list] = {}
    for query, vec_id, score in _best(vectors, queries, k).itertuples(index=False):
        lists.setdefault(query, []).append({"below": -score, "vec_id": vec_id})
    return pd.DataFrame({"query": pd.Series(lists.keys(), dtype="int64"), "best": pd.Series(lists.values(), dtype=object)})


def usable(vector: Column) -> Column:
    """Whether a vector can take part: no null, no non-finite component, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, target_recall: float = TARGET_RECALL) -> DataFrame:
    """For each row that ``is_query``, the ``k`` other rows with the largest inner products.

    ``vectors`` has ``vec_id`` and ``embedding``.  A tree of centres is fitted on at
    most ``SAMPLE_VECTORS`` vectors and every vector is filed under its leaf.
    A query visits leaves best bin first.  How many is calibrated: for up to
    ``CALIBRATION_QUERIES`` queries the true neighbours are found by brute force,
    and the visits are widened until these queries would find ``target_recall``
    of them.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product in
    double precision); ties go to the smaller id, and a query has fewer rows only
    if there are fewer candidates.  Rows without an id or with an unusable vector
    take no part, nor do vectors whose length is not the most common one; rows that
    repeat id and vector count once; no rows give no rows.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"), is_query.alias("asks"),
        F.size("embedding").alias("n"),
    )
    lengths = valid.groupBy("n").count().orderBy(F.desc("count"), "n").first()
    valid = valid.where(F.col("n") == (lengths["n"] if lengths else 0)).withColumn("key", F.xxhash64("vector")).drop("n")

    # Of equal vectors, no query can need more than the k + 1 smallest ids.
    order = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    distinct = (
        valid.select("key", "vec_id", "vector").dropDuplicates(["key", "vec_id"]).withColumn("copy", order)
        .where(F.col("copy") <= k + 1)
        .groupBy("key").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    distinct = staged(distinct, "ann-vectors")
    n_vectors = distinct.count()
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_VECTORS).select("vector").toPandas()
    if sample.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = CentreTree(_matrix(sample["vector"]), min(MAX_LEAVES, -(-n_vectors // LEAF_VECTORS)))

    def filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(_matrix(batch["vector"])))

    index = staged(
        distinct.mapInPandas(filed, "key long, vector array<float>, ids array<long>, leaf long"), "ann-index")
    leaf_sizes = staged(index.groupBy("leaf").count(), "ann-leaves")  # at most MAX_LEAVES rows
    sizes = {row["leaf"]: row["count"] for row in leaf_sizes.collect()}

    asking = valid.where("asks").select("vec_id", "key", "vector").dropDuplicates(["key", "vec_id"])
    queries = staged(asking.groupBy(F.col("key").alias("query")).agg(F.first("vector").alias("vector")), "ann-queries")
    n_visits = _calibrated_visits(tree, index, queries, k, target_recall)

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query, vector in zip(batch["query"], batch["vector"], strict=True):
                seen, places = 0, []
                for visit, leaf in enumerate(tree.visits(np.asarray(vector, dtype=np.float64))):
                    if visit >= n_visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    places += [(leaf, block) for block in range(-(-sizes.get(leaf, 0) // BLOCK_VECTORS))]
                yield pd.DataFrame({"query": [query], "places": [places]})

    # Both sides of a leaf are cut into blocks, as a task holds one block of each in memory.
    routes = staged(
        queries.mapInPandas(routed, "query long, places array<struct<leaf: long, block: long>>"), "ann-routes"
    ).select("query", F.inline("places"))
    parts = F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("parts")
    visited = F.broadcast(staged(routes.where("block = 0").groupBy("leaf").agg(parts), "ann-visited"))
    routes = (
        routes.join(visited, "leaf").withColumn("part", F.pmod(F.xxhash64("query"), "parts")).join(queries, "query")
        .select("query", "vector", "leaf", "block", "part")
    )

    block = F.pmod(F.xxhash64("key"), F.ceil(F.col("count") / BLOCK_VECTORS))
    found = (
        index.join(F.broadcast(leaf_sizes), "leaf").withColumn("block", block).join(visited, "leaf")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("count", "parts")
        .groupBy("leaf", "block", "part")
        .cogroup(routes.groupBy("leaf", "block", "part"))
        .applyInPandas(
            lambda left, right: _best_lists(left, right, k + 1),
            "query long, best array<struct<below: double, vec_id: long>>",
        )
    )
    merged = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k + 1).alias("best")
    top = staged(found.groupBy("query").agg(merged), "ann-found")
    others = F.slice(F.filter("best", lambda b: b["vec_id"] != F.col("query_id")), 1, k)
    return (
        asking.select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(top, "query")
        .select("query_id", F.posexplode(others).alias("place", "found"))
        .select("query_id", (F.col("place") + 1).alias("rank"), F.col("found.vec_id").alias("vec_id"),
                (-F.col("found.below")).alias("score"))
    )


def _calibrated_visits(tree: CentreTree, index: DataFrame, queries: DataFrame, k: int, target_recall: float) -> int:
    """Leaf visits after which a sample of queries has met ``target_recall`` of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("query"), "query").limit(CALIBRATION_QUERIES).toPandas()
    if sample.empty:
        return 1

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = batch.assign(ids=[[row] for row in range(len(batch))])
                best = _best(leaves, sample, k + 1)
                rows = best["vec_id"].to_numpy()
                others = batch["key"].to_numpy()[rows] != best["query"].to_numpy()  # a query finds itself too easily
                yield best.assign(vec_id=batch["leaf"].to_numpy()[rows])[others]

    true = index.select("key", "vector", "leaf").mapInPandas(scanned, _FOUND_SCHEMA)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    leaves = true.withColumn("place", place).where(F.col("place") <= k).groupBy("query").agg(
        F.collect_list("vec_id").alias("leaves")).toPandas()
    vectors = dict(zip(sample["query"], sample["vector"], strict=True))
    needed = []
    for query, homes in zip(leaves["query"], leaves["leaves"], strict=True):
        order = {leaf: visit for visit, leaf in enumerate(tree.visits(np.asarray(vectors[query], dtype=np.float64)), 1)}
        needed += [order[leaf] for leaf in homes]
    needed.sort()
    visits = 1
    while np.searchsorted(needed, visits, side="right") < target_recall * len(needed):
        visits += max(1, visits // 8)
    return visits


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
