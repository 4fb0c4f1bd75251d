import numpy as np
from pyspark.sql import functions as F

from tablesmith.llm import neighbours


def exact(ids, matrix, query, k):
    scores = matrix @ matrix[query]
    order = np.lexsort((ids, -scores))
    return [int(ids[i]) for i in order if ids[i] != ids[query]][:k]


def test_recall_on_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 40)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(25, 12)) * 3
    matrix = (centres[rng.integers(0, 25, 3000)] + rng.normal(size=(3000, 12))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    wide, ids = matrix.astype(np.float64), np.arange(3000)
    assert set(found) == set(range(0, 3000, 20)) and {len(v) for v in found.values()} == {10}
    hits = sum(len(set(exact(ids, wide, q, 10)) & set(v)) for q, v in found.items())
    assert hits >= 0.9 * 10 * len(found)


def test_queries_of_one_leaf_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 50)
    search = neighbours._best_lists

    def bounded(vectors, queries, k):
        assert len(queries) <= 100
        return search(vectors, queries, k)

    monkeypatch.setattr(neighbours, "_best_lists", bounded)
    matrix = np.random.default_rng(1).normal(size=(400, 6)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.lit(True), 3).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: exact(np.arange(400), matrix.astype(np.float64), q, 3) for q in range(400)}


def test_calibration_leaves_out_the_query_itself(spark):
    class TwoLeaves:
        def visits(self, query):
            return iter([1, 2])

    index = spark.createDataFrame([(7, [2.0, 0.0], 1), (8, [1.0, 0.0], 2)], "key long, vector array<float>, leaf long")
    queries = index.where("key = 7").selectExpr("key AS query", "vector")
    assert neighbours._calibrated_visits(TwoLeaves(), index, queries, 1, neighbours.TARGET_RECALL) == 2


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(30, [0.5, 0.5]), (30, [0.5, 0.5]), (40, None), (41, [0.0, 0.0]), (42, [nan, 1.0])]
    rows += [(43, [inf, 1.0]), (44, [None, 1.0]), (45, []), (46, [1.0, 2.0, 3.0]), (None, [9.0, 9.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("key", F.lit(1))
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert found == {
        0: [(i, i, 1.0) for i in range(1, 6)],
        10: [(i + 1, i, 1.0) for i in range(5)],
        20: [(i + 1, i, 1.0) for i in range(5)],
        30: [(i + 1, i, 0.5) for i in range(5)],
    }
    few = neighbours.nearest_neighbours(table.where("vec_id >= 28"), F.col("vec_id") == 30, 5)
    assert [r["vec_id"] for r in few.orderBy("rank").collect()] == [28, 29]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True), 5).count() == 0
