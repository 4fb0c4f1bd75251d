import zlib

import pytest
from pyspark.sql import functions as F

from tablesmith.llm import mixing, sharding


def test_shards_are_balanced_and_gapless(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', int(id % 50))").alias("text"))
    rows = sharding.balanced_shards(docs, 7).collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], []).append(r)
    total = sum(r["size"] for r in rows)
    assert len(rows) == 2000 and set(shards) == set(range(7))
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 7) <= 2 * 50 + 16
    assert all(r["text_crc32"] == zlib.crc32(("é" * (r["doc_id"] % 50)).encode()) for r in rows)


def test_shards_of_odd_rows(odd_documents, no_documents):
    rows = sharding.balanced_shards(odd_documents, 3).collect()
    assert len(rows) == odd_documents.count()
    assert {r["size"] for r in rows if r["doc_id"] in (4, 5)} == {16}
    assert sharding.balanced_shards(no_documents, 3).count() == 0


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; whatever a source cannot take is shared again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = dict.fromkeys(order, 0.0), set(order), float(sum(sizes.values()))
    while left > 1e-9 and open_sources:
        share = left / sum(weight[s] for s in open_sources)
        left = 0.0
        for s in list(open_sources):
            target[s] += share * weight[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_sources.remove(s)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, None: 7}, {"a": 1, "b": 1, "c": 1, "d": 900}, {"a": 0, "b": 5}, {"a": 12},
])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, source_rows long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('w ', int(id % 37))").alias("text"),
        F.expr("element_at(array('hot', 'hot', 'b', 'c', null), int(id % 5) + 1)").alias("source"))
    sources = {}
    for r in mixing.with_copies(docs).collect():
        assert 0 <= r["copies"] <= 3
        taken, target = sources.get(r["row"]["source"], (0, 0))
        sources[r["row"]["source"]] = (taken + r["copies"] * r["size"], r["target"])
    assert len(sources) == 4
    assert all(abs(taken - target) <= 37 for taken, target in sources.values())
    order = ["doc_id", "copies"]
    again = [mixing.with_copies(docs.repartition(n)).select("row.doc_id", "copies").orderBy(order).collect() for n in (1, 5)]
    assert again[0] == again[1]


def test_mix_of_odd_rows(odd_documents, no_documents):
    decided = mixing.with_copies(odd_documents)
    assert decided.count() == odd_documents.count()
    mix = mixing.mixed(odd_documents)
    assert mix.columns == odd_documents.columns
    assert mix.count() == decided.agg(F.sum("copies")).first()[0]
    assert mixing.mixed(no_documents).count() == 0
