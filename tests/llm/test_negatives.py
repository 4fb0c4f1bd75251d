import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import hilbert, negatives


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    places = hilbert.curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def expected_negatives(rows, every):
    """Hard negatives of every ``every``-th id, from all pairs of rows."""
    whole = {i: (label, [math.floor(256 * float(x)) for x in vector]) for i, label, vector in rows}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in whole.items() if i != anchor)
        for positive, positive_id in [(s, i) for s, i in scores if whole[i][0] == label][:5]:
            fitting = [(s, i) for s, i in scores if whole[i][0] != label and -30 * positive <= -100 * s <= -90 * positive]
            found += [(anchor, positive_id, r, i, -positive, -s) for r, (s, i) in enumerate(fitting[:10], 1)]
    return sorted(found)


def test_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(negatives, "PART_ANCHORS", 20)
    monkeypatch.setattr(negatives, "PAGE_ZONES", 5)
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 8))
    rows = [(i, i % 4, (centres[i % 6] + random.normal(size=8) * 0.3).astype(np.float32).tolist()) for i in range(600)]
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(90)]  # copies tie
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(4)
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(row) for row in found.collect()) == expected_negatives(rows, 10)


def test_zone_maps_leave_far_blocks_unread(spark):
    """Two groups of vectors in opposite corners: anchors in one need not read the blocks of the other."""
    vectors = [(i, i % 2, [100 + i % 7, 100] if i < 50 else [-100, -100 - i % 5], i // 25) for i in range(100)]
    blocks = spark.createDataFrame(vectors, "vec_id long, label int, vector array<int>, block long")
    anchors = spark.createDataFrame([(0, 0, 0, [100, 100], [10_000], [1 << 40])],
                                    "part long, anchor long, label int, vector array<int>, lows array<long>, highs array<long>")
    zones = negatives.zone_maps(blocks)
    assert {r.block for r in negatives._routes(anchors, zones, True, False).collect()} == {0, 1}


def test_products_stay_exact_for_large_components():
    large = np.full((1, 3), negatives.LARGEST_COMPONENT - 1)
    assert negatives.products(large, large)[0, 0] == 3 * (negatives.LARGEST_COMPONENT - 1) ** 2


def test_negatives_of_odd_rows(spark):
    inf, nan = float("inf"), float("nan")
    rows = [
        (0, 1, [1.0, 0.0], "x"), (0, 1, [1.0, 0.0], "x"), (1, 1, [0.9, 0.1], "x"), (2, 2, [0.5, 0.5], "x"), (3, 2, [0.5, 0.5], None),
        (4, 2, [1e30, 0.0], "x"), (5, None, [0.5, 0.0], "x"), (6, 2, None, "x"), (7, 2, [0.5, None], "x"), (8, 2, [0.5, nan], "x"),
        (9, 2, [0.5, inf], "x"), (10, 2, [0.5], "x"), (None, 2, [0.5, 0.5], "x"), (11, 2, [], "x"),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, block string")
    found = negatives.hard_negatives(table, F.col("vec_id") == 0)
    assert [(r.anchor_id, r.positive_id, r.rank, r.negative_id) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 1, 2, 3)]
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.hard_negatives(table, F.lit(False)).count() == 0
