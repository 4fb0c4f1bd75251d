import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.operators.dedup import (
    join_back_latest,
    latest_per_key,
    latest_per_key_text,
    max_per_key,
    tied_versions,
)

SCHEMA = "k1 string, k2 string, delta string, v int"

# Edge cases: newest wins, ties, text order, NULL delta, NULL key, comma in a key.
ROWS = [
    ("a", "x", "2018-01-01", 1), ("a", "x", "2018-01-02", 2),
    ("b", "x", "2018-01-01", 3), ("b", "x", "2018-01-01", 3),
    ("c", "x", "9", 5), ("c", "x", "10", 6),
    ("d", "x", None, 7), ("d", "x", "2018-01-01", 8),
    (None, "x", "1", 9), (None, "x", "2", 10),
    ("a,b", "c", "1", 11), ("a", "b,c", "2", 12),
]


def _vals(df):
    return sorted(r["v"] for r in df.collect())


def test_text_delta_edge_cases(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert _vals(latest_per_key_text(df, ["k1", "k2"], "delta")) == [2, 3, 3, 5, 7, 10, 11, 12]


def test_typed_delta_null_wins_or_loses(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", 5, 2), ("j", None, 3)], "k string, d int, v int")
    assert _vals(latest_per_key(df, ["k"], "d")) == [1, 3]
    assert _vals(latest_per_key(df, ["k"], "d", null_delta_wins=False)) == [2, 3]


def test_equals_max_then_semi_join_and_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    direct = latest_per_key(df, ["k1", "k2"], "delta", null_delta_wins=False)
    via = join_back_latest(df, max_per_key(df, ["k1", "k2"], "delta"), ["k1", "k2"], "delta")
    assert _vals(direct) == _vals(via)
    assert _vals(latest_per_key(direct, ["k1", "k2"], "delta")) == _vals(direct)


def test_tied_versions(spark):
    rows = [("a", 1, 10.0, 1), ("a", 1, 10.0, 2), ("b", 2, 1.0, 3), ("b", 2, 2.0, 4), ("b", 1, 9.0, 5),
            ("c", 1, None, 6), ("c", 1, None, 7)]
    df = spark.createDataFrame(rows, "k string, d int, x double, id int")
    got = {r["k"]: (r["tied_rows"], r["distinct_values"]) for r in tied_versions(df, ["k"], "d", ["x"]).collect()}
    assert got == {"a": (2, 1), "b": (2, 2), "c": (2, 1)}


def _brute(rows):
    pdf = pd.DataFrame(rows, columns=["k", "d", "v"])
    keep = []
    for _, g in pdf.groupby("k", dropna=False):
        m = g["d"].max()
        keep += list(g[g["d"] == m]["v"])
    return sorted(keep)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 3)), min_size=1, max_size=30))
def test_matches_brute_force(spark, pairs):
    rows = [(k, d, i) for i, (k, d) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "k string, d int, v int")
    assert _vals(latest_per_key(df, ["k"], "d")) == _brute(rows)


def test_latest_aggregates_equal_aggregates_of_latest_rows(spark):
    from pyspark.sql import functions as F

    from tablesmith.operators.dedup import latest_aggregates

    rows = [("a", 1, 5.0), ("a", 2, 1.0), ("a", 2, None), ("a", 2, 3.0), ("b", None, 7.0), ("b", 4, 2.0),
            ("c", 3, None), (None, 1, 1.0), (None, 1, 2.0)]
    df = spark.createDataFrame(rows, "k string, d int, x double")
    aggs = {"s": F.sum("x"), "n": F.count("x"), "rows": F.count(F.lit(1))}
    def ordered(rs):
        return sorted((tuple(r) for r in rs), key=lambda t: tuple((v is None, v) for v in t))

    for wins in (True, False):
        got = ordered(latest_aggregates(df, ["k"], "d", aggs, null_delta_wins=wins).collect())
        latest = latest_per_key(df, ["k"], "d", null_delta_wins=wins)
        want = ordered(latest.groupBy("k").agg(
            F.max("d").alias("d"), F.sum("x").alias("s"), F.count("x").alias("n"), F.count(F.lit(1)).alias("rows")
        ).collect())
        assert got == want


def test_laws_on_holdings(spark, data_root):
    import os

    from tablesmith.plans.holdings import DELTA, HOLDING_KEY
    from tablesmith.session import read_table

    for folder in ("sf0.001", "odd"):
        h = read_table(spark, os.path.join(data_root, folder), "holdings")
        once = latest_per_key(h, HOLDING_KEY, DELTA)
        twice = latest_per_key(once, HOLDING_KEY, DELTA)
        via = join_back_latest(h, max_per_key(h, HOLDING_KEY, DELTA), HOLDING_KEY, DELTA)
        for other in (twice, via):
            assert once.exceptAll(other).isEmpty() and other.exceptAll(once).isEmpty()
