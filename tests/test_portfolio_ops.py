from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.operators.hierarchy import ancestor_closure
from tablesmith.plans import lots, portfolio


def test_closure_stops_at_cycles_and_unknown_parents(spark):
    # 1 <- 2 <- 3, a cycle 4 <-> 5, and 6 pointing to a missing parent 99
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 4), (6, 99)], "id long, parent_id long")
    got = sorted(tuple(r) for r in ancestor_closure(nodes).select("node_id", "ancestor_id", "depth").collect())
    assert got == [(1, 1, 0), (2, 1, 1), (2, 2, 0), (3, 1, 2), (3, 2, 1), (3, 3, 0),
                   (4, 4, 0), (4, 5, 1), (5, 4, 1), (5, 5, 0), (6, 6, 0)]


def test_reports_of_a_small_portfolio_worked_out_by_hand(spark, scratch):
    # one account holds securities 1 and 2 for 60 and 40; its index holds 2 and 3 at 50 % each
    when = "timestamp_ntz '2024-04-01 00:00:00'"
    spark.createDataFrame([(1, 1, 60.0), (2, 2, 40.0)], "holding_id long, security_id long, market_value double").selectExpr(
        "holding_id", "7L AS account_tkn_id", "security_id", "2024 AS reporting_year", "1 AS reporting_quarter",
        "market_value", f"{when} AS last_modified").write.parquet(f"{scratch}/holdings.parquet")
    spark.range(1).selectExpr(
        "2024 AS reporting_year", "1 AS reporting_quarter", "7L AS account_tkn_id", "' my  INDEX' AS benchmark_long_name",
        f"{when} AS last_modified").write.parquet(f"{scratch}/account_info.parquet")
    spark.createDataFrame([(1, 2, 50.0), (2, 3, 50.0)], "id long, security_id long, weight double").selectExpr(
        "*", "1 AS index_id", "'My Index' AS index_long_name").write.parquet(f"{scratch}/index_constituents.parquet")
    spark.createDataFrame([(1, 4.0), (2, None), (3, 1.0)], "id long, dividend_yield double").write.parquet(
        f"{scratch}/securities.parquet")
    (share,) = portfolio.benchmark_active_share(spark, scratch).collect()
    assert abs(share["active_share"] - 60.0) < 1e-9  # half of |60 - 0| + |40 - 50| + |0 - 50|
    (income,) = portfolio.dividend_income(spark, scratch).collect()
    assert abs(income["dividend_income"] - 0.6) < 1e-9  # a fourth of 4 % of 60


def test_lots_worked_out_by_hand(spark, scratch):
    rows = [
        (1, 10, "buy ", "2023-01-10", 10.0, 5.0), (2, 10, "SELL", "2024-01-10", 4.0, 7.0), (3, 10, "SELL", "2024-01-11", 2.0, 4.0),
        (3, 10, "SELL", "2024-01-11", 2.0, 4.0), (4, 11, "BUY", "2024-02-10", 3.0, None), (5, 12, "SELL", "2024-01-11", 1.0, 1.0),
    ]
    spark.createDataFrame(rows, "trade_id long, lot_id long, side string, day string, quantity double, price double").selectExpr(
        "trade_id", "7L AS account_tkn_id", "1L AS security_id", "lot_id", "side", "to_date(day) AS trade_date", "quantity", "price",
    ).write.parquet(f"{scratch}/trades.parquet")
    (gains,) = lots.realized_gains_losses(spark, scratch).collect()
    assert tuple(gains)[3:] == (8.0, 0.0, 0.0, -2.0, 6.0)  # 365 days are short-term, 366 are long-term
    (wash,) = lots.wash_sales(spark, scratch).collect()
    assert (wash["trade_id"], wash["loss"], wash["replacement_quantity"]) == (3, 2.0, 3.0)


def _brute_closure(parents):
    out = {}
    for start in parents:
        depth, node, seen = 0, start, set()
        while node is not None and node in parents and node not in seen:
            out[(start, node)] = min(out.get((start, node), depth), depth)
            seen.add(node)
            node, depth = parents[node], depth + 1
    return out


@settings(max_examples=10, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.one_of(st.none(), st.integers(1, 14)), min_size=1, max_size=12))
def test_closure_matches_brute_force(spark, parents):
    nodes = spark.createDataFrame(list(parents.items()), "id long, parent_id long")
    got = {(r[0], r[1]): r[2] for r in ancestor_closure(nodes).select("node_id", "ancestor_id", "depth").collect()}
    assert got == _brute_closure(parents)


def test_restricted_holdings_take_more_tasks_as_holdings_grow(spark, small_dir, monkeypatch):
    from tablesmith.plans import portfolio

    def rows():
        found = portfolio.restricted_holdings(spark, small_dir)
        return found, sorted((r[0], r[1], r[2], r[3], r[4], round(r[5], 2)) for r in found.collect())

    _, whole = rows()
    monkeypatch.setattr(portfolio, "ROWS_PER_TASK", 100)
    cut, same = rows()
    assert same == whole
    n = portfolio.read_table(spark, small_dir, "holdings").count()
    assert f"], {1 + n // 100}" in cut._jdf.queryExecution().optimizedPlan().toString()
