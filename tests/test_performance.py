"""Quarter-end reports on a few made-up trades, worked out by hand."""

import datetime as dt

import pytest

from tablesmith.plans import performance


@pytest.fixture()
def portfolio_dir(spark, scratch):
    day = dt.date.fromisoformat
    trades = [
        (1, 1, 10, 1, " buy ", day("2023-01-10"), 10.0, 5.0),
        (2, 2, 10, 2, "BUY", day("2023-03-31"), 1.0, 6.0),
        (3, 1, 10, 1, "sell", day("2023-05-02"), 4.0, 8.0),
        (4, 2, 10, 2, "SELL", day("2024-02-01"), 1.0, 9.0),
        (5, 1, 11, 3, "BUY", day("2023-02-01"), 3.0, None),  # no cost known
        (6, 1, 12, 4, "SELL", day("2023-02-01"), 3.0, 7.0),  # no purchase known
    ]
    spark.createDataFrame(
        trades, "trade_id long, account_tkn_id long, security_id long, lot_id long, side string, trade_date date, quantity double, price double"
    ).write.parquet(f"{scratch}/trades.parquet")
    accounts = [(y, q, 1, "The  Index", None, dt.datetime(2024, 5, 1)) for y, q in ((2023, 1), (2023, 1), (2023, 2), (2024, 1))]
    spark.createDataFrame(
        accounts, "reporting_year int, reporting_quarter int, account_tkn_id long, benchmark_long_name string, is_taxable boolean, last_modified timestamp_ntz"
    ).write.parquet(f"{scratch}/account_info.parquet")
    spark.createDataFrame(
        [(1, "the index", 10, 60.0), (1, "the index", 12, 40.0)], "index_id int, index_long_name string, security_id long, weight double"
    ).write.parquet(f"{scratch}/index_constituents.parquet")
    return scratch


def test_open_lots_are_valued_at_each_quarter_end(spark, portfolio_dir):
    found = performance.unrealized_gains_by_term(spark, portfolio_dir).orderBy("reporting_year", "reporting_quarter")
    assert [tuple(row) for row in found.collect()] == [
        (2023, 1, 1, 60.0, 50.0, 10.0, 0.0, 0.0, 0.0),
        (2023, 2, 1, 48.0, 30.0, 18.0, 0.0, 0.0, 0.0),
        (2024, 1, 1, 54.0, 30.0, 0.0, 0.0, 24.0, 0.0),
    ]


def test_returns_use_the_last_price_before_and_in_the_quarter(spark, portfolio_dir):
    found = performance.portfolio_performance(spark, portfolio_dir).orderBy("reporting_year").collect()
    assert [(r.reporting_year, r.reporting_quarter, r.benchmark) for r in found] == [(2023, 2, "the index"), (2024, 1, "the index")]
    assert [r.account_return for r in found] == pytest.approx([100 / 3, 12.5])
    # Security 12 has one price, so it does not move; 10 weighs 60 %.
    assert [r.benchmark_return for r in found] == pytest.approx([20, 7.5])


def test_realized_gains_are_taxed_in_their_quarter(spark, portfolio_dir):
    found = performance.after_tax_performance(spark, portfolio_dir).orderBy("reporting_year").collect()
    assert [r.tax for r in found] == pytest.approx([0.4 * 12, 0])
    assert [r.tax_alpha for r in found] == pytest.approx([-8, 0])
    assert [r.after_tax_return for r in found] == pytest.approx([100 / 3 - 8, 12.5])
