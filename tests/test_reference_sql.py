"""Each job against its reference SQL, over the smallest and the odd tables."""

import os

import pytest

from tablesmith.plans import accounts, holdings
from tests.sqlcheck import duck


def test_distinct_holder_estimates_within_five_percent(spark, small_dir):
    got = {(r[0], r[1]): (r[2], r[3]) for r in holdings.approx_distinct_holders(spark, small_dir).collect()}
    exact = duck(small_dir, holdings.DISTINCT_HOLDERS_SQL)
    for row in exact.itertuples(index=False):
        est = got[(row.reporting_year, row.reporting_quarter)]
        assert abs(est[0] - row.accounts) <= 0.05 * row.accounts
        assert abs(est[1] - row.securities) <= 0.05 * row.securities


def test_value_percentiles_within_rank_bound(spark, small_dir):
    out = holdings.holding_value_percentiles(spark, small_dir).collect()
    values = duck(small_dir, "SELECT reporting_year, reporting_quarter, market_value FROM holdings "
                             "WHERE market_value IS NOT NULL")
    for r in out:
        vals = sorted(values[(values.reporting_year == r["reporting_year"])
                             & (values.reporting_quarter == r["reporting_quarter"])].market_value)
        n = len(vals)
        assert r["n"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        assert abs(r["mean"] - sum(vals) / n) <= 1e-9 * max(1.0, abs(r["mean"]))
        for name, q in zip(("p05", "p10", "p25", "median", "p75", "p90", "p95"),
                           (0.05, 0.10, 0.25, 0.5, 0.75, 0.90, 0.95)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
