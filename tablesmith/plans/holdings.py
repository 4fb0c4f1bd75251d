"""Jobs over the HOLDINGS change log: current versions, history and statistics.

A holding is keyed by (account, security, reporting year, reporting quarter);
``last_modified`` orders its versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators import dedup
from tablesmith.operators.filters import filter_where
from tablesmith.session import read_table

HOLDING_KEY = ("account_tkn_id", "security_id", "reporting_year", "reporting_quarter")
DELTA = "last_modified"
VALUE_COLUMNS = ("as_of_date", "quantity", "market_value", "cost_basis", "currency")


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The HOLDINGS change log as delivered."""
    return read_table(spark, data_dir, "holdings")


def current_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdings row carrying its key's greatest last_modified."""
    return dedup.latest_per_key(holdings(spark, data_dir), HOLDING_KEY, DELTA)


def holding_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest last_modified per holding key."""
    return dedup.max_per_key(holdings(spark, data_dir), HOLDING_KEY, DELTA)


def current_holdings_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings semi-joined to their per-key maxima on key and last_modified."""
    h = holdings(spark, data_dir)
    return dedup.join_back_latest(h, dedup.max_per_key(h, HOLDING_KEY, DELTA), HOLDING_KEY, DELTA)


def tied_holding_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding keys whose newest version is shared by two or more rows."""
    return dedup.tied_versions(holdings(spark, data_dir), HOLDING_KEY, DELTA, VALUE_COLUMNS)


def holdings_as_of(spark: SparkSession, data_dir: str, moment: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """The holdings as they stood just before ``moment``."""
    return dedup.as_of(holdings(spark, data_dir), HOLDING_KEY, DELTA, moment)


LARGE_2024_POSITIONS = "reporting_year = 2024 AND market_value > 1000000"


def large_2024_positions(spark: SparkSession, data_dir: str, condition: str = LARGE_2024_POSITIONS) -> DataFrame:
    """Holdings rows satisfying a caller's SQL predicate."""
    return filter_where(holdings(spark, data_dir), condition)


def approx_distinct_holders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per quarter, approximate distinct accounts and securities (HyperLogLog++)."""
    return (
        holdings(spark, data_dir)
        .groupBy("reporting_year", "reporting_quarter")
        .agg(
            F.approx_count_distinct("account_tkn_id", rsd).cast("double").alias("accounts"),
            F.approx_count_distinct("security_id", rsd).cast("double").alias("securities"),
        )
    )


PERCENTILES = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)


def holding_value_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per quarter: count, mean, min, approximate percentiles and max of market_value.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    whole distribution is never gathered in one place; its rank error is at
    most ``n / accuracy``.
    """
    mv = F.col("market_value")
    q = F.percentile_approx(mv, list(PERCENTILES), accuracy)
    names = ("p05", "p10", "p25", "median", "p75", "p90", "p95")
    agg = (
        holdings(spark, data_dir)
        .filter(mv.isNotNull())
        .groupBy("reporting_year", "reporting_quarter")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(mv).alias("mean"),
            F.min(mv).alias("min"),
            q.alias("q"),
            F.max(mv).alias("max"),
        )
    )
    return agg.select(
        "reporting_year", "reporting_quarter", "n", "mean", "min",
        *[F.col("q")[i].alias(n) for i, n in enumerate(names)], "max",
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

CURRENT_HOLDINGS_SQL = """
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(last_modified) OVER (PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx
  FROM holdings) WHERE last_modified = mx
"""

HOLDING_MAXIMA_SQL = """
SELECT account_tkn_id, security_id, reporting_year, reporting_quarter, max(last_modified) AS last_modified
FROM holdings GROUP BY ALL
"""

TIED_HOLDING_VERSIONS_SQL = """
WITH c AS (""" + CURRENT_HOLDINGS_SQL + """)
SELECT account_tkn_id, security_id, reporting_year, reporting_quarter, last_modified,
       count(*) AS tied_rows,
       count(DISTINCT (as_of_date, quantity, market_value, cost_basis, currency)) AS distinct_values
FROM c GROUP BY ALL HAVING count(*) >= 2
"""

HOLDINGS_AS_OF_SQL = """
SELECT * EXCLUDE (mx) FROM (
  SELECT *, max(last_modified) OVER (PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx
  FROM holdings WHERE last_modified < TIMESTAMP '2024-07-01 00:00:00') WHERE last_modified = mx
"""

LARGE_2024_POSITIONS_SQL = """
SELECT * FROM holdings WHERE reporting_year = 2024 AND market_value > 1000000
"""

DISTINCT_HOLDERS_SQL = """
SELECT reporting_year, reporting_quarter,
       count(DISTINCT account_tkn_id)::DOUBLE AS accounts, count(DISTINCT security_id)::DOUBLE AS securities
FROM holdings GROUP BY ALL
"""
