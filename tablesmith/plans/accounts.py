"""Jobs over the ACCOUNT_INFO change log: windows, history, quarter changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.conversions import timestamp_literal
from tablesmith.operators.binding import partition_column_last
from tablesmith.plans.slices import trailing_window
from tablesmith.session import read_table

ACCOUNT_KEY = ("reporting_year", "reporting_quarter", "account_tkn_id")


def account_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ACCOUNT_INFO change log as delivered."""
    return read_table(spark, data_dir, "account_info")


def trailing_account_changes(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 11, 15), frequency: str = "quarterly"
) -> DataFrame:
    """account_info rows modified in the trailing window before ``as_of``."""
    start, end = trailing_window(as_of, frequency)
    ts = F.col("last_modified")
    return account_info(spark, data_dir).filter((ts >= timestamp_literal(start)) & (ts < timestamp_literal(end)))


def reporting_year_last(spark: SparkSession, data_dir: str, column: str = "Reporting_Year") -> DataFrame:
    """account_info with its partition column moved to the end."""
    return partition_column_last(account_info(spark, data_dir), column)


def quarter_figures(info: DataFrame) -> DataFrame:
    """Market value per account-quarter from its newest row.

    Among rows tied at the greatest last_modified the greatest market_value
    wins, NULL lowest.  ``max`` over a struct is a partial aggregate.
    """
    best = F.max(F.struct(F.col("last_modified"), F.col("market_value")))
    return info.groupBy(*ACCOUNT_KEY).agg(best["market_value"].alias("market_value"))


def quarter_over_quarter_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter: market value, the previous quarter's and the change."""
    figures = quarter_figures(account_info(spark, data_dir))
    q = F.col("reporting_quarter")
    prev = figures.select(
        F.when(q == 4, F.col("reporting_year") + 1).otherwise(F.col("reporting_year")).alias("reporting_year"),
        F.when(q == 4, F.lit(1)).otherwise(q + 1).alias("reporting_quarter"),
        "account_tkn_id",
        F.col("market_value").alias("prev_market_value"),
    )
    return figures.join(prev, list(ACCOUNT_KEY), "left").select(
        *ACCOUNT_KEY,
        "market_value",
        "prev_market_value",
        (F.col("market_value") - F.col("prev_market_value")).alias("change"),
    )


def account_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals per account-quarter version.

    Exact repeats collapse.  ``valid_to`` is the next greater last_modified
    of the same key, taken over its distinct times (a handful per account and
    quarter) and joined back, so tied distinct rows share an interval.
    """
    info = account_info(spark, data_dir).distinct()
    later = F.lead("last_modified").over(Window.partitionBy(*ACCOUNT_KEY).orderBy("last_modified"))
    times = info.select(*ACCOUNT_KEY, "last_modified").distinct().withColumn("valid_to", later)
    cols = [c for c in info.columns if c != "last_modified"]
    return info.join(times, [*ACCOUNT_KEY, "last_modified"]).select(
        *cols,
        F.col("last_modified").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )

def current_reporting_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest reporting year and quarter present in the account figures."""
    latest = F.max(F.struct("reporting_year", "reporting_quarter")).alias("p")
    return account_info(spark, data_dir).agg(latest).select(
        F.col("p.reporting_year").alias("reporting_year"), F.col("p.reporting_quarter").alias("reporting_quarter")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

TRAILING_ACCOUNT_CHANGES_SQL = """
SELECT * FROM account_info
WHERE last_modified >= TIMESTAMP '2024-08-01 00:00:00' AND last_modified < TIMESTAMP '2024-11-01 00:00:00'
"""

REPORTING_YEAR_LAST_SQL = """
SELECT * EXCLUDE (reporting_year), reporting_year FROM account_info
"""

QUARTER_OVER_QUARTER_VALUE_SQL = """
WITH f AS (SELECT reporting_year, reporting_quarter, account_tkn_id,
                  arg_max(market_value, (last_modified, coalesce(market_value, -1e308), market_value IS NOT NULL))
                    AS market_value
           FROM (SELECT *, max(last_modified) OVER (PARTITION BY reporting_year, reporting_quarter, account_tkn_id) AS mx
                 FROM account_info) WHERE last_modified = mx GROUP BY ALL)
SELECT a.reporting_year, a.reporting_quarter, a.account_tkn_id, a.market_value, p.market_value AS prev_market_value,
       a.market_value - p.market_value AS change
FROM f a LEFT JOIN f p ON p.account_tkn_id = a.account_tkn_id
  AND p.reporting_year * 4 + p.reporting_quarter = a.reporting_year * 4 + a.reporting_quarter - 1
"""

ACCOUNT_VERSION_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_info),
t AS (SELECT DISTINCT reporting_year, reporting_quarter, account_tkn_id, last_modified FROM d),
n AS (SELECT *, lead(last_modified) OVER (PARTITION BY reporting_year, reporting_quarter, account_tkn_id
                                          ORDER BY last_modified) AS valid_to FROM t)
SELECT d.* EXCLUDE (last_modified), d.last_modified AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM d JOIN n USING (reporting_year, reporting_quarter, account_tkn_id, last_modified)
"""

CURRENT_REPORTING_PERIOD_SQL = """
SELECT reporting_year, reporting_quarter FROM account_info
ORDER BY reporting_year DESC, reporting_quarter DESC LIMIT 1
"""
