"""The account view of the reporting mart and jobs reading sources as-is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.dedup import latest_per_key
from tablesmith.plans.accounts import ACCOUNT_KEY
from tablesmith.plans.publish import scan_query
from tablesmith.session import new_work_dir, read_table
from tablesmith.sinks.raw import read_raw, write_raw

VIEW_COLUMNS = ("account_tkn_id", "market_value", "cost_basis", "net_gains", "last_modified")


def account_view(info: DataFrame, before: dt.datetime, period_name: str = "reportingperiod") -> DataFrame:
    """V(t): per account-quarter, its distinct newest rows modified before ``t``.

    Columns: account_tkn_id, market_value, cost_basis, net_gains,
    last_modified and the reporting period as text ('2024Q3').
    """
    rows = info.filter(F.col("last_modified") < F.lit(before)).distinct()
    latest = latest_per_key(rows, ACCOUNT_KEY, "last_modified")
    period = F.concat(F.col("reporting_year").cast("string"), F.lit("Q"), F.col("reporting_quarter").cast("string"))
    return latest.select(*VIEW_COLUMNS, period.alias(period_name))


def register_account_view(spark: SparkSession, data_dir: str, name: str = "account_view",
                          before: dt.datetime = dt.datetime(2025, 1, 1)) -> str:
    """Register V(before) over account_info as a session view."""
    account_view(read_table(spark, data_dir, "account_info"), before).createOrReplaceTempView(name)
    return name


def read_account_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registered account view with its declared names and types."""
    return spark.table(register_account_view(spark, data_dir))


# The monthly copy's column list of the securities reference table.
SECURITIES_COPY_COLUMNS = (
    "id", "company_name", "country", "market_capitalization", "dividend_yield", "pe_ratio", "pb_ratio",
    "sedol", "cusip", "ticker", "sector_id", "sedol_chk", "ticker_region", "isin", "cusip_chk",
)


def securities_copy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Securities read through the monthly copy's column list."""
    return scan_query(read_table(spark, data_dir, "securities"), SECURITIES_COPY_COLUMNS)


def restrictions_raw_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write restrictions as raw ☺ text and read the files back as strings."""
    src = read_table(spark, data_dir, "restrictions")
    path = f"{new_work_dir(spark, 'raw')}/restrictions"
    write_raw(src, path)
    return read_raw(spark, path, src.columns)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

ACCOUNT_VIEW_SQL = """
WITH d AS (SELECT DISTINCT * FROM account_info WHERE last_modified < TIMESTAMP '2025-01-01'),
l AS (SELECT *, max(last_modified) OVER (PARTITION BY reporting_year, reporting_quarter, account_tkn_id) AS mx FROM d)
SELECT account_tkn_id, market_value, cost_basis, net_gains, last_modified,
       reporting_year::VARCHAR || 'Q' || reporting_quarter::VARCHAR AS reportingperiod
FROM l WHERE last_modified = mx
"""

SECURITIES_COPY_SCAN_SQL = """
SELECT id, company_name, country, market_capitalization, dividend_yield, pe_ratio, pb_ratio, sedol, cusip, ticker,
       sector_id, sedol_chk, ticker_region, isin, cusip_chk
FROM securities
"""

RESTRICTIONS_RAW_ROUND_TRIP_SQL = """
SELECT CAST(id AS VARCHAR) AS id,
       nullif(replace(replace(replace(name, chr(10), ''), chr(13), ''), chr(1), ''), '') AS name,
       nullif(replace(replace(replace(description, chr(10), ''), chr(13), ''), chr(1), ''), '') AS description,
       CAST(parent_restriction_id AS VARCHAR) AS parent_restriction_id,
       CAST(restriction_category_id AS VARCHAR) AS restriction_category_id,
       nullif(replace(replace(replace(internal_name, chr(10), ''), chr(13), ''), chr(1), ''), '') AS internal_name,
       CASE WHEN has_related THEN 'true' WHEN NOT has_related THEN 'false' END AS has_related
FROM restrictions
"""
