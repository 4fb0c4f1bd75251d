"""Tax-lot reports from trades: realized gains and losses, and wash sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.session import read_table

LOT = ["account_tkn_id", "security_id", "lot_id"]
LONG_TERM_DAYS = 365
WASH_DAYS = 30
MIN_LOSS = 0.01


def trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade once, with ``side`` as BUY or SELL."""
    rows = read_table(spark, data_dir, "trades").withColumn("side", F.upper(F.trim("side")))
    return rows.dropDuplicates(["trade_id"])


def realized_sales(all_trades: DataFrame) -> DataFrame:
    """Priced sales of lots with a known cost: ``result`` and whether the lot was held ``long_term``."""
    priced = all_trades.filter(F.col("price").isNotNull())
    lots = priced.filter("side = 'BUY'").groupBy(*LOT).agg(
        F.sum(F.col("quantity") * F.col("price")).alias("cost"), F.sum("quantity").alias("bought"),
        F.min("trade_date").alias("start"),
    ).filter("bought <> 0")
    return priced.filter("side = 'SELL'").join(lots, LOT).select(
        "trade_id", *LOT, "trade_date", "quantity",
        (F.col("quantity") * (F.col("price") - F.col("cost") / F.col("bought"))).alias("result"),
        (F.date_diff("trade_date", "start") > LONG_TERM_DAYS).alias("long_term"),
    )


def realized_gains_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and quarter of sale, realized gains and losses by holding term."""
    result = F.col("result")

    def total(long_term: bool, gains: bool):
        counted = (F.col("long_term") == long_term) & ((result > 0) if gains else (result < 0))
        return F.sum(F.when(counted, result).otherwise(F.lit(0.0)))

    return realized_sales(trades(spark, data_dir)).groupBy(
        F.year("trade_date").alias("reporting_year"), F.quarter("trade_date").alias("reporting_quarter"), "account_tkn_id"
    ).agg(
        total(False, True).alias("realized_short_term_gains"), total(False, False).alias("realized_short_term_losses"),
        total(True, True).alias("realized_long_term_gains"), total(True, False).alias("realized_long_term_losses"),
        F.sum("result").alias("net_gains"),
    )


def wash_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales at a loss whose security the account also bought, in another lot, within 30 days before or after.

    Sales meet only the purchases of their own and the neighbouring stretches of
    31 days, however long the account's history is.
    """
    rows = trades(spark, data_dir)
    sales = realized_sales(rows).withColumn("loss", -F.col("result")).filter(F.col("loss") >= MIN_LOSS)
    bought = rows.filter("side = 'BUY'").select(
        "account_tkn_id", "security_id", F.col("lot_id").alias("other_lot"), F.col("trade_date").alias("bought_on"),
        F.col("quantity").alias("bought_quantity"),
    )
    stretch = lambda day: F.floor(F.unix_date(day) / (WASH_DAYS + 1))
    sales = sales.withColumn("stretch", stretch("trade_date"))
    bought = bought.withColumn("stretch", F.explode(F.sequence(stretch("bought_on") - 1, stretch("bought_on") + 1)))
    near = F.abs(F.date_diff("trade_date", "bought_on")) <= WASH_DAYS
    pairs = sales.join(bought, ["account_tkn_id", "security_id", "stretch"]).filter(near & (F.col("other_lot") != F.col("lot_id")))
    return pairs.groupBy("trade_id", "account_tkn_id", "security_id", "trade_date", "quantity", "loss").agg(
        F.sum("bought_quantity").alias("replacement_quantity"), F.min("bought_on").alias("first_purchase")
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_SALES_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * REPLACE (upper(trim(side)) AS side) FROM trades),
lot AS (SELECT account_tkn_id, security_id, lot_id, sum(quantity * price) / sum(quantity) AS unit_cost,
               min(trade_date) AS start
        FROM t WHERE side = 'BUY' AND price IS NOT NULL GROUP BY ALL HAVING sum(quantity) <> 0),
sale AS (SELECT t.*, quantity * (price - unit_cost) AS result, trade_date - start > 365 AS long_term
         FROM t JOIN lot USING (account_tkn_id, security_id, lot_id) WHERE side = 'SELL' AND price IS NOT NULL)
"""

REALIZED_GAINS_LOSSES_SQL = _SALES_SQL + """
SELECT year(trade_date) AS reporting_year, quarter(trade_date) AS reporting_quarter, account_tkn_id,
       coalesce(sum(result) FILTER (WHERE NOT long_term AND result > 0), 0.0) AS realized_short_term_gains,
       coalesce(sum(result) FILTER (WHERE NOT long_term AND result < 0), 0.0) AS realized_short_term_losses,
       coalesce(sum(result) FILTER (WHERE long_term AND result > 0), 0.0) AS realized_long_term_gains,
       coalesce(sum(result) FILTER (WHERE long_term AND result < 0), 0.0) AS realized_long_term_losses,
       sum(result) AS net_gains
FROM sale GROUP BY ALL
"""

WASH_SALES_SQL = _SALES_SQL + """
SELECT s.trade_id, s.account_tkn_id, s.security_id, s.trade_date, s.quantity, -s.result AS loss,
       sum(b.quantity) AS replacement_quantity, min(b.trade_date) AS first_purchase
FROM sale s JOIN t b ON b.account_tkn_id = s.account_tkn_id AND b.security_id = s.security_id AND b.side = 'BUY'
  AND b.lot_id <> s.lot_id AND abs(b.trade_date - s.trade_date) <= 30
WHERE -s.result >= 0.01 GROUP BY ALL
"""
