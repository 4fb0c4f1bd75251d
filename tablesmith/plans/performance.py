"""Reports on lots and prices as they stood at the end of each quarter.

Trades are summed per quarter once; running totals over the quarters then give
each lot's and each position's state from one change to the next, and only
states that still hold something are sampled at quarter ends.  Prices work the
same way: the last price of each quarter with trades stays valid until the next
one.  No trade is repeated for later quarters or paired with days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.operators import dedup
from tablesmith.plans.lots import LONG_TERM_DAYS, LOT, realized_gains_losses, trades
from tablesmith.plans.portfolio import ACCOUNT_QUARTER, index_weights, matched_benchmarks
from tablesmith.session import read_table

SHORT_TERM_TAX, LONG_TERM_TAX = 0.4, 0.2


def quarter_number(day: str) -> Column:
    """Quarters counted in one row over the years, so that neighbours differ by 1."""
    return 4 * F.year(day) + F.quarter(day) - 1


def _calendar(number: str) -> list[Column]:
    return [(F.expr(f"{number} div 4")).cast("int").alias("reporting_year"), (F.col(number) % 4 + 1).alias("reporting_quarter")]


def _quarters_by_account(account_info: DataFrame) -> DataFrame:
    """Per account, the quarters (``quarters``) for which it has figures; never more than there are quarters."""
    number = 4 * F.col("reporting_year") + F.col("reporting_quarter") - 1
    return account_info.groupBy("account_tkn_id").agg(F.collect_set(number).alias("quarters"))


def running_states(changes: DataFrame, keys: list[str], sums: list[str], firsts: list[str] = ()) -> DataFrame:
    """Turn per-quarter ``changes`` into states: totals so far, valid ``since`` a quarter ``until`` before the next change.

    ``sums`` add up over the quarters; of ``firsts`` the least value so far counts.
    """
    order = Window.partitionBy(*keys).orderBy("quarter")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        *keys, F.col("quarter").alias("since"), F.lead("quarter").over(order).alias("until"),
        *[F.sum(c).over(so_far).alias(c) for c in sums], *[F.min(c).over(so_far).alias(c) for c in firsts],
    )


def _sampled(states: DataFrame, quarters: DataFrame, shift: int = 0) -> DataFrame:
    """Each state once for every quarter of its account at whose end (``shift`` quarters earlier) it was valid."""
    valid = F.filter("quarters", lambda q: (q - shift >= F.col("since")) & (F.col("until").isNull() | (q - shift < F.col("until"))))
    return states.join(quarters, "account_tkn_id").withColumn("quarter", F.explode(valid)).drop("quarters", "since", "until")


def quarter_end_prices(all_trades: DataFrame, last_quarter: Column) -> DataFrame:
    """Per security and quarter, the price of its latest priced trade up to the quarter's end, up to ``last_quarter``."""
    latest = all_trades.filter(F.col("price").isNotNull()).groupBy("security_id", quarter_number("trade_date").alias("since")).agg(
        F.max_by("price", F.struct("trade_date", "trade_id")).alias("price"))
    following = F.lead("since").over(Window.partitionBy("security_id").orderBy("since"))
    until = F.coalesce(following - 1, F.greatest(last_quarter, F.col("since")))
    return latest.withColumn("until", until).select(
        "security_id", F.explode(F.sequence("since", "until")).alias("quarter"), "price")


def _last_quarter(account_info: DataFrame) -> Column:
    return account_info.select(F.max(4 * F.col("reporting_year") + F.col("reporting_quarter") - 1)).scalar()


def open_lots(all_trades: DataFrame, account_info: DataFrame) -> DataFrame:
    """The lots still open at the end of each quarter of their account, with ``open`` shares, ``unit_cost`` and ``start``."""
    bought, priced = F.col("side") == "BUY", F.col("price").isNotNull()
    shares = F.col("quantity")
    changes = all_trades.filter(F.col("side").isin("BUY", "SELL")).groupBy(*LOT, quarter_number("trade_date").alias("quarter")).agg(
        F.sum(F.when(bought, shares).otherwise(-shares)).alias("open"),
        F.sum(F.when(bought & priced, shares * F.col("price"))).alias("cost"),
        F.sum(F.when(bought & priced, shares)).alias("bought"),
        F.min(F.when(bought & priced, F.col("trade_date"))).alias("start"),
    )
    held = running_states(changes, LOT, ["open", "cost", "bought"], ["start"]).filter("open > 0 AND bought <> 0")
    return _sampled(held, _quarters_by_account(account_info)).withColumn("unit_cost", F.col("cost") / F.col("bought"))


def unrealized_gains_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter, the gains and losses that selling all open lots at the last price would realize, by term."""
    rows, accounts = trades(spark, data_dir), read_table(spark, data_dir, "account_info")
    lots = open_lots(rows, accounts).join(quarter_end_prices(rows, _last_quarter(accounts)), ["security_id", "quarter"])
    year, quarter = _calendar("quarter")
    quarter_end = F.last_day(F.make_date(year, 3 * quarter, F.lit(1)))
    lots = lots.withColumns({
        "gain": F.col("open") * (F.col("price") - F.col("unit_cost")),
        "long_term": F.date_diff(quarter_end, "start") > LONG_TERM_DAYS,
    })

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("gain")).otherwise(0.0))

    return lots.groupBy("quarter", "account_tkn_id").agg(
        F.sum(F.col("open") * F.col("price")).alias("market_value"),
        F.sum(F.col("open") * F.col("unit_cost")).alias("cost_basis"),
        total("NOT long_term AND gain > 0").alias("unrealized_short_term_gains"),
        total("NOT long_term AND gain < 0").alias("unrealized_short_term_losses"),
        total("long_term AND gain > 0").alias("unrealized_long_term_gains"),
        total("long_term AND gain < 0").alias("unrealized_long_term_losses"),
    ).select(year, quarter, "account_tkn_id", "market_value", "cost_basis", "unrealized_short_term_gains",
             "unrealized_short_term_losses", "unrealized_long_term_gains", "unrealized_long_term_losses")


def security_returns(prices: DataFrame) -> DataFrame:
    """Per security and quarter, its return in percent and the price (``before``) at the end of the quarter before."""
    earlier = prices.select("security_id", (F.col("quarter") + 1).alias("quarter"), F.col("price").alias("before"))
    return prices.join(earlier, ["security_id", "quarter"]).filter("before <> 0").select(
        "security_id", "quarter", "before", (100 * (F.col("price") / F.col("before") - 1)).alias("return"))


def _performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """``portfolio_performance`` with the value held at the start (``start_value``)."""
    rows, accounts = trades(spark, data_dir), read_table(spark, data_dir, "account_info")
    returns = security_returns(quarter_end_prices(rows, _last_quarter(accounts)))
    change = F.when(F.col("side") == "BUY", F.col("quantity")).when(F.col("side") == "SELL", -F.col("quantity"))
    position = ["account_tkn_id", "security_id"]
    changes = rows.groupBy(*position, quarter_number("trade_date").alias("quarter")).agg(F.sum(change).alias("held"))
    held = _sampled(running_states(changes, position, ["held"]).filter("held > 0"), _quarters_by_account(accounts), shift=1)
    value = F.col("held") * F.col("before")
    by_account = held.join(returns, ["security_id", "quarter"]).groupBy("quarter", "account_tkn_id").agg(
        F.sum(value * F.col("return")).alias("weighted"), F.sum(value).alias("start_value")).filter("start_value <> 0")
    by_index = index_weights(spark, data_dir).join(returns, "security_id").groupBy("benchmark", "quarter").agg(
        F.sum(F.col("bench_weight") * F.col("return")).alias("weighted"), F.sum("bench_weight").alias("weight"),
    ).filter("weight <> 0").select("benchmark", "quarter", (F.col("weighted") / F.col("weight")).alias("benchmark_return"))
    account_return = (F.col("weighted") / F.col("start_value")).alias("account_return")
    return (
        by_account.select(*_calendar("quarter"), "quarter", "account_tkn_id", account_return, "start_value")
        .join(matched_benchmarks(spark, data_dir), list(ACCOUNT_QUARTER), "left")
        .join(by_index, ["benchmark", "quarter"], "left")
    )


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter, the return of what was held at its start next to that of the account's benchmark index."""
    return _performance(spark, data_dir).select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "account_return", "benchmark", "benchmark_return",
        (F.col("account_return") - F.col("benchmark_return")).alias("difference"))


def after_tax_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter, the return after tax on realized gains; realized losses save tax.

    An account-quarter pays no tax if all its newest figures say that it is not taxable.
    """
    taxable = dedup.latest_aggregates(
        read_table(spark, data_dir, "account_info"), ACCOUNT_QUARTER, "last_modified",
        {"taxable": F.max(F.coalesce("is_taxable", F.lit(True)))},
    ).select(*ACCOUNT_QUARTER, "taxable")
    realized = realized_gains_losses(spark, data_dir).select(*ACCOUNT_QUARTER, (
        SHORT_TERM_TAX * (F.col("realized_short_term_gains") + F.col("realized_short_term_losses"))
        + LONG_TERM_TAX * (F.col("realized_long_term_gains") + F.col("realized_long_term_losses"))
    ).alias("due"))
    joined = _performance(spark, data_dir).join(taxable, list(ACCOUNT_QUARTER)).join(realized, list(ACCOUNT_QUARTER), "left")
    tax = F.when(F.col("taxable"), F.coalesce("due", F.lit(0.0))).otherwise(0.0)
    return joined.withColumn("tax", tax).withColumn("tax_alpha", -100 * F.col("tax") / F.col("start_value")).withColumn(
        "after_tax_return", F.col("account_return") + F.col("tax_alpha")
    ).select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "account_return", "benchmark_return", "tax",
        "after_tax_return", (F.col("after_tax_return") - F.col("benchmark_return")).alias("after_tax_difference"), "tax_alpha")


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_QUARTERS_SQL = """
WITH t AS (SELECT DISTINCT ON (trade_id) * REPLACE (upper(trim(side)) AS side) FROM trades),
aq AS (SELECT DISTINCT reporting_year, reporting_quarter, account_tkn_id,
              make_date(reporting_year, reporting_quarter * 3 - 2, 1) AS first_day,
              last_day(make_date(reporting_year, reporting_quarter * 3, 1)) AS last_day FROM account_info),
days AS (SELECT DISTINCT first_day, last_day FROM aq),
price_at AS (SELECT d.last_day AS day, security_id, arg_max(price, (trade_date, trade_id)) AS price
             FROM (SELECT last_day FROM days UNION SELECT first_day - 1 FROM days) d
             JOIN t ON trade_date <= d.last_day AND price IS NOT NULL GROUP BY ALL)
"""

UNREALIZED_GAINS_BY_TERM_SQL = _QUARTERS_SQL + """,
lot AS (SELECT reporting_year, reporting_quarter, account_tkn_id, security_id, lot_id, last_day,
               sum(CASE side WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END) AS left_over,
               sum(quantity * price) FILTER (WHERE side = 'BUY' AND price IS NOT NULL)
                 / nullif(sum(quantity) FILTER (WHERE side = 'BUY' AND price IS NOT NULL), 0) AS unit_cost,
               min(trade_date) FILTER (WHERE side = 'BUY' AND price IS NOT NULL) AS start
        FROM aq JOIN t USING (account_tkn_id) WHERE trade_date <= last_day GROUP BY ALL
        HAVING left_over > 0 AND unit_cost IS NOT NULL),
g AS (SELECT lot.*, price, left_over * (price - unit_cost) AS gain, last_day - start > 365 AS long_term
      FROM lot JOIN price_at p ON p.day = last_day AND p.security_id = lot.security_id)
SELECT reporting_year, reporting_quarter, account_tkn_id,
       sum(left_over * price) AS market_value, sum(left_over * unit_cost) AS cost_basis,
       coalesce(sum(gain) FILTER (WHERE NOT long_term AND gain > 0), 0.0) AS unrealized_short_term_gains,
       coalesce(sum(gain) FILTER (WHERE NOT long_term AND gain < 0), 0.0) AS unrealized_short_term_losses,
       coalesce(sum(gain) FILTER (WHERE long_term AND gain > 0), 0.0) AS unrealized_long_term_gains,
       coalesce(sum(gain) FILTER (WHERE long_term AND gain < 0), 0.0) AS unrealized_long_term_losses
FROM g GROUP BY ALL
"""

_PERFORMANCE_SQL = _QUARTERS_SQL + """,
ret AS (SELECT first_day, b.security_id, a.price AS earlier, 100 * (b.price / a.price - 1) AS r
        FROM days JOIN price_at b ON b.day = last_day JOIN price_at a ON a.day = first_day - 1 AND a.security_id = b.security_id
        WHERE a.price <> 0),
held AS (SELECT reporting_year, reporting_quarter, account_tkn_id, first_day, security_id,
                sum(CASE side WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END) AS q
         FROM aq JOIN t USING (account_tkn_id) WHERE trade_date < first_day GROUP BY ALL HAVING q > 0),
acc AS (SELECT reporting_year, reporting_quarter, account_tkn_id, first_day, sum(q * earlier * r) / sum(q * earlier) AS account_return,
               sum(q * earlier) AS start_value
        FROM held JOIN ret USING (first_day, security_id) GROUP BY ALL),
names AS (SELECT DISTINCT index_long_name, lower(trim(regexp_replace(index_long_name, '\\s+', ' ', 'g'))) AS norm FROM index_constituents),
bench AS (SELECT account_tkn_id, reporting_year, reporting_quarter,
                 lower(trim(regexp_replace(min(benchmark_long_name), '\\s+', ' ', 'g'))) AS norm,
                 bool_or(coalesce(is_taxable, true)) AS taxable
          FROM (SELECT *, max(last_modified) OVER (PARTITION BY account_tkn_id, reporting_year, reporting_quarter) AS mx
                FROM account_info) WHERE last_modified = mx GROUP BY ALL),
idx AS (SELECT index_long_name, first_day, sum(weight * r) / sum(weight) AS benchmark_return
        FROM index_constituents JOIN ret USING (security_id) WHERE weight IS NOT NULL GROUP BY ALL),
perf AS (SELECT acc.*, n.index_long_name AS benchmark, benchmark_return, taxable
         FROM acc JOIN bench b USING (account_tkn_id, reporting_year, reporting_quarter)
         LEFT JOIN names n USING (norm) LEFT JOIN idx ON idx.index_long_name = n.index_long_name AND idx.first_day = acc.first_day)
"""

PORTFOLIO_PERFORMANCE_SQL = _PERFORMANCE_SQL + """
SELECT reporting_year, reporting_quarter, account_tkn_id, account_return, benchmark, benchmark_return,
       account_return - benchmark_return AS difference FROM perf
"""

AFTER_TAX_PERFORMANCE_SQL = _PERFORMANCE_SQL + """,
lots AS (SELECT account_tkn_id, security_id, lot_id, sum(quantity * price) / sum(quantity) AS unit_cost, min(trade_date) AS start
         FROM t WHERE side = 'BUY' AND price IS NOT NULL GROUP BY ALL HAVING sum(quantity) <> 0),
due AS (SELECT account_tkn_id, year(trade_date) AS reporting_year, quarter(trade_date) AS reporting_quarter,
               sum(quantity * (price - unit_cost) * CASE WHEN trade_date - start > 365 THEN 0.2 ELSE 0.4 END) AS due
        FROM t JOIN lots USING (account_tkn_id, security_id, lot_id) WHERE side = 'SELL' AND price IS NOT NULL GROUP BY ALL),
taxed AS (SELECT perf.*, CASE WHEN taxable THEN coalesce(due, 0.0) ELSE 0.0 END AS tax
          FROM perf LEFT JOIN due USING (account_tkn_id, reporting_year, reporting_quarter))
SELECT reporting_year, reporting_quarter, account_tkn_id, account_return, benchmark_return, tax,
       account_return - 100 * tax / start_value AS after_tax_return,
       account_return - 100 * tax / start_value - benchmark_return AS after_tax_difference, -100 * tax / start_value AS tax_alpha
FROM taxed
"""
