"""Portfolio reports over current holdings: weights, exposures, values, risk.

All reports start from *positions*: the current rows of each holding key
(greatest ``last_modified``; ties and repeats all count) summed per key into
one market value, NULLs ignored; a key with no value at all is not a
position.  Positions are aggregated per (key, version) and each key keeps
its newest version's sums (``latest_aggregates``), so no join back to the
rows is needed.  Account totals are computed with a grouped aggregate and joined
back rather than with a window, so an account holding a large share of all
positions is combined map-side and its join can be split by adaptive
execution.  Reference tables (securities, restriction links, index weights)
are small, and Spark broadcasts them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.operators import dedup
from tablesmith.operators.hierarchy import ancestor_closure
from tablesmith.plans.holdings import DELTA, HOLDING_KEY
from tablesmith.session import read_table

ACCOUNT_QUARTER = ("account_tkn_id", "reporting_year", "reporting_quarter")
ROWS_PER_TASK = 100_000


def positions(holdings: DataFrame) -> DataFrame:
    """One row per holding key with a value: ``value`` = Σ market_value of current rows."""
    latest = dedup.latest_aggregates(
        holdings, HOLDING_KEY, DELTA, {"value": F.sum("market_value"), "__n": F.count("market_value")}
    )
    return latest.filter(F.col("__n") > 0).select(*HOLDING_KEY, "value")


def holding_totals(holdings: DataFrame) -> DataFrame:
    """One row per holding key with what the reports need of its current rows: value, cost, gains and losses."""
    gain = F.col("market_value") - F.col("cost_basis")
    return dedup.latest_aggregates(
        holdings, HOLDING_KEY, DELTA,
        {
            "value": F.sum("market_value"),
            "n_values": F.count("market_value"),
            "cost": F.sum("cost_basis"),
            "gains": F.sum(F.when(gain > 0, gain)),
            "losses": F.sum(F.when(gain < 0, gain)),
        },
    )


def _positions(spark: SparkSession, data_dir: str, totals: DataFrame | None) -> DataFrame:
    """Positions from ``totals`` (see :func:`holding_totals`) where several reports share them, else from the holdings."""
    if totals is None:
        return positions(read_table(spark, data_dir, "holdings"))
    return totals.filter(F.col("n_values") > 0).select(*HOLDING_KEY, "value")


def with_portfolio_weight(pos: DataFrame) -> DataFrame:
    """Add ``portfolio_weight`` = 100 × value / account-quarter total (NULL if 0)."""
    totals = pos.groupBy(*ACCOUNT_QUARTER).agg(F.sum("value").alias("__total"))
    weight = F.when(F.col("__total") != 0, F.lit(100.0) * F.col("value") / F.col("__total"))
    return pos.join(totals, list(ACCOUNT_QUARTER)).withColumn("portfolio_weight", weight)


def _securities(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    sec = read_table(spark, data_dir, "securities").select(F.col("id").alias("security_id"), *cols)
    return sec


def top_holdings(spark: SparkSession, data_dir: str, top_n: int = 10, totals: DataFrame | None = None) -> DataFrame:
    """Per account-quarter, the ``top_n`` positions by portfolio weight.

    The rank filter lets Spark cut each group to ``top_n`` rows inside every
    map task before the shuffle (a window group limit), so a large account
    sends at most ``top_n`` rows per task to its final ranking.
    """
    pos = with_portfolio_weight(_positions(spark, data_dir, totals))
    w = Window.partitionBy(*ACCOUNT_QUARTER).orderBy(
        F.col("portfolio_weight").desc_nulls_last(), F.col("security_id").asc()
    )
    ranked = pos.withColumn("weight_rank", F.row_number().over(w)).filter(F.col("weight_rank") <= top_n)
    names = _securities(spark, data_dir, F.col("company_name").alias("security_name"))
    return ranked.join(names, "security_id", "left").select(
        "reporting_year", "reporting_quarter", "account_tkn_id",
        F.col("weight_rank").cast("int").alias("weight_rank"),
        "security_id", "security_name", "portfolio_weight",
    )


def _share_by(pos: DataFrame, group_col: str) -> DataFrame:
    totals = pos.groupBy(*ACCOUNT_QUARTER).agg(F.sum("value").alias("__total"))
    groups = pos.groupBy(*ACCOUNT_QUARTER, group_col).agg(
        F.sum("value").alias("__value"), F.count(F.lit(1)).alias("positions")
    )
    weight = F.when(F.col("__total") != 0, F.lit(100.0) * F.col("__value") / F.col("__total"))
    return groups.join(totals, list(ACCOUNT_QUARTER)).withColumn("portfolio_weight", weight)


def sector_weights(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Per account-quarter and sector: share of portfolio value and positions."""
    pos = _positions(spark, data_dir, totals)
    pos = pos.join(_securities(spark, data_dir, "sector_id"), "security_id", "left")
    return _share_by(pos, "sector_id").select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "sector_id", "positions", "portfolio_weight"
    )


def index_sector_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per benchmark index and sector: constituents and weight in percent of the index."""
    sectors = read_table(spark, data_dir, "security_sectors").groupBy(F.col("id").alias("sector_id")).agg(
        F.min(F.trim("sector_name")).alias("sector_name"))
    rows = read_table(spark, data_dir, "index_constituents").filter(F.col("weight").isNotNull())
    names = rows.groupBy(F.col("index_id").alias("named")).agg(F.min("index_long_name").alias("index_long_name"))
    weights = rows.join(_securities(spark, data_dir, "sector_id"), "security_id", "left").groupBy("index_id", "sector_id").agg(
        F.countDistinct("security_id").alias("constituents"), F.sum("weight").alias("benchmark_weight"))
    return weights.join(names, F.col("index_id").eqNullSafe(F.col("named"))).join(sectors, "sector_id", "left").select(
        "index_id", "index_long_name", F.col("sector_id").cast("int"), "sector_name", "constituents", "benchmark_weight")


def dividend_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter: a fourth of the yearly dividends that the value held implies."""
    held = positions(read_table(spark, data_dir, "holdings")).join(
        _securities(spark, data_dir, "dividend_yield"), "security_id", "left")
    income = F.sum(F.col("value") * F.col("dividend_yield") / 100) / 4
    return held.groupBy("reporting_year", "reporting_quarter", "account_tkn_id").agg(income.alias("dividend_income"))


def country_exposure(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Per account-quarter and issuer country (trimmed, lower-cased): value share."""
    pos = _positions(spark, data_dir, totals)
    country = F.nullif(F.lower(F.trim(F.col("country"))), F.lit(""))
    pos = pos.join(_securities(spark, data_dir, country.alias("country")), "security_id", "left")
    return _share_by(pos, "country").select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "country", "portfolio_weight"
    )


def portfolio_value(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Per account-quarter: positions, value, cost basis, unrealized gains and losses."""
    per_key = holding_totals(read_table(spark, data_dir, "holdings")) if totals is None else totals
    return (
        per_key.groupBy(*ACCOUNT_QUARTER)
        .agg(
            F.count_if(F.col("n_values") > 0).alias("positions"),
            F.sum(F.when(F.col("n_values") > 0, F.col("value"))).alias("market_value"),
            F.sum("cost").alias("cost_basis"),
            F.coalesce(F.sum("gains"), F.lit(0.0)).alias("unrealized_gains"),
            F.coalesce(F.sum("losses"), F.lit(0.0)).alias("unrealized_losses"),
        )
        .filter(F.col("positions") > 0)
        .select(
            "reporting_year", "reporting_quarter", "account_tkn_id", "positions",
            "market_value", "cost_basis", "unrealized_gains", "unrealized_losses",
        )
    )


def _weighted(value: str, attr: str):
    has = F.col(attr).isNotNull()
    num = F.sum(F.when(has, F.col(value) * F.col(attr)))
    den = F.sum(F.when(has, F.col(value)))
    return F.when(den != 0, num / den)


def portfolio_characteristics(spark: SparkSession, data_dir: str, totals: DataFrame | None = None) -> DataFrame:
    """Per account-quarter: holdings count, value-weighted yield and market cap."""
    pos = _positions(spark, data_dir, totals)
    pos = pos.join(_securities(spark, data_dir, "dividend_yield", "market_capitalization"), "security_id", "left")
    return pos.groupBy(*ACCOUNT_QUARTER).agg(
        F.count(F.lit(1)).alias("number_of_holdings"),
        _weighted("value", "dividend_yield").alias("dividend_yield"),
        _weighted("value", "market_capitalization").alias("weighted_average_cap"),
    ).select(
        "reporting_year", "reporting_quarter", "account_tkn_id",
        "number_of_holdings", "dividend_yield", "weighted_average_cap",
    )


def normalized_name(c) -> F.Column:
    """Name for matching: trimmed, space runs collapsed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def account_benchmarks(account_info: DataFrame) -> DataFrame:
    """Benchmark name per account-quarter from its newest account_info rows.

    When the newest rows disagree, the least name is taken.
    """
    latest = dedup.latest_aggregates(
        account_info, ("reporting_year", "reporting_quarter", "account_tkn_id"), "last_modified",
        {"benchmark_long_name": F.min("benchmark_long_name")},
    )
    return latest.select(*ACCOUNT_QUARTER, "benchmark_long_name")


def benchmark_active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter: active share against the account's benchmark index.

    active share = ½ Σ |w_p − w_b| over securities held or in the index.  It is
    computed as ½ (Σ_held |w_p − w_b| + Σ_index w_b − Σ_held∩index w_b), so the
    index is never expanded per account: only held positions are joined to
    the (broadcast, size-checked) index weights.
    """
    pos = with_portfolio_weight(positions(read_table(spark, data_dir, "holdings")))
    bench = account_benchmarks(read_table(spark, data_dir, "account_info")).filter(
        F.col("benchmark_long_name").isNotNull()
    )
    ic = read_table(spark, data_dir, "index_constituents")
    index_names = ic.groupBy("index_long_name").agg(F.lit(1).alias("__one")).select(
        "index_long_name", normalized_name("index_long_name").alias("__norm")
    )
    bench = bench.withColumn("__norm", normalized_name("benchmark_long_name")).join(
        index_names, "__norm"
    ).select(*ACCOUNT_QUARTER, F.col("index_long_name").alias("benchmark"))
    weights = (
        ic.filter(F.col("weight").isNotNull())
        .groupBy("index_long_name", "security_id")
        .agg(F.sum("weight").alias("bench_weight"))
    )
    index_total = weights.groupBy("index_long_name").agg(F.sum("bench_weight").alias("index_total"))
    held = pos.join(bench, list(ACCOUNT_QUARTER))
    held = held.join(
        weights.withColumnRenamed("index_long_name", "benchmark"),
        ["benchmark", "security_id"],
        "left",
    )
    bw = F.coalesce(F.col("bench_weight"), F.lit(0.0))
    per_account = held.groupBy(*ACCOUNT_QUARTER, "benchmark").agg(
        F.sum(F.abs(F.col("portfolio_weight") - bw)).alias("__held_diff"),
        F.sum(bw).alias("__held_bench"),
    )
    totals = index_total.withColumnRenamed("index_long_name", "benchmark")
    out = per_account.join(totals, "benchmark", "left")
    share = F.lit(0.5) * (
        F.col("__held_diff") + F.coalesce(F.col("index_total"), F.lit(0.0)) - F.col("__held_bench")
    )
    return out.select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "benchmark", share.alias("active_share")
    )


def restriction_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every restriction with itself and each ancestor, at the least depth."""
    r = read_table(spark, data_dir, "restrictions")
    closure = ancestor_closure(r, "id", "parent_restriction_id")
    return closure.select(
        F.col("node_id").alias("restriction_id"), "ancestor_id", F.col("depth").cast("int").alias("depth")
    )


def restricted_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per restriction and quarter: accounts, positions and value held under it.

    A security falls under R when it is linked to R or to any descendant of
    R.  Each position gets its security's restrictions as one array, and positions are dealt by
    account and quarter before these unfold: every account is then counted where
    its positions are, in tasks whose number grows with the holdings.
    """
    closure = restriction_closure(spark, data_dir)
    links = read_table(spark, data_dir, "security_restrictions").select("security_id", "restriction_id").distinct()
    under = links.join(closure, "restriction_id").groupBy("security_id").agg(
        F.collect_set("ancestor_id").alias("restrictions"))
    holdings = read_table(spark, data_dir, "holdings")
    held = positions(holdings).join(under, "security_id").select(*ACCOUNT_QUARTER, "value", "restrictions")
    dealt = held.repartition(1 + holdings.count() // ROWS_PER_TASK, *ACCOUNT_QUARTER)
    per_account = dealt.select(*ACCOUNT_QUARTER, "value", F.explode("restrictions").alias("restriction_id")).groupBy(
        "restriction_id", *ACCOUNT_QUARTER).agg(F.count(F.lit(1)).alias("positions"), F.sum("value").alias("value"))
    return per_account.groupBy("restriction_id", "reporting_year", "reporting_quarter").agg(
        F.count("account_tkn_id").alias("accounts"),
        F.sum("positions").alias("positions"),
        F.sum("value").alias("market_value"),
    )


def matched_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter, its matched benchmark index name (``benchmark``)."""
    bench = account_benchmarks(read_table(spark, data_dir, "account_info")).filter(
        F.col("benchmark_long_name").isNotNull()
    )
    names = read_table(spark, data_dir, "index_constituents").select("index_long_name").distinct()
    names = names.select("index_long_name", normalized_name("index_long_name").alias("__norm"))
    return bench.withColumn("__norm", normalized_name("benchmark_long_name")).join(
        names, "__norm"
    ).select(*ACCOUNT_QUARTER, F.col("index_long_name").alias("benchmark"))


def index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index and security, the sum of its non-NULL weights (``bench_weight``)."""
    ic = read_table(spark, data_dir, "index_constituents").filter(F.col("weight").isNotNull())
    return ic.groupBy(F.col("index_long_name").alias("benchmark"), "security_id").agg(
        F.sum("weight").alias("bench_weight")
    )


def sector_weights_vs_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter and sector: portfolio weight next to the benchmark's.

    Rows cover sectors held or present in the account's benchmark; a side
    without the sector counts 0.  Account-quarters without a matched benchmark
    get NULL benchmark weights.  The benchmark side is aggregated per index and
    sector first (bounded by the index table) and joined per account-quarter.
    """
    keys = (*ACCOUNT_QUARTER, "sector_id")
    held = sector_weights(spark, data_dir).select(*[F.col(c).alias(f"h_{c}") for c in keys], "portfolio_weight")
    sectors = _securities(spark, data_dir, "sector_id")
    index_sectors = (
        index_weights(spark, data_dir).join(sectors, "security_id", "left")
        .groupBy("benchmark", "sector_id").agg(F.sum("bench_weight").alias("benchmark_weight"))
    )
    accounts = (
        held.select(*[F.col(f"h_{c}").alias(c) for c in ACCOUNT_QUARTER]).distinct()
        .join(matched_benchmarks(spark, data_dir), list(ACCOUNT_QUARTER), "left")
    )
    bench_side = accounts.join(index_sectors, "benchmark").select(
        *[F.col(c).alias(f"b_{c}") for c in keys], "benchmark_weight"
    )
    cond = [F.col(f"h_{c}") == F.col(f"b_{c}") for c in ACCOUNT_QUARTER]
    cond.append(F.col("h_sector_id").eqNullSafe(F.col("b_sector_id")))
    joined = held.join(bench_side, cond, "full_outer").select(
        *[F.coalesce(F.col(f"h_{c}"), F.col(f"b_{c}")).alias(c) for c in keys], "portfolio_weight", "benchmark_weight"
    )
    out = joined.join(accounts, list(ACCOUNT_QUARTER))
    return out.select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "sector_id",
        F.coalesce(F.col("portfolio_weight"), F.lit(0.0)).alias("portfolio_weight"),
        F.when(F.col("benchmark").isNotNull(), F.coalesce(F.col("benchmark_weight"), F.lit(0.0)))
        .alias("benchmark_weight"),
    )


def top_holdings_vs_benchmark(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top holdings with the security's weight in the account's benchmark.

    0 when the security is not in the benchmark; NULL without a matched
    benchmark.
    """
    top = top_holdings(spark, data_dir, top_n)
    with_bench = top.join(matched_benchmarks(spark, data_dir), list(ACCOUNT_QUARTER), "left")
    weights = index_weights(spark, data_dir)
    out = with_bench.join(weights, ["benchmark", "security_id"], "left")
    bw = F.when(F.col("benchmark").isNotNull(), F.coalesce(F.col("bench_weight"), F.lit(0.0)))
    return out.select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "weight_rank", "security_id", "security_name",
        "portfolio_weight", bw.alias("benchmark_weight"),
    )


def benchmark_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter with a matched benchmark: the index's holdings count,
    weight-weighted dividend yield and weight-weighted market capitalization.

    Computed once per index (a reference-sized table), then joined to the
    account-quarters.
    """
    w = index_weights(spark, data_dir).join(
        _securities(spark, data_dir, "dividend_yield", "market_capitalization"), "security_id", "left"
    )
    per_index = w.groupBy("benchmark").agg(
        F.count(F.lit(1)).alias("benchmark_number_of_holdings"),
        _weighted("bench_weight", "dividend_yield").alias("benchmark_dividend_yield"),
        _weighted("bench_weight", "market_capitalization").alias("benchmark_weighted_average_cap"),
    )
    held = positions(read_table(spark, data_dir, "holdings")).select(*ACCOUNT_QUARTER).distinct()
    accounts = held.join(matched_benchmarks(spark, data_dir), list(ACCOUNT_QUARTER))
    return accounts.join(per_index, "benchmark").select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "benchmark",
        "benchmark_number_of_holdings", "benchmark_dividend_yield", "benchmark_weighted_average_cap",
    )


def account_restriction_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter with positions: how many positions are in restricted
    securities (linked to any known restriction) and whether any are."""
    known = read_table(spark, data_dir, "restrictions").select(F.col("id").alias("restriction_id"))
    restricted = (
        read_table(spark, data_dir, "security_restrictions")
        .join(known, "restriction_id", "left_semi")
        .select("security_id").distinct()
        .withColumn("__r", F.lit(1))
    )
    pos = positions(read_table(spark, data_dir, "holdings"))
    flagged = pos.join(restricted, "security_id", "left")
    return flagged.groupBy(*ACCOUNT_QUARTER).agg(
        F.count("__r").alias("restricted_positions")
    ).select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "restricted_positions",
        (F.col("restricted_positions") > 0).alias("has_restriction"),
    )



def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account-quarter and currency: share of current portfolio value.

    Currency codes are trimmed and upper-cased; NULL or blank codes form the
    group NULL.  Current rows without a market value do not count.
    """
    current = dedup.latest_per_key(read_table(spark, data_dir, "holdings"), HOLDING_KEY, DELTA)
    rows = current.filter(F.col("market_value").isNotNull()).select(
        *ACCOUNT_QUARTER, F.nullif(F.upper(F.trim("currency")), F.lit("")).alias("currency"),
        F.col("market_value").alias("value"),
    )
    return _share_by(rows, "currency").select(
        "reporting_year", "reporting_quarter", "account_tkn_id", "currency", "portfolio_weight"
    )



def model_target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, security and target date: model target weight against the
    actual portfolio weight of the quarter ending on that date.

    Targets come from the model-target landings bound by position (they keep
    the security id, which the cooked table's output list drops).  A repeated
    target keeps the line with the latest review time text, then the largest
    weight.  ``portfolio_weight`` is 0 for a security the account does not
    hold that quarter and NULL when the account holds nothing then; ``drift``
    = portfolio_weight - target_weight.
    """
    from tablesmith.functions.conversions import to_double_or_zero
    from tablesmith.plans.landing import model_targets_bound

    bound = model_targets_bound(spark, data_dir)
    day = F.col("as_of").try_cast("date")
    targets = bound.select(
        F.col("ACCOUNT_TKN_ID").try_cast("bigint").alias("account_tkn_id"),
        F.col("SECURITY_ID").try_cast("bigint").alias("security_id"),
        day.alias("as_of"),
        F.year(day).alias("reporting_year"),
        F.quarter(day).alias("reporting_quarter"),
        F.struct(F.coalesce(F.col("REVIEW_DATE"), F.lit("")), to_double_or_zero("TARGET_WEIGHT")).alias("__t"),
    ).filter(F.col("account_tkn_id").isNotNull() & F.col("security_id").isNotNull() & F.col("as_of").isNotNull())
    targets = targets.groupBy("account_tkn_id", "security_id", "as_of", "reporting_year", "reporting_quarter").agg(
        F.max("__t").alias("__t")
    ).select("*", F.col("__t.col2").alias("target_weight")).drop("__t")
    weights = with_portfolio_weight(positions(read_table(spark, data_dir, "holdings")))
    held_accounts = weights.select(*ACCOUNT_QUARTER).distinct().withColumn("__held", F.lit(True))
    out = (
        targets.join(weights.select(*ACCOUNT_QUARTER, "security_id", "portfolio_weight"),
                     [*ACCOUNT_QUARTER, "security_id"], "left")
        .join(held_accounts, list(ACCOUNT_QUARTER), "left")
    )
    actual = F.when(F.col("__held"), F.coalesce(F.col("portfolio_weight"), F.lit(0.0)))
    return out.select(
        "account_tkn_id", "security_id", "as_of", "target_weight", actual.alias("portfolio_weight"),
        (actual - F.col("target_weight")).alias("drift"),
    )



def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and quarter held in both it and the preceding quarter:
    one-way turnover = ½ Σ |weight now − weight before| over securities held in
    either quarter (absent weights count 0), positions added and removed.

    Weights are portfolio weights of current positions; account-quarters whose
    total value is 0 (no weights) are left out.  Each quarter's weights are
    joined to the previous quarter's on (account, security) with a full outer
    join, so no account is expanded beyond its own positions.
    """
    w = with_portfolio_weight(positions(read_table(spark, data_dir, "holdings"))).filter(
        F.col("portfolio_weight").isNotNull()
    )
    idx = F.col("reporting_year") * 4 + F.col("reporting_quarter") - 1
    now = w.select("account_tkn_id", "security_id", idx.alias("q"), F.col("portfolio_weight").alias("w_now"))
    before = w.select("account_tkn_id", "security_id", (idx + 1).alias("q"), F.col("portfolio_weight").alias("w_prev"))
    pairs = now.join(before, ["account_tkn_id", "security_id", "q"], "full_outer")
    per_account = pairs.groupBy("account_tkn_id", "q").agg(
        (F.lit(0.5) * F.sum(F.abs(F.coalesce("w_now", F.lit(0.0)) - F.coalesce("w_prev", F.lit(0.0))))).alias("turnover"),
        F.count_if(F.col("w_prev").isNull()).alias("positions_added"),
        F.count_if(F.col("w_now").isNull()).alias("positions_removed"),
        F.count("w_now").alias("__now"),
        F.count("w_prev").alias("__prev"),
    )
    return per_account.filter((F.col("__now") > 0) & (F.col("__prev") > 0)).select(
        (F.floor(F.col("q") / 4)).cast("int").alias("reporting_year"),
        (F.col("q") % 4 + 1).cast("int").alias("reporting_quarter"),
        "account_tkn_id", "turnover", "positions_added", "positions_removed",
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

POSITIONS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, max(last_modified) OVER (
      PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx FROM holdings)
  WHERE last_modified = mx)
SELECT account_tkn_id, security_id, reporting_year, reporting_quarter, sum(market_value) AS value
FROM cur GROUP BY ALL HAVING count(market_value) > 0
"""

WEIGHTED_POSITIONS_SQL = """
WITH pos AS (""" + POSITIONS_SQL + """),
tot AS (SELECT account_tkn_id, reporting_year, reporting_quarter, sum(value) AS total FROM pos GROUP BY ALL)
SELECT pos.*, CASE WHEN total <> 0 THEN 100.0 * value / total END AS portfolio_weight
FROM pos JOIN tot USING (account_tkn_id, reporting_year, reporting_quarter)
"""

TOP_HOLDINGS_SQL = """
WITH w AS (""" + WEIGHTED_POSITIONS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY account_tkn_id, reporting_year, reporting_quarter
                                   ORDER BY portfolio_weight DESC NULLS LAST, security_id) AS weight_rank FROM w)
SELECT reporting_year, reporting_quarter, account_tkn_id, weight_rank::INTEGER AS weight_rank, r.security_id,
       s.company_name AS security_name, portfolio_weight
FROM r LEFT JOIN securities s ON s.id = r.security_id WHERE weight_rank <= 10
"""

SECTOR_WEIGHTS_SQL = """
WITH pos AS (""" + POSITIONS_SQL + """),
tot AS (SELECT account_tkn_id, reporting_year, reporting_quarter, sum(value) AS total FROM pos GROUP BY ALL),
g AS (SELECT account_tkn_id, reporting_year, reporting_quarter, s.sector_id, sum(value) AS v, count(*) AS positions
      FROM pos LEFT JOIN securities s ON s.id = pos.security_id GROUP BY ALL)
SELECT reporting_year, reporting_quarter, account_tkn_id, sector_id, positions,
       CASE WHEN total <> 0 THEN 100.0 * v / total END AS portfolio_weight
FROM g JOIN tot USING (account_tkn_id, reporting_year, reporting_quarter)
"""

COUNTRY_EXPOSURE_SQL = """
WITH pos AS (""" + POSITIONS_SQL + """),
tot AS (SELECT account_tkn_id, reporting_year, reporting_quarter, sum(value) AS total FROM pos GROUP BY ALL),
g AS (SELECT account_tkn_id, reporting_year, reporting_quarter, nullif(lower(trim(s.country)), '') AS country,
             sum(value) AS v
      FROM pos LEFT JOIN securities s ON s.id = pos.security_id GROUP BY ALL)
SELECT reporting_year, reporting_quarter, account_tkn_id, country,
       CASE WHEN total <> 0 THEN 100.0 * v / total END AS portfolio_weight
FROM g JOIN tot USING (account_tkn_id, reporting_year, reporting_quarter)
"""

INDEX_SECTOR_WEIGHTS_SQL = """
WITH c AS (SELECT c.*, s.sector_id, min(index_long_name) OVER (PARTITION BY index_id) AS least_name
           FROM index_constituents c LEFT JOIN securities s ON s.id = c.security_id WHERE weight IS NOT NULL)
SELECT index_id, least_name AS index_long_name, c.sector_id, trim(x.sector_name) AS sector_name,
       count(DISTINCT security_id) AS constituents, sum(weight) AS benchmark_weight
FROM c LEFT JOIN (SELECT id, min(trim(sector_name)) AS sector_name FROM security_sectors GROUP BY id) x
  ON x.id = c.sector_id GROUP BY ALL
"""

DIVIDEND_INCOME_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, max(last_modified) OVER (
      PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx FROM holdings)
  WHERE last_modified = mx),
k AS (SELECT account_tkn_id, security_id, reporting_year, reporting_quarter, sum(market_value) AS value
      FROM cur GROUP BY ALL HAVING count(market_value) > 0)
SELECT reporting_year, reporting_quarter, account_tkn_id, sum(value * dividend_yield / 100) / 4 AS dividend_income
FROM k LEFT JOIN securities s ON s.id = k.security_id GROUP BY ALL
"""

PORTFOLIO_VALUE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, max(last_modified) OVER (
      PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx FROM holdings)
  WHERE last_modified = mx),
k AS (SELECT account_tkn_id, security_id, reporting_year, reporting_quarter,
             sum(market_value) AS value, count(market_value) AS n, sum(cost_basis) AS cost,
             sum(CASE WHEN market_value - cost_basis > 0 THEN market_value - cost_basis END) AS gains,
             sum(CASE WHEN market_value - cost_basis < 0 THEN market_value - cost_basis END) AS losses
      FROM cur GROUP BY ALL)
SELECT reporting_year, reporting_quarter, account_tkn_id, count(*) FILTER (WHERE n > 0) AS positions,
       sum(value) FILTER (WHERE n > 0) AS market_value, sum(cost) AS cost_basis,
       coalesce(sum(gains), 0.0) AS unrealized_gains, coalesce(sum(losses), 0.0) AS unrealized_losses
FROM k GROUP BY ALL HAVING count(*) FILTER (WHERE n > 0) > 0
"""

PORTFOLIO_CHARACTERISTICS_SQL = """
WITH pos AS (""" + POSITIONS_SQL + """),
j AS (SELECT pos.*, s.dividend_yield AS dy, s.market_capitalization AS cap
      FROM pos LEFT JOIN securities s ON s.id = pos.security_id)
SELECT reporting_year, reporting_quarter, account_tkn_id, count(*) AS number_of_holdings,
       CASE WHEN sum(value) FILTER (WHERE dy IS NOT NULL) <> 0
            THEN sum(value * dy) FILTER (WHERE dy IS NOT NULL) / sum(value) FILTER (WHERE dy IS NOT NULL) END
         AS dividend_yield,
       CASE WHEN sum(value) FILTER (WHERE cap IS NOT NULL) <> 0
            THEN sum(value * cap) FILTER (WHERE cap IS NOT NULL) / sum(value) FILTER (WHERE cap IS NOT NULL) END
         AS weighted_average_cap
FROM j GROUP BY ALL
"""

BENCHMARK_ACTIVE_SHARE_SQL = """
WITH w AS (""" + WEIGHTED_POSITIONS_SQL + """),
ai AS (SELECT * FROM (SELECT *, max(last_modified) OVER (
         PARTITION BY reporting_year, reporting_quarter, account_tkn_id) AS mx FROM account_info)
       WHERE last_modified = mx),
b AS (SELECT account_tkn_id, reporting_year, reporting_quarter, min(benchmark_long_name) AS name FROM ai GROUP BY ALL),
idx AS (SELECT DISTINCT index_long_name FROM index_constituents),
bm AS (SELECT b.account_tkn_id, b.reporting_year, b.reporting_quarter, idx.index_long_name AS benchmark
       FROM b JOIN idx ON lower(trim(regexp_replace(b.name, '\\s+', ' ', 'g')))
                        = lower(trim(regexp_replace(idx.index_long_name, '\\s+', ' ', 'g')))),
iw AS (SELECT index_long_name, security_id, sum(weight) AS bw FROM index_constituents
       WHERE weight IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT bm.*, w.security_id, w.portfolio_weight AS pw, coalesce(iw.bw, 0) AS bw
  FROM bm JOIN w USING (account_tkn_id, reporting_year, reporting_quarter)
  LEFT JOIN iw ON iw.index_long_name = bm.benchmark AND iw.security_id = w.security_id
  UNION ALL
  SELECT bm.*, iw.security_id, 0 AS pw, iw.bw
  FROM bm JOIN iw ON iw.index_long_name = bm.benchmark
  WHERE EXISTS (SELECT 1 FROM w WHERE w.account_tkn_id = bm.account_tkn_id AND w.reporting_year = bm.reporting_year
                AND w.reporting_quarter = bm.reporting_quarter)
    AND NOT EXISTS (SELECT 1 FROM w WHERE w.account_tkn_id = bm.account_tkn_id AND w.reporting_year = bm.reporting_year
                    AND w.reporting_quarter = bm.reporting_quarter AND w.security_id = iw.security_id))
SELECT reporting_year, reporting_quarter, account_tkn_id, benchmark, 0.5 * sum(abs(pw - bw)) AS active_share
FROM pairs GROUP BY ALL
"""

RESTRICTION_CLOSURE_SQL = """
WITH RECURSIVE walk(restriction_id, ancestor_id, depth) AS (
  SELECT id, id, 0 FROM restrictions
  UNION
  SELECT w.restriction_id, r.parent_restriction_id, w.depth + 1
  FROM walk w JOIN restrictions r ON r.id = w.ancestor_id
  WHERE r.parent_restriction_id IN (SELECT id FROM restrictions)
    AND w.depth < (SELECT count(*) FROM restrictions))
SELECT restriction_id, ancestor_id, min(depth)::INTEGER AS depth FROM walk GROUP BY ALL
"""

RESTRICTED_HOLDINGS_SQL = """
WITH clo AS (""" + RESTRICTION_CLOSURE_SQL + """),
under AS (SELECT DISTINCT l.security_id, clo.ancestor_id AS restriction_id
          FROM security_restrictions l JOIN clo ON clo.restriction_id = l.restriction_id),
pos AS (""" + POSITIONS_SQL + """)
SELECT u.restriction_id, reporting_year, reporting_quarter, count(DISTINCT account_tkn_id) AS accounts,
       count(*) AS positions, sum(value) AS market_value
FROM pos JOIN under u USING (security_id) GROUP BY ALL
"""

_BENCHMARKS_SQL = """
SELECT b.account_tkn_id, b.reporting_year, b.reporting_quarter, idx.index_long_name AS benchmark
FROM (SELECT account_tkn_id, reporting_year, reporting_quarter, min(benchmark_long_name) AS name
      FROM (SELECT *, max(last_modified) OVER (PARTITION BY reporting_year, reporting_quarter, account_tkn_id) AS mx
            FROM account_info) WHERE last_modified = mx GROUP BY ALL) b
JOIN (SELECT DISTINCT index_long_name FROM index_constituents) idx
  ON lower(trim(regexp_replace(b.name, '\\s+', ' ', 'g'))) = lower(trim(regexp_replace(idx.index_long_name, '\\s+', ' ', 'g')))
"""

_INDEX_WEIGHTS_SQL = """
SELECT index_long_name AS benchmark, security_id, sum(weight) AS bw FROM index_constituents
WHERE weight IS NOT NULL GROUP BY ALL
"""

SECTOR_WEIGHTS_VS_BENCHMARK_SQL = """
WITH held AS (SELECT reporting_year, reporting_quarter, account_tkn_id, sector_id, portfolio_weight
              FROM (""" + SECTOR_WEIGHTS_SQL + """)),
acc AS (SELECT h.*, bm.benchmark FROM (SELECT DISTINCT reporting_year, reporting_quarter, account_tkn_id FROM held) h
        LEFT JOIN (""" + _BENCHMARKS_SQL + """) bm USING (reporting_year, reporting_quarter, account_tkn_id)),
isec AS (SELECT w.benchmark, s.sector_id, sum(w.bw) AS bw
         FROM (""" + _INDEX_WEIGHTS_SQL + """) w LEFT JOIN securities s ON s.id = w.security_id GROUP BY ALL),
bside AS (SELECT acc.reporting_year, acc.reporting_quarter, acc.account_tkn_id, isec.sector_id, isec.bw
          FROM acc JOIN isec ON isec.benchmark = acc.benchmark),
keys AS (SELECT reporting_year, reporting_quarter, account_tkn_id, sector_id FROM held
         UNION SELECT reporting_year, reporting_quarter, account_tkn_id, sector_id FROM bside)
SELECT k.reporting_year, k.reporting_quarter, k.account_tkn_id, k.sector_id,
       coalesce(h.portfolio_weight, 0.0) AS portfolio_weight,
       CASE WHEN acc.benchmark IS NOT NULL THEN coalesce(b.bw, 0.0) END AS benchmark_weight
FROM keys k
JOIN acc USING (reporting_year, reporting_quarter, account_tkn_id)
LEFT JOIN held h ON h.reporting_year = k.reporting_year AND h.reporting_quarter = k.reporting_quarter
  AND h.account_tkn_id = k.account_tkn_id AND h.sector_id IS NOT DISTINCT FROM k.sector_id
LEFT JOIN bside b ON b.reporting_year = k.reporting_year AND b.reporting_quarter = k.reporting_quarter
  AND b.account_tkn_id = k.account_tkn_id AND b.sector_id IS NOT DISTINCT FROM k.sector_id
"""

TOP_HOLDINGS_VS_BENCHMARK_SQL = """
WITH t AS (""" + TOP_HOLDINGS_SQL + """)
SELECT t.*, CASE WHEN bm.benchmark IS NOT NULL THEN coalesce(w.bw, 0.0) END AS benchmark_weight
FROM t LEFT JOIN (""" + _BENCHMARKS_SQL + """) bm USING (reporting_year, reporting_quarter, account_tkn_id)
LEFT JOIN (""" + _INDEX_WEIGHTS_SQL + """) w ON w.benchmark = bm.benchmark AND w.security_id = t.security_id
"""

BENCHMARK_CHARACTERISTICS_SQL = """
WITH w AS (SELECT w.*, s.dividend_yield AS dy, s.market_capitalization AS cap
           FROM (""" + _INDEX_WEIGHTS_SQL + """) w LEFT JOIN securities s ON s.id = w.security_id),
per AS (SELECT benchmark, count(*) AS benchmark_number_of_holdings,
               CASE WHEN sum(bw) FILTER (WHERE dy IS NOT NULL) <> 0
                    THEN sum(bw * dy) FILTER (WHERE dy IS NOT NULL) / sum(bw) FILTER (WHERE dy IS NOT NULL) END
                 AS benchmark_dividend_yield,
               CASE WHEN sum(bw) FILTER (WHERE cap IS NOT NULL) <> 0
                    THEN sum(bw * cap) FILTER (WHERE cap IS NOT NULL) / sum(bw) FILTER (WHERE cap IS NOT NULL) END
                 AS benchmark_weighted_average_cap
        FROM w GROUP BY benchmark),
held AS (SELECT DISTINCT reporting_year, reporting_quarter, account_tkn_id FROM (""" + POSITIONS_SQL + """))
SELECT reporting_year, reporting_quarter, account_tkn_id, bm.benchmark, benchmark_number_of_holdings,
       benchmark_dividend_yield, benchmark_weighted_average_cap
FROM held JOIN (""" + _BENCHMARKS_SQL + """) bm USING (reporting_year, reporting_quarter, account_tkn_id)
JOIN per USING (benchmark)
"""

ACCOUNT_RESTRICTION_FLAGS_SQL = """
WITH r AS (SELECT DISTINCT security_id FROM security_restrictions WHERE restriction_id IN (SELECT id FROM restrictions)),
pos AS (""" + POSITIONS_SQL + """)
SELECT reporting_year, reporting_quarter, account_tkn_id, count(r.security_id) AS restricted_positions,
       count(r.security_id) > 0 AS has_restriction
FROM pos LEFT JOIN r USING (security_id) GROUP BY ALL
"""

CURRENCY_EXPOSURE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, max(last_modified) OVER (
      PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx FROM holdings)
  WHERE last_modified = mx AND market_value IS NOT NULL),
tot AS (SELECT account_tkn_id, reporting_year, reporting_quarter, sum(market_value) AS total FROM cur GROUP BY ALL),
g AS (SELECT account_tkn_id, reporting_year, reporting_quarter, nullif(upper(trim(currency)), '') AS currency,
             sum(market_value) AS v FROM cur GROUP BY ALL)
SELECT reporting_year, reporting_quarter, account_tkn_id, currency,
       CASE WHEN total <> 0 THEN 100.0 * v / total END AS portfolio_weight
FROM g JOIN tot USING (account_tkn_id, reporting_year, reporting_quarter)
"""

MODEL_TARGET_DRIFT_SQL = """
WITH s AS (SELECT string_split(line, ',') AS a, CAST(regexp_extract(path, 'as_of=([^/]*)/', 1) AS DATE) AS as_of
           FROM landing_lines WHERE starts_with(path, 'raw/model_targets/') AND line_no > 1),
t0 AS (SELECT TRY_CAST(nullif(a[1], '') AS BIGINT) AS account_tkn_id, TRY_CAST(nullif(a[2], '') AS BIGINT) AS security_id,
              as_of, coalesce(nullif(a[4], ''), '') AS review,
              CASE WHEN regexp_full_match(nullif(a[3], ''), '(?i)\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*')
                       THEN TRY_CAST(trim(nullif(a[3], '')) AS DOUBLE)
                   WHEN regexp_full_match(nullif(a[3], ''), '(?i)\\s*[+-]?nan\\s*') THEN CAST('nan' AS DOUBLE)
                   ELSE 0.0 END AS w
       FROM s),
t AS (SELECT account_tkn_id, security_id, as_of, arg_max(w, (review, w)) AS target_weight
      FROM t0 WHERE account_tkn_id IS NOT NULL AND security_id IS NOT NULL AND as_of IS NOT NULL GROUP BY ALL),
w AS (""" + WEIGHTED_POSITIONS_SQL + """),
held AS (SELECT DISTINCT account_tkn_id, reporting_year, reporting_quarter FROM w)
SELECT t.account_tkn_id, t.security_id, t.as_of, t.target_weight,
       CASE WHEN held.account_tkn_id IS NOT NULL THEN coalesce(w.portfolio_weight, 0.0) END AS portfolio_weight,
       CASE WHEN held.account_tkn_id IS NOT NULL THEN coalesce(w.portfolio_weight, 0.0) END - t.target_weight AS drift
FROM t
LEFT JOIN w ON w.account_tkn_id = t.account_tkn_id AND w.security_id = t.security_id
  AND w.reporting_year = year(t.as_of) AND w.reporting_quarter = quarter(t.as_of)
LEFT JOIN held ON held.account_tkn_id = t.account_tkn_id AND held.reporting_year = year(t.as_of)
  AND held.reporting_quarter = quarter(t.as_of)
"""

PORTFOLIO_TURNOVER_SQL = """
WITH w AS (SELECT account_tkn_id, security_id, reporting_year * 4 + reporting_quarter - 1 AS q, portfolio_weight
           FROM (""" + WEIGHTED_POSITIONS_SQL + """) WHERE portfolio_weight IS NOT NULL),
pairs AS (SELECT coalesce(n.account_tkn_id, p.account_tkn_id) AS account_tkn_id, coalesce(n.q, p.q + 1) AS q,
                 n.portfolio_weight AS w_now, p.portfolio_weight AS w_prev
          FROM w n FULL OUTER JOIN w p
            ON p.account_tkn_id = n.account_tkn_id AND p.security_id = n.security_id AND p.q + 1 = n.q),
agg AS (SELECT account_tkn_id, q, 0.5 * sum(abs(coalesce(w_now, 0.0) - coalesce(w_prev, 0.0))) AS turnover,
               count(*) FILTER (WHERE w_prev IS NULL) AS positions_added,
               count(*) FILTER (WHERE w_now IS NULL) AS positions_removed,
               count(w_now) AS n_now, count(w_prev) AS n_prev
        FROM pairs GROUP BY ALL)
SELECT (q // 4)::INTEGER AS reporting_year, (q % 4 + 1)::INTEGER AS reporting_quarter, account_tkn_id, turnover,
       positions_added, positions_removed
FROM agg WHERE n_now > 0 AND n_prev > 0
"""
