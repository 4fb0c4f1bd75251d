"""Checks before publishing: values that loading lost, tables that disagree, ids that lead nowhere, restated figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.conversions import is_decimal_text
from tablesmith.operators import dedup
from tablesmith.operators.binding import ColumnSpec, cast_expression
from tablesmith.plans.cook import LoadSpec, cook_frame, specs_for
from tablesmith.plans.holdings import CURRENT_HOLDINGS_SQL, current_holdings
from tablesmith.plans.lake import COOKED_SNAPSHOTS_SQL, FIXED_DATE_FORMATS, landed, load_spec
from tablesmith.session import read_table
from tablesmith.sources.landing import split_unquoted

QUANTITY_TOLERANCE = 0.001
PUBLISHED_AFTER = dt.timedelta(days=12)


# ------------------------------------------------------------ unreadable values


def unreadable(field: Column, spec: ColumnSpec, date_format: str | None = None) -> Column:
    """Whether typing a non-empty text field by its column would lose its value."""
    if spec.stored_type == "double":
        return ~is_decimal_text(field)
    if spec.stored_type == "int":
        return ~field.rlike(r"\A[0-9]+\z") | field.try_cast("int").isNull()
    return cast_expression(spec, date_format, field).isNull() if spec.stored_type == "date" else F.lit(False)


def _findings(spec: LoadSpec, columns: list[ColumnSpec], table_name: str) -> Column:
    """The unreadable fields of a line of one table, as an array of (table_name, column_name, value)."""
    ordered = sorted(columns, key=lambda c: c.ordinal)
    if spec.load_type == "flatfile":
        names = ", ".join(f"_c{i} STRING" for i in range(len(ordered)))
        parsed = F.from_csv("line", names, {"sep": spec.separator, "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
        field = lambda i: parsed[f"_c{i}"]
    else:
        pieces = split_unquoted("line", spec.separator)
        field = lambda i: F.get(pieces, i)
    found = []
    for place, column in enumerate(ordered):
        if column.stored_type != "string":
            value = F.nullif(field(place if spec.header else column.ordinal - 1), F.lit(""))
            entry = F.struct(F.lit(table_name).alias("table_name"), F.lit(column.name).alias("column_name"), value.alias("value"))
            found.append(F.when(value.isNotNull() & unreadable(value, column, spec.date_format), entry))
    return F.array_compact(F.array(*found)) if found else F.array()


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed field that the cook turns into 0 or NULL although it holds text, with its file, line and column.

    One pass over the landing: each line's folder tells its table, and all of the
    line's typed columns are tried at once.
    """
    catalog = read_table(spark, data_dir, "catalog_columns")
    findings = None
    for row in read_table(spark, data_dir, "load_manifest").distinct().collect():
        spec = LoadSpec.from_row(row, FIXED_DATE_FORMATS)
        columns = specs_for(catalog, spec)
        if not any(c.stored_type != "string" for c in columns):
            continue
        label = F.upper("table_name") == (spec.source_table or spec.catalog_table).upper()
        name = catalog.filter(label & (F.col("table_schema") == "dbo")).agg(F.min("table_name")).first()[0]
        here = F.col("path").startswith(spec.raw_location.rstrip("/") + "/")
        if spec.header:
            here &= F.col("line_no") > 1
        fields = _findings(spec, columns, name or spec.catalog_table)
        findings = F.when(here, fields) if findings is None else findings.when(here, fields)
    lines = read_table(spark, data_dir, "landing_lines")
    return lines.select("path", "line_no", F.inline(findings))


# --------------------------------------------------- snapshots against holdings


def reconcile_positions(holdings: DataFrame, snapshots: DataFrame, tolerance: float = QUANTITY_TOLERANCE) -> DataFrame:
    """Positions (``as_of_date``, ``account_tkn_id``, ``security_id``) on which two tables of quantities disagree.

    Both sides hold text keys and a ``quantity``; of several rows per position the
    greatest quantity counts, and NaN, the greatest of all, equals NaN.  Only
    dates that both sides have are compared; a NULL key matches nothing.
    """
    key = ["as_of_date", "account_tkn_id", "security_id"]
    sides = {
        name: rows.groupBy(*[F.col(k).alias(f"{name}_{k}") for k in key]).agg(F.max("quantity").alias(f"{name}_quantity"))
        for name, rows in (("holdings", holdings), ("snapshot", snapshots))
    }
    days = holdings.select("as_of_date").distinct().intersect(snapshots.select("as_of_date").distinct())
    h, s = (side.join(days, F.col(f"{name}_as_of_date") == days["as_of_date"], "left_semi") for name, side in sides.items())
    both = h.join(s, [F.col(f"holdings_{k}") == F.col(f"snapshot_{k}") for k in key], "full_outer")
    a, b = F.col("holdings_quantity"), F.col("snapshot_quantity")
    finding = (
        F.when(F.col("snapshot_as_of_date").isNull(), "not in snapshot")
        .when(F.col("holdings_as_of_date").isNull(), "not in holdings")
        .when((a != b) & (F.abs(a - b) > tolerance), "quantity differs")
    )
    return both.select(
        *[F.coalesce(f"holdings_{k}", f"snapshot_{k}").alias(k) for k in key], a, b, finding.alias("finding")
    ).filter(F.col("finding").isNotNull())


def reconcile_snapshots_with_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions on which the month-end snapshots and the current HOLDINGS rows disagree."""
    spec = load_spec(spark, data_dir, "apx_holdings")
    cooked, _ = cook_frame(
        landed(spark, data_dir), spec, specs_for(read_table(spark, data_dir, "catalog_columns"), spec),
        partition=None if spec.partition_column else ("snapshot_date", _snapshot_dates(spark, data_dir, spec)))
    snapshots = cooked.select(
        F.col("snapshot_date").alias("as_of_date"), F.col("PORTFOLIO_CODE").alias("account_tkn_id"),
        F.col("SECURITY_ID").alias("security_id"), F.col("QUANTITY").alias("quantity"))
    holdings = current_holdings(spark, data_dir).select(
        *[F.col(c).cast("string").alias(c) for c in ("as_of_date", "account_tkn_id", "security_id")], "quantity")
    return reconcile_positions(holdings, snapshots)


def _snapshot_dates(spark: SparkSession, data_dir: str, spec: LoadSpec) -> list[str]:
    return [row[0] for row in landed(spark, data_dir).partition_values(spec.raw_location, "snapshot_date").collect()]


# ------------------------------------------------------------ missing references

# Referring table and column, and the table and column that must know its values.
REFERENCES = [
    ("holdings", "security_id", "securities", "id"),
    ("trades", "security_id", "securities", "id"),
    ("index_constituents", "security_id", "securities", "id"),
    ("security_restrictions", "security_id", "securities", "id"),
    ("security_restrictions", "restriction_id", "restrictions", "id"),
    ("restrictions", "parent_restriction_id", "restrictions", "id"),
    ("securities", "sector_id", "security_sectors", "id"),
    ("holdings", "account_tkn_id", "account_info", "account_tkn_id"),
    ("trades", "account_tkn_id", "account_info", "account_tkn_id"),
]


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id that refers to nothing, with the number of rows that hold it.

    Values are counted first, so only distinct ids meet the table they refer to.
    """
    def missing(table: str, column: str, target: str, key: str) -> DataFrame:
        used = read_table(spark, data_dir, table).groupBy(F.col(column).cast("long").alias("missing_id")).agg(
            F.count(F.lit(1)).alias("row_count")).filter(F.col("missing_id").isNotNull())
        known = read_table(spark, data_dir, target).select(F.col(key).cast("long").alias("missing_id")).distinct()
        return used.join(known, "missing_id", "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "row_count")

    return reduce(DataFrame.unionByName, [missing(*reference) for reference in REFERENCES])


# ------------------------------------------------------------- restated figures

FIGURES = ("market_value", "cost_basis", "net_gains")


def restated_account_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account figures whose current value differs from the one published for their quarter.

    A quarter is published from the rows that had arrived 12 days after its end.
    Of tied newest rows, the greatest value of each figure counts.
    """
    rows = read_table(spark, data_dir, "account_info")
    key = ("reporting_year", "reporting_quarter", "account_tkn_id")
    next_quarter = F.add_months(F.make_date("reporting_year", 3 * F.col("reporting_quarter"), F.lit(1)), 1)
    publication = F.date_add(next_quarter, PUBLISHED_AFTER.days).cast("timestamp_ntz")
    greatest = {figure: F.max(figure) for figure in FIGURES}
    current = dedup.latest_aggregates(rows, key, "last_modified", greatest)
    published = dedup.latest_aggregates(rows.filter(F.col("last_modified") < publication), key, "last_modified", greatest)
    both = current.join(published.select(*key, *[F.col(f).alias(f"published_{f}") for f in FIGURES]), list(key))
    values = [
        F.struct(F.lit(f).alias("figure"), F.col(f"published_{f}").alias("published_value"), F.col(f).alias("current_value"))
        for f in FIGURES
    ]
    return both.select(*key, F.inline(F.array(*values)), F.col("last_modified").alias("restated_at")).filter(
        ~F.col("published_value").eqNullSafe(F.col("current_value")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_DECIMAL_SQL = r"(?i)\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*"

UNREADABLE_VALUES_SQL = """
WITH l AS (SELECT path, line_no, string_split(line, '☺') AS a, string_split(line, ',') AS c FROM landing_lines),
v AS (
  SELECT path, line_no, 'APX_HOLDINGS' AS t, upper(k.column_name) AS n, k.column_name, lower(data_type) AS data_type, a[ordinal_position] AS value
  FROM l JOIN (SELECT DISTINCT column_name, data_type, ordinal_position FROM catalog_columns
               WHERE table_schema = 'dbo' AND upper(table_name) = 'APX_HOLDINGS') k ON starts_with(path, 'raw/apx_holdings/')
  UNION ALL
  SELECT path, line_no, 'ACCOUNT_CONTACTS', upper(k.column_name), k.column_name, lower(data_type), a[ordinal_position]
  FROM l JOIN (SELECT DISTINCT column_name, data_type, ordinal_position FROM catalog_columns
               WHERE table_schema = 'dbo' AND upper(table_name) = 'ACCOUNT_CONTACTS') k ON starts_with(path, 'raw/account_contacts/')
  UNION ALL
  SELECT path, line_no, 'MODEL_TARGETS', upper(k.column_name), k.column_name, lower(data_type), c[ordinal_position]
  FROM l JOIN (SELECT DISTINCT column_name, data_type, ordinal_position FROM catalog_columns
               WHERE table_schema = 'dbo' AND upper(table_name) = 'MODEL_TARGETS') k
    ON starts_with(path, 'raw/model_targets/') AND line_no > 1)
SELECT path, line_no, (SELECT min(table_name) FROM catalog_columns WHERE table_schema = 'dbo' AND upper(table_name) = t) AS table_name,
       column_name, value
FROM v WHERE value <> '' AND CASE
  WHEN data_type = 'int' THEN NOT regexp_full_match(value, '[0-9]+') OR TRY_CAST(value AS INTEGER) IS NULL
  WHEN data_type IN ('float', 'double') THEN NOT regexp_full_match(value, '""" + _DECIMAL_SQL + """')
  WHEN data_type IN ('datetime', 'datetime2') AND t = 'APX_HOLDINGS' THEN NOT regexp_full_match(value, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
    OR TRY_CAST(substr(value, 7, 4) || '-' || substr(value, 1, 2) || '-' || substr(value, 4, 2) AS DATE) IS NULL
  WHEN data_type IN ('datetime', 'datetime2') THEN
    NOT regexp_matches(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    OR TRY_CAST(substr(value, 1, 10) AS DATE) IS NULL
  ELSE false END
"""

RECONCILE_SNAPSHOTS_SQL = """
WITH s AS (SELECT snapshot_date AS d, PORTFOLIO_CODE AS a, SECURITY_ID AS i, max(QUANTITY) AS q
           FROM (""" + COOKED_SNAPSHOTS_SQL + """) GROUP BY ALL),
h AS (SELECT as_of_date::VARCHAR AS d, account_tkn_id::VARCHAR AS a, security_id::VARCHAR AS i, max(quantity) AS q
      FROM (""" + CURRENT_HOLDINGS_SQL + """) GROUP BY ALL),
days AS (SELECT d FROM s INTERSECT SELECT d FROM h)
SELECT coalesce(h.d, s.d) AS as_of_date, coalesce(h.a, s.a) AS account_tkn_id, coalesce(h.i, s.i) AS security_id,
       h.q AS holdings_quantity, s.q AS snapshot_quantity,
       CASE WHEN s.d IS NULL THEN 'not in snapshot' WHEN h.d IS NULL THEN 'not in holdings' ELSE 'quantity differs' END AS finding
FROM (SELECT * FROM h WHERE d IN (FROM days)) h FULL JOIN (SELECT * FROM s WHERE d IN (FROM days)) s
  ON h.d = s.d AND h.a = s.a AND h.i = s.i
WHERE s.d IS NULL OR h.d IS NULL OR (h.q <> s.q AND abs(h.q - s.q) > 0.001)
"""

MISSING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::BIGINT AS missing_id, count(*) AS row_count "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL) GROUP BY ALL"
    for table, column, target, key in REFERENCES
)

RESTATED_ACCOUNT_FIGURES_SQL = """
WITH r AS (SELECT *, last_modified < make_date(reporting_year + reporting_quarter // 4, reporting_quarter % 4 * 3 + 1, 13) AS early
           FROM account_info),
f AS (UNPIVOT (SELECT reporting_year, reporting_quarter, account_tkn_id, last_modified, early, market_value, cost_basis, net_gains FROM r)
      ON market_value, cost_basis, net_gains INTO NAME figure VALUE v),
k AS (SELECT reporting_year, reporting_quarter, account_tkn_id, max(last_modified) AS now, max(last_modified) FILTER (WHERE early) AS published
      FROM r GROUP BY ALL),
names AS (SELECT unnest(['market_value', 'cost_basis', 'net_gains']) AS figure),
w AS (SELECT k.reporting_year, k.reporting_quarter, k.account_tkn_id, names.figure,
             max(v) FILTER (WHERE last_modified = published) AS published_value, max(v) FILTER (WHERE last_modified = now) AS current_value,
             now AS restated_at
      FROM k CROSS JOIN names LEFT JOIN f USING (reporting_year, reporting_quarter, account_tkn_id, figure)
      WHERE published IS NOT NULL GROUP BY ALL)
SELECT reporting_year, reporting_quarter, account_tkn_id, figure, published_value, current_value, restated_at
FROM w WHERE published_value IS DISTINCT FROM current_value
"""
