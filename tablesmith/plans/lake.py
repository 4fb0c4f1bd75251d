"""Cook jobs of the portfolio lake, run over landed lines.

Each job reads the load manifest, the source column catalog and the landed
lines from ``data_dir``, cooks into a fresh warehouse folder under the
cluster's shared checkpoint folder, registers the catalog table and returns
the cooked table read back from its location.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.operators.filters import filter_equals_ci
from tablesmith.plans.cook import (
    CookResult,
    LoadSpec,
    cook_manifest,
    cook_table,
    read_cooked,
    specs_for,
)
from tablesmith.session import new_work_dir, read_table
from tablesmith.sinks.tables import describe_columns, register_partitions
from tablesmith.sources.raw import LandedLines, RawLanding

log = logging.getLogger(__name__)

# Source tables whose datetime columns hold text in a fixed date format.
FIXED_DATE_FORMATS = {"apx_holdings": "MM-dd-yyyy"}


def load_spec(spark: SparkSession, data_dir: str, catalog_table: str,
              date_formats: Mapping[str, str] = FIXED_DATE_FORMATS) -> LoadSpec:
    """The manifest row of one catalog table (matched ignoring case)."""
    rows = filter_equals_ci(read_table(spark, data_dir, "load_manifest"), "catalog_table", catalog_table).collect()
    if not rows:
        raise LookupError(f"no manifest row for {catalog_table!r}")
    return LoadSpec.from_row(rows[0], date_formats)


def landed(spark: SparkSession, data_dir: str) -> RawLanding:
    """The landed lines table as a raw landing."""
    return LandedLines(read_table(spark, data_dir, "landing_lines"))


def cook_one(
    spark: SparkSession,
    data_dir: str,
    catalog_table: str,
    warehouse: str | None = None,
    current: str | None = None,
    raw: RawLanding | None = None,
) -> tuple[CookResult, LoadSpec, list]:
    """Cook one catalog table by its manifest row; raise unless it cooked."""
    spec = load_spec(spark, data_dir, catalog_table)
    specs = specs_for(read_table(spark, data_dir, "catalog_columns"), spec)
    wh = warehouse or new_work_dir(spark, "lake")
    result = cook_table(spark, raw or landed(spark, data_dir), spec, specs, wh, current)
    log.info("%s: %s, %s rows, partitions cooked: %s", result.catalog_table, result.status,
             result.rows_written, ", ".join(result.cooked_partitions) or "-")
    if result.status != "cooked":
        raise RuntimeError(f"cooking {catalog_table} {result.status}: {result.message}")
    return result, spec, specs


def cook_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook the incremental contact landings into the current typed table."""
    result, _, _ = cook_one(spark, data_dir, "account_contacts")
    return read_cooked(spark, result)


def cook_holding_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook every month-end holdings snapshot folder into its own snapshot."""
    result, _, _ = cook_one(spark, data_dir, "apx_holdings")
    return read_cooked(spark, result)


def cook_model_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook the header-bearing model-target CSV files, partitioned by as_of."""
    result, _, _ = cook_one(spark, data_dir, "model_targets")
    return read_cooked(spark, result)


def read_back_holding_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook the holdings snapshots, then scan the ORC folder with text partitions."""
    return cook_holding_snapshots(spark, data_dir)


def registered_snapshot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook the holdings snapshots and describe the registered table's columns."""
    result, _, _ = cook_one(spark, data_dir, "apx_holdings")
    return describe_columns(spark, result.table_name)


def registered_snapshot_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook the holdings snapshots and list the catalog's partitions."""
    result, _, _ = cook_one(spark, data_dir, "apx_holdings")
    return register_partitions(spark, result.table_name).select(F.col("partition"))


def cook_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook every manifest row; one status row per table."""
    status, _ = cook_manifest(
        spark,
        read_table(spark, data_dir, "load_manifest"),
        read_table(spark, data_dir, "catalog_columns"),
        landed(spark, data_dir),
        new_work_dir(spark, "lake"),
        date_formats=FIXED_DATE_FORMATS,
    )
    return status


def snapshot_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdings snapshot: raw lines, distinct keys, cooked rows, superseded rows."""
    from tablesmith.sources.landing import fields_from_lines, partition_value, under

    spec = load_spec(spark, data_dir, "apx_holdings")
    lines = under(read_table(spark, data_dir, "landing_lines"), spec.raw_location)
    lines = lines.withColumn("snapshot_date", partition_value("path", "snapshot_date"))
    fields = fields_from_lines(lines, 2, spec.separator, keep=("snapshot_date",))
    raw = fields.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_distinct(F.struct("_c0", "_c1")).alias("keys"),
    )
    cooked = cook_holding_snapshots(spark, data_dir).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("cooked_rows")
    )
    return raw.join(cooked, "snapshot_date", "left").select(
        "snapshot_date", "raw_lines", "keys",
        F.coalesce("cooked_rows", F.lit(0)).cast("bigint").alias("cooked_rows"),
        (F.col("raw_lines") - F.coalesce("cooked_rows", F.lit(0))).cast("bigint").alias("superseded"),
    )



def quarterly_report_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the e-mail addresses of current contacts flagged for the
    quarterly report, trimmed and lower-cased, with how many contact rows use
    each.  The current contacts are the contact cook's rows, computed here
    without writing the cooked table.
    """
    from tablesmith.plans.cook import cook_frame

    spec = load_spec(spark, data_dir, "account_contacts")
    specs = specs_for(read_table(spark, data_dir, "catalog_columns"), spec)
    contacts, _ = cook_frame(landed(spark, data_dir), spec, specs)
    email = F.nullif(F.lower(F.trim("EMAIL")), F.lit(""))
    flagged = contacts.filter(F.col("QTR_REPORT") == "1").select(
        F.col("ACCOUNT_TKN_ID").alias("account_tkn_id"), email.alias("email")
    ).filter(F.col("email").isNotNull())
    return flagged.groupBy("account_tkn_id", "email").agg(F.count(F.lit(1)).alias("contacts"))


# Reference SQL (DuckDB dialect) stating what the cook jobs above return.

COOKED_CONTACTS_SQL = """
WITH s AS (SELECT string_split(line, '☺') AS a FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/')),
b AS (SELECT nullif(a[1], '') AS ACCOUNT_TKN_ID, nullif(a[2], '') AS CONTACT_TKN_ID, nullif(a[3], '') AS EMAIL,
             nullif(a[4], '') AS QTR_REPORT, nullif(a[5], '') AS MANAGE_TRANSACTION, nullif(a[6], '') AS LAST_MODIFIED
      FROM s),
r AS (SELECT *, max(coalesce(LAST_MODIFIED, 'None')) OVER (PARTITION BY ACCOUNT_TKN_ID, CONTACT_TKN_ID) AS mx FROM b)
SELECT ACCOUNT_TKN_ID, CONTACT_TKN_ID, EMAIL, QTR_REPORT,
       CASE WHEN regexp_full_match(MANAGE_TRANSACTION, '[0-9]+') THEN TRY_CAST(MANAGE_TRANSACTION AS INTEGER) ELSE 0 END
         AS MANAGE_TRANSACTION,
       CASE WHEN regexp_matches(LAST_MODIFIED, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(substr(LAST_MODIFIED, 1, 10) AS DATE) END AS LAST_MODIFIED
FROM r WHERE coalesce(LAST_MODIFIED, 'None') = mx
"""

COOKED_SNAPSHOTS_SQL = """
WITH s AS (SELECT string_split(line, '☺') AS a, regexp_extract(path, 'snapshot_date=([^/]*)/', 1) AS snapshot_date
           FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/')),
b AS (SELECT nullif(a[1], '') AS PORTFOLIO_CODE, nullif(a[2], '') AS SECURITY_ID, nullif(a[3], '') AS QUANTITY,
             nullif(a[4], '') AS MARKET_VALUE, nullif(a[5], '') AS TRADE_DATE, nullif(a[6], '') AS ROW_VERSION,
             nullif(a[7], '') AS PRICE_SOURCE, nullif(a[8], '') AS NOTES, snapshot_date FROM s),
r AS (SELECT *, max(coalesce(ROW_VERSION, 'None')) OVER (PARTITION BY snapshot_date, PORTFOLIO_CODE, SECURITY_ID) AS mx
      FROM b)
SELECT PORTFOLIO_CODE, SECURITY_ID,
       CASE WHEN regexp_full_match(QUANTITY, '(?i)\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*')
                THEN TRY_CAST(trim(QUANTITY) AS DOUBLE)
            WHEN regexp_full_match(QUANTITY, '(?i)\\s*[+-]?nan\\s*') THEN CAST('nan' AS DOUBLE)
            ELSE 0.0 END AS QUANTITY,
       MARKET_VALUE,
       CASE WHEN regexp_full_match(TRADE_DATE, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN TRY_CAST(substr(TRADE_DATE, 7, 4) || '-' || substr(TRADE_DATE, 1, 2) || '-' || substr(TRADE_DATE, 4, 2)
                          AS DATE) END AS TRADE_DATE,
       ROW_VERSION, PRICE_SOURCE, NOTES, snapshot_date
FROM r WHERE coalesce(ROW_VERSION, 'None') = mx
"""

COOKED_MODEL_TARGETS_SQL = """
WITH s AS (SELECT string_split(line, ',') AS a, regexp_extract(path, 'as_of=([^/]*)/', 1) AS as_of
           FROM landing_lines WHERE starts_with(path, 'raw/model_targets/') AND line_no > 1),
b AS (SELECT nullif(a[1], '') AS ACCOUNT_TKN_ID, nullif(a[3], '') AS TARGET_WEIGHT, nullif(a[4], '') AS REVIEW_DATE,
             as_of FROM s)
SELECT ACCOUNT_TKN_ID,
       CASE WHEN regexp_full_match(TARGET_WEIGHT, '(?i)\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*')
                THEN TRY_CAST(trim(TARGET_WEIGHT) AS DOUBLE)
            WHEN regexp_full_match(TARGET_WEIGHT, '(?i)\\s*[+-]?nan\\s*') THEN CAST('nan' AS DOUBLE)
            ELSE 0.0 END AS TARGET_WEIGHT,
       CASE WHEN regexp_matches(REVIEW_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(substr(REVIEW_DATE, 1, 10) AS DATE) END AS REVIEW_DATE,
       as_of
FROM b
"""

SNAPSHOT_RECONCILIATION_SQL = """
WITH raw AS (SELECT regexp_extract(path, 'snapshot_date=([^/]*)/', 1) AS snapshot_date, count(*) AS raw_lines,
                    count(DISTINCT (nullif(string_split(line, '☺')[1], ''), nullif(string_split(line, '☺')[2], '')))
                      AS keys
             FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/') GROUP BY 1),
cooked AS (SELECT snapshot_date, count(*) AS cooked_rows FROM (""" + COOKED_SNAPSHOTS_SQL + """) GROUP BY 1)
SELECT snapshot_date, raw_lines, keys, coalesce(cooked_rows, 0) AS cooked_rows,
       raw_lines - coalesce(cooked_rows, 0) AS superseded
FROM raw LEFT JOIN cooked USING (snapshot_date)
"""

REGISTERED_SNAPSHOT_PARTITIONS_SQL = """
SELECT DISTINCT 'snapshot_date=' || regexp_extract(path, 'snapshot_date=([^/]*)/', 1) AS partition
FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/')
"""

REGISTERED_SNAPSHOT_COLUMNS_SQL = """
WITH c AS (SELECT DISTINCT column_name, ordinal_position, data_type FROM catalog_columns
           WHERE table_schema = 'dbo' AND upper(table_name) = 'APX_HOLDINGS')
SELECT ordinal_position::INTEGER AS position, column_name AS col_name,
       CASE WHEN data_type IN ('datetime', 'datetime2') THEN 'date' WHEN data_type = 'int' THEN 'int'
            WHEN data_type IN ('float', 'double') THEN 'double' ELSE 'string' END AS data_type,
       false AS is_partition
FROM c
UNION ALL
SELECT (SELECT count(*) FROM c)::INTEGER + 1, 'snapshot_date', 'string', true
"""

COOK_ALL_SQL = """
WITH m AS (SELECT lower(catalog_table) AS catalog_table, lower(trim(load_type)) AS load_type, target_location_raw,
                  upper(coalesce(source_table, catalog_table)) AS n1,
                  upper(coalesce(source_database, '') || '_' || coalesce(source_table, catalog_table)) AS n2,
                  upper(catalog_table) AS n3 FROM load_manifest),
has_meta AS (SELECT DISTINCT m.catalog_table FROM m JOIN catalog_columns c
             ON c.table_schema = 'dbo' AND upper(c.table_name) IN (m.n1, m.n2, m.n3)),
has_raw AS (SELECT DISTINCT m.catalog_table FROM m JOIN landing_lines l
            ON starts_with(l.path, rtrim(m.target_location_raw, '/') || '/')),
counts AS (SELECT 'account_contacts' AS catalog_table, count(*) AS n FROM (""" + COOKED_CONTACTS_SQL + """)
           UNION ALL SELECT 'apx_holdings', count(*) FROM (""" + COOKED_SNAPSHOTS_SQL + """)
           UNION ALL SELECT 'model_targets', count(*) FROM (""" + COOKED_MODEL_TARGETS_SQL + """))
SELECT m.catalog_table, m.load_type,
       CASE WHEN hm.catalog_table IS NULL THEN 'skipped' WHEN hr.catalog_table IS NULL THEN 'failed' ELSE 'cooked' END
         AS status,
       CASE WHEN hm.catalog_table IS NOT NULL AND hr.catalog_table IS NOT NULL THEN counts.n END AS rows_written
FROM m LEFT JOIN has_meta hm USING (catalog_table) LEFT JOIN has_raw hr USING (catalog_table)
LEFT JOIN counts USING (catalog_table)
"""

QUARTERLY_REPORT_RECIPIENTS_SQL = """
SELECT ACCOUNT_TKN_ID AS account_tkn_id, nullif(lower(trim(EMAIL)), '') AS email, count(*) AS contacts
FROM (""" + COOKED_CONTACTS_SQL + """)
WHERE QTR_REPORT = '1' AND nullif(lower(trim(EMAIL)), '') IS NOT NULL
GROUP BY ALL
"""
