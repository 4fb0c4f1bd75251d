"""Jobs over landed raw lines: field checks, conversions, binding and history.

Landed lines arrive as a table of ``(path, line_no, line)`` -- one row per line
of a landed text file.  These jobs split, name and type fields exactly as the
cook job does, and report on what has landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.conversions import (
    date_or_sentinel,
    date_with_format,
    datetime_to_date,
    to_double_or_zero,
    to_int_or_zero,
)
from tablesmith.functions.text import null_blank, strip_delimiters
from tablesmith.operators.binding import (
    bind_by_ordinal,
    bind_by_position,
    cast_by_metadata,
    select_output_columns,
)
from tablesmith.operators.filters import filter_equals_ci
from tablesmith.session import read_table
from tablesmith.sources.catalog import table_specs
from tablesmith.sources.landing import (
    DEFAULT_SEPARATOR,
    field_count,
    fields_from_lines,
    folder_of,
    partition_name,
    partition_value,
    split_unquoted,
    under,
)

APX_HOLDINGS_RAW = "raw/apx_holdings"
ACCOUNT_CONTACTS_RAW = "raw/account_contacts"
MODEL_TARGETS_RAW = "raw/model_targets"


def _lines(spark: SparkSession, data_dir: str, location: str) -> DataFrame:
    return under(read_table(spark, data_dir, "landing_lines"), location)


def _field(location_lines: DataFrame, n: int, sep: str = DEFAULT_SEPARATOR, quoted: bool = False) -> DataFrame:
    """path, line_no and field ``n`` (1-based) as ``raw`` (NULL when empty/missing)."""
    fields = fields_from_lines(location_lines, n, sep=sep, quoted=quoted, keep=("path", "line_no"))
    return fields.select("path", "line_no", F.col(f"_c{n - 1}").alias("raw"))


def notes_or_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings-snapshot NOTES field with NULL/empty replaced by ''."""
    lines = _lines(spark, data_dir, APX_HOLDINGS_RAW)
    arr = split_unquoted("line")
    return lines.select("path", "line_no", null_blank(F.get(arr, 7)).alias("notes"))


def manage_transaction_as_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact MANAGE_TRANSACTION field converted the loader's way to int."""
    df = _field(_lines(spark, data_dir, ACCOUNT_CONTACTS_RAW), 5)
    return df.withColumn("value", to_int_or_zero("raw"))


def quantity_as_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings-snapshot QUANTITY field converted the loader's way to double."""
    df = _field(_lines(spark, data_dir, APX_HOLDINGS_RAW), 3)
    return df.withColumn("value", to_double_or_zero("raw"))


def last_modified_as_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact LAST_MODIFIED datetime text reduced to its date."""
    df = _field(_lines(spark, data_dir, ACCOUNT_CONTACTS_RAW), 6)
    return df.withColumn("value", datetime_to_date("raw"))


def trade_date_with_format(spark: SparkSession, data_dir: str, fmt: str = "MM-dd-yyyy") -> DataFrame:
    """Holdings-snapshot TRADE_DATE parsed with the table's fixed format."""
    df = _field(_lines(spark, data_dir, APX_HOLDINGS_RAW), 5)
    return df.withColumn("value", date_with_format("raw", fmt))


def review_date_or_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-target REVIEW_DATE as a date, 1900-01-01 when missing or bad."""
    lines = _lines(spark, data_dir, MODEL_TARGETS_RAW).filter(F.col("line_no") > 1)
    df = _field(lines, 4, sep=",", quoted=False)
    return df.withColumn("value", date_or_sentinel("raw"))


def run_errors_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-log error messages with line breaks and \\u0001 removed."""
    runs = read_table(spark, data_dir, "activity_runs")
    return runs.select("run_id", strip_delimiters("error_message").alias("error_message"))


def validate_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines whose field count disagrees with their table's metadata.

    Expected counts come from the dbo catalog: one field per column.  Header
    lines of the comma-separated model-target files are skipped and their
    fields are counted with CSV quoting.  One pass over the lines: each line's
    location picks its expected count and counting rule.
    """
    catalog = read_table(spark, data_dir, "catalog_columns")
    checks = [
        (APX_HOLDINGS_RAW, "APX_HOLDINGS", DEFAULT_SEPARATOR, False, False),
        (ACCOUNT_CONTACTS_RAW, "ACCOUNT_CONTACTS", DEFAULT_SEPARATOR, False, False),
        (MODEL_TARGETS_RAW, "MODEL_TARGETS", ",", True, True),
    ]
    lines = read_table(spark, data_dir, "landing_lines")
    in_any = F.lit(False)
    expected = actual = None
    for location, table, sep, quoted, header in checks:
        n = len(table_specs(catalog, table))
        here = F.col("path").startswith(location.rstrip("/") + "/")
        if header:
            here = here & (F.col("line_no") > 1)
        in_any = in_any | here
        expected = (F.when(here, F.lit(n)) if expected is None else expected.when(here, F.lit(n)))
        count = field_count("line", sep, quoted)
        actual = (F.when(here, count) if actual is None else actual.when(here, count))
    return (
        lines.filter(in_any)
        .select("path", "line_no", expected.alias("expected"), actual.alias("actual"))
        .filter(F.col("expected") != F.col("actual"))
    )


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed folder: table, partition, files, lines and bytes."""
    lines = read_table(spark, data_dir, "landing_lines")
    folder = folder_of("path")
    return (
        lines.select(folder.alias("folder"), "path", (F.octet_length("line") + 1).alias("nbytes"))
        .groupBy("folder")
        .agg(
            F.count_distinct("path").alias("files"),
            F.count(F.lit(1)).alias("lines"),
            F.sum("nbytes").cast("bigint").alias("bytes"),
        )
        .select(
            "folder",
            F.nullif(F.split_part(F.col("folder"), F.lit("/"), F.lit(2)), F.lit("")).alias("table_name"),
            F.nullif(F.regexp_extract("folder", r"(?:\A|/)([^/=]+=[^/]*)(?:/|\z)", 1), F.lit("")).alias("partition"),
            "files",
            "lines",
            "bytes",
        )
    )


def raw_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contact landings as all-string fields _c0 .. _c5 (no quoting)."""
    return fields_from_lines(_lines(spark, data_dir, ACCOUNT_CONTACTS_RAW), 6)


def contacts_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact fields named by ordinal position after the catalog."""
    specs = table_specs(read_table(spark, data_dir, "catalog_columns"), "ACCOUNT_CONTACTS")
    fields = fields_from_lines(_lines(spark, data_dir, ACCOUNT_CONTACTS_RAW), max(s.ordinal for s in specs))
    return bind_by_ordinal(fields, specs)


def contacts_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound contact fields typed by their declared catalog types."""
    specs = table_specs(read_table(spark, data_dir, "catalog_columns"), "ACCOUNT_CONTACTS")
    return cast_by_metadata(contacts_bound(spark, data_dir), specs)


def _model_target_fields(spark: SparkSession, data_dir: str):
    specs = table_specs(read_table(spark, data_dir, "catalog_columns"), "MODEL_TARGETS")
    lines = _lines(spark, data_dir, MODEL_TARGETS_RAW).filter(F.col("line_no") > 1)
    lines = lines.withColumn("as_of", partition_value("path", "as_of"))
    fields = fields_from_lines(lines, len(specs), sep=",", quoted=True, keep=("as_of",))
    return specs, bind_by_position(fields, specs, keep=("as_of",)).select(
        *[s.name for s in specs], "as_of"
    )


def model_targets_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-target data lines named by position after the catalog, plus as_of."""
    return _model_target_fields(spark, data_dir)[1]


def model_targets_output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-target fields restricted to the manifest's output columns."""
    specs, bound = _model_target_fields(spark, data_dir)
    manifest = filter_equals_ci(read_table(spark, data_dir, "load_manifest"), "catalog_table", "model_targets")
    rows = manifest.select("output_columns").collect()
    wanted = rows[0]["output_columns"] if rows else None
    return select_output_columns(bound, specs, wanted, keep=("as_of",))


def snapshot_values(lines: DataFrame, location: str = APX_HOLDINGS_RAW) -> DataFrame:
    """Distinct ``name=value`` folder values of landed snapshot folders."""
    sel = under(lines, location)
    name = partition_name("path")
    values = sel.select(F.regexp_extract("path", r"(?:\A|/)[^/=]+=([^/]*)/", 1).alias("v"), name.alias("n"))
    return values.filter(F.col("n").isNotNull()).select(F.col("v").alias("snapshot_date")).distinct()


def distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct snapshot_date values of the raw holdings snapshots, ascending."""
    return snapshot_values(read_table(spark, data_dir, "landing_lines")).orderBy("snapshot_date")


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their own names.

NOTES_OR_BLANK_SQL = """
SELECT path, line_no, coalesce(nullif(string_split(line, '☺')[8], ''), '') AS notes
FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/')
"""

MANAGE_TRANSACTION_AS_INT_SQL = """
WITH f AS (SELECT path, line_no, nullif(string_split(line, '☺')[5], '') AS raw
           FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/'))
SELECT path, line_no, raw,
       CASE WHEN regexp_full_match(raw, '[0-9]+') THEN TRY_CAST(raw AS INTEGER) ELSE 0 END AS value
FROM f
"""

QUANTITY_AS_DOUBLE_SQL = """
WITH f AS (SELECT path, line_no, nullif(string_split(line, '☺')[3], '') AS raw
           FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/'))
SELECT path, line_no, raw,
       CASE WHEN regexp_full_match(raw, '(?i)\\s*[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\\s*')
                THEN TRY_CAST(trim(raw) AS DOUBLE)
            WHEN regexp_full_match(raw, '(?i)\\s*[+-]?nan\\s*') THEN CAST('nan' AS DOUBLE)
            ELSE 0.0 END AS value
FROM f
"""

LAST_MODIFIED_AS_DATE_SQL = """
WITH f AS (SELECT path, line_no, nullif(string_split(line, '☺')[6], '') AS raw
           FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/'))
SELECT path, line_no, raw,
       CASE WHEN regexp_matches(raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(substr(raw, 1, 10) AS DATE) END AS value
FROM f
"""

TRADE_DATE_WITH_FORMAT_SQL = """
WITH f AS (SELECT path, line_no, nullif(string_split(line, '☺')[5], '') AS raw
           FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/'))
SELECT path, line_no, raw,
       CASE WHEN regexp_full_match(raw, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
            THEN TRY_CAST(substr(raw, 7, 4) || '-' || substr(raw, 1, 2) || '-' || substr(raw, 4, 2) AS DATE) END AS value
FROM f
"""

REVIEW_DATE_OR_SENTINEL_SQL = """
WITH f AS (SELECT path, line_no, nullif(string_split(line, ',')[4], '') AS raw
           FROM landing_lines WHERE starts_with(path, 'raw/model_targets/') AND line_no > 1)
SELECT path, line_no, raw,
       coalesce(CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?')
                     THEN TRY_CAST(substr(raw, 1, 10) AS DATE) END, DATE '1900-01-01') AS value
FROM f
"""

RUN_ERRORS_STRIPPED_SQL = """
SELECT run_id, replace(replace(replace(error_message, chr(10), ''), chr(13), ''), chr(1), '') AS error_message
FROM activity_runs
"""

VALIDATE_RAW_LINES_SQL = """
WITH expected AS (
  SELECT upper(table_name) AS t, count(DISTINCT column_name)::INTEGER AS n
  FROM catalog_columns WHERE table_schema = 'dbo' GROUP BY 1),
counted AS (
  SELECT path, line_no, 'APX_HOLDINGS' AS t, len(string_split(line, '☺'))::INTEGER AS actual
  FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/')
  UNION ALL
  SELECT path, line_no, 'ACCOUNT_CONTACTS', len(string_split(line, '☺'))::INTEGER
  FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/')
  UNION ALL
  SELECT path, line_no, 'MODEL_TARGETS',
         len(string_split(regexp_replace(line, '"([^"]|"")*"', '', 'g'), ','))::INTEGER
  FROM landing_lines WHERE starts_with(path, 'raw/model_targets/') AND line_no > 1)
SELECT path, line_no, n AS expected, actual
FROM counted JOIN expected USING (t) WHERE n <> actual
"""

LOAD_HISTORY_SQL = """
WITH l AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, path, line FROM landing_lines)
SELECT folder,
       nullif(split_part(folder, '/', 2), '') AS table_name,
       nullif(regexp_extract(folder, '(^|/)([^/=]+=[^/]*)(/|$)', 2), '') AS partition,
       count(DISTINCT path) AS files, count(*) AS lines,
       sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
FROM l GROUP BY folder
"""

RAW_CONTACTS_SQL = """
WITH s AS (SELECT string_split(line, '☺') AS a FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/'))
SELECT nullif(a[1], '') AS _c0, nullif(a[2], '') AS _c1, nullif(a[3], '') AS _c2,
       nullif(a[4], '') AS _c3, nullif(a[5], '') AS _c4, nullif(a[6], '') AS _c5
FROM s
"""

CONTACTS_BOUND_SQL = """
WITH s AS (SELECT string_split(line, '☺') AS a FROM landing_lines WHERE starts_with(path, 'raw/account_contacts/'))
SELECT nullif(a[1], '') AS ACCOUNT_TKN_ID, nullif(a[2], '') AS CONTACT_TKN_ID, nullif(a[3], '') AS EMAIL,
       nullif(a[4], '') AS QTR_REPORT, nullif(a[5], '') AS MANAGE_TRANSACTION, nullif(a[6], '') AS LAST_MODIFIED
FROM s
"""

CONTACTS_TYPED_SQL = """
WITH b AS (""" + CONTACTS_BOUND_SQL + """)
SELECT ACCOUNT_TKN_ID, CONTACT_TKN_ID, EMAIL, QTR_REPORT,
       CASE WHEN regexp_full_match(MANAGE_TRANSACTION, '[0-9]+') THEN TRY_CAST(MANAGE_TRANSACTION AS INTEGER) ELSE 0 END
         AS MANAGE_TRANSACTION,
       CASE WHEN regexp_matches(LAST_MODIFIED, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN TRY_CAST(substr(LAST_MODIFIED, 1, 10) AS DATE) END AS LAST_MODIFIED
FROM b
"""

# Model-target data lines hold no quoted fields, so a plain comma split states them.
MODEL_TARGETS_BOUND_SQL = """
WITH s AS (SELECT string_split(line, ',') AS a, regexp_extract(path, 'as_of=([^/]*)/', 1) AS as_of
           FROM landing_lines WHERE starts_with(path, 'raw/model_targets/') AND line_no > 1)
SELECT nullif(a[1], '') AS ACCOUNT_TKN_ID, nullif(a[2], '') AS SECURITY_ID, nullif(a[3], '') AS TARGET_WEIGHT,
       nullif(a[4], '') AS REVIEW_DATE, as_of
FROM s
"""

MODEL_TARGETS_OUTPUT_COLUMNS_SQL = """
SELECT ACCOUNT_TKN_ID, TARGET_WEIGHT, REVIEW_DATE, as_of FROM (""" + MODEL_TARGETS_BOUND_SQL + """)
"""

DISTINCT_SNAPSHOTS_SQL = """
SELECT DISTINCT regexp_extract(path, 'snapshot_date=([^/]*)/', 1) AS snapshot_date
FROM landing_lines WHERE starts_with(path, 'raw/apx_holdings/') ORDER BY 1
"""
