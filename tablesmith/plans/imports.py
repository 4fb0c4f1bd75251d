"""Import jobs of the portfolio sources, from source tables to raw landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.plans.catalog import loader_metadata
from tablesmith.plans.cook import LoadSpec, cook_table, specs_for
from tablesmith.plans.ingest import import_full, import_snapshot, read_import, write_metadata
from tablesmith.plans.lake import FIXED_DATE_FORMATS, load_spec
from tablesmith.session import new_work_dir, read_table
from tablesmith.sinks.raw import read_raw
from tablesmith.sinks.tables import read_orc
from tablesmith.sources.catalog import table_columns, table_specs
from tablesmith.sources.raw import LandedFiles

METADATA_COLUMNS = ["table_name", "column_name", "ordinal_position", "is_nullable", "data_type", "precision", "scale"]


def capture_table_metadata(spark: SparkSession, catalog: DataFrame, table: str, path: str) -> None:
    """Replace one table's metadata folder with its seven-field rows."""
    write_metadata(loader_metadata(table_columns(catalog, table)), path)


def capture_all_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dbo base table's column metadata to its own folder, read it back.

    One job writes all folders (``folder=<table name>`` under the metadata
    root, each replaced by dynamic partition overwrite) with seven-field rows.
    """
    meta = loader_metadata(read_table(spark, data_dir, "catalog_columns"))
    root = new_work_dir(spark, "meta")
    from tablesmith.sinks.raw import raw_line

    lines = meta.select(F.col("table_name").alias("folder"), raw_line(meta, METADATA_COLUMNS).alias("value"))
    lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").text(root)
    back = read_raw(spark, root, METADATA_COLUMNS)
    return back.select(
        "table_name", "column_name",
        F.col("ordinal_position").cast("int").alias("ordinal_position"),
        "is_nullable", "data_type",
        F.col("precision").cast("int").alias("precision"),
        F.col("scale").cast("int").alias("scale"),
    )


def import_holdings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import HOLDINGS in full as raw text (metadata first), read it back."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    specs = table_specs(catalog, "HOLDINGS")
    root = new_work_dir(spark, "import")
    capture_table_metadata(spark, catalog, "HOLDINGS", f"{root}/meta/holdings")
    import_full(read_table(spark, data_dir, "holdings"), specs, f"{root}/raw/holdings")
    return read_import(spark, f"{root}/raw/holdings", specs)


def import_account_info_snapshot(spark: SparkSession, data_dir: str, snapshot: str = "snapshot_date=2024-12-31") -> DataFrame:
    """Import ACCOUNT_INFO into one snapshot folder; read that folder back."""
    catalog = read_table(spark, data_dir, "catalog_columns")
    specs = table_specs(catalog, "ACCOUNT_INFO")
    root = new_work_dir(spark, "import")
    capture_table_metadata(spark, catalog, "ACCOUNT_INFO", f"{root}/meta/account_info")
    folder = import_snapshot(read_table(spark, data_dir, "account_info"), specs, f"{root}/raw/account_info", snapshot)
    name, _, value = snapshot.partition("=")
    return read_import(spark, folder, specs).withColumn(name, F.lit(value))


def load_account_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import ACCOUNT_INFO in full, then cook it by its manifest row.

    The cooked table keeps the latest version per account and quarter,
    partitioned by REPORTING_YEAR; it is registered with its partitions.
    """
    catalog = read_table(spark, data_dir, "catalog_columns")
    spec: LoadSpec = load_spec(spark, data_dir, "account_info", FIXED_DATE_FORMATS)
    specs = specs_for(catalog, spec)
    root = new_work_dir(spark, "load")
    capture_table_metadata(spark, catalog, "ACCOUNT_INFO", f"{root}/{spec.metadata_location}")
    import_full(read_table(spark, data_dir, "account_info"), specs, f"{root}/{spec.raw_location}")
    result = cook_table(spark, LandedFiles(spark, root), spec, specs, root)
    if result.status != "cooked":
        raise RuntimeError(f"cooking account_info {result.status}: {result.message}")
    return read_orc(spark, result.location, spark.table(result.table_name).schema)


# Reference SQL (DuckDB dialect) stating what load_account_info returns.

LOAD_ACCOUNT_INFO_SQL = """
WITH d AS (SELECT *, strftime(last_modified, '%Y-%m-%d %H:%M:%S.%f') AS lm_text,
                  max(strftime(last_modified, '%Y-%m-%d %H:%M:%S.%f'))
                    OVER (PARTITION BY reporting_year, reporting_quarter, account_tkn_id) AS mx
           FROM account_info)
SELECT reporting_quarter AS REPORTING_QUARTER, CAST(account_tkn_id AS VARCHAR) AS ACCOUNT_TKN_ID,
       nullif(replace(replace(replace(account_short_name, chr(10), ''), chr(13), ''), chr(1), ''), '')
         AS ACCOUNT_SHORT_NAME,
       nullif(replace(replace(replace(account_long_name, chr(10), ''), chr(13), ''), chr(1), ''), '')
         AS ACCOUNT_LONG_NAME,
       coalesce(market_value, 0.0) AS MARKET_VALUE, coalesce(cost_basis, 0.0) AS COST_BASIS,
       coalesce(net_gains, 0.0) AS NET_GAINS,
       nullif(replace(replace(replace(benchmark_long_name, chr(10), ''), chr(13), ''), chr(1), ''), '')
         AS BENCHMARK_LONG_NAME,
       CASE WHEN is_taxable THEN 'true' WHEN NOT is_taxable THEN 'false' END AS IS_TAXABLE,
       CASE WHEN is_international THEN 'true' WHEN NOT is_international THEN 'false' END AS IS_INTERNATIONAL,
       nullif(replace(replace(replace(custodian_account_id, chr(10), ''), chr(13), ''), chr(1), ''), '')
         AS CUSTODIAN_ACCOUNT_ID,
       CAST(last_modified AS DATE) AS LAST_MODIFIED, reporting_year AS REPORTING_YEAR
FROM d WHERE lm_text = mx
"""
