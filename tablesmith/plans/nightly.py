"""The nightly load: metadata, import and cook of every selected table, with a record of finished steps."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tablesmith.operators.binding import ColumnSpec
from tablesmith.operators.filters import filter_where
from tablesmith.plans.cook import LoadSpec, cook_table, parse_partition_argument, specs_for
from tablesmith.plans.imports import capture_table_metadata
from tablesmith.plans.ingest import MarkStore, import_full, import_incremental, import_snapshot
from tablesmith.session import new_work_dir, path_exists, read_table
from tablesmith.sources.raw import LandedFiles

log = logging.getLogger(__name__)

STATUS_SCHEMA = "catalog_table string, load_type string, status string, rows_imported long, rows_cooked long"


@dataclass(frozen=True)
class StepLog:
    """The finished steps of one run, one small file each, so that tables loading at once never share a folder."""

    spark: SparkSession
    path: str

    def once(self, table: str, step: str, work: Callable[[], int]) -> int:
        """The rows that ``work`` reports; a step that an earlier attempt of the run finished is not repeated."""
        place = f"{self.path}/{table}/{step}"
        if path_exists(self.spark, f"{place}/_SUCCESS"):
            return self.spark.read.schema("n long").parquet(place).first()["n"]
        n_rows = work()
        self.spark.createDataFrame([(n_rows,)], "n long").coalesce(1).write.mode("overwrite").parquet(place)
        return n_rows


@dataclass(frozen=True)
class NightlyLoad:
    """Where a nightly load reads and writes, and how it departs from the manifest.

    ``sources`` gives the source table of a name in lower case, or raises.  ``where`` holds a
    row filter and ``snapshots`` a ``column=value`` per source table; a table with the
    latter loads as that snapshot, whatever its load type.
    """

    spark: SparkSession
    sources: Callable[[str], DataFrame]
    root: str
    run_id: str
    where: Mapping[str, str] = field(default_factory=dict)
    snapshots: Mapping[str, str] = field(default_factory=dict)
    max_parallel_tables: int = 4

    def run(self, manifest: DataFrame, catalog: DataFrame, row_filter: str | None = None) -> DataFrame:
        """Load the tables of all manifest rows that meet ``row_filter``; one status row each.

        A table without column metadata is skipped, and one that fails leaves the
        others running.  Running again with the same ``run_id`` takes up where the
        run stopped.  Rows that repeat count once.
        """
        rows = filter_where(manifest, row_filter).distinct().collect()
        with ThreadPoolExecutor(self.max_parallel_tables) as pool:
            done = list(pool.map(lambda row: self._load(row.asDict(), catalog), rows))
        log.info("loaded %d of %d tables", sum(status[2] == "loaded" for status in done), len(done))
        return self.spark.createDataFrame(done, STATUS_SCHEMA)

    def _load(self, row: dict, catalog: DataFrame) -> tuple:
        names = [(row.get(c) or "").strip().lower() or None for c in ("catalog_table", "load_type")]
        try:
            spec = LoadSpec.from_row(row)
            table = spec.source_table or spec.catalog_table
            snapshot = self.snapshots.get(table)
            if snapshot:
                spec = replace(spec, load_type="snapshot", partition_column=parse_partition_argument(snapshot)[0])
            names = [spec.catalog_table, spec.load_type]
            specs = specs_for(catalog, spec)
            if not specs:
                log.warning("no column metadata for %s; skipped", spec.catalog_table)
                return (*names, "skipped", None, None)
            steps, label = StepLog(self.spark, f"{self.root}/runs/{self.run_id}"), f"{spec.catalog_table}-{spec.load_type}"
            steps.once(label, "metadata", lambda: self._capture(catalog, spec, len(specs)))
            imported = steps.once(label, "import", lambda: self._import(spec, specs, table, snapshot))
            cooked = steps.once(label, "cook", lambda: self._cook(spec, specs, snapshot))
            return (*names, "loaded", imported, cooked)
        except Exception as error:  # one bad table must not stop the others
            log.error("loading %s failed: %s", names[0], error)
            return (*names, "failed", None, None)

    def _capture(self, catalog: DataFrame, spec: LoadSpec, n_columns: int) -> int:
        capture_table_metadata(self.spark, catalog, spec.source_table or spec.catalog_table, f"{self.root}/{spec.metadata_location}")
        return n_columns

    def _import(self, spec: LoadSpec, specs: list[ColumnSpec], table: str, snapshot: str | None) -> int:
        source, raw = filter_where(self.sources(table), self.where.get(table)), f"{self.root}/{spec.raw_location}"
        if spec.load_type == "snapshot":
            written = import_snapshot(source, specs, raw, snapshot, spec.separator)
        elif spec.load_type == "incremental":
            marks = MarkStore(self.spark, f"{self.root}/marks/{table}")
            import_incremental(self.spark, source, specs, raw, marks, spec.source_database or "", table,
                               spec.delta_column, self.run_id, spec.separator)
            written = f"{raw}/run={self.run_id}"
        else:
            import_full(source, specs, raw, spec.separator)
            written = raw
        return self.spark.read.text(written).count() if path_exists(self.spark, written) else 0

    def _cook(self, spec: LoadSpec, specs: list[ColumnSpec], snapshot: str | None) -> int:
        result = cook_table(self.spark, LandedFiles(self.spark, self.root), spec, specs, self.root, snapshot)
        if result.status != "cooked":
            raise RuntimeError(result.message)
        return result.rows_written


def load_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account figures and all tables that load in full; holdings from 2023 on, securities as a snapshot."""
    load = NightlyLoad(
        spark, lambda name: read_table(spark, data_dir, name), new_work_dir(spark, "nightly"), run_id="1",
        where={"holdings": "reporting_year >= 2023"}, snapshots={"securities": "snapshot_date=2024-12-31"},
    )
    manifest, catalog = (read_table(spark, data_dir, name) for name in ("load_manifest", "catalog_columns"))
    return load.run(manifest, catalog, "load_type = 'full' OR source_table = 'ACCOUNT_INFO'")


# Reference SQL (DuckDB dialect) stating what the load above reports.

LOAD_SOURCE_TABLES_SQL = """
WITH h AS (SELECT *, max(last_modified) OVER (PARTITION BY account_tkn_id, security_id, reporting_year, reporting_quarter) AS mx
           FROM holdings WHERE reporting_year >= 2023),
a AS (SELECT *, max(last_modified) OVER (PARTITION BY account_tkn_id, reporting_year, reporting_quarter) AS mx FROM account_info)
SELECT 'holdings' AS catalog_table, 'full' AS load_type, 'loaded' AS status, count(*) AS rows_imported,
       count(*) FILTER (WHERE last_modified = mx) AS rows_cooked FROM h
UNION ALL SELECT 'account_info', 'incremental', 'loaded', count(*), count(*) FILTER (WHERE last_modified = mx) FROM a
UNION ALL SELECT 'securities', 'snapshot', 'loaded', count(*), count(*) FROM securities
UNION ALL SELECT 'restrictions', 'full', 'loaded', count(*), count(*) FROM restrictions
UNION ALL SELECT 'legacy_positions', 'full', 'skipped', NULL, NULL
"""
