"""The cook job: raw landings -> typed, deduplicated, partitioned ORC tables.

One manifest row describes one table: where its raw text lands, its key and
version ("delta") columns, its partitioning, and where the cooked table and its
catalog entry go.  Column names, positions and types come from the source's
column metadata at run time.

For each table the job

1. splits raw lines into string fields (``☺`` without quoting for exports,
   ordinary CSV quoting for flat files; header lines skipped),
2. names fields by ordinal (headerless) or by position (with a header),
3. keeps every row with its key's greatest delta, compared as raw text with a
   NULL delta read as 'None' (per folder for snapshot and flat-file loads),
4. keeps the manifest's output columns, types the rest by declared type,
5. writes ORC -- the whole table for full and incremental loads, only pending
   ``column=value`` folders for snapshot and flat-file loads -- and
6. drops and recreates the catalog table, then registers its partitions.

Manifest values compare ignoring case; paths and separators are used as
written.  Only the manifest, column metadata and partition lists reach the
driver; every data row stays in Spark.
"""

from __future__ import annotations

import logging
import re
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

from tablesmith.operators.binding import (
    ColumnSpec,
    bind_by_ordinal,
    bind_by_position,
    cast_by_metadata,
    column_specs,
    output_column_names,
)
from tablesmith.operators.dedup import latest_per_key_text
from tablesmith.sinks.tables import (
    ensure_database,
    list_partition_values,
    register_partitions,
    register_table,
    write_orc,
    write_partitions,
    write_snapshot,
)
from tablesmith.sources.landing import DEFAULT_SEPARATOR
from tablesmith.sources.raw import RawLanding

log = logging.getLogger(__name__)

FOLDER_LOADS = ("snapshot", "flatfile")


def _lower(v):
    return v.lower() if isinstance(v, str) else v


def _text_flag(v) -> bool:
    return isinstance(v, str) and v.strip().lower() == "true"


@dataclass(frozen=True)
class LoadSpec:
    """One manifest row, with identifiers lower-cased and paths as written."""

    load_type: str
    catalog_table: str
    raw_location: str
    cooked_location: str
    source_database: str | None = None
    source_table: str | None = None
    delta_column: str | None = None
    keys: tuple[str, ...] = ()
    partition_column: str | None = None
    metadata_location: str | None = None
    catalog_database: str = "default"
    separator: str = DEFAULT_SEPARATOR
    header: bool = False
    output_columns: str | None = None
    date_format: str | None = None

    @property
    def folder_load(self) -> bool:
        return self.load_type in FOLDER_LOADS

    @classmethod
    def from_row(cls, row: Row | Mapping, date_formats: Mapping[str, str] | None = None) -> "LoadSpec":
        d = row.asDict() if isinstance(row, Row) else dict(row)
        keys = tuple(
            k.strip().replace("`", "").lower()
            for k in (d.get("unique_identifiers") or "").split(",")
            if k.strip().replace("`", "")
        )
        table = _lower(d["catalog_table"])
        fmt = d.get("date_format") or (date_formats or {}).get(table)
        return cls(
            load_type=_lower(d["load_type"]).strip(),
            catalog_table=table,
            raw_location=d["target_location_raw"],
            cooked_location=d["target_location_cooked"],
            source_database=_lower(d.get("source_database")),
            source_table=_lower(d.get("source_table")),
            delta_column=_lower(d.get("delta_column")),
            keys=keys,
            partition_column=_lower(d.get("partition_column")),
            metadata_location=d.get("target_location_table_schema"),
            catalog_database=_lower(d.get("catalog_database")) or "default",
            separator=d.get("field_separator") or DEFAULT_SEPARATOR,
            header=_text_flag(d.get("header")),
            output_columns=d.get("output_columns"),
            date_format=fmt,
        )


@dataclass
class CookResult:
    """Outcome of cooking one table."""

    catalog_table: str
    load_type: str
    status: str
    rows_written: int | None = None
    location: str | None = None
    table_name: str | None = None
    cooked_partitions: list[str] = field(default_factory=list)
    message: str | None = None
    schema: StructType | None = None


def specs_for(catalog: DataFrame, spec: LoadSpec, schema: str = "dbo") -> list[ColumnSpec]:
    """Column metadata of a manifest row: catalog rows labelled with any of its
    names (source table, database-prefixed table, catalog table), ignoring case."""
    table = spec.source_table or spec.catalog_table
    names = {table.upper(), f"{spec.source_database or ''}_{table}".upper(), spec.catalog_table.upper()}
    rows = catalog.filter(
        (F.col("table_schema") == F.lit(schema)) & F.upper(F.col("table_name")).isin(sorted(names))
    )
    return column_specs(rows)


def _resolve(specs: Sequence[ColumnSpec], name: str, what: str) -> str:
    for s in specs:
        if s.name.lower() == name.lower():
            return s.name
    raise ValueError(f"{what} {name!r} is not in the column metadata")


def pending_partitions(raw_values: DataFrame, cooked_values: DataFrame, column: str, current: str | None) -> DataFrame:
    """Raw partition values still to cook.

    Those absent from the cooked table, plus the current value when it exists
    raw; each value once.
    """
    missing = raw_values.join(cooked_values, column, "left_anti")
    if current is None:
        return missing.distinct()
    now = raw_values.filter(F.col(column) == F.lit(current))
    return missing.unionByName(now).distinct()


def parse_partition_argument(arg: str | None) -> tuple[str | None, str | None]:
    """Split a ``column=value`` argument into (column, value)."""
    if not arg:
        return None, None
    name, sep, value = arg.partition("=")
    if not sep:
        raise ValueError(f"expected column=value, got {arg!r}")
    return name.strip().lower(), value


def cook_frame(
    raw: RawLanding,
    spec: LoadSpec,
    specs: Sequence[ColumnSpec],
    partition: tuple[str, Sequence[str]] | None = None,
) -> tuple[DataFrame, str | None]:
    """The cooked DataFrame of one table (no write), and its partition column.

    ``partition`` restricts a folder load to some ``column=value`` folders.
    """
    ordered = sorted(specs, key=lambda s: s.ordinal)
    quoted = spec.load_type == "flatfile"
    n_fields = len(ordered) if spec.header else max(s.ordinal for s in ordered)
    fields = raw.fields(spec.raw_location, n_fields, spec.separator, quoted, spec.header, partition)

    part_col = None
    keep: tuple[str, ...] = ()
    if spec.folder_load:
        part_col = partition[0] if partition else spec.partition_column
        if part_col is None:
            raise ValueError("a folder load needs a partition column or a column=value argument")
        value = F.regexp_extract("path", r"(?i)(?:\A|/)" + re.escape(part_col) + r"=([^/]*)/", 1)
        fields = fields.withColumn(part_col, F.nullif(value, F.lit("")))
        keep = (part_col,)

    bound = (bind_by_position if spec.header else bind_by_ordinal)(fields, ordered, keep=keep)

    if spec.keys and spec.delta_column:
        keys = [_resolve(ordered, k, "key column") for k in spec.keys]
        delta = _resolve(ordered, spec.delta_column, "delta column")
        bound = latest_per_key_text(bound, [*keys, *keep], delta)

    names = output_column_names(ordered, spec.output_columns)
    data_part = _resolve(ordered, spec.partition_column, "partition column") if (
        spec.partition_column and not spec.folder_load) else None
    if data_part and data_part not in names:
        # the partition column is kept even when the output list leaves it out
        names = [s.name for s in ordered if s.name in names or s.name == data_part]
    selected = bound.select(*names, *keep)
    typed = cast_by_metadata(selected, [s for s in ordered if s.name in names], spec.date_format, keep=keep)

    if data_part:
        part_col = data_part
        typed = typed.select(*[c for c in typed.columns if c != part_col], part_col)
    return typed, part_col


def cook_table(
    spark: SparkSession,
    raw: RawLanding,
    spec: LoadSpec,
    specs: Sequence[ColumnSpec],
    warehouse: str,
    current: str | None = None,
) -> CookResult:
    """Cook one table into ``warehouse/<cooked_location>`` and register it.

    ``current`` is the ``column=value`` snapshot argument: for folder loads the
    job cooks raw folders missing from the cooked table plus that folder;
    finished folders stay as they are.
    """
    if not specs:
        return CookResult(spec.catalog_table, spec.load_type, "skipped", message="no column metadata")
    if raw.is_empty(spec.raw_location):
        return CookResult(spec.catalog_table, spec.load_type, "failed", message="no raw data")
    location = f"{warehouse.rstrip('/')}/{spec.cooked_location.strip('/')}"
    arg_col, arg_value = parse_partition_argument(current)
    cooked_parts: list[str] = []
    if spec.folder_load:
        column = spec.partition_column or arg_col
        if column is None:
            column = _folder_name(raw, spec)
        raw_values = raw.partition_values(spec.raw_location, column)
        cooked_values = raw_values.sparkSession.createDataFrame(
            [(v,) for v in list_partition_values(spark, location, column)], f"`{column}` string"
        )
        todo = pending_partitions(raw_values, cooked_values, column, arg_value if arg_col == column else None)
        cooked_parts = sorted(r[0] for r in todo.collect())
        if cooked_parts:
            df, part_col = cook_frame(raw, spec, specs, (column, cooked_parts))
            before = {v: _folder_files(spark, f"{location}/{column}={v}") for v in cooked_parts}
            write_partitions(df, location, part_col)
            for v, files in before.items():
                # a pending folder the write did not touch produced no rows: empty it
                if files and _folder_files(spark, f"{location}/{column}={v}") == files:
                    write_snapshot(df.limit(0), location, f"{column}={v}")
        part_col = column
    else:
        df, part_col = cook_frame(raw, spec, specs)
        write_orc(df, location, part_col)
    schema = _cooked_schema(spec, specs, part_col)
    db_root = f"{warehouse.rstrip('/')}/{spec.catalog_database}.db"
    ensure_database(spark, spec.catalog_database, db_root)
    name = register_table(spark, spec.catalog_database, spec.catalog_table, location, schema, part_col)
    if part_col:
        register_partitions(spark, name)
    rows = spark.read.schema(schema).orc(location).count()
    return CookResult(spec.catalog_table, spec.load_type, "cooked", rows, location, name, cooked_parts,
                      schema=schema)


def _folder_files(spark: SparkSession, path: str) -> frozenset:
    """Names of the data files directly in a folder (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return frozenset()
    return frozenset(
        st.getPath().getName() for st in fs.listStatus(hpath)
        if st.isFile() and not st.getPath().getName().startswith(("_", "."))
    )


def _folder_name(raw: RawLanding, spec: LoadSpec) -> str:
    """The ``column`` of the ``column=value`` folders of a folder load."""
    name = raw.folder_partition_name(spec.raw_location)
    if name is None:
        raise ValueError(f"cannot tell the partition column of {spec.raw_location!r}")
    return name.lower()


_STORED = {"date": DateType(), "int": IntegerType(), "double": DoubleType(), "string": StringType()}


def _cooked_schema(spec: LoadSpec, specs: Sequence[ColumnSpec], part_col: str | None) -> StructType:
    """Schema of the cooked table: output columns typed, partition column last."""
    ordered = sorted(specs, key=lambda s: s.ordinal)
    names = output_column_names(ordered, spec.output_columns)
    by_name = {s.name: s for s in ordered}
    fields = [StructField(n, _STORED[by_name[n].stored_type]) for n in names if n != part_col]
    if part_col:
        stored = by_name[part_col].stored_type if part_col in by_name else "string"
        fields.append(StructField(part_col, _STORED[stored]))
    return StructType(fields)


def read_cooked(spark: SparkSession, result: CookResult) -> DataFrame:
    """Read a cooked table back by path, with its declared schema.

    Partition values keep the declared type (text for folder values), never
    an inferred one.
    """
    return spark.read.schema(result.schema).orc(result.location)


STATUS_SCHEMA = "catalog_table string, load_type string, status string, rows_written bigint"


def cook_manifest(
    spark: SparkSession,
    manifest: DataFrame,
    catalog: DataFrame | None,
    raw: RawLanding,
    warehouse: str,
    current: str | None = None,
    row_filter: str | None = None,
    date_formats: Mapping[str, str] | None = None,
    raise_on_failure: bool = False,
    filter_column: str | None = None,
    filter_value: str | None = None,
    max_parallel_tables: int = 4,
    find_specs: Callable[[LoadSpec], list[ColumnSpec]] | None = None,
) -> tuple[DataFrame, list[CookResult]]:
    """Cook every selected manifest row; failures are counted, the rest go on.

    Rows are selected by a SQL predicate (``row_filter``) and/or by a column
    equal to a value ignoring case (``filter_column``/``filter_value``).

    Column metadata comes from ``catalog``, or from ``find_specs`` where given.

    A row without column metadata is skipped with a warning; a malformed row, one whose raw
    location is empty, or whose cook raises, fails.  Returns one status row
    per manifest row and the detailed results; totals, failures and elapsed
    time are logged.
    """
    started = time.monotonic()
    from concurrent.futures import ThreadPoolExecutor

    from tablesmith.operators.filters import filter_equals_ci, filter_where

    rows_df = filter_where(manifest, row_filter)
    if filter_column:
        rows_df = filter_equals_ci(rows_df, filter_column, filter_value)
    results: list[CookResult | None] = []
    specs_list: list[LoadSpec | None] = []
    for row in rows_df.collect():
        try:
            specs_list.append(LoadSpec.from_row(row, date_formats))
            results.append(None)
        except Exception as exc:  # a malformed row fails alone
            d = row.asDict()
            log.error("manifest row of %s is malformed: %s", d.get("catalog_table"), exc)
            specs_list.append(None)
            results.append(CookResult(_lower(d.get("catalog_table")), _lower(d.get("load_type")), "failed",
                                      message=f"malformed manifest row: {exc}"))

    def run(spec: LoadSpec) -> CookResult:
        try:
            specs = find_specs(spec) if find_specs else specs_for(catalog, spec)
            if not specs:
                log.warning("no column metadata for %s; skipped", spec.catalog_table)
            return cook_table(spark, raw, spec, specs, warehouse, current)
        except Exception as exc:  # one bad table must not stop the others
            log.error("cooking %s failed: %s", spec.catalog_table, exc)
            return CookResult(spec.catalog_table, spec.load_type, "failed", message=str(exc))

    # Tables cook concurrently: each thread submits its own Spark jobs, so small
    # tables share the cluster instead of waiting in line.  Rows sharing a
    # cooked location or a catalog name run one after the other, in order.
    owner: dict[tuple[str, str], int] = {}
    groups: dict[int, list[int]] = {}
    for i, spec in enumerate(specs_list):
        if spec is None:
            continue
        names = [("loc", spec.cooked_location), ("name", f"{spec.catalog_database}.{spec.catalog_table}")]
        gid = next((owner[n] for n in names if n in owner), i)
        for n in names:
            owner.setdefault(n, gid)
        groups.setdefault(gid, []).append(i)

    def run_group(indexes: list[int]) -> None:
        for i in indexes:
            results[i] = run(specs_list[i])

    with ThreadPoolExecutor(max_workers=max(1, max_parallel_tables)) as pool:
        list(pool.map(run_group, groups.values()))
    failures = sum(r.status == "failed" for r in results)
    log.info(
        "cooked %d tables, %d failed, %d skipped, in %.1f s",
        len(results), failures, sum(r.status == "skipped" for r in results), time.monotonic() - started,
    )
    if raise_on_failure and failures:
        raise RuntimeError(f"{failures} of {len(results)} tables failed to cook")
    status = spark.createDataFrame(
        [(r.catalog_table, r.load_type, r.status, r.rows_written) for r in results], STATUS_SCHEMA
    )
    return status, results

