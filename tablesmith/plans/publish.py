"""Publishing: view refresh, reloads, stage-and-merge and slice replacement.

Serving and stage tables are :class:`~tablesmith.sinks.serving.ManagedTable`
catalog tables, so a job can read the table it replaces.  Every job here is
repeatable: running it twice leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesmith.functions.conversions import timestamp_literal
from tablesmith.operators.binding import partition_column_last
from tablesmith.operators.dedup import latest_per_key
from tablesmith.plans.slices import trailing_window
from tablesmith.session import path_exists
from tablesmith.sinks.serving import ManagedTable, by_position

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Rows to publish carry two different current rows for one key."""


# ---------------------------------------------------------------- view refresh


def materialize_partitioned(
    spark: SparkSession,
    view: DataFrame,
    target: ManagedTable,
    partition_column: str,
    current_periods: DataFrame,
    restrict_to_periods: bool = False,
) -> DataFrame:
    """Refresh a partitioned materialized table from a view.

    The table's rows of the current periods are dropped and every view row is
    inserted.  Rows of other periods stay, so by default a view holding other
    periods adds its rows for them again (the refresh inserts the whole view);
    ``restrict_to_periods=True`` inserts only the current periods' view rows,
    which makes the refresh repeatable.  Files of
    closed periods are never rewritten, only added to.  The table is created from the view's
    columns, partition column last, when missing.  ``current_periods`` has one
    column of period values.
    """
    matches = [c for c in view.columns if c.lower() == partition_column.lower()]
    if not matches:
        raise ValueError(f"the view has no column {partition_column!r}")
    part = matches[0]
    view = partition_column_last(view, part)
    if not target.exists(spark):
        target.create(spark, view.schema, part)
    periods = current_periods.select(F.col(current_periods.columns[0]).cast("string").alias("__p")).distinct()
    old = target.read(spark)
    tpart = target.partition_column(spark) or part
    new_rows = by_position(view, old.schema)
    if restrict_to_periods:
        new_rows = new_rows.join(periods, new_rows[tpart].cast("string") == periods["__p"], "left_semi")
    staged = f"{target.base_path.rstrip('/')}/staged-{uuid.uuid4().hex[:12]}"
    new_rows.write.parquet(staged)  # the view runs once, however often its rows are read below
    new_rows = spark.read.schema(new_rows.schema).parquet(staged)
    current = [r["__p"] for r in periods.collect()]
    is_current = F.coalesce(F.col(tpart).cast("string").isin(current), F.lit(False))
    if None in current or not new_rows.filter(F.col(tpart).isNull()).isEmpty():
        # a NULL period has no partition spec to re-point: write a whole new version
        target.replace(spark, old.filter(~is_current).unionByName(new_rows))
        return target.read(spark)
    target.replace_partitions(spark, new_rows.filter(is_current), _typed(sorted(current), old.schema[tpart].dataType))
    target.append(spark, new_rows.filter(~is_current))
    return target.read(spark)


def _typed(values: list, dtype) -> list:
    """Partition values (as text) back in the partition column's type."""
    name = dtype.simpleString()
    if name in ("int", "bigint", "smallint", "tinyint"):
        return [None if v is None else int(v) for v in values]
    return values


def materialize_view(
    spark: SparkSession,
    database: str,
    view: str,
    base_path: str,
    partition_column: str | None = None,
    dest: str | None = None,
    periods_table: str = "current_reporting_period",
    restrict_to_periods: bool = False,
) -> DataFrame:
    """Refresh ``database.m_<view>`` (or ``dest``) from ``database.view``.

    With a partition column, the current periods are read from
    ``database.<periods_table>`` (its first column) and the partitioned refresh
    runs; without one the table is replaced whole.
    """
    from tablesmith.functions.text import clean_name, materialized_table_name
    from tablesmith.sinks.tables import quote_identifier

    source = spark.table(f"{quote_identifier(clean_name(database))}.{quote_identifier(clean_name(view))}")
    target = ManagedTable(clean_name(database), clean_name(dest) if dest else materialized_table_name(view), base_path)
    if partition_column:
        periods = spark.table(f"{quote_identifier(clean_name(database))}.{quote_identifier(periods_table)}")
        return materialize_partitioned(spark, source, target, partition_column, periods, restrict_to_periods)
    return materialize_full(spark, source, target)


def materialize_full(spark: SparkSession, view: DataFrame, target: ManagedTable) -> DataFrame:
    """Replace every row of an unpartitioned materialized table with the view's.

    The table is created from the view's columns when missing; afterwards its
    definition is kept and view columns bind by position.
    """
    if not target.exists(spark):
        target.create(spark, view.schema)
    schema = target.read(spark).schema
    target.replace(spark, by_position(view, schema))
    return target.read(spark)


# ------------------------------------------------------------------- reloads


def scan_query(source: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A source read through a named column list, in list order."""
    by_lower = {c.lower(): c for c in source.columns}
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns not in the source: {missing}")
    return source.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns])


def truncate_reload(spark: SparkSession, source: DataFrame, columns: Sequence[str], target: ManagedTable) -> DataFrame:
    """Empty the target, keeping its definition, and copy the listed columns in."""
    rows = scan_query(source, columns)
    if not target.exists(spark):
        target.create(spark, rows.schema)
    target.replace(spark, by_position(rows, target.read(spark).schema))
    return target.read(spark)


def append_rows(spark: SparkSession, rows: DataFrame, target: ManagedTable) -> DataFrame:
    """Insert rows into an existing table; nothing is deleted or updated."""
    schema = target.read(spark).schema
    by_position(rows.select(*[F.col(f.name) for f in schema.fields]), schema).write.insertInto(target.name)
    return target.read(spark)


# -------------------------------------------------------------- stage & merge


def current_rows(rows: DataFrame, keys: Sequence[str], delta: str) -> DataFrame:
    """Per key, its rows at the greatest ``delta``, exact repeats once.

    Raises :class:`DuplicateKeyError` (reporting how many keys, and a few of
    them) when a key's newest version carries different rows.
    """
    latest = latest_per_key(rows, keys, delta).distinct()
    dupes = latest.groupBy(*keys).count().filter(F.col("count") > 1)
    sample = dupes.limit(5).collect()
    if sample:
        n = dupes.count()
        raise DuplicateKeyError(f"{n} keys have more than one current row, e.g. {[tuple(r)[:-1] for r in sample]}")
    return latest


def merge_into(spark: SparkSession, stage: DataFrame, target: ManagedTable, keys: Sequence[str],
               delete_missing: bool = False) -> DataFrame:
    """Upsert ``stage`` into ``target`` by ``keys``.

    Target rows whose key is in the stage (NULL equals NULL) are replaced, other target rows stay
    (or, with ``delete_missing``, are dropped), new keys are added.
    """
    old = target.read(spark)
    aligned = by_position(stage.select(*old.columns), old.schema)
    part = target.partition_column(spark)
    values = [r[0] for r in aligned.select(part).distinct().collect()] if part is not None else []
    if part is not None and part in keys and not delete_missing and None not in values:
        # only partitions holding stage keys change
        touched = old.filter(F.col(part).isin(values))
        kept = _without_keys(touched, aligned, keys)
        target.replace_partitions(spark, kept.unionByName(aligned), values)
        return target.read(spark)
    kept = old.limit(0) if delete_missing else _without_keys(old, aligned, keys)
    target.replace(spark, kept.unionByName(aligned))
    return target.read(spark)


def _without_keys(rows: DataFrame, replaced: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key is not in ``replaced``; NULL keys compare equal."""
    other = replaced.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    return rows.join(other, same, "left_anti")


def stage_and_merge(
    spark: SparkSession,
    changes: DataFrame,
    stage: ManagedTable,
    target: ManagedTable,
    keys: Sequence[str],
    delta: str,
) -> DataFrame:
    """Reload the stage with the current rows of ``changes``, then merge it."""
    rows = current_rows(changes, keys, delta)
    if not stage.exists(spark):
        stage.create(spark, rows.schema)
    stage.replace(spark, by_position(rows, stage.read(spark).schema))
    return merge_into(spark, stage.read(spark), target, keys)


def publish_window(
    spark: SparkSession,
    changes: DataFrame,
    as_of: dt.date | dt.datetime,
    frequency: str,
    stage: ManagedTable,
    target: ManagedTable,
    keys: Sequence[str],
    delta: str,
) -> DataFrame:
    """Stage and merge the rows changed in the trailing window before ``as_of``.

    Daily publishes take [as_of − 1 day, as_of), quarterly ones the three
    whole months before as_of's month; ``as_of`` is a parameter, never the
    clock.
    """
    start, end = trailing_window(as_of, frequency)
    window = changes.filter((F.col(delta) >= timestamp_literal(start)) & (F.col(delta) < timestamp_literal(end)))
    return stage_and_merge(spark, window, stage, target, keys, delta)


# ---------------------------------------------------------- export slices


EXPORT_SEPARATOR = "|"


def write_export(df: DataFrame, root: str, period_col: str, version_col: str, sep: str = EXPORT_SEPARATOR) -> None:
    """Write export folders ``<period_col>=<p>/<version_col>=<v>`` of delimited text.

    Only the folders present in ``df`` are replaced.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("sep", sep)
        .option("header", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .partitionBy(period_col, version_col)
        .csv(root)
    )


def scan_export_slice(
    spark: SparkSession,
    root: str,
    schema: StructType,
    period_col: str,
    period: str,
    version_col: str,
    version: int,
    sep: str = EXPORT_SEPARATOR,
) -> DataFrame:
    """Read one period and version of an export tree.

    ``schema`` lists the data columns then both folder columns; the filter on
    the folder columns prunes every other folder at planning time.
    """
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(root)
    )
    return df.filter((F.col(period_col) == F.lit(period)) & (F.col(version_col) == F.lit(version)))


def export_replace_slice(
    spark: SparkSession,
    root: str,
    schema: StructType,
    target: ManagedTable,
    period_col: str,
    period: str,
    version_col: str,
    version: int,
    sep: str = EXPORT_SEPARATOR,
) -> DataFrame:
    """Publish one export slice: delete it from the target, then insert it.

    The slice's folder must exist, else nothing is deleted.  The delete and
    the insert land as one new table version, so a failure leaves the target
    as it was and a repeat run gives the same rows.
    """
    folder = f"{root.rstrip('/')}/{period_col}={period}/{version_col}={version}"
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"export slice {folder} does not exist")
    rows = scan_export_slice(spark, root, schema, period_col, period, version_col, version, sep)
    old = target.read(spark)
    in_slice = (F.col(period_col) == F.lit(period)) & (F.col(version_col) == F.lit(version))
    new_rows = by_position(rows.select(*old.columns), old.schema)
    if target.partition_column(spark) == period_col:
        # only the period's partition changes
        kept = old.filter(F.col(period_col) == F.lit(period)).filter(~F.coalesce(in_slice, F.lit(False)))
        target.replace_partitions(spark, kept.unionByName(new_rows), [period])
        return target.read(spark)
    kept = old.filter(~F.coalesce(in_slice, F.lit(False)))
    target.replace(spark, kept.unionByName(new_rows))
    return target.read(spark)


def export_replace_slice_jdbc(
    spark: SparkSession,
    root: str,
    schema: StructType,
    url: str,
    table: str,
    period_col: str,
    period: str,
    version_col: str,
    version: int,
    properties: dict | None = None,
    batch_size: int = 10_000,
    sep: str = EXPORT_SEPARATOR,
) -> int:
    """Publish one export slice to a relational table: delete it, then insert it.

    The slice's folder must exist; the delete is one parameterised statement
    and a failure stops the job before anything is inserted; the insert is
    Spark's batched JDBC append.  Returns the number of rows deleted.
    """
    from tablesmith.sinks.serving import jdbc_append, jdbc_delete_where

    folder = f"{root.rstrip('/')}/{period_col}={period}/{version_col}={version}"
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"export slice {folder} does not exist")
    rows = scan_export_slice(spark, root, schema, period_col, period, version_col, version, sep)
    deleted = jdbc_delete_where(spark, url, table, {period_col: period, version_col: version}, properties)
    jdbc_append(rows, url, table, properties, batch_size)
    return deleted
