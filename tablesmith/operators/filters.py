"""Row filters used on manifests, catalogs and imports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_where(df: DataFrame, condition: str | None = "") -> DataFrame:
    """Rows for which a SQL predicate is true; an empty predicate keeps all."""
    if condition is None or not condition.strip():
        return df
    return df.filter(F.expr(condition))


def filter_equals_ci(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` when both are upper-cased."""
    return df.filter(F.upper(F.col(column)) == F.upper(F.lit(value)))


def filter_include_list(
    df: DataFrame,
    column: str,
    names: Sequence[str] = (),
    patterns: Sequence[str] = (),
) -> DataFrame:
    """Rows whose ``column`` is in ``names`` or matches any regex in ``patterns``.

    Both ignore case; patterns are searched anywhere in the value.
    """
    c = F.col(column)
    cond = F.lit(False)
    if names:
        cond = cond | F.lower(c).isin([n.lower() for n in names])
    for p in patterns:
        cond = cond | c.rlike("(?i)" + p)
    return df.filter(F.coalesce(cond, F.lit(False)))


def manifest_catalog_names(source_database: str, source_table: str, catalog_table: str):
    """The table names a manifest row answers to in the source catalog.

    ``source_table`` (``catalog_table`` when NULL), the database-prefixed name
    ``<database>_<table>`` (a NULL database as empty text) and ``catalog_table``.
    """
    table = F.coalesce(F.col(source_table), F.col(catalog_table))
    prefixed = F.concat(F.coalesce(F.col(source_database), F.lit("")), F.lit("_"), table)
    return [table, prefixed, F.col(catalog_table)]


def filter_any_name(manifest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pairs of manifest rows and catalog rows labelled with one of the row's names.

    Matching ignores case.  Each manifest row's distinct upper-cased names are
    exploded and equi-joined to the catalog, so each pair appears once however
    many of the names match.  Output: the manifest's columns and the catalog's
    columns prefixed ``cat_``.
    """
    names = manifest_catalog_names("source_database", "source_table", "catalog_table")
    m = manifest.select("*", F.explode(F.array_distinct(F.array(*[F.upper(n) for n in names]))).alias("__name"))
    c = catalog.select(*[F.col(x).alias(f"cat_{x}") for x in catalog.columns])
    c = c.withColumn("__name", F.upper(F.col("cat_table_name")))
    return m.join(c, "__name", "inner").drop("__name")
