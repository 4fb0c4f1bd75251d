"""Naming and typing raw string fields from source column metadata.

Column metadata is one small row per source column (name, ordinal position,
declared type).  It is collected to the driver as a list of
:class:`ColumnSpec`; every data row stays in Spark, and naming plus typing of a
whole table is one projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.conversions import (
    date_with_format,
    datetime_to_date,
    to_double_or_zero,
    to_int_or_zero,
)

# Declared source types and the stored type they map to; all others stay text.
DATE_TYPES = ("datetime", "datetime2")
INT_TYPES = ("int",)
DOUBLE_TYPES = ("double", "float")


@dataclass(frozen=True)
class ColumnSpec:
    """One source column: its name, 1-based ordinal and declared type."""

    name: str
    ordinal: int
    data_type: str

    @property
    def stored_type(self) -> str:
        t = (self.data_type or "").strip().lower()
        if t in DATE_TYPES:
            return "date"
        if t in INT_TYPES:
            return "int"
        if t in DOUBLE_TYPES:
            return "double"
        return "string"


def column_specs(meta: DataFrame) -> list[ColumnSpec]:
    """Collect column metadata rows (column_name, ordinal_position, data_type).

    Repeated rows collapse; the result is sorted by ordinal position.
    """
    rows = meta.select("column_name", "ordinal_position", "data_type").distinct().collect()
    specs = [ColumnSpec(r["column_name"], int(r["ordinal_position"]), r["data_type"]) for r in rows]
    return sorted(specs, key=lambda s: (s.ordinal, s.name))


def bind_by_ordinal(fields: DataFrame, specs: Sequence[ColumnSpec], keep: Iterable[str] = ()) -> DataFrame:
    """Field ``_c(n-1)`` takes the name of the column whose ordinal is ``n``."""
    ordered = sorted(specs, key=lambda s: s.ordinal)
    cols = [F.col(k) for k in keep]
    cols += [F.col(f"_c{s.ordinal - 1}").alias(s.name) for s in ordered]
    return fields.select(*cols)


def bind_by_position(fields: DataFrame, specs: Sequence[ColumnSpec], keep: Iterable[str] = ()) -> DataFrame:
    """The i-th field takes the i-th column name in ordinal order.

    Header names in the file are ignored; a file with fewer fields than the
    metadata is refused.
    """
    ordered = sorted(specs, key=lambda s: s.ordinal)
    field_cols = [c for c in fields.columns if c.startswith("_c")]
    if len(field_cols) < len(ordered):
        raise ValueError(
            f"the data has {len(field_cols)} fields but the column metadata lists {len(ordered)} columns"
        )
    cols = [F.col(k) for k in keep]
    cols += [F.col(f"_c{i}").alias(s.name) for i, s in enumerate(ordered)]
    return fields.select(*cols)


def cast_expression(spec: ColumnSpec, date_format: str | None = None, col: Column | None = None) -> Column:
    """The forgiving conversion of one text column by its declared type."""
    c = F.col(spec.name) if col is None else col
    stored = spec.stored_type
    if stored == "date":
        out = date_with_format(c, date_format) if date_format else datetime_to_date(c)
    elif stored == "int":
        out = to_int_or_zero(c)
    elif stored == "double":
        out = to_double_or_zero(c)
    else:
        out = c.cast("string")
    return out.alias(spec.name)


def cast_by_metadata(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    date_format: str | None = None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Type every metadata column of ``df`` in one projection.

    Columns absent from ``df`` (for example pruned by an output list) are
    skipped; columns in ``keep`` pass through unchanged after the typed ones.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for spec in sorted(specs, key=lambda s: s.ordinal):
        actual = present.get(spec.name.lower())
        if actual is not None:
            cols.append(cast_expression(spec, date_format, F.col(actual)))
    cols += [F.col(k) for k in keep]
    return df.select(*cols)


def output_column_names(specs: Sequence[ColumnSpec], wanted: str | Sequence[str] | None) -> list[str]:
    """Catalog names of an output list, matched ignoring case and spaces.

    The result is in ordinal order, not list order.  An empty or missing list
    keeps every column; a name unknown to the metadata is refused.
    """
    ordered = sorted(specs, key=lambda s: s.ordinal)
    if wanted is None:
        return [s.name for s in ordered]
    items = wanted.split(",") if isinstance(wanted, str) else list(wanted)
    names = [w.strip().lower() for w in items if w and w.strip()]
    if not names:
        return [s.name for s in ordered]
    known = {s.name.lower() for s in ordered}
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"output columns not in the column metadata: {unknown}")
    chosen = set(names)
    return [s.name for s in ordered if s.name.lower() in chosen]


def select_output_columns(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    wanted: str | Sequence[str] | None,
    keep: Iterable[str] = (),
) -> DataFrame:
    """Keep the listed columns in catalog order, then the ``keep`` columns."""
    names = output_column_names(specs, wanted)
    return df.select(*[F.col(n) for n in names], *[F.col(k) for k in keep])


def partition_column_last(df: DataFrame, column: str) -> DataFrame:
    """Move ``column`` (matched ignoring case) to the end, keeping its spelling."""
    matches = [c for c in df.columns if c.lower() == column.lower()]
    if not matches:
        raise ValueError(f"unknown partition column {column!r}")
    actual = matches[0]
    return df.select(*[F.col(c) for c in df.columns if c != actual], F.col(actual))
