"""Latest version per key: the loader's central deduplication.

A change log delivers several versions of a row; the current table keeps, per
key, **every** row carrying the key's greatest version value ("delta"), so
tied versions and exact repeats survive.  This is the same as
``rank() OVER (PARTITION BY keys ORDER BY delta DESC) = 1``, but it is planned
as a partial aggregate of the per-key maximum followed by a semi join on
(keys, delta):

* the maximum is combined map-side, so a key holding a large share of all rows
  costs no more than any other key in the aggregate, and
* the semi join is hashed on keys *and* delta, so a hot key's rows spread over
  many tasks; adaptive execution can split what is still skewed.

A ranking window would instead send every row of a key to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.conversions import timestamp_literal

_MAX = "__max_delta"
_HAS_NULL = "__has_null_delta"


def text_delta(c: Column | str, null_text: str = "None") -> Column:
    """A text delta with NULL replaced by ``null_text``, compared as text.

    Raw loads compare version values as plain text, where a NULL version reads
    as the text 'None' and so beats any value starting with a digit.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(null_text))


def max_per_key(df: DataFrame, keys: Sequence[str], delta: str) -> DataFrame:
    """Greatest ``delta`` per distinct key (NULL deltas ignored)."""
    return df.groupBy(*keys).agg(F.max(delta).alias(delta))


def join_back_latest(df: DataFrame, maxima: DataFrame, keys: Sequence[str], delta: str) -> DataFrame:
    """Rows of ``df`` whose (keys, delta) equal a row of ``maxima``.

    A semi join: each data row appears once, only ``df``'s columns are kept,
    and NULL matches NULL on every column.
    """
    m = maxima.select(*[F.col(k).alias(f"__m{i}") for i, k in enumerate(keys)], F.col(delta).alias(_MAX))
    cond = [df[k].eqNullSafe(m[f"__m{i}"]) for i, k in enumerate(keys)]
    cond.append(df[delta].eqNullSafe(m[_MAX]))
    return df.join(m, cond, "left_semi")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    delta: str,
    null_delta_wins: bool = True,
) -> DataFrame:
    """Every row whose ``delta`` is the greatest of its key; ties all survive.

    Keys compare NULL-equal.  With ``null_delta_wins`` a NULL delta ranks above
    every value (NULLs first in descending order); otherwise NULL deltas rank
    below every value and are kept only for keys with no other version.
    """
    if not keys:
        raise ValueError("latest_per_key needs at least one key column")
    isnull = F.col(delta).isNull()
    maxima = df.groupBy(*keys).agg(
        F.max(delta).alias(_MAX), F.max(isnull.cast("int")).alias(_HAS_NULL)
    )
    if null_delta_wins:
        winner = F.when(F.col(_HAS_NULL) == 1, F.lit(None)).otherwise(F.col(_MAX))
    else:
        winner = F.col(_MAX)
    maxima = maxima.select(*keys, winner.cast(df.schema[delta].dataType).alias(delta))
    return join_back_latest(df, maxima, keys, delta)


def latest_per_key_text(df: DataFrame, keys: Sequence[str], delta: str, null_text: str = "None") -> DataFrame:
    """:func:`latest_per_key` comparing the delta as text, NULL read as 'None'."""
    tmp = "__delta_text"
    with_text = df.withColumn(tmp, text_delta(delta, null_text))
    return latest_per_key(with_text, keys, tmp).drop(tmp)


def latest_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    delta: str,
    aggs: Mapping[str, Column],
    null_delta_wins: bool = True,
) -> DataFrame:
    """Aggregates over each key's latest rows, without joining back to the rows.

    ``aggs`` (name -> aggregate expression) are computed per (key, delta)
    group -- hashed on key *and* delta, so a hot key spreads over tasks --
    and each key then keeps the group with its greatest delta through a
    ``max`` over a struct, combined map-side.  One scan and two narrow
    shuffles replace the max / semi-join / re-aggregate of
    :func:`latest_per_key`.  Output: keys, ``delta`` (the key's latest value)
    and one column per aggregate.  NULL deltas rank as in
    :func:`latest_per_key`.
    """
    names = list(aggs)
    per_version = df.groupBy(*keys, delta).agg(*[aggs[n].alias(n) for n in names])
    fields = [F.col(delta).alias("__d"), *[F.col(n).alias(n) for n in names]]
    if null_delta_wins:
        fields.insert(0, F.col(delta).isNull().alias("__null"))
    best = per_version.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__best"))
    return best.select(*keys, F.col("__best.__d").alias(delta), *[F.col(f"__best.{n}").alias(n) for n in names])


def tied_versions(
    df: DataFrame,
    keys: Sequence[str],
    delta: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Keys whose newest version is ambiguous: two or more rows at the max.

    Returns keys, ``delta``, ``tied_rows`` and ``distinct_values`` (distinct
    value tuples among the tied rows, NULL equal to NULL).
    """
    values = F.struct(*[F.col(c) for c in value_columns])
    latest = latest_aggregates(
        df, keys, delta,
        {"tied_rows": F.count(F.lit(1)), "distinct_values": F.count_distinct(values)},
    )
    return latest.filter(F.col("tied_rows") >= 2)


def as_of(df: DataFrame, keys: Sequence[str], delta: str, moment) -> DataFrame:
    """The table as it stood at ``moment`` (exclusive): latest per key among
    rows with ``delta < moment``."""
    return latest_per_key(df.filter(F.col(delta) < timestamp_literal(moment)), keys, delta)
