"""Shared steps: intermediate tables, a global row order, and running totals over it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.session import new_work_dir

MAX_BROADCAST_ROWS = 1_000_000
_ROWS_PER_PARTITION_BITS = 33


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a re-run, and ids
    made on the way (row numbers, partition ids) stay the same for every reader.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_keys(keys: DataFrame) -> DataFrame:
    """Mark a staged table of a few numbers per row for broadcast if it has at most ``MAX_BROADCAST_ROWS``.

    A larger one stays as it is and is joined by shuffle, with the same result.
    """
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def in_global_order(df: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """Range-partition and sort ``df``, and number the pieces.

    Returns a staged table with ``run`` (the sorted piece, ascending with the
    order) and ``ordinal`` (the row's place in its piece, from 0).
    """
    row = F.monotonically_increasing_id()
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(
        ordered.withColumns({
            "run": F.shiftright(row, _ROWS_PER_PARTITION_BITS),
            "ordinal": row.bitwiseAND(F.lit((1 << _ROWS_PER_PARTITION_BITS) - 1)),
        }),
        purpose,
    )


def with_places(ordered: DataFrame) -> DataFrame:
    """Add ``place``, the number of earlier rows in the global order, by one offset per piece."""
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    pieces = ordered.groupBy("run").agg(F.count(F.lit(1)).alias("_rows")).select(
        "run", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"))
    return ordered.join(pieces, "run").withColumn("place", F.col("_rows_before") + F.col("ordinal")).drop("_rows_before")


def running_totals(ordered: DataFrame, value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows of the global order,
    ``place``: the number of earlier rows, and ``total``: the sum over all rows.

    Each piece is summed on its own; one row per piece then carries the offsets,
    so no task sees more than one piece.
    """
    pieces = ordered.groupBy("run").agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col("run"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_sum").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("run").orderBy("ordinal").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(offsets, "run")
        .withColumns({
            "before": F.col("_sum_before") + F.col("_inside"),
            "place": F.col("_rows_before") + F.col("ordinal"),
        })
        .drop("_inside", "_sum_before", "_rows_before")
    )
