"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm.staging import in_global_order, staged
from tablesmith.session import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
OFFSET_TRIALS = 16
_OFFSET_STEPS = 1 << 20


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has ``source``, ``source_size`` and ``source_rows``.  Sources take the weights
    in turn, by code point with null last, and share the total size by weight.
    A source stops at ``max_copies`` times its own size; what it leaves is shared
    again by weight until no source is above its stop.  That end state gives
    each open source ``level * weight`` with one common level, which is the
    largest of the levels found by closing sources in the order in which they
    fill up.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.array(*map(F.lit, weights))[turn % len(weights)]).withColumn(
        "stop", (max_copies * F.col("source_size")).cast("double")
    )
    closed = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("stop").over(closed), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(closed), F.lit(0))
    return (
        weighted.withColumn("level", left / open_weight)
        .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), F.col("stop")))
        .select("source", "source_size", "source_rows", "target")
    )


def with_copies(docs: DataFrame, seed: int = 0, columns: list[str] | None = None) -> DataFrame:
    """Decide how many times the mix takes each document of ``docs`` (``source``, ``text``, ...).

    Within a source, documents are ordered by size and each expects the same
    number of copies, target size over source size.  The running sum of these
    expectations, moved by one random offset per source, crosses whole numbers;
    a document is taken once per crossing.  Neighbours in the order are alike in
    size, so the words taken miss the target by no more than about one document.
    That can still matter for a small source with one huge document, so of
    ``OFFSET_TRIALS`` evenly spaced offsets the one that comes nearest is used.

    Returns ``row`` (a struct of ``columns``, by default all of ``docs``, whatever
    their names), ``size``, ``source_size``, ``target`` and ``copies``.  A null source
    is a source of its own; documents without words weigh nothing; repeated rows
    are sampled one by one; no rows give no rows.  The same rows and seed give
    the same mix.
    """
    sized = docs.select(
        F.struct(*[docs[c] for c in columns or docs.columns]).alias("row"),
        docs["source"].alias("source"),
        word_count(docs["text"]).alias("size"),
        F.xxhash64(docs["doc_id"], docs["text"]).alias("tie"),
    )
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("tie")]
    ordered = in_global_order(sized, order, "mix-order").drop("tie")

    pieces = ordered.groupBy("source", "run").agg(
        F.sum("size").alias("piece_size"), F.count(F.lit(1)).alias("piece_rows"), F.min("ordinal").alias("piece_first")
    )
    sources = pieces.groupBy("source").agg(
        F.sum("piece_size").alias("source_size"), F.sum("piece_rows").alias("source_rows")
    )
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select(
        F.col("source").alias("s"), F.col("run").alias("r"),
        (F.coalesce(F.sum("piece_rows").over(earlier), F.lit(0)) - F.col("piece_first")).alias("start"),
    )
    targets = source_targets(sources).withColumnRenamed("source", "t")
    plan = staged(starts.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t"), "mix-plan")

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    of_piece = F.col("source").eqNullSafe(F.col("s")) & (F.col("run") == F.col("r"))
    placed = ordered.select("source", "run", "ordinal", "size").join(plan, of_piece).select(
        "source", "size", "target", expected.alias("expected"), (F.col("start") + F.col("ordinal")).alias("place")
    )
    first = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(_OFFSET_STEPS))
    offsets = [F.pmod(first + k * _OFFSET_STEPS // OFFSET_TRIALS, F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
               for k in range(OFFSET_TRIALS)]
    misses = placed.groupBy("source").agg(
        *[F.abs(F.sum(_copies(offset) * F.col("size")) - F.first("target")).alias(f"miss{k}")
          for k, offset in enumerate(offsets)],
    )
    nearest = misses.select(
        F.col("source").alias("t"),
        F.array_min(F.array(*[F.struct(F.col(f"miss{k}").alias("miss"), offset.alias("offset"))
                              for k, offset in enumerate(offsets)])).getField("offset").alias("offset"),
    )
    # Written out, the decisions have a known size, and the documents need not move to meet them.
    decisions = staged(
        plan.join(nearest, F.col("s").eqNullSafe(F.col("t"))).drop("t").withColumn("expected", expected), "mix-decisions"
    )
    return (
        ordered.join(decisions, of_piece)
        .withColumn("place", F.col("start") + F.col("ordinal"))
        .select("row", "size", "source_size", "target", _copies(F.col("offset")).alias("copies"))
    )


def _copies(offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies crosses at a row."""
    place, expected = F.col("place"), F.col("expected")
    crossed = F.floor(offset + (place + 1) * expected) - F.floor(offset + place * expected)
    return F.least(crossed, F.ceil(expected))


def mixed(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with its own columns."""
    taken = with_copies(docs, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    return with_copies(read_table(spark, data_dir, "documents"), columns=["doc_id"]).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
