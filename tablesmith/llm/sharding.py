"""Cut a collection into contiguous shards of near equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.staging import in_global_order, running_totals, staged
from tablesmith.session import read_table

ROW_OVERHEAD_BYTES = 16


def balanced_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Deal every document of ``docs`` (``doc_id``, ``text``) to one of ``n_shards`` shards.

    Documents are put in one global order (by a hash of the text, then the id:
    a stable shuffle in which equal texts are neighbours).  Prefix sums of their
    bytes come from per-piece totals, and the order is cut at equal byte
    targets, so a shard is off its target by less than one document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard`` and ``slot`` (place in the shard, from 0).  A null
    text has no bytes and the checksum 0; null ids and repeated rows are dealt
    like any other row; other columns are ignored; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = staged(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shard-sizes",
    )
    ordered = in_global_order(sizes, [F.col("text_hash"), F.col("doc_id")], "shard-order")
    middle = 2 * F.col("before") + F.col("size")
    placed = running_totals(ordered, "size").withColumn(
        "shard", F.floor(middle / (2 * F.col("total")) * n_shards).cast("int")
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(firsts, "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    shards = balanced_shards(read_table(spark, data_dir, "documents"), 40)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
