"""Rank documents for query texts by exact integer scores of the words they share."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.llm import balltree
from tablesmith.llm.queryset import text_batches, words_of
from tablesmith.llm.staging import staged
from tablesmith.session import read_table

TREE_DOCUMENTS = 16_384

_VECTORS = pa.schema([
    ("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64())),
])
_RANKED = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_counts(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document, ``n_terms`` (all its terms with repeats) and how often it has each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"]:
                words = words_of(text.as_py())
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms.append(list(found))
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *map(pa.array, (terms, times), _VECTORS.types[2:])],
                schema=_VECTORS)

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, times array<long>")


def _saturated(times: np.ndarray, n_terms: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What each term of a document counts, in billionths: more with its repeats, less in a long document."""
    length = 75 + 25 * n_terms * n_docs // all_terms
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def _best_in(vectors: DataFrame, queries: dict[int, dict[int, int]], k: int, n_docs: int, all_terms: int, n_columns: int):
    """The ``k`` best documents of each run of documents for each query, found in one ball tree per run."""

    def tree_of(held: list[pa.RecordBatch]) -> balltree.Ball:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, times = (table[name].combine_chunks() for name in ("terms", "times"))
        starts = terms.offsets.to_numpy().astype(np.int64) - terms.offsets[0].as_py()
        sizes = np.repeat(table["n_terms"].to_numpy(), np.diff(starts))
        values = _saturated(times.flatten().to_numpy(), sizes, n_docs, all_terms)
        rows = balltree.SparseRows(starts, terms.flatten().to_numpy(), values)
        return balltree.build(rows, table["doc_id"].to_numpy(), n_columns)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {item_id: [] for item_id in queries}

        def search(held: list[pa.RecordBatch]) -> None:
            tree = tree_of(held)
            query = np.zeros(n_columns, dtype=np.int64)
            for item_id, weights in queries.items():
                terms = list(weights)
                query[terms] = list(weights.values())
                best[item_id] = balltree.search(tree, query, k, best[item_id])
                query[terms] = 0

        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                held.append(batch.slice(at, TREE_DOCUMENTS))
                size += held[-1].num_rows
                if size >= TREE_DOCUMENTS:
                    search(held)
                    held, size = [], 0
        if held:
            search(held)
        rows = [(item_id, doc_id, -score) for item_id, found in best.items() for score, doc_id in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3,
            schema=_RANKED)

    usable = vectors.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return usable.mapInArrow(scan, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores for each of ``items`` (``item_id``, ``text``).

    Terms are runs of digits, letters and characters beyond ASCII; the case of A-Z
    does not count.  A document's score adds up, over the terms of the item with
    their repeats, the term's weight (1000 times the logarithm of how rare it
    is among all documents) times what it counts in the document.  All scores
    are whole numbers, so equal ones are equal everywhere.

    Each document is a sparse vector over the items' terms.  Runs of documents form
    ball trees, and each tree is searched best-first for all items.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, which is above 0; ties go to the
    smaller id.  Texts that share an item id are one item.  Null texts have no terms;
    documents without an id count among all documents but are not ranked;
    items without an id or terms get no rows; repeated documents are ranked one by one.
    """
    results = []
    for batch in text_batches(items):
        numbers: dict[bytes, int] = {}
        wanted: dict[int, Counter] = {}
        for item_id, text in batch:
            wanted.setdefault(item_id, Counter()).update(numbers.setdefault(w, len(numbers)) for w in words_of(text))
        vectors = staged(term_counts(docs, numbers), "ranking-terms")
        totals = vectors.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
        if not totals["docs"]:
            break
        holders = {row["term"]: row["count"] for row in vectors.select(
            F.explode("terms").alias("term")).groupBy("term").count().collect()}  # one row per term of the batch
        weights = {
            term: math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * holders.get(term, 0) + 1)))
            for term in numbers.values()
        }
        queries = {item: {term: times * weights[term] for term, times in terms.items()} for item, terms in wanted.items()}
        best = _best_in(vectors, queries, k, totals["docs"], totals["terms"], len(numbers))
        results.append(staged(best, "ranking-best"))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionByName, results).withColumn("rank", place).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
