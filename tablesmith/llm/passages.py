"""Find and remove benchmark passages in training documents, with an FM-index per shard of documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesmith.llm.fmindex import FMIndex
from tablesmith.llm.queryset import text_batches, words_of
from tablesmith.llm.staging import staged
from tablesmith.session import read_table

WINDOW_WORDS = 10
SHARD_WORDS = 250_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_DOCS = pa.list_(pa.struct([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int32()), ("n_words", pa.int32()),
]))
_INDEX = pa.schema([
    ("docs", _DOCS), ("vocabulary", pa.binary()), ("size", pa.int64()), ("counts", pa.binary()), ("levels", pa.binary()),
    ("sampled", pa.binary()), ("places", pa.binary()),
])
_INDEX_COLUMNS = """
    docs array<struct<row: long, doc_id: long, text_hash: long, start: int, n_words: int>>, vocabulary binary,
    size long, counts binary, levels binary, sampled binary, places binary
"""
_SPANS = "array<struct<start: int, end: int>>"
_FOUND = pa.schema([
    ("row", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("items", pa.list_(pa.string())),
])


class _Vocabulary(dict):
    """Numbers words from 1 in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self) + 1
        return number


def _index_row(docs: list[dict], vocabulary: dict[bytes, int], parts: list[np.ndarray]) -> pa.RecordBatch:
    row = {"docs": docs, "vocabulary": b"\n".join(vocabulary)} | FMIndex.of(np.concatenate(parts)).to_columns()
    return pa.RecordBatch.from_pylist([row], schema=_INDEX)


def indexed(docs: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Index all documents (``doc_id``, ``text``); one row per shard of about ``shard_words`` words.

    A shard is a run of whole documents of one partition, so nothing is shuffled.
    ``docs`` lists its documents, each with a ``row`` number of its own, and where they
    start in the shard's text.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, vocabulary, parts, size = [], _Vocabulary(), [], 0
        for batch in batches:
            keys = batch.drop_columns(["text"]).to_pylist()
            for key, text in zip(keys, batch["text"], strict=True):
                words = words_of(text.as_py())
                ids = np.zeros(len(words) + 1, dtype=np.int64)
                ids[:-1] = np.fromiter(map(vocabulary.__getitem__, words), dtype=np.int64, count=len(words))
                held.append(key | {"start": size, "n_words": len(words)})
                parts.append(ids)
                size += len(ids)
                if size >= shard_words:
                    yield _index_row(held, vocabulary, parts)
                    held, vocabulary, parts, size = [], _Vocabulary(), [], 0
        if held:
            yield _index_row(held, vocabulary, parts)

    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(build, _INDEX_COLUMNS)


class Phrases:
    """The distinct windows of a batch of benchmark items, and the items that each comes from."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW_WORDS) -> None:
        words: dict[bytes, int] = {}
        owners: dict[tuple, set[str]] = {}
        for item_id, text in items:
            ids = [words.setdefault(word, len(words)) for word in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[at : at + window]), set()).add(str(item_id))
        self.words, self.owners = list(words), list(owners.values())
        self.lengths = np.array([len(phrase) for phrase in owners], dtype=np.int64)
        self.matrix = np.array([(-1,) * (window - len(p)) + p for p in owners], dtype=np.int64).reshape(-1, window)


def _found_in(shard: dict, phrases: Phrases) -> list[dict]:
    """Documents of a shard that hold a phrase, with the merged spans of all occurrences."""
    numbers = dict(zip(shard.pop("vocabulary").split(b"\n"), count(1)))
    docs = shard.pop("docs")
    index = FMIndex.from_columns(**shard)
    known = np.array([numbers.get(word, 0) for word in phrases.words] + [-1], dtype=np.int64)
    low, high = index.ranges(known[phrases.matrix])
    times = np.maximum(high - low, 0)
    if not times.any():
        return []
    phrase = np.repeat(np.arange(len(times)), times)
    places = index.text_places(np.arange(len(phrase)) + np.repeat(low - np.cumsum(times) + times, times))

    size = index.size + 1
    steps = np.bincount(places, minlength=size) - np.bincount(places + phrases.lengths[phrase], minlength=size)
    edges = np.flatnonzero(np.diff(np.cumsum(steps) > 0, prepend=False))
    starts = np.array([doc["start"] for doc in docs])
    holder = np.searchsorted(starts, places, side="right") - 1
    found: dict[int, dict] = {}
    for doc, which in np.unique(np.stack([holder, phrase], axis=1), axis=0).tolist():
        found.setdefault(doc, {"row": docs[doc]["row"], "spans": [], "items": set()})["items"] |= phrases.owners[which]
    span_docs = np.searchsorted(starts, edges[::2], side="right") - 1
    for doc, start, end in zip(span_docs.tolist(), edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        found[doc]["spans"].append({"start": start - docs[doc]["start"], "end": end - docs[doc]["start"]})
    return [doc | {"items": list(doc["items"])} for doc in found.values()]


def search(index: DataFrame, phrases: Phrases) -> DataFrame:
    """``row``, ``spans`` (in words, end exclusive) and ``items`` of all indexed documents that hold one of the phrases."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                shard = batch.slice(at, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist(_found_in(shard, phrases), schema=_FOUND)

    return index.mapInArrow(scan, f"row long, spans {_SPANS}, items array<string>")


def _merged(spans: Column) -> Column:
    """Overlapping spans joined, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(_SPANS), add)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where the passages of ``benchmark`` (``item_id``, ``text``) occur in all of ``docs`` (``doc_id``, ``text``).

    A passage is any ``WINDOW_WORDS`` consecutive words of an item, or a shorter item
    as a whole.  Words are runs of digits, letters and characters beyond ASCII; the
    case of A-Z does not count.  The documents are indexed once; each batch of
    items then searches the index.

    Returns, per document, ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (merged ranges of
    the words to remove, from 0, end exclusive) and ``items`` (the ids found, as text,
    sorted).  Null and empty texts have no words; items without an id, a text or
    words are found nowhere; repeated rows get equal results; no rows give no rows.
    """
    index = staged(indexed(docs), "passages-index")
    found = [staged(search(index, Phrases(batch)), "passages-found") for batch in text_batches(benchmark)]
    documents = index.select(F.inline("docs")).drop("start")
    no_spans, no_items = F.array().cast(_SPANS), F.array().cast("array<string>")
    if not found:
        return documents.drop("row").withColumns({"spans": no_spans, "items": no_items})
    merged = reduce(DataFrame.unionByName, found).groupBy("row").agg(
        _merged(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return documents.join(merged, "row", "left").drop("row").withColumns(
        {"spans": F.coalesce("spans", no_spans), "items": F.coalesce("items", no_items)})


@F.pandas_udf(StringType())
def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Each text without the characters from the first to the last word of every span."""
    left = []
    for text, ranges in zip(texts, spans, strict=True):
        data = text.encode()
        words = [match.span() for match in _WORD.finditer(data)]
        kept, at = [], 0
        for span in ranges:
            kept.append(data[at : words[span["start"]][0]])
            at = words[span["end"] - 1][1]
        left.append(b"".join([*kept, data[at:]]).decode())
    return pd.Series(left, dtype=object)


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All of ``docs`` with their own columns, less the passages that ``benchmark_passages`` finds.

    ``n_chars``, where present, follows the new text.
    """
    spans = benchmark_passages(docs, benchmark).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_id", "_hash"])
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    joined = rows.join(spans, same, "left").withColumn(
        "_left", F.when(F.col("_spans").isNull(), F.col("row.text")).otherwise(
            _without_spans(F.coalesce("row.text", F.lit("")), F.coalesce("_spans", F.array().cast(_SPANS)))))
    changed = {"text": F.col("_left"), "n_chars": F.length("_left").cast("long")}
    return joined.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and how many of their words lie in them."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
