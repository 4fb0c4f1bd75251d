"""Quality rules: repetition inside a document, and lines that a host repeats across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablesmith.llm.staging import staged
from tablesmith.session import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_DOCS_PER_LINE = 20
MIN_PERCENT_LEFT = 20

_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))

_STATS_SCHEMA = """
    doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, content long, lines array<struct<line: long, words: int>>
"""


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content", "lines"]
_STATS = pa.schema([
    ("doc_id", pa.int64()), ("host", pa.string()), ("text_hash", pa.int64()), *[(name, pa.int64()) for name in _COUNTS[:-1]],
    ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32())]))),
])
_ROWS_AT_ONCE = 512


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def line_hash(line: bytes) -> int:
    """Hash of a line's words; letter case, digits and spacing do not count."""
    return _signed(xxhash.xxh64_intdigest(b" ".join(line.lower().translate(_DIGITS_TO_ZERO).split())))


_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a five-word window which occurs at least twice."""
    if len(words) <= _WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    key, size = ids[: len(ids) - _WINDOW + 1], len(numbers)
    for shift in range(1, _WINDOW):
        if size * len(numbers) >= 1 << 62:  # number the windows so far, so that keys stay exact
            distinct, key = np.unique(key, return_inverse=True)
            size = len(distinct)
        key = key * len(numbers) + ids[shift : len(ids) - _WINDOW + 1 + shift]
        size *= len(numbers)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(key), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + _WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _text_stats(text: bytes) -> tuple:
    words = text.split()
    code_points = len(text.translate(None, _CONTINUATION + _WHITE_SPACE))
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct: dict[int, int] = {}
    for line in dict.fromkeys(lines):
        distinct.setdefault(line_hash(line), len(line.split()))
    return (
        len(words),
        code_points,
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
        _signed(xxhash.xxh64_intdigest(np.array(sorted(distinct), dtype=np.int64).tobytes())),
        [{"line": h, "words": n} for h, n in distinct.items()],
    )


def _batch_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, _ROWS_AT_ONCE):
            batch = whole.slice(at, _ROWS_AT_ONCE)
            keys = batch.drop_columns(["text"]).to_pylist()
            rows = [
                key | dict(zip(_COUNTS, _text_stats(text.as_py()), strict=True))
                for key, text in zip(keys, batch["text"], strict=True)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=_STATS)


def document_stats(docs: DataFrame) -> DataFrame:
    """Counts and line hashes of every document (``doc_id``, ``source``, ``text``), without the text.

    ``lines`` lists each distinct line with words: its hash and its number of words.
    ``content`` is one hash of all of them; documents with the same lines share it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("host"),
        F.xxhash64("text").alias("text_hash"), text.cast("binary").alias("text"),
    ).mapInArrow(_batch_stats, _STATS_SCHEMA)


def boilerplate_lines(stats: DataFrame, max_docs: int = MAX_DOCS_PER_LINE) -> DataFrame:
    """Lines (``host``, ``line``) that more than ``max_docs`` documents of one host share.

    Copies of one document count once, so they neither condemn a line nor shield it.
    """
    found = stats.select("host", "content", F.explode("lines.line").alias("line")).distinct()
    return found.groupBy("host", "line").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") > max_docs).select("host", "line")


def judged(docs: DataFrame, max_docs: int = MAX_DOCS_PER_LINE, min_percent_left: int = MIN_PERCENT_LEFT) -> DataFrame:
    """Apply the quality rules to every document of ``docs`` (``doc_id``, ``source``, ``text``).

    A document fails when it has under ``MIN_WORDS`` words, when over
    ``MAX_REPEATED_PERCENT`` % of them lie in repeated five-word windows, or when
    it is depleted: the boilerplate lines of its host removed, under
    ``min_percent_left`` % of its words are left.

    Returns ``doc_id``, ``host``, ``text_hash``, the counts, ``removed`` (hashes of the lines to
    remove), ``base_failed`` and ``kept``.  A null text has no words and fails; a null
    source is a host of its own; repeated rows get equal results; no rows give
    no rows.
    """
    spark_rows = staged(document_stats(docs).withColumn("row_id", F.monotonically_increasing_id()), "quality-stats")
    bad = boilerplate_lines(spark_rows, max_docs).select(F.col("host").alias("h"), F.col("line").alias("bad_line"))
    removed = (
        spark_rows.select("row_id", "host", F.explode("lines").alias("l"))
        .select("row_id", "host", "l.line", "l.words")
        .join(bad, F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("bad_line")))
        .groupBy("row_id")
        .agg(F.collect_list("line").alias("removed"), F.sum("words").alias("removed_words"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    left = F.col("n_words") - F.coalesce(F.col("removed_words"), F.lit(0))
    return (
        spark_rows.drop("lines", "content")
        .join(removed, "row_id", "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * left >= min_percent_left * F.col("n_words")))
        .drop("row_id", "removed_words")
    )


def passing(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, without the boilerplate lines of their hosts.

    Columns stay as they are; ``n_chars``, where present, follows the new text.
    """
    verdicts = (
        judged(docs)
        .where("kept")
        .groupBy(F.col("doc_id").alias("_id"), F.col("host").alias("_host"), F.col("text_hash").alias("_text_hash"))
        .agg(F.first("removed").alias("_removed"))
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    joined = rows.join(
        verdicts,
        F.col("row.doc_id").eqNullSafe(F.col("_id"))
        & F.col("row.source").eqNullSafe(F.col("_host"))
        & (F.xxhash64("row.text") == F.col("_text_hash")),
    )
    text = F.when(F.col("_removed").isNull(), F.col("row.text")).otherwise(
        without_lines(F.col("row.text"), F.col("_removed"))
    )
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines whose hashes are listed."""
    def left(text: str, hashes: set[int]) -> str:
        return "\n".join(line for line in text.split("\n") if not line.strip() or line_hash(line.encode()) not in hashes)

    return pd.Series([
        text if hashes is None or not len(hashes) else left(text, set(hashes))
        for text, hashes in zip(texts, removed, strict=True)
    ], dtype=object)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of the quality rules for all documents."""
    return judged(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
