"""Remove lines that repeat, exactly or nearly, across a whole collection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.components import band_components, band_members
from tablesmith.llm.sketches import may_be_similar
from tablesmith.llm.staging import broadcast_keys, staged
from tablesmith.session import read_table

SHINGLE_CHARS = 10
MIN_SIMILARITY_PERCENT = 80
BANDS = 10
ROWS_PER_BAND = 3
SKETCH_WORDS = 16

_BANDS = [f"band_{i}" for i in range(BANDS)]
_SKETCH = [f"sketch_{i}" for i in range(SKETCH_WORDS)]
_CHARS_AT_ONCE = 60_000  # their shingles stay in a processor's cache
_BASE = 0x9E3779B97F4A7C15
_MIXER = np.uint64(0xD6E8FEB86659FD93)
_MULTIPLIERS, _ADDENDS = np.random.RandomState(7).randint(0, 2**32, (2, BANDS * ROWS_PER_BAND), np.uint32)
_MULTIPLIERS |= np.uint32(1)


def has_text(line: Column | str) -> Column:
    """Whether a line has anything but white space."""
    return (F.col(line) if isinstance(line, str) else line).rlike(r"\S")


def _shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all ``lines``, one from every character, with each line's first place and number.

    A shorter line is its own only shingle.  Hashes between the lines' own ones belong to no line.
    """
    sizes = np.maximum(np.fromiter(map(len, lines), np.int64, len(lines)), SHINGLE_CHARS)
    text = "".join(line if len(line) >= SHINGLE_CHARS else line.ljust(SHINGLE_CHARS, "\n") for line in lines)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    hashes, width = points, 1
    for bit in f"{SHINGLE_CHARS:b}"[1:]:  # from the hashes of the halves, then one more character where the width is odd
        hashes, width = hashes[:-width] * np.uint64(pow(_BASE, width, 2**64)) + hashes[width:], 2 * width
        if bit == "1":
            hashes, width = hashes[:-1] * np.uint64(_BASE) + points[width:], width + 1
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIXER
    return hashes ^ (hashes >> np.uint64(29)), np.cumsum(sizes) - sizes, sizes - (SHINGLE_CHARS - 1)


def _pieces(*texts: list[str]) -> Iterator[slice]:
    """Cut rows of ``texts`` where about ``_CHARS_AT_ONCE`` characters are full; a longer line is not cut."""
    sizes = sum(np.fromiter(map(len, lines), np.int64, len(lines)) + SHINGLE_CHARS for lines in texts)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHARS_AT_ONCE, prepend=-1)).tolist()
    yield from map(slice, starts, [*starts[1:], len(sizes)])


def _band_keys(lines: list[str]) -> np.ndarray:
    """One row per band with a key for each line, made of minima of the line's shingles under several hash functions."""
    hashes, first, count = _shingles(lines)
    short = (hashes >> np.uint64(32)).astype(np.uint32)[: first[-1] + count[-1]]
    cuts = np.column_stack([first, first + count]).ravel()[:-1]
    minima = np.stack([np.minimum.reduceat(short * by + plus, cuts)[::2] for by, plus in zip(_MULTIPLIERS, _ADDENDS)])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), axis=1)
    for row in range(ROWS_PER_BAND):
        keys = (keys ^ (keys >> np.uint64(31))) * _MIXER + minima[row::ROWS_PER_BAND]
    return keys


def _band_keys_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        lines = batch["line"].tolist()
        if lines:
            keys = np.concatenate([_band_keys(lines[piece]) for piece in _pieces(lines)], axis=1).view(np.int64)
            yield pd.DataFrame({"item": batch["item"].to_numpy(), **dict(zip(_BANDS, keys))})


def line_bands(lines: DataFrame) -> DataFrame:
    """``item`` and its key in each band, for every one of ``lines`` (``item``, ``line``); similar lines share at least one key."""
    return lines.select("item", "line").mapInPandas(_band_keys_of, f"item long, {', '.join(f'{b} long' for b in _BANDS)}")


def _members(lines: list[str]) -> np.ndarray:
    """The distinct shingles of a few lines: the line's number in the upper 16 bits, the shingle's hash in the others."""
    hashes, first, count = _shingles(lines)
    places = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
    return np.unique((hashes[places] >> np.uint64(16)) | np.repeat(np.arange(len(lines), dtype=np.uint64) << np.uint64(48), count))


def _sizes(members: np.ndarray, n: int) -> np.ndarray:
    return np.bincount((members >> np.uint64(48)).astype(np.int64), minlength=n)


def _sketches_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    bits = 64 * SKETCH_WORDS
    for batch in batches:
        lines, sizes, words = batch["line"].tolist(), [], []
        for piece in _pieces(lines):
            members, n = _members(lines[piece]), len(lines[piece])
            flipped = (members >> np.uint64(48)) * np.uint64(bits) + members % np.uint64(bits)
            odd = np.bincount(flipped.astype(np.int64), minlength=n * bits) % 2 == 1
            sizes.append(_sizes(members, n))
            words.append(np.packbits(odd).view(np.int64).reshape(n, SKETCH_WORDS))
        if lines:
            yield pd.DataFrame({
                "item": batch["item"].to_numpy(), "n_shingles": np.concatenate(sizes), **dict(zip(_SKETCH, np.concatenate(words).T))})


def line_sketches(lines: DataFrame) -> DataFrame:
    """``item``, ``n_shingles`` and a sketch of the line's shingle set, for each of ``lines`` (``item``, ``line``)."""
    return lines.select("item", "line").mapInPandas(
        _sketches_of, f"item long, n_shingles long, {', '.join(f'{w} long' for w in _SKETCH)}")


def _alike(left: str, right: str) -> Column:
    """Whether two lines, given as table aliases, can be similar by their sketches."""
    return may_be_similar(left, right, "n_shingles", _SKETCH, MIN_SIMILARITY_PERCENT)


def _similar(ones: list[str], others: list[str]) -> np.ndarray:
    """Whether the shingle sets of each of a few lines and its counterpart in ``others`` are similar enough."""
    a, b = _members(ones), _members(others)
    common = _sizes(np.intersect1d(a, b, assume_unique=True), len(ones))
    return 100 * common >= MIN_SIMILARITY_PERCENT * (_sizes(a, len(ones)) + _sizes(b, len(ones)) - common)


def _similar_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ones, others = batch["line_a"].tolist(), batch["line_b"].tolist()
        if ones:
            yield batch.loc[np.concatenate([_similar(ones[piece], others[piece]) for piece in _pieces(ones, others)]), ["a", "b"]]


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of similar lines; the lines are moved, and their much larger shingle sets made where they meet."""
    left = texts.select(F.col("item").alias("a"), F.col("line").alias("line_a"))
    right = texts.select(F.col("item").alias("b"), F.col("line").alias("line_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "line_a", "line_b").mapInPandas(_similar_of, "a long, b long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of all lines of ``docs`` (``doc_id``, ``text``) that repeat an earlier one.

    Lines are linked when the Jaccard similarity of their sets of 10-character
    shingles is at least 0.8; one line of each component stays, the first by
    ``doc_id``, text and place.  Returns ``doc_id``, ``text_hash`` and ``repeats``, the
    numbers (from 0) of the lines to remove, for documents that have any.
    """
    lines = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).select(
        "doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")
    ).where(has_text("line")).withColumn("item", F.xxhash64("line"))
    bands = staged(line_bands(lines), "line-bands")
    members = band_members(bands.select("item", F.explode(F.array(*_BANDS)).alias("band")), "line")
    compared = broadcast_keys(staged(members.select("item").distinct(), "line-compared"))
    texts = staged(lines.select("item", "line").join(compared, "item").dropDuplicates(["item"]), "line-texts")
    details = staged(line_sketches(texts), "line-details")
    labels = band_components(members, details, _alike, lambda pairs: _confirmed(pairs, texts), "line")

    place = F.struct("doc_id", "text_hash", "line_no")
    placed = staged(
        lines.drop("line").join(labels, F.col("item") == F.col("node"), "left")
        .select(place.alias("place"), F.coalesce("component", "item").alias("component")),
        "line-places",
    )
    firsts = placed.groupBy("component").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        placed.join(firsts.select("component", "first"), "component").where(F.col("place") > F.col("first"))
        .groupBy("place.doc_id", "place.text_hash").agg(F.collect_set("place.line_no").alias("repeats"))
    )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All of ``docs`` (``doc_id``, ``text``, ...) without the lines that repeat an earlier one.

    Returns ``row`` (a struct of the columns of ``docs``, whatever their names),
    ``text`` (what is left), ``n_lines`` and ``n_removed``.  Lines of white space only stay.  A null
    text stays null and has no lines; rows that repeat both id and text count as
    one document and get equal results; no rows give no rows.
    """
    repeats = repeated_lines(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "repeats"
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    lines = F.split("row.text", "\n", -1)
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("repeats", i)), "\n")
    return rows.join(
        repeats, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash")), "left"
    ).select(
        "row",
        F.when(F.col("repeats").isNull(), F.col("row.text")).otherwise(left).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeats"), F.lit(0)).alias("n_removed"),
    )


def with_new_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with their own columns, less repeated lines; documents that had no other line are dropped.

    ``n_chars``, where present, follows the new text.
    """
    left = without_repeated_lines(docs).where((F.col("n_removed") == 0) | has_text("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", "text")
