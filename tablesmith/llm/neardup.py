"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full sets confirm them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.components import band_components, band_members
from tablesmith.llm.sketches import may_be_similar
from tablesmith.llm.staging import broadcast_keys, staged
from tablesmith.session import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4
SKETCH_BITS = 512

_HASHES = BANDS * ROWS_PER_BAND
_SKETCH_LONGS = SKETCH_BITS // 64
_CACHED_WORDS = 300_000
_CHUNK = 4096
_SKETCH = [f"s{i}" for i in range(_SKETCH_LONGS)]
_SET_BITS = 2048
_SET_SKETCH = [f"f{i}" for i in range(_SET_BITS // 64)]


def _random_odd(seed: int, size: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_WORD_FACTORS = _random_odd(1, SHINGLE_WORDS)
_HASH_FACTORS = _random_odd(2, _HASHES)
_BAND_FACTORS = _random_odd(3, ROWS_PER_BAND)
_PLACE_SEEDS = _random_odd(4, _HASHES)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


@cache
def _word_hashes() -> _WordHashes:
    """One cache per Python worker."""
    return _WordHashes()


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of a UTF-8 text's distinct five-word shingles.

    A-Z count as a-z, and ASCII white space parts words.  A text of fewer words
    has its whole sequence as the one shingle; a text without words has none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return hashes
    total = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : len(words) - width + 1 + i] * _WORD_FACTORS[i]
    return np.unique(_mixed(total))


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set."""
    lowest = np.full(_HASHES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        part = shingles[at : at + _CHUNK]
        np.minimum(lowest, (part[None, :] * _HASH_FACTORS[:, None]).min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key per band; two sets share a key when all the band's minima are equal."""
    rows = lowest.reshape(BANDS, ROWS_PER_BAND) * _BAND_FACTORS
    return _mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(lowest: np.ndarray) -> np.ndarray:
    """Bitmap in which each minimum flips one bit, as signed 64-bit numbers.

    Equal minima of two sets flip the same bit and vanish from the exclusive or
    of their bitmaps, so its number of set bits shows how many minima differ.
    """
    return _parities(_mixed(lowest ^ _PLACE_SEEDS), SKETCH_BITS)


def _parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Bitmap of the places, given by the hashes' upper bits, that an odd number of hashes hits."""
    places = hashes >> np.uint64(65 - bits.bit_length())
    flips = np.bincount(places.astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def most_differing_bits(percent: int = MIN_SIMILARITY_PERCENT, deviations: float = 4.5) -> int:
    """Differing sketch bits that a pair of at least this similarity practically never exceeds."""
    similarity = percent / 100
    unequal = _HASHES * (1 - similarity) + deviations * math.sqrt(_HASHES * similarity * (1 - similarity))
    flips = 2 * unequal
    untouched = math.exp(-4 * flips / SKETCH_BITS)
    spread = math.sqrt(1 + max(0.0, (1 - untouched) * SKETCH_BITS / 4 - flips * untouched))
    return math.ceil(min(flips, SKETCH_BITS / 2 * (1 - math.sqrt(untouched)) + deviations * spread))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, set_ids, bands, sketches = [], [], [], []
        for text in batch["text"]:
            shingles = shingle_set(text.as_py())
            lowest = min_hashes(shingles)
            sizes.append(len(shingles))
            set_ids.append(xxhash.xxh64_intdigest(shingles.tobytes()))
            bands.append(band_keys(lowest) if len(shingles) else [])
            sketches.append(odd_sketch(lowest))
        sketch = np.array(sketches, dtype=np.int64).reshape(-1, _SKETCH_LONGS)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()),
                pa.array(np.array(set_ids, dtype=np.uint64).view(np.int64)), pa.array(bands, pa.list_(pa.int64())),
                *[pa.array(sketch[:, i]) for i in range(_SKETCH_LONGS)],
            ],
            names=["doc_id", "text_hash", "n_shingles", "set_id", "bands", *_SKETCH],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.as_py()) for text in batch["text"]]
        sketch = np.array([_parities(s, _SET_BITS) for s in sets], dtype=np.int64).reshape(-1, len(_SET_SKETCH))
        yield pa.RecordBatch.from_arrays(
            [
                batch["set_id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                *[pa.array(sketch[:, i]) for i in range(len(_SET_SKETCH))],
            ],
            names=["set_id", "shingles", *_SET_SKETCH],
        )


def _alike(left: str, right: str) -> Column:
    """Whether two sketches leave room for a link; ``left`` and ``right`` are table aliases."""
    differing = sum((F.bit_count(F.col(f"{left}.{s}").bitwiseXOR(F.col(f"{right}.{s}"))) for s in _SKETCH), F.lit(0))
    return (differing <= most_differing_bits()) & may_be_similar(
        left, right, "n_shingles", _SET_SKETCH, MIN_SIMILARITY_PERCENT)


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        pairs.join(left, "a").join(right, "b")
        .select("a", "b", "of_a", "of_b", common.alias("common"))
        .where(100 * F.col("common") >= MIN_SIMILARITY_PERCENT * union)
        .select("a", "b")
    )


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` of each row; rows without words have no component."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    schema = "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>, " + ", ".join(
        f"{s} long" for s in _SKETCH)
    rows = staged(texts.mapInArrow(_sketches, schema), "neardup-sketches")

    one_each = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"),
        *[F.first(s).alias(s) for s in _SKETCH],
    )
    distinct = staged(one_each, "neardup-sets")
    members = band_members(distinct.select(F.col("set_id").alias("item"), F.explode("bands").alias("band")), "neardup")

    compared = members.select(F.col("item").alias("set_id")).distinct().join(distinct.select("set_id", "text_hash"), "set_id")
    compared = broadcast_keys(staged(compared, "neardup-compared"))
    found = texts.join(compared, "text_hash").dropDuplicates(["set_id"]).select("set_id", "text")
    schema = "set_id long, shingles array<long>, " + ", ".join(f"{f} long" for f in _SET_SKETCH)
    sets = staged(found.mapInArrow(_full_sets, schema), "neardup-shingles")

    details = staged(
        distinct.select("set_id", "n_shingles", *_SKETCH).join(sets.drop("shingles"), "set_id")
        .withColumnRenamed("set_id", "item"),
        "neardup-details",
    )
    labels = band_components(members, details, _alike, lambda pairs: _confirmed(pairs, sets), "neardup")
    return rows.join(labels, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("component"),
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the near-duplicates among all of ``docs`` (``doc_id``, ``text``).

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of at least 0.75; linked documents form a component.

    Equal sets count as one.  Sets that share a MinHash band are candidates, those
    with close odd sketches are looked at, and links are confirmed on the full sets.

    Returns, per row, ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` of the component) and ``kept`` (whether that is the row's
    own).  A document without words or text is linked with nothing; null ids are
    never the smallest and are kept only in components without any other id;
    rows that repeat an id share its fate; no rows give no rows.
    """
    grouped = _grouped(docs)
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    with_words = grouped.where("component IS NOT NULL").join(smallest, "component")
    without = grouped.where("component IS NULL").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "text_hash", "n_shingles", "component_id"]
    return with_words.select(columns).unionByName(without.select(columns)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with their own columns, one row of each component of near-duplicates.

    The row with the smallest id stays, then the one with the smallest text hash; a
    null id comes last.  Rows without words stay.
    """
    grouped = staged(_grouped(docs).where("component IS NOT NULL"), "neardup-grouped")
    key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_hash")
    chosen = grouped.groupBy("component").agg(F.min(key).alias("chosen"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spare = staged(
        grouped.join(chosen, "component").select(
            F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), (key == F.col("chosen")).alias("_chosen"))
        .groupBy("_id", "_hash").agg(F.first("_chosen").alias("_chosen"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1 OR NOT _chosen"),
        "neardup-spare",
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash"))
    single = rows.join(broadcast_keys(spare), same, "left_anti")
    repeated = rows.join(broadcast_keys(spare.where("_chosen")), same).dropDuplicates(["_id", "_hash"])
    return single.select("row.*").unionByName(repeated.select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
