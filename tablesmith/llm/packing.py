"""Tokenize documents and pack them into as few training sequences as possible."""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.staging import staged
from tablesmith.session import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
PIECES_PER_GROUP = 100_000
MAX_ROUNDS = 4

_CACHED_WORDS = 300_000
_PUNCTUATION = ".,;:!?$#%&*"
_PLAIN_LETTERS = frozenset(string.ascii_letters + "àâäáãåæçèéêëìíîïñòóôöõøùúûüÿßÀÂÄÁÃÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÖÕØÙÚÛÜ")
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _WordIds(dict):
    """Token ids of words as little-endian bytes, filled on demand.

    The tokenizer never joins characters across a space, so a text's ids are its
    words' ids in a row, and most words of a text have been seen before.  A new word
    of plain letters goes straight to the tokenizer's model: normalizing and splitting
    would leave it whole, and take most of the time.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        as_bytes = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._in_model = str.maketrans({c: as_bytes(c)[0][0] for c in _PLAIN_LETTERS})

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        if stem and len(stem) < len(word) and stem[-1] in _PLAIN_LETTERS:
            return self[stem] + self[word[len(stem) :]]  # the tokenizer parts letters and punctuation, too
        if word and _PLAIN_LETTERS.issuperset(word):
            if word.islower():
                ids = array("I", [token.id for token in self._model.tokenize(word.translate(self._in_model))]).tobytes()
            else:
                ids = self[word.lower()]  # nor does it tell upper from lower case
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _word_ids(tokenizer_file: str) -> _WordIds:
    """One cache per Python worker."""
    return _WordIds(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token counts of all documents (``doc_id``, ``text``), cut into pieces of at most ``max_tokens``.

    A document is its text's ids, then ``END_OF_DOCUMENT``; a null text is empty.
    Only longer documents are cut, and only their last piece may be shorter.
    Returns per piece ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (checksum of the ids as little-endian unsigned 32-bit numbers).
    """
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = words.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                    part = ids[at : at + 4 * max_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(pieces, _PIECES_SCHEMA)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing of ``lengths`` can go below.

    Dual feasible functions map lengths so that the mapped lengths of any full
    bin still fit one bin; the mapped total is then a lower bound.  For every
    threshold t up to half the capacity, the function takes lengths above
    capacity - t as full bins, drops those under t, and leaves the rest.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sums = counts * np.arange(capacity + 1)
    rows_up_to, sum_up_to = np.cumsum(counts), np.cumsum(sums)
    t = np.arange(1, capacity // 2 + 1)
    full = rows_up_to[-1] - rows_up_to[capacity - t]
    middle = sum_up_to[capacity - t] - sum_up_to[t - 1]
    return int(max(-(-sum_up_to[-1] // capacity), (full + -(-middle // capacity)).max(initial=0)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; longest first, each into the fullest bin that still takes it."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when some bin has room r
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - room
        room -= length
        if room:
            if not with_room[room]:
                rooms |= 1 << room
            with_room[room].append(chosen)
    return bins, offsets


def _pack_groups(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack each ``group`` of ``pieces`` (``item``, ``length``) on its own and note how many bins it wastes at most."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "item"], ascending=[False, True], ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        gap = int(bins.max()) + 1 - fewest_bins(lengths, capacity)
        return group.assign(bin=bins, offset=offsets, gap=gap)

    schema = "item long, length long, group long, bin long, offset long, gap long"
    return pieces.select("item", "length", "group").groupBy("group").applyInPandas(pack, schema)


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_size: int = PIECES_PER_GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity`` tokens.

    The pieces are dealt evenly to groups of about ``group_size``, and each group
    is packed best-fit decreasing.  A lower bound on its bins certifies a group
    as finished.  Groups with a gap to their bound put the pieces of all bins that are
    not full together, exchange them, and pack those anew; this is repeated until no gap is left, the gaps stop shrinking, or after
    ``MAX_ROUNDS`` rounds.  Equal rows are packed one by one; no rows give no rows.
    """
    items = staged(pieces.withColumn("item", F.monotonically_increasing_id()), "pack-pieces")
    n_items = items.count()
    waiting = items.select("item", "length")
    finished = None
    before = None
    for round_no in range(MAX_ROUNDS):
        n_groups = max(1, round(n_items / group_size))
        dealt = waiting.withColumn("group", F.pmod(F.xxhash64("item", F.lit(round_no)), F.lit(n_groups)))
        result = staged(_pack_groups(dealt, capacity).withColumn("round", F.lit(round_no)), f"pack-round-{round_no}")
        groups = result.groupBy("group").agg(F.first("gap").alias("gap")).agg(
            F.sum("gap").alias("gap"), F.max("gap").alias("largest"))
        gap = groups.first()["gap"] or 0
        last = gap == 0 or n_groups == 1 or round_no == MAX_ROUNDS - 1 or (before is not None and gap >= before)
        if last:
            return _with_sequences(items, result if finished is None else finished.unionByName(result))
        fill = result.groupBy("group", "bin").agg(F.sum("length").alias("filled"))
        loose = fill.where(F.col("filled") < capacity).select("group", "bin", F.lit(True).alias("loose"))
        marked = result.join(loose, ["group", "bin"], "left")
        again = F.col("loose").isNotNull() & (F.col("gap") > 0)
        done = marked.where(~again).select(result.columns)
        finished = done if finished is None else finished.unionByName(done)
        waiting = staged(marked.where(again).select("item", "length"), f"pack-waiting-{round_no}")
        n_items, before = waiting.count(), gap
    return _with_sequences(items, finished)


def _with_sequences(items: DataFrame, places: DataFrame) -> DataFrame:
    sequence = (F.col("round") * (1 << 58)) + F.col("group") * (1 << 34) + F.col("bin")
    return items.join(places.select("item", sequence.alias("sequence_id"), "offset"), "item").drop("item")


def packed_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack all of ``docs`` (``doc_id``, ``text``); one row per piece with its sequence and place."""
    return packed(token_pieces(docs, tokenizer_file))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(read_table(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
