"""A stated set of query texts, handed to tasks in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BATCH_CHARS = 2_000_000

_KEEP = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte in _KEEP else 32 for byte in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of digits, letters and characters beyond ASCII, with A-Z as a-z."""
    return text.translate(_TO_WORDS).split()


def text_batches(items: DataFrame, max_chars: int = MAX_BATCH_CHARS) -> Iterator[list[tuple[int, bytes]]]:
    """All ``items`` (``item_id``, ``text``) that have an id and a text, in batches of about ``max_chars`` characters.

    Only one batch is on the driver at a time.  Rows that repeat id and text come once.
    """
    texts = items.select("item_id", F.col("text").cast("binary").alias("text")).dropna().distinct()
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = -(-total // max_chars)
    for batch in range(n_batches):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(n_batches)) == batch).orderBy("item_id", "text").collect()
        yield [(row["item_id"], bytes(row["text"])) for row in rows]
