"""Odd sketches: bitmaps whose differing bits tell how many members two sets do not share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def may_be_similar(left: str, right: str, size: str, words: list[str], percent: int, deviations: float = 5.0) -> Column:
    """Whether two sets can have a Jaccard similarity of ``percent`` %, by their sizes and sketches.

    ``left`` and ``right`` are table aliases; ``size`` names the column with the number
    of members, ``words`` those of the sketch, 64 bits each.  Every member flips
    one bit, so shared members vanish from the exclusive or.  Sets of that
    similarity differ in a known number of members at most; the bits that so many
    flips leave set are expected with a known spread, and only pairs that exceed
    it by ``deviations`` are ruled out.
    """
    bits = 64 * len(words)
    a, b = F.col(f"{left}.{size}"), F.col(f"{right}.{size}")
    differing = sum((F.bit_count(F.col(f"{left}.{w}").bitwiseXOR(F.col(f"{right}.{w}"))) for w in words), F.lit(0))
    most = (a + b) * ((100 - percent) / (100 + percent))
    untouched = F.exp(most * (-4 / bits))
    spread = F.sqrt(1 + F.greatest(F.lit(0.0), (1 - untouched) * (bits / 4) - most * untouched))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (
        differing <= F.least(most, (1 - F.sqrt(untouched)) * (bits / 2) + deviations * spread)
    )
