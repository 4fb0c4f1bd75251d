"""Where a pattern matches in a text, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 512
_SPANS = "array<struct<start:int,end:int,text:string>>"


def match_spans(text: Column, pattern: str | Column) -> Column:
    """All leftmost non-overlapping matches: ``start``, ``end`` (code points, end exclusive) and ``text``.

    Splitting at the pattern gives the gaps between the matches; the lengths of
    gaps and matches add up to the places.  They are added in blocks, so the time
    stays near linear for texts with very many matches.  The pattern must not
    match the empty string.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    steps = _once(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("text")),
    ))
    return _once(steps, lambda steps: F.aggregate(
        F.transform(
            F.sequence(F.lit(0), F.floor(F.greatest(F.lit(0), F.size(steps) - 1) / _BLOCK).cast("int")),
            lambda b: F.slice(steps, b * _BLOCK + 1, F.lit(_BLOCK)),
        ),
        _start(), _append_block, lambda done: done["spans"],
    ))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _start() -> Column:
    return F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))


def _append(done: Column, step: Column) -> Column:
    start = done["at"] + step["gap"]
    end = start + F.length(step["text"])
    span = F.struct(start.alias("start"), end.alias("end"), step["text"].alias("text"))
    return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))


def _append_block(done: Column, block: Column) -> Column:
    inside = F.aggregate(block, _start(), _append)
    return F.aggregate(
        F.array(inside), done,
        lambda _, block_spans: F.struct(
            (done["at"] + block_spans["at"]).alias("at"),
            F.concat(done["spans"], F.transform(block_spans["spans"], lambda s: F.struct(
                (s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["text"].alias("text"),
            ))).alias("spans"),
        ),
    )
