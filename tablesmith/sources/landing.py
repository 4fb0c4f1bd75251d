"""Landed raw text as lines, and the split of lines into string fields.

A landing is a tree of text files under a raw location, for example
``raw/apx_holdings/snapshot_date=2024-03-31/part-m-00002``.  The loader sees it
as a DataFrame of lines with columns ``path`` (relative to the landing root),
``line_no`` (1-based within the file, NULL when unknown) and ``line``.  The
same DataFrame comes from real files (:func:`read_landed_files`) or from a
table that already holds landed lines, so every later step is shared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

DEFAULT_SEPARATOR = "☺"  # the raw exports' field separator, a smiling face


def under(lines: DataFrame, location: str) -> DataFrame:
    """Lines whose path lies under ``location`` (a relative folder)."""
    prefix = location.rstrip("/") + "/"
    return lines.filter(F.col("path").startswith(prefix))


def folder_of(path: Column | str) -> Column:
    """The folder part of a path: everything up to its last '/'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"\A(.*)/[^/]*\z", 1)


def partition_value(path: Column | str, name: str) -> Column:
    """Value of the ``name=value`` folder segment of a path, NULL if absent."""
    p = F.col(path) if isinstance(path, str) else path
    pattern = r"(?i)(?:\A|/)" + re.escape(name) + r"=([^/]*)/"
    return F.nullif(F.regexp_extract(p, pattern, 1), F.lit(""))


def partition_name(path: Column | str) -> Column:
    """Name of the first ``name=value`` folder segment of a path, NULL if none."""
    p = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(p, r"(?:\A|/)([^/=]+)=[^/]*/", 1), F.lit(""))


def _quote_regex(sep: str) -> str:
    return r"\Q" + sep.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_unquoted(line: Column | str, sep: str = DEFAULT_SEPARATOR) -> Column:
    """Split a line on ``sep`` with no quoting; every piece kept, empties too."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, _quote_regex(sep), -1)


def field_count(line: Column | str, sep: str = DEFAULT_SEPARATOR, quoted: bool = False) -> Column:
    """Number of fields in a line: separators plus one.

    With ``quoted=True`` separators inside double-quoted sections (RFC 4180,
    doubled quotes as escapes) are not counted.
    """
    c = F.col(line) if isinstance(line, str) else line
    if quoted:
        c = F.regexp_replace(c, r'"[^"]*"', "")  # a doubled quote ends one section and starts the next
    return F.size(split_unquoted(c, sep)).cast("int")


def fields_from_lines(
    lines: DataFrame,
    n_fields: int,
    sep: str = DEFAULT_SEPARATOR,
    quoted: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Split each line into ``_c0 .. _c{n-1}`` string fields.

    Missing fields are NULL, fields past ``n_fields`` are dropped and empty
    fields are NULL.  Unquoted splitting treats a double quote as an ordinary
    character (raw exports write no quotes); ``quoted=True`` reads ordinary CSV
    quoting with doubled quotes as escapes.  Columns in ``keep`` are carried
    in front of the fields.
    """
    names = [f"_c{i}" for i in range(n_fields)]
    carried = [F.col(k) for k in keep]
    if quoted:
        parsed = F.from_csv(
            F.col("line"),
            ", ".join(f"{n} STRING" for n in names),
            {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"},
        )
        return lines.select(*carried, *[F.nullif(parsed[n], F.lit("")).alias(n) for n in names])
    arr = split_unquoted("line", sep)
    return lines.select(
        *carried, *[F.nullif(F.get(arr, i), F.lit("")).alias(n) for i, n in enumerate(names)]
    )


def _full_paths(root: str, locations) -> list[str]:
    base = root.rstrip("/")
    locs = [locations] if isinstance(locations, str) else list(locations)
    return [f"{base}/{loc.strip('/')}" for loc in locs]


def _relative_path(location: str):
    """``path`` relative to the landing root, from the file's full path."""
    anchor = location.strip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_extract(path, r"(?:\A|/)(" + re.escape(anchor) + r"/.*)\z", 1)


def read_landed_files(spark: SparkSession, root: str, locations, anchor: str | None = None) -> DataFrame:
    """Read the text files under one or more ``root/location`` folders as lines.

    One scan covers every folder.  ``path`` is relative to ``root`` (it starts
    at ``anchor``, by default the first location);
    ``line_no`` is NULL because a file split does not know its line offset, so
    header-bearing files are read with :func:`read_delimited_files` instead.
    """
    paths = _full_paths(root, locations)
    first = anchor or (locations if isinstance(locations, str) else list(locations)[0])
    df = spark.read.option("recursiveFileLookup", "true").text(paths)
    return df.select(
        _relative_path(first).alias("path"), F.lit(None).cast("bigint").alias("line_no"), F.col("value").alias("line")
    )


def read_delimited_files(
    spark: SparkSession,
    root: str,
    locations,
    n_fields: int,
    sep: str,
    header: bool,
    quoted: bool,
    anchor: str | None = None,
) -> DataFrame:
    """Read delimited files with Spark's CSV reader as ``path`` + string fields.

    Used for header-bearing files: the reader skips the first line of each
    file.  Values are all strings; partition folders stay in ``path``.
    """
    paths = _full_paths(root, locations)
    first = anchor or (locations if isinstance(locations, str) else list(locations)[0])
    names = [f"_c{i}" for i in range(n_fields)]
    schema = StructType([StructField(n, StringType()) for n in names])
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
    )
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"')
    else:
        reader = reader.option("quote", "\u0000")
    df = reader.csv(paths)
    return df.select(_relative_path(first).alias("path"), *[F.nullif(F.col(n), F.lit("")).alias(n) for n in names])
