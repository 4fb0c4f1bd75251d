"""Find passwords, keys and other random strings in texts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm.spans import match_spans
from tablesmith.session import read_table

# Patterns of secrets with a known form.
ASSIGNMENT = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_KEY = r"[0-9a-f]{32,}"
MIN_ASSIGNED = 8

# Strings long enough to be judged by their letters.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

TRAINING_DOCS = 500
TRAINING_STRINGS = 20_000
MIN_LOG_ODDS = 1.6  # on average over a string's pairs of characters
_UNSEEN = 0.3  # times that every pair is taken to occur beyond the samples
_CODES = 128


def labelled_strings(docs: DataFrame, n_docs: int = TRAINING_DOCS, n_random: int = TRAINING_STRINGS) -> DataFrame:
    """Labelled samples (``string``, ``is_random``) to train on, both of bounded number.

    Ordinary strings are the words of at most ``n_docs`` whole documents, picked by a
    hash of their ids, and identifiers made of three neighbouring words in the usual
    spellings.  Random strings are ``n_random`` digests, half in base 64 and half in
    hexadecimal digits.
    """
    # The ids are chosen first, so that no task gathers texts.
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs).distinct()
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9]{2,}"), F.lit(0))
    strings = (
        docs.join(F.broadcast(chosen), "doc_id", "left_semi").where("text is not null")
        .select(F.filter(words, lambda w: ~w.rlike(f"{ACCESS_KEY}|{HEX_KEY}")).alias("words"))
        .select(F.explode(F.transform("words", lambda word, i: F.array_append(_spellings(F.slice("words", i + 1, 3)), word))).alias("s"))
        .select(F.explode("s").alias("string"))
    )
    digest = F.sha2(F.col("id").cast("string"), 256)
    random = docs.sparkSession.range(n_random).select(
        F.when(F.col("id") % 2 == 0, F.base64(F.unhex(digest))).otherwise(digest).alias("string")
    )
    return strings.withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def _spellings(words: Column) -> Column:
    """Words joined into one identifier, as constants, variables, types, file names and paths spell them."""
    joined = F.array_join(words, "_")
    title = F.replace(F.initcap(F.lower(F.array_join(words, " "))), F.lit(" "), F.lit(""))
    return F.array(
        F.upper(joined), F.lower(joined), title, F.concat(F.lower(F.substring(title, 1, 1)), F.substring(title, 2, 1 << 30)),
        F.lower(F.array_join(words, "-")), F.concat(F.lower(F.array_join(words, "/")), F.lit("/"), title),
    )


def _pairs(string: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    return F.transform(
        F.sequence(F.lit(1), F.length(string) - 1),
        lambda i: F.ascii(F.substring(string, i, F.lit(1))) * _CODES + F.ascii(F.substring(string, i + 1, F.lit(1))),
    )


def train_log_odds(samples: DataFrame) -> list[float]:
    """Log-odds of each character pair: a Markov model of random strings against one of ordinary strings.

    ``samples`` has ``string`` (ASCII) and ``is_random``.  The result has one
    number per pair of ASCII codes, whatever the number of samples; every pair
    counts as seen ``_UNSEEN`` times more.
    """
    counts = (
        samples.where("length(string) > 1")
        .select("is_random", F.explode(_pairs(F.col("string"))).alias("pair"))
        .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .collect()
    )
    seen = {row["pair"]: (row["random"], row["ordinary"]) for row in counts}
    log_odds = []
    for first in range(_CODES):
        row = [seen.get(first * _CODES + second, (0, 0)) for second in range(_CODES)]
        random, ordinary = (sum(pair[k] for pair in row) + _UNSEEN * _CODES for k in (0, 1))
        log_odds += [math.log((r + _UNSEEN) / random) - math.log((o + _UNSEEN) / ordinary) for r, o in row]
    return log_odds


def _spans_of(kind: str, spans: Column) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["text"].alias("text"),
    ))


def _spans_where(text: Column, pattern: str) -> Column:
    """Spans of a pattern; texts without a match only pay for one search."""
    return F.when(text.rlike(pattern), match_spans(text, pattern)).otherwise(
        F.array().cast("array<struct<start:int,end:int,text:string>>")
    )


def find_secrets(docs: DataFrame, log_odds: list[float], min_log_odds: float = MIN_LOG_ODDS) -> DataFrame:
    """Secrets in every text of ``docs`` (``doc_id``, ``text``).

    Three patterns find secrets of known form.  Other long strings are secrets
    when their characters follow each other as in random strings rather than as
    in ordinary identifiers: the log-odds of all their pairs add up to more than
    ``min_log_odds``.

    Returns ``doc_id``, ``known`` (spans of the patterns) and ``random`` (spans
    added by the models, apart from the known ones), each an array of ``start``,
    ``kind`` (index in ``KINDS``), ``end`` and ``text``, in order.  A null text
    counts as empty and has none; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(
        _spans_where(text, ASSIGNMENT),
        lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 2)) >= MIN_ASSIGNED,
    )
    table = F.split(F.lit(",".join(map(repr, log_odds))), ",").cast("array<double>")  # folded to one literal
    known = docs.select(
        "doc_id",
        F.array_sort(F.concat(
            _spans_of("assign", assigned),
            _spans_of("access", _spans_where(text, ACCESS_KEY)),
            _spans_of("hex", _spans_where(text, HEX_KEY)),
        )).alias("known"),
        _spans_of("random", _spans_where(text, CANDIDATE)).alias("candidates"),
    )
    unlikely = lambda s: F.aggregate(
        _pairs(s["text"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair)
    ) > min_log_odds * (F.length(s["text"]) - 1)
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return known.select(
        "doc_id", "known", F.filter("candidates", lambda s: unlikely(s) & apart(s)).alias("random")
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    ), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of the secrets in all documents."""
    docs = read_table(spark, data_dir, "documents")
    found = find_secrets(docs, train_log_odds(labelled_strings(docs)))
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"), number("hex").alias("n_hex"),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )
