"""Connected components of a graph, by joins and grouped minima only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.staging import broadcast_keys, staged

SAMPLED = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``edges`` (``a``, ``b``).

    A distributed union-find: each pass hangs every node's neighbours below the
    smallest of them, first the larger ones, then the smaller ones, until all
    components are stars.  The number of passes grows with the logarithm of the
    graph's size, not with the length of its paths.  A node of very many edges is
    safe: minima are combined before they move, and nothing collects a
    neighbourhood.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while not _all_stars(links):
        links = staged(_smaller_to_minimum(_larger_to_minimum(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every node either hangs below one other node or has nodes below it."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return nodes.agg(F.count_if((F.col("above") > 0) & (F.col("above") + F.col("below") > 1))).first()[0] == 0


def _larger_to_minimum(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _smaller_to_minimum(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def band_members(keys: DataFrame, purpose: str) -> DataFrame:
    """Items (``band``, ``item``) whose band holds another item, with the band's ``first``, its smallest item.

    It is the same in most bands of a group of copies.
    """
    shared = keys.groupBy("band").agg(F.min("item").alias("first"), F.max("item").alias("last")).where("first < last")
    shared = broadcast_keys(staged(shared.select("band", "first"), f"{purpose}-shared"))
    return staged(keys.join(shared, "band").select("band", "item", "first").distinct(), f"{purpose}-members")


def band_components(
    members: DataFrame,
    details: DataFrame,
    alike: Callable[[str, str], Column],
    confirmed: Callable[[DataFrame], DataFrame],
    purpose: str,
) -> DataFrame:
    """Components (``node``, ``component``) of the links between items that share a band.

    ``members`` comes from ``band_members``; ``details`` has one row per ``item``
    for ``alike``, a cheap condition on two table aliases that every link meets;
    ``confirmed`` keeps those pairs (``a``, ``b``) that are links.

    Each item is first compared with the ``first`` item of its bands, then, where
    that left them apart, with up to ``SAMPLED`` others, picked by a hash and so
    different from band to band.  This joins large groups of near copies
    without pairing their members.  Only bands that still hold several
    components are then compared pair by pair, across components, and only pairs
    that are ``alike`` leave that join.
    """
    def likely(pairs: DataFrame) -> DataFrame:
        return (
            pairs.select(F.least("item", "with").alias("a"), F.greatest("item", "with").alias("b")).distinct()
            .join(details.alias("x"), F.col("a") == F.col("x.item"))
            .join(details.alias("y"), F.col("b") == F.col("y.item"))
            .where(alike("x", "y")).select("a", "b")
        )

    tried = staged(likely(members.where("item <> first").withColumnRenamed("first", "with")), f"{purpose}-pairs")
    links = staged(confirmed(tried), f"{purpose}-links")
    apart = _in_open_bands(members, links, purpose)
    others = staged(likely(_with_sampled(apart)).join(tried, ["a", "b"], "left_anti"), f"{purpose}-pairs")
    links = links.unionByName(staged(confirmed(others), f"{purpose}-links"))
    tried = tried.unionByName(others)
    unsettled = staged(_in_open_bands(members, links, purpose).join(details, "item"), f"{purpose}-unsettled")
    across = unsettled.alias("x").join(
        unsettled.alias("y"),
        (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component")) & alike("x", "y"),
    )
    pairs = across.select(F.least("x.item", "y.item").alias("a"), F.greatest("x.item", "y.item").alias("b")).distinct()
    more = confirmed(pairs.join(tried, ["a", "b"], "left_anti"))
    return connected_components(links.unionByName(more))


def _with_sampled(members: DataFrame) -> DataFrame:
    """Pair each item of a band with those of up to ``SAMPLED`` of the band's items that are in other components."""
    part = F.pmod(F.xxhash64("band", "item"), F.lit(SAMPLED))
    chosen = members.groupBy("band", part.alias("part")).agg(
        F.min(F.struct(F.xxhash64("item", "band"), "item", "component")).alias("chosen"))
    return members.join(chosen, "band").where("component <> chosen.component").select("item", F.col("chosen.item").alias("with"))


def _in_open_bands(members: DataFrame, links: DataFrame, purpose: str) -> DataFrame:
    """Members of bands that hold several components of ``links``, with their ``component``."""
    labelled = staged(
        members.join(connected_components(links), F.col("item") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "item")).drop("node"),
        f"{purpose}-labelled",
    )
    bands = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return labelled.join(bands.where("low < high").select("band"), "band")
