"""Mine hard negatives: rows of another class that are nearly as close to an anchor as its positives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.llm import hilbert
from tablesmith.llm.staging import in_global_order, staged, with_places

BLOCK_VECTORS = 2_048
PART_ANCHORS = 4_096
PAGE_ZONES = 4_096
SCALE = 256
LARGEST_COMPONENT = 1 << 26

_ANY = 1 << 62
_ROUTES_SCHEMA = "block long, part long, anchor long, label int, vector array<int>, lows array<long>, highs array<long>"
_FOUND_SCHEMA = "anchor long, window int, vec_id long, score long"


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down and kept within ``LARGEST_COMPONENT`` so that products fit 64 bits."""
    return F.transform(vector, lambda x: F.floor(F.greatest(
        F.lit(-float(LARGEST_COMPONENT)), F.least(F.lit(float(LARGEST_COMPONENT)), x.cast("double") * scale))).cast("int"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.tolist()).astype(np.int64)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows; floating point does it faster while it holds every sum exactly."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(np.float64) @ right.T.astype(np.float64)).astype(np.int64)
    return left @ right.T


def _along_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` (``vec_id``, ``label``, ``vector``) in Hilbert order, cut into blocks of ``BLOCK_VECTORS``.

    The curve runs through the dimensions in which the vectors spread the most.
    Equal vectors are ordered by id, so a large group of them fills blocks of its own.
    """
    spread = vectors.select(F.posexplode("vector").alias("dimension", "x")).groupBy("dimension").agg(
        F.avg("x").alias("centre"), F.stddev_pop("x").alias("spread")
    ).orderBy(F.desc("spread"), "dimension").limit(hilbert.MAX_DIMENSIONS).toPandas()
    dimensions, centres, spreads = (spread[c].to_numpy() for c in ("dimension", "centre", "spread"))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch["vector"])[:, dimensions]
                yield batch.assign(curve=hilbert.curve_places(hilbert.cells(points, centres, spreads)))

    on_curve = vectors.mapInPandas(placed, "vec_id long, label int, vector array<int>, curve long")
    ordered = with_places(in_global_order(on_curve, [F.col("curve"), F.col("vec_id")], "negatives-blocks"))
    return ordered.select(F.floor(F.col("place") / BLOCK_VECTORS).alias("block"), "vec_id", "label", "vector")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """Per block, the least and greatest value of every dimension and of the label."""
    dimensions = blocks.select("block", "label", F.posexplode("vector").alias("dimension", "x")).groupBy("block", "dimension")
    bounds = dimensions.agg(
        F.min("x").alias("low"), F.max("x").alias("high"), F.min("label").alias("low_label"), F.max("label").alias("high_label"))
    in_order = F.array_sort(F.collect_list(F.struct("dimension", "low", "high")))
    return bounds.groupBy("block").agg(
        in_order.alias("bounds"), F.min("low_label").alias("low_label"), F.max("high_label").alias("high_label")
    ).select("block", F.col("bounds.low").alias("low"), F.col("bounds.high").alias("high"), "low_label", "high_label")


def _reachable(anchors: pd.DataFrame, zones: pd.DataFrame, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of the scores of each anchor (row) in each zone (column), and which zones can hold a fitting label."""
    vectors, low, high = _matrix(anchors["vector"]), _matrix(zones["low"]), _matrix(zones["high"])
    positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
    least = products(positive, low) + products(negative, high)
    most = products(positive, high) + products(negative, low)
    label = anchors["label"].to_numpy()[:, None]
    first, last = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
    fits = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
    return least, most, fits


def _routes(anchors: DataFrame, zones: DataFrame, same_label: bool, first_look: bool) -> DataFrame:
    """The blocks that each anchor must read: those whose bounds meet one of its windows.

    For a ``first_look``, one block per window and page of zones is enough: the one
    whose middle is closest to the top of the window.
    """

    def choose(some_anchors: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        chosen = []
        for at in range(0, len(some_anchors) if len(page) else 0, 256):
            part = some_anchors.iloc[at : at + 256]
            least, most, fits = _reachable(part, page, same_label)
            lows, highs = _matrix(part["lows"]), _matrix(part["highs"])
            read = np.zeros(fits.shape, dtype=bool)
            for low, high in zip(lows.T[:, :, None], highs.T[:, :, None], strict=True):
                meets = fits & (low <= high) & (most >= low) & (least <= high)
                if first_look:
                    top = np.minimum(high, most.max(axis=1, keepdims=True))
                    distance = np.where(meets, np.abs((least + most) / 2 - top), np.inf)
                    meets &= np.arange(len(page)) == distance.argmin(axis=1)[:, None]
                read |= meets
            rows, columns = np.nonzero(read)
            chosen.append(part.iloc[rows].assign(block=page["block"].to_numpy()[columns]))
        columns = ["block", "part", "anchor", "label", "vector", "lows", "highs"]
        return pd.concat(chosen)[columns] if chosen else pd.DataFrame(columns=columns)

    n_pages = max(1, -(-zones.count() // PAGE_ZONES))
    pages = F.sequence(F.lit(0).cast("long"), F.lit(n_pages - 1).cast("long"))
    n_parts = anchors.agg(F.max("part")).first()[0] or 0
    parts = F.sequence(F.lit(0).cast("long"), F.lit(n_parts).cast("long"))
    left = anchors.withColumn("page", F.explode(pages)).groupBy("part", "page")
    right = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(n_pages))).withColumn("part", F.explode(parts))
    return left.cogroup(right.groupBy("part", "page")).applyInPandas(choose, _ROUTES_SCHEMA)


def _read(blocks: DataFrame, routes: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows per anchor and window among the blocks that the anchor is sent to."""

    def best(some_anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, labels, vectors = block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"])
        found = []
        for at in range(0, len(some_anchors), 256):
            part = some_anchors.iloc[at : at + 256]
            scores = products(_matrix(part["vector"]), vectors)
            for row, anchor, label, lows, highs in zip(
                scores, part["anchor"], part["label"], part["lows"], part["highs"], strict=True
            ):
                fits = (labels == label) & (ids != anchor) if same_label else labels != label
                for window, (low, high) in enumerate(zip(lows, highs, strict=True)):
                    inside = np.flatnonzero(fits & (row >= low) & (row <= high))
                    first = inside[np.lexsort((ids[inside], -row[inside]))[:k]]
                    found.append(pd.DataFrame(
                        {"anchor": anchor, "window": window, "vec_id": ids[first], "score": row[first]}))
        return pd.concat(found)

    wanted = routes.select("block", F.col("part").alias("for_part")).distinct()
    found = routes.groupBy("block", "part").cogroup(
        blocks.join(wanted, "block").groupBy("block", "for_part")
    ).applyInPandas(best, _FOUND_SCHEMA)
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def best_in_windows(blocks: DataFrame, zones: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest-scoring rows in each window of scores of each anchor.

    ``anchors`` has ``part``, ``anchor``, ``label``, ``vector`` and the windows' ends, ``lows`` and ``highs``.
    A first look at the most promising blocks raises the windows' lower ends; the
    zone maps then tell which blocks can still hold a better row, and only those
    are read.  Returns ``anchor``, ``window`` (its place in ``lows``), ``rank``, ``vec_id`` and ``score``.
    """
    look = staged(_routes(anchors, zones, same_label, first_look=True), "negatives-look")
    floors = _read(blocks, look, k, same_label).where(F.col("rank") == k).groupBy("anchor").agg(
        F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("floors"))
    raised = staged(
        anchors.join(floors, "anchor", "left").withColumn("lows", F.transform(
            "lows", lambda low, window: F.greatest(low, F.coalesce(F.try_element_at("floors", window), low)))).drop("floors"),
        "negatives-raised",
    )
    routes = staged(_routes(raised, zones, same_label, first_look=False), "negatives-routes")
    return staged(_read(blocks, routes, k, same_label), "negatives-found")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, low_percent: int = 30, high_percent: int = 90
) -> DataFrame:
    """Hard negatives of every row that ``is_anchor``, for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components are turned into whole
    numbers (times ``SCALE``, rounded down), so scores, the inner products with the
    anchor, are exact.  The positives are the ``n_positives`` best-scoring other rows
    with the anchor's label.  The negatives of a positive are the ``n_negatives`` best
    rows with another label that score between ``low_percent`` and ``high_percent`` % of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; equal scores are ordered by id.  Rows without an id or a label, or
    with a null or non-finite component, take no part, nor do vectors whose
    length is not the most common one.  Of rows that repeat an id, the one with the
    smallest label and vector counts.  No rows give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    row = F.struct(F.col("label").cast("int").alias("label"), whole_numbers(F.col("embedding")).alias("vector"), is_anchor.alias("asks"))
    rows = staged(
        usable.where(F.size("embedding") == lengths["n"]).select(F.col("vec_id").cast("long").alias("vec_id"), row.alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"),
        "negatives-vectors",
    )
    blocks = _along_curve(rows.drop("asks"))
    zones = staged(zone_maps(blocks), "negatives-zones")

    asking = rows.where("asks")
    n_parts = max(1, -(-asking.count() // PART_ANCHORS))
    anchors = staged(
        asking.select(F.pmod(F.xxhash64("vec_id"), F.lit(n_parts)).alias("part"), F.col("vec_id").alias("anchor"), "label", "vector"),
        "negatives-anchors",
    )
    everything = anchors.withColumns({"lows": F.array(F.lit(-_ANY)), "highs": F.array(F.lit(_ANY))})
    positives = best_in_windows(blocks, zones, everything, n_positives, same_label=True).select(
        "anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))

    score = F.col("positive_score")
    low = F.when(score >= 0, F.expr(f"(positive_score * {low_percent} + 99) div 100")).otherwise(_ANY)
    windows = positives.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "window", low.alias("low"), F.expr(f"positive_score * {high_percent} div 100").alias("high")))).alias("windows"))
    asked = staged(
        anchors.join(windows, "anchor").select(
            "part", "anchor", "label", "vector", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs")),
        "negatives-windows",
    )
    # Anchors with fewer positives get windows that nothing fits, so that all have the same number.
    filled = asked.withColumns({
        name: F.concat(name, F.array_repeat(F.lit(filler), n_positives - F.size(name)))
        for name, filler in (("lows", _ANY), ("highs", -_ANY))
    })
    negatives = best_in_windows(blocks, zones, filled, n_negatives, same_label=False)
    return positives.join(negatives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
