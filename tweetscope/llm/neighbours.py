"""Nearest neighbours by inner product over shifted Hilbert curves.

Each curve projects the directions of the vectors onto a few random axes, shifts the grid
and orders the vectors along a Hilbert curve, so that what is close mostly stands close. The
curves are cut into ranges of equal size. A query meets the vectors of its own range and of the
two beside it on every curve; the finds of all curves are merged and ranked by exact scores.

How wide ranges must be depends on the vectors: clustered ones need few neighbours on a curve,
vectors spread evenly over many dimensions need most of it. So the exact neighbours of a few
queries are looked up first, and the narrowest ranges that find enough of them are taken.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ..operators.shipping import ship_by_value
from ..session import work_dir

ship_by_value(__name__)

CURVES = 8
AXES, AXIS_BITS = 6, 9
#: Low bits of a curve key that spread vectors of one cell over ranges.
SPREAD_BITS = 9
#: Vectors, and queries, that one task compares at a time.
BLOCK = 4096
#: Sizes of the samples that ranges are cut and measured by.
CUT_SAMPLE, PROBES = 20_000, 100


def hilbert_positions(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each grid cell (rows of ``cells``, ``bits`` per axis)."""
    axes = [column.copy() for column in cells.T.astype("u8")]
    zero = np.uint64(0)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            turned = (axis & bit) != zero
            swapped = np.where(turned, zero, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    for at in range(1, len(axes)):
        axes[at] ^= axes[at - 1]
    flips = np.zeros(len(cells), "u8")
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1), np.uint64((1 << level) - 1), zero)
    position = np.zeros(len(cells), "u8")
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << np.uint64(1) | ((axis ^ flips) >> np.uint64(level) & np.uint64(1))
    return position


def curve_keys(vectors: np.ndarray, ids: np.ndarray, curve: int) -> np.ndarray:
    """Where each vector's direction lies on one of the shifted curves."""
    draw = np.random.default_rng(curve)
    axes = draw.standard_normal((vectors.shape[1], AXES))
    shift = draw.random(AXES) / 4
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cells = ((directions @ axes / 6 + 0.375 + shift).clip(0, 0.9999) * (1 << AXIS_BITS)).astype("u8")
    spread = ids.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SPREAD_BITS)
    return (hilbert_positions(cells, AXIS_BITS) << np.uint64(SPREAD_BITS) | spread).astype("i8")


def best_of(queries: np.ndarray, names: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """``query, id, score`` of each query's ``k`` best vectors, ties to the smaller id.

    Matrix products choose, a sum in fixed order gives the score, so equal vectors tie.
    """
    found = []
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max())
    for row, scores in enumerate(queries @ vectors.T):
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        near = np.flatnonzero(scores >= least - slack[row])
        exact = np.cumsum(vectors[near] * queries[row], axis=1)[:, -1]
        order = np.lexsort((ids[near], -exact))[:k]
        found += [(names[row], ids[near[at]], exact[at]) for at in order.tolist()]
    return found


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype("f8")


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def range_edges(points: DataFrame, k: int, recall: float) -> np.ndarray:
    """Where each curve is cut, one row for each curve, for the given share of true neighbours.

    Quantiles of a sample of at most ``CUT_SAMPLE`` vectors give ranges of equal size. The exact
    neighbours of at most ``PROBES`` queries tell how many of them the ranges find.
    """
    by_chance = [F.xxhash64("id"), "id"]
    sample = np.array([row["keys"] for row in points.select("keys", "id").orderBy(*by_chance).limit(CUT_SAMPLE).collect()])
    probes = points.where("asked").orderBy(*by_chance).limit(PROBES).select("id", "keys", "dims", "vector").toPandas()

    def exact(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for dims, part in frame.groupby("dims"):
                asked = probes[probes["dims"] == dims]
                if len(asked):
                    found = pd.DataFrame(best_of(_matrix(asked["vector"]), asked["id"].to_numpy(), _matrix(part["vector"]),
                                                 part["id"].to_numpy(), k), columns=["query", "id", "score"])
                    yield found.merge(part[["id", "keys"]], on="id")

    near = points.select("id", "keys", "dims", "vector").mapInPandas(
        exact, "query bigint, id bigint, score double, keys array<bigint>")
    near = near.withColumn("rank", F.expr("row_number() OVER (PARTITION BY query ORDER BY score DESC, id)")).where(
        (F.col("rank") <= k) & (F.col("query") != F.col("id"))).toPandas()
    if not len(near):
        return np.empty((CURVES, 0), "i8")
    ends = np.stack(near["keys"]), np.stack(probes.set_index("id")["keys"].loc[near["query"]])
    ordered = np.sort(sample, axis=0)
    # Vectors that a few tasks can compare in full are not cut.
    ranges = min(len(ordered) // 20, 8 * points.count() // BLOCK)
    while ranges > 3:
        edges = ordered[np.arange(1, ranges) * len(ordered) // ranges].T
        steps = [np.searchsorted(cuts, ends[0][:, curve], "right") - np.searchsorted(cuts, ends[1][:, curve], "right")
                 for curve, cuts in enumerate(edges)]
        if (np.abs(steps).min(axis=0) <= 1).mean() >= recall:
            return edges
        ranges = ranges * 4 // 5
    return np.empty((CURVES, 0), "i8")


def _finds(points: DataFrame, edges: np.ndarray, k: int) -> DataFrame:
    """``query, id, score``: the best vectors of the ranges around each query, on every curve.

    A range of many vectors is dealt out in pieces, and its queries in shares, so that a task
    compares about ``BLOCK`` of each.
    """
    ranges = edges.shape[1] + 1
    total, asked = points.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    pieces, shares = -(-total // (ranges * BLOCK)) or 1, -(-3 * asked // (ranges * BLOCK)) or 1

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = np.stack(frame["keys"]) if len(frame) else np.empty((0, CURVES), "i8")
            for curve in range(len(edges) if ranges > 1 else 1):
                own = np.searchsorted(edges[curve], keys[:, curve], "right")
                for share in range(shares):
                    yield frame.assign(curve=curve, range=own, piece=frame["id"] % pieces, share=share, asks=False)
                for step in (-1, 0, 1) if ranges > 1 else (0,):
                    there = frame["asked"].to_numpy() & (own + step >= 0) & (own + step < ranges)
                    for piece in range(pieces):
                        yield frame[there].assign(curve=curve, range=own[there] + step, piece=piece,
                                                  share=frame["id"][there] // pieces % shares, asks=True)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        asks, there = rows[rows["asks"]], rows[~rows["asks"]]
        found = []
        for start in range(0, len(asks) if len(there) else 0, 256):
            some = asks.iloc[start:start + 256]
            found += best_of(_matrix(some["vector"]), some["id"].to_numpy(), _matrix(there["vector"]), there["id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query", "id", "score"])

    names = ["id", "dims", "vector", "curve", "range", "piece", "share", "asks"]
    placed = points.select("id", "dims", "vector", "keys", "asked").mapInPandas(
        lambda frames: (frame[names] for frame in place(frames)),
        "id bigint, dims int, vector array<double>, curve int, range int, piece int, share int, asks boolean")
    return placed.groupBy("dims", "curve", "range", "piece", "share").applyInPandas(
        search, "query bigint, id bigint, score double").distinct()


def nearest_neighbours(rows: DataFrame, asked: Column, k: int = 20, key: str = "vec_id",
                       vector: str = "embedding", recall: float = 0.95) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row where ``asked`` is true.

    Returns ``query_id, rank, key, score``, nearest first from rank 1, ties to the smaller
    key. About the share ``recall`` of the true neighbours is found (see :func:`range_edges`);
    scores are exact. A query is compared with rows of its dimension, never with its own key;
    with fewer than ``k`` of them it gets all. Null or zero vectors and vectors with null
    or non-finite components take no part, nor do rows without a key; of rows that share a
    key, one counts. Equal vectors are searched for and found as one. Keys are whole numbers.
    """
    spark, base = rows.sparkSession, work_dir(rows.sparkSession, "neighbours")
    parts = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
                        F.coalesce(asked, F.lit(False)).alias("asked"))
    parts = parts.where(F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(
        F.min("vector").alias("vector"), F.max("asked").alias("asked"))
    # No query needs more than the k + 1 smallest keys of equal vectors.
    copies = parts.withColumn("copy", F.expr("row_number() OVER (PARTITION BY vector ORDER BY id)")).where(F.col("copy") <= k + 1)
    single = copies.groupBy("vector").agg(F.min("id").alias("id"), F.collect_list("id").alias("ids"))
    queries = parts.where("asked").select(F.col("id").alias("query_id"), "vector")
    single = single.join(queries.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left").select(
        "id", "ids", "vector", F.size("vector").alias("dims"), F.coalesce("asked", F.lit(False)).alias("asked"))

    def keyed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby("dims"):
                vectors, ids = _matrix(part["vector"]), part["id"].to_numpy()
                yield part.assign(keys=list(np.stack([curve_keys(vectors, ids, curve) for curve in range(CURVES)], axis=1)))

    single.mapInPandas(keyed, "id bigint, ids array<bigint>, vector array<double>, dims int, asked boolean, keys array<bigint>"
                       ).write.parquet(f"{base}/points")
    points = spark.read.parquet(f"{base}/points")
    found = _finds(points, range_edges(points, k + 1, recall), k + 1)

    def first(found: DataFrame, group: str, most: int) -> DataFrame:
        order = F.expr(f"row_number() OVER (PARTITION BY {group} ORDER BY score DESC, id)")
        return found.withColumn("rank", order).where(F.col("rank") <= most)

    members = points.select(F.col("id").alias("point"), F.explode("ids").alias("id"))
    each = first(found, "query", k + 1).select("query", F.col("id").alias("point"), "score").join(members, "point")
    best = first(each.select("query", "id", "score"), "query", k + 1).drop("rank")
    asking = queries.join(points.select("vector", F.col("id").alias("query")), "vector").select("query_id", "query")
    others = asking.join(best, "query").where("id != query_id")
    return first(others, "query_id", k).select("query_id", "rank", F.col("id").alias(key), "score")
