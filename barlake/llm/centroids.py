"""Centroid clustering of integer vectors, assigned by the threshold algorithm.

To find a vector's nearest centroid, the centroids are sorted once in every
dimension. From the vector's own value each of these lists is walked outwards,
and every centroid met for the first time is measured exactly. The gaps at the
walks' current ends bound the distance of all centroids not met yet, so the search
ends as soon as their squares add up to more than the best distance.

All arithmetic is on integers, so reruns and other ways of dividing the rows give
the same clusters to the last digit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.sources.workspace import reliable_checkpoint

# Greatest component, so that a squared distance fits 64 bits.
LARGEST = 2**27
# Vectors that walk their lists together.
AT_ONCE = 2048
_FAR = 2**62


def assign(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the smallest number among equals, and the
    squared distance to it."""
    n, k = len(points), len(centroids)
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    dims = np.arange(points.shape[1])
    up = np.stack([np.searchsorted(values[:, d], points[:, d]) for d in dims], axis=1)
    down = up - 1
    best, distance = np.full(n, k), np.full(n, _FAR)
    met, going = np.zeros((n, k), bool), np.arange(n)
    while len(going):
        x, above, below = points[going], up[going], down[going]
        over = np.where(above < k, values[np.minimum(above, k - 1), dims] - x, LARGEST * 4)
        under = np.where(below >= 0, x - values[np.maximum(below, 0), dims], LARGEST * 4)
        rising = over < under
        gap = np.minimum(over, under)
        found = order[np.where(rising, np.minimum(above, k - 1), np.maximum(below, 0)), dims]
        up[going], down[going] = above + rising, below - ~rising
        new = np.zeros((len(going), k), bool)
        new[np.arange(len(going))[:, None], found] = True
        new &= ~met[going]
        met[going] |= new
        row, centre = np.nonzero(new)
        away = np.full((len(going), k), _FAR)
        away[row, centre] = ((x[row] - centroids[centre]) ** 2).sum(axis=1)
        nearest = away.argmin(axis=1)
        least = away[np.arange(len(going)), nearest]
        better = (least < distance[going]) | ((least == distance[going]) & (nearest < best[going]))
        best[going[better]], distance[going[better]] = nearest[better], least[better]
        open_still = ~met[going].all(axis=1) & ((gap * gap).sum(axis=1) <= distance[going])
        going = going[open_still]
    return best, distance


def _points(column: pa.Array, width: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).astype(np.int64).reshape(-1, width)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, scale: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for whole in batches:
        for low in range(0, whole.num_rows, AT_ONCE):
            batch = whole.slice(low, AT_ONCE)
            points = _points(batch.column("vector"), centroids.shape[1], scale)
            yield batch, points, *assign(points, centroids)


def _summer(centroids: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task, the size and component sums of each cluster."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, points, cluster, _ in _assigned(batches, centroids, scale):
            size += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, points)
        some = np.flatnonzero(size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(size[some]), pa.array(list(total[some]), pa.list_(pa.int64()))], ["cluster", "size", "sums"]
        )

    return add


def _placer(centroids: np.ndarray, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, scale):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"]
            )

    return place


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """The rounded-down mean of each cluster; empty clusters keep their centroid."""
    tasks = vectors.mapInArrow(_summer(centroids, scale), "cluster bigint, size bigint, sums array<bigint>")
    sums = tasks.select("cluster", "size", F.posexplode("sums").alias("at", "part"))
    # One row per cluster and component.
    means = sums.groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("size").alias("size")).collect()
    centroids = centroids.copy()
    for r in means:
        centroids[r.cluster, r.at] = r.total // r["size"]
    return centroids


def cluster_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64
) -> DataFrame:
    """One row ``(id_col, cluster, distance, cluster_inertia, inertia, centroid)``
    per vector of exactly ``width`` finite components.

    A component ``x`` counts as the whole number ``floor(scale * x)``. The first
    centroids are the ``clusters`` vectors whose ids have the smallest SHA-256 of
    ``1:<id>`` (fewer vectors give fewer clusters; rows without an id come last,
    and vectors of one id in their own order). Each round assigns every vector to
    the nearest centroid, the smaller number among equals, and moves centroids to
    the rounded-down mean. ``distance`` is squared; ``cluster_inertia`` and
    ``inertia`` sum it over the cluster and over all; ``centroid`` holds the
    cluster's final components.

    Other vectors give no row: null ones, of other lengths, with a null, NaN or
    infinite component, or with one beyond ``LARGEST`` once scaled, whose distance
    would not fit. An empty table gives no rows; repeated rows stay repeated;
    other columns are ignored.
    """
    limit = float(LARGEST) / scale
    usable = (F.size(vector_col) == width) & F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))
    vectors = rows.where(F.col(vector_col).isNotNull() & usable).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    seeds = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(clusters).select("vector").toArrow()
    if not len(seeds):
        schema = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
        return rows.sparkSession.createDataFrame([], f"{id_col} {rows.schema[id_col].dataType.simpleString()}, {schema}")
    centroids = _points(seeds["vector"].combine_chunks(), width, scale)
    for _ in range(rounds):
        centroids = _next_centroids(vectors, centroids, scale)
    schema = f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance bigint"
    placed = reliable_checkpoint(vectors.mapInArrow(_placer(centroids, scale), schema))
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    found = [(c, i, total, centroids[c].tolist()) for c, i in inertia.items()]
    # One row per cluster.
    found = rows.sparkSession.createDataFrame(found, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return placed.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
