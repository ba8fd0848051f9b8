"""Centroid clustering in exact integer arithmetic, with a table of pivot distances.

Every vector's distances to a few fixed pivots are computed once and stored beside it.
By the triangle inequality, the gap between a vector's and a centroid's distance to a
pivot never exceeds their own distance, so the stored table gives each round a lower
bound for every centroid. Only centroids whose bound does not exceed the distance to the
most promising one are compared component by component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.common import saved, table

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
SCALE = 256
PIVOTS = 12

# Components beyond this bound count as the bound, so squared distances fit into 64 bits.
LARGEST = 1 << 27

# Component values that are compared at a time.
CHUNK = 1 << 22


def whole_components(vector: Column, dimensions: int = DIMENSIONS, scale: int = SCALE) -> Column:
    """The vector's components as whole numbers, floor(scale * x), within +-2^27.

    Null if the vector does not have exactly ``dimensions`` components or if one of them is
    null, infinite or not a number.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bounded = F.transform(
        vector,
        lambda x: F.floor(F.least(F.greatest(x.cast("double") * scale, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))),
    )
    return F.when((F.size(vector) == dimensions) & finite, bounded.cast("array<int>"))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two equally shaped arrays."""
    gap = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", gap, gap)


def to_each(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distances of every row to every point, as floating-point numbers."""
    return np.stack([np.sqrt(squared(rows, p).astype(np.float64)) for p in points], axis=1)


def spread_out(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the points, each the farthest from those chosen before it."""
    chosen = points[:1]
    gaps = np.full(len(points), np.inf)
    while len(chosen) < min(most, len(points)):
        gaps = np.minimum(gaps, to_each(points, chosen[-1:])[:, 0])
        chosen = np.vstack([chosen, points[gaps.argmax()]])
    return chosen


def nearest(rows: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray):
    """The nearest centroid of every row, the smaller number in a tie, and its squared distance.

    ``to_pivots`` holds the rows' stored distances to ``pivots``.
    """
    own = to_each(centroids, pivots)
    bound = np.zeros((len(rows), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - own[None, :, p]), out=bound)
    first = squared(rows, centroids[bound.argmin(axis=1)])
    # The slack covers the rounding of stored distances, which never drops a centroid.
    slack = 1e-9 * (1 + to_pivots.max(axis=1) + own.max())
    row, centroid = np.nonzero(bound <= (np.sqrt(first.astype(np.float64)) + slack)[:, None])
    step = max(1, CHUNK // rows.shape[1])
    exact = np.concatenate(
        [squared(rows[row[i : i + step]], centroids[centroid[i : i + step]]) for i in range(0, len(row), step)]
    )
    starts = np.searchsorted(row, np.arange(len(rows)))
    least = np.minimum.reduceat(exact, starts)
    hits = np.flatnonzero(exact == least[row])
    return centroid[hits[np.searchsorted(row[hits], np.arange(len(rows)))]], least


def _matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    values = batch.column(name)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _each_batch(step: Callable[[pa.RecordBatch], dict]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(step(batch))

    return run


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``to_pivots``, the distances of every ``vector`` to the pivots, to (``id``, ``vector``)."""

    def measured(batch: pa.RecordBatch) -> dict:
        gaps = to_each(_matrix(batch, "vector"), pivots)
        return {"id": batch.column("id"), "vector": batch.column("vector"), "to_pivots": list(gaps)}

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(_each_batch(measured), f"id {kind}, vector array<int>, to_pivots array<double>")


def moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the floor of its vectors' mean, or as before if it has none.

    Every task adds up its own vectors, so one row per task and centroid is shuffled.
    """
    dimensions = centroids.shape[1]

    def added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(centroids), dtype=np.int64)
        total = np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch, "vector")
                cluster, _ = nearest(rows, _matrix(batch, "to_pivots"), centroids, pivots)
                np.add.at(total, cluster, rows)
                count += np.bincount(cluster, minlength=len(centroids))
        met = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(met, pa.int32()), "count": count[met], "total": pa.array(list(total[met]), pa.list_(pa.int64()))}
        )

    sums = vectors.mapInArrow(added_up, "cluster int, count long, total array<long>").groupBy("cluster")
    exact = [F.sum(F.col("total")[i].cast("decimal(38,0)")).alias(f"_{i}") for i in range(dimensions)]
    new = centroids.copy()
    for cluster, count, *total in sums.agg(F.sum("count"), *exact).collect():
        new[cluster] = [int(t) // count for t in total]
    return new


def clustered(vectors: DataFrame, starts: np.ndarray, rounds: int = ROUNDS, pivots: int = PIVOTS) -> DataFrame:
    """Assign every row of (``id``, ``vector``) to a cluster, after ``rounds`` of moving the centroids.

    ``vector`` holds whole numbers, none null and all of one length; ``starts`` are the
    first centroids, a few rows that the driver can hold. Adds ``cluster`` (the nearest
    centroid's number, the smaller in a tie), ``distance`` (squared), ``cluster_inertia``
    and ``inertia`` (distances added up over the cluster and over all; null beyond 64 bits)
    and ``centroid_sha256`` (of the final components in decimal, joined by commas).
    Repeated rows and null ids count like any others.
    """
    fixed = spread_out(starts, pivots)
    known = saved(with_pivot_distances(vectors, fixed), "pivot_distances")
    centroids = starts
    for _ in range(rounds):
        centroids = moved(known, centroids, fixed)

    def assigned(batch: pa.RecordBatch) -> dict:
        cluster, distance = nearest(_matrix(batch, "vector"), _matrix(batch, "to_pivots"), centroids, fixed)
        return {"id": batch.column("id"), "cluster": pa.array(cluster, pa.int32()), "distance": distance}

    kind = vectors.schema["id"].dataType.simpleString()
    rows = saved(known.mapInArrow(_each_batch(assigned), f"id {kind}, cluster int, distance long"), "clustered")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    per_cluster = rows.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(named, "cluster")
    # One row per cluster, so both sides are as small as the list of centroids.
    total = rows.agg(F.try_sum("distance").alias("inertia"))
    return rows.join(F.broadcast(per_cluster.crossJoin(F.broadcast(total))), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def first_by_hash(vectors: DataFrame, count: int, salt: str) -> np.ndarray:
    """``count`` vectors to start from: those whose ``salt:id`` has the smallest SHA-256.

    Null ids come last and ties go by the components, so reruns agree.
    """
    order = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(F.asc_nulls_last(order), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], dtype=np.int64)


def cluster_vectors(rows: DataFrame, id: str, vector: str, clusters: int = CLUSTERS, salt: str = "2") -> DataFrame:
    """Cluster the vectors of ``rows`` into ``clusters`` groups; see ``clustered`` for the columns.

    Rows without a usable vector (see ``whole_components``) are left out. With fewer usable
    rows than clusters each starts one; an empty table gives an empty result. Other columns
    are not read, whatever their names.
    """
    whole = rows.select(F.col(id).alias("id"), whole_components(F.col(vector)).alias("vector")).where("vector IS NOT NULL")
    starts = first_by_hash(whole, clusters, salt)
    if not len(starts):
        return rows.sparkSession.createDataFrame(
            [],
            f"id {rows.schema[id].dataType.simpleString()}, cluster int, distance long, cluster_inertia long, "
            "inertia long, centroid_sha256 string",
        )
    return clustered(whole, starts)


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every usable embedding, with the inertia and the digest of its centroid."""
    found = cluster_vectors(table(spark, tables, "embeddings"), "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
