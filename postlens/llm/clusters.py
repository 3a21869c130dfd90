"""Exact k-means clusters of integer vectors, with bounds that spare most distance computations.

Each vector carries an upper bound of the distance to its own centroid and a lower bound of the
distance to every other one. While the upper bound is below the lower one, the vector stays where it
is without being looked at. When centroids move, the upper bound grows by its centroid's drift. The
lower bound needs to fall by less than the largest drift of the others. All vectors of a cluster lie
in a sphere around its old centroid. In the plane of that sphere's centre and another centroid's way
from ``a`` to ``b``, the distance to the moving centroid falls by at most the drift times the cosine
of the angle between the way and the sphere, seen from the way's middle. For a vector x the fall is
2 |b-a| s / (|x-a| + |x-b|), where s is how far x lies along the way from its middle m, and
the sum below the line is at least 2 |x-m|. Vectors whose bounds meet are compared with every
centroid in integers, so rounding decides nothing.

Every pass is a narrow step over the vectors, followed by sums per cluster. Only centroids, radii and
counts reach the driver: a few numbers per cluster. State is persisted from one pass to the next and
computed again from the written vectors where an executor is lost.

Defined results for odd rows: vectors that are null, of another length, or hold null or non-finite
entries are left out; repeated rows and ids each count; scaled entries are held within plus and
minus 2^27, which keeps squared distances exact; with fewer vectors than clusters, each starts one.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from postlens.settings import fresh_dir

LARGEST = 1 << 27
STATE = "struct<cluster:int,upper:double,lower:double>"
SLACK = 1e-9  # share by which bounds are widened against rounding


def finite_vectors(vectors: DataFrame, column: str, dims: int | None = None) -> DataFrame:
    """Rows whose vector is not null, has ``dims`` entries if given, and no null or non-finite one."""
    wrong = lambda x: x.isNull() | F.isnan(x) | F.abs(x).isin(float("inf"))
    vector = F.col(column)
    right = vector.isNotNull() & ~F.exists(vector, wrong)
    return vectors.where(right if dims is None else right & (F.size(vector) == dims))


def _scaled(vector: Column, scale: int) -> Column:
    whole = lambda x: F.floor(x.cast("double") * scale)
    return F.transform(vector, lambda x: F.least(F.greatest(whole(x), F.lit(-LARGEST)),
                                                 F.lit(LARGEST)).cast("int"))


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims).astype(np.int64)


def _squared(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    gap = x - centroid
    return np.einsum("ij,ij->i", gap, gap)


def lower_bound_loss(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """How far, per cluster, the distance from its vectors to any other centroid can have fallen.

    ``radii`` are those of spheres around the ``old`` centroids that hold the clusters' vectors.
    """
    way = new - old
    drift = np.linalg.norm(way, axis=1)
    middle = (old + new) / 2
    losses = np.zeros(len(old))
    for own, (centre, radius) in enumerate(zip(old, radii, strict=True)):
        to_sphere = centre - middle
        distance = np.linalg.norm(to_sphere, axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip((to_sphere * way).sum(axis=1) / (distance * drift), -1, 1))
            half_width = np.arcsin(np.clip(radius / distance, 0, 1))
        nearest = np.where(radius < distance, np.maximum(angle - half_width, 0), 0)
        fall = np.where(drift > 0, drift * np.clip(np.cos(nearest), 0, 1), 0)
        losses[own] = np.delete(fall, own).max(initial=0)
    return losses


def _distance(centroids: np.ndarray):
    """A column function of vectors and their clusters: exact squared distances."""
    @F.arrow_udf("long")
    def distance(vectors: pa.Array, clusters: pa.Array) -> pa.Array:
        own = centroids[clusters.to_numpy(zero_copy_only=False)]
        return pa.array(_squared(_matrix(vectors, centroids.shape[1]), own), pa.int64())

    return distance


def _placement(centroids: np.ndarray, drift: np.ndarray | None = None,
               loss: np.ndarray | None = None):
    """A column function that places vectors, anew if it gets drifts and losses of lower bounds."""
    k, dims = centroids.shape

    def nearest(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        gaps = np.stack([_squared(x, c) for c in centroids])
        cluster, rows = gaps.argmin(axis=0), np.arange(len(x))
        own = np.sqrt(gaps[cluster, rows])
        gaps[cluster, rows] = np.iinfo(np.int64).max
        return cluster, own, np.sqrt(gaps.min(axis=0)) if k > 1 else np.full(len(x), np.inf)

    def result(*columns: np.ndarray) -> pa.Array:
        types = {"cluster": pa.int32(), "upper": pa.float64(), "lower": pa.float64()}
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    @F.arrow_udf(STATE)
    def place(vectors: pa.Array) -> pa.Array:
        return result(*nearest(_matrix(vectors, dims)))

    @F.arrow_udf(STATE)
    def place_anew(vectors: pa.Array, state: pa.Array) -> pa.Array:
        x = _matrix(vectors, dims)
        cluster, upper, lower = (state.field(name).to_numpy(zero_copy_only=False).copy()
                                 for name in ("cluster", "upper", "lower"))
        upper += drift[cluster]
        lower -= loss[cluster]
        unsure = lambda: np.flatnonzero(upper * (1 + SLACK) + SLACK >= lower * (1 - SLACK))
        loose = unsure()
        upper[loose] = np.sqrt(_squared(x[loose], centroids[cluster[loose]]))
        left = unsure()
        cluster[left], upper[left], lower[left] = nearest(x[left])
        return result(cluster, upper, lower)

    return place if drift is None else place_anew


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _first_centroids(kept: DataFrame, id_column: str, k: int, seed: int,
                     dims: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    rows = kept.orderBy(order.asc_nulls_last(), "x").limit(k).select("x").collect()
    return np.array([r.x for r in rows] or [[0] * dims], dtype=np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64,
                    scale: int = 1024, seed: int = 3, column: str = "embedding",
                    id_column: str = "vec_id") -> DataFrame:
    """One row per vector: its id, cluster, squared distance, inertias and its centroid's digest.

    Entries are scaled and rounded down to integers. The ``k`` vectors whose ids hash lowest start
    the clusters. ``rounds`` times, vectors go to the nearest centroid, the smaller number if equal,
    and centroids to the rounded-down mean of their vectors; then vectors are placed once more.
    """
    folder = fresh_dir(vectors.sparkSession, "clusters")
    kept = _written(finite_vectors(vectors, column, dims).select(
        id_column, _scaled(F.col(column), scale).alias("x")), f"{folder}/vectors")
    centroids = _first_centroids(kept, id_column, k, seed, dims)

    sums = [F.sum(F.get("x", F.lit(i))).alias(f"sum_{i}") for i in range(dims)]
    placed, before = kept.withColumn("state", _placement(centroids)("x")), kept
    for _ in range(rounds):
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        found = placed.groupBy("state.cluster").agg(
            F.count(F.lit(1)).alias("n"), F.max("state.upper").alias("radius"), *sums).collect()
        before.unpersist()
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for row in found:
            moved[row.cluster] = [row[f"sum_{i}"] // row.n for i in range(dims)]
            radii[row.cluster] = row.radius * (1 + SLACK) + SLACK
        drift = np.linalg.norm(moved - centroids, axis=1) * (1 + SLACK)
        place = _placement(moved, drift, lower_bound_loss(centroids, moved, radii))
        before, centroids = placed, moved
        placed = placed.withColumn("state", place("x", "state"))

    result = _written(
        placed.select(id_column, "x", "state.cluster")
        .select(id_column, "cluster", _distance(centroids)("x", "cluster").alias("distance")),
        f"{folder}/clusters")
    before.unpersist()
    inertia = {r.cluster: r.total for r in
               result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = [F.lit(inertia.get(c, 0)).cast("long") for c in range(len(centroids))]
    digests = [F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for c in centroids.tolist()]
    return result.select(
        "*", F.get(F.array(*per_cluster), "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(F.array(*digests), "cluster").alias("centroid_sha256"))
