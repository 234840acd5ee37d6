"""Cluster vectors around centroids by a tournament of bisector tests.

The points as near to one centroid as to another form a plane.  Its normal and
threshold are whole numbers and are computed once for every pair of centroids,
so the sign of one dot product names the nearer of the two, exactly.  With k
centroids a vector takes k - 1 such tests: the winner so far meets the next
centroid, and on the plane itself the smaller number wins.  Only the distance
to the last winner is computed.

Spark shares out the vectors; a task sends back one row of sums per centroid.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from costforest.session import materialize

#: A component becomes the integer part of this many times its value.
SCALE = 256
#: Vectors tested at once.
SLICE = 2048


def largest_component(size: int) -> int:
    """Integer components up to this keep tests and squared distances of ``size`` of them within 64 bits."""
    return math.isqrt((1 << 62) // (5 * size))


class Bisectors:
    """The planes between all pairs of some integer centroids."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        # By the larger number of a pair, then by the smaller one.
        self.normals = [2 * (c - centroids[:b]) for b, c in enumerate(centroids)]
        self.thresholds = [s - squares[:b] for b, s in enumerate(squares)]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid of each vector, and the squared distance to it."""
        winner = np.zeros(len(vectors), np.int64)
        for b in range(1, len(self.centroids)):
            beyond = np.einsum("ij,ij->i", vectors, self.normals[b][winner]) > self.thresholds[b][winner]
            winner[beyond] = b
        gap = vectors - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", gap, gap)


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lists that hold ``size`` usable numbers, and these numbers as integers."""
    places = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == size)
    values = pc.list_flatten(column.take(pa.array(places))).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Nulls have become NaN, for which this is false.
    usable = (np.abs(values) < largest_component(size) / SCALE).all(axis=1)
    return places[usable], np.floor(values[usable] * SCALE).astype(np.int64)


def _over_slices(rows: DataFrame, size: int, schema: StructType | str,
                 handle: Callable[[Iterator[tuple[pa.Array, np.ndarray]]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Give ``handle`` the keys and integer vectors of a partition, slice by slice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE):
                    part = batch.slice(start, SLICE)
                    places, vectors = whole_vectors(part.column("vector"), size)
                    yield part.column("key").take(pa.array(places)), vectors
        return handle(parts())

    return rows.mapInArrow(run, schema)


def _first_centroids(rows: DataFrame, k: int, size: int, salt: str) -> np.ndarray:
    """The ``k`` vectors whose salted keys have the smallest hashes."""
    def pass_on(parts):
        for keys, vectors in parts:
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * size, pa.int32()), pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([keys, lists], ["key", "components"])

    schema = StructType([rows.schema["key"], StructField("components", ArrayType(LongType()))])
    drawn = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("key").cast("string")), 256)
    chosen = _over_slices(rows, size, schema, pass_on).orderBy(drawn.asc_nulls_last(), "components").limit(k).collect()
    return np.array([r["components"] for r in chosen], np.int64).reshape(-1, size)


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of the vectors nearest to it, if there are any."""
    k, size = centroids.shape

    def add_up(parts):
        planes, counts, sums = Bisectors(centroids), np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for _, vectors in parts:
            winner, _ = planes.nearest(vectors)
            counts += np.bincount(winner, minlength=k)
            np.add.at(sums, winner, vectors)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met]), pa.array(list(sums[met]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = _over_slices(rows, size, "cluster int, n long, sums array<long>", add_up)
    totals = parts.groupBy("cluster").agg(F.sum("n"), F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)])).collect()
    moved = centroids.copy()
    for cluster, n, sums in totals:
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def cluster_vectors(rows: DataFrame, k: int = 40, rounds: int = 5, size: int = 64, salt: str = "2",
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Assign every vector to one of ``k`` centroids, after ``rounds`` of moving these to their vectors' means.

    Returns the key, ``cluster``, ``distance`` (squared, to the cluster's
    centroid, in units of 1 / ``SCALE``), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all; null beyond 64 bits) and
    ``centroid_sha256``.

    Vectors with another number of components than ``size``, with a null,
    infinite or not-a-number component, or with one above
    ``largest_component(size) / SCALE``, whose distances would not fit 64 bits,
    are left out.  With fewer than ``k`` vectors each is a centroid.  Repeated
    rows count each, rows with a null key are clustered but become first
    centroids only if others run out, and other columns are not read.  The
    centroids and their planes (k * k / 2 vectors) are held by every task.
    """
    vectors = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    centroids = _first_centroids(vectors, k, size, salt)
    for _ in range(rounds):
        centroids = _means(vectors, centroids)

    def assign(parts):
        planes = Bisectors(centroids)
        for keys, found in parts:
            winner, distance = planes.nearest(found)
            yield pa.RecordBatch.from_arrays([keys, pa.array(winner, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])

    schema = StructType([vectors.schema["key"], *StructType.fromDDL("cluster int, distance long").fields])
    assigned = materialize(_over_slices(vectors, size, schema, assign), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fit = lambda n: int(n) if n < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    clusters = assigned.sparkSession.createDataFrame(
        [(c, fit(n), fit(sum(sums.values())), digest(centroids[c])) for c, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each of the k centroids at most.
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, to balance or thin out a corpus by topic."""
    return cluster_vectors(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))
