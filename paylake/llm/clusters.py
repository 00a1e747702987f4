"""k-means clustering of vectors in exact integer arithmetic, the same on every cluster and run."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.session import materialize

#: Integer components stay below this, so that no distance of up to 64 components exceeds 64 bits.
LARGEST = 1 << 27


class Bisectors:
    """The planes halfway between every two centroids, for finding the nearest one."""

    def __init__(self, centroids: np.ndarray):
        squares = (centroids * centroids).sum(axis=1)
        self.centroids = centroids
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of every vector, the smaller one of equally near ones.

        Each centroid in turn challenges the best one so far, and wins if the
        vector lies beyond their plane on its side.
        """
        best = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", self.normals[best, challenger], vectors) - self.thresholds[best, challenger]
            best[side > 0] = challenger
        return best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists of ``width`` numbers as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, id_column: str, embedding: str) -> DataFrame:
    """(id, vector) of the vectors that can be clustered, each component x as floor(scale * x)."""
    scaled = F.transform(F.col(embedding), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(embedding) == dimensions) & F.forall(
        F.col(embedding), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    return vectors.where(usable).select(F.col(id_column).alias("id"), scaled.cast("array<bigint>").alias("vector"))


def _first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([row["vector"] for row in rows.orderBy(drawn, "vector").select("vector").limit(clusters).collect()], np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down; those without vectors stay."""
    planes = Bisectors(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            vectors = _matrix(batch.column(0), centroids.shape[1])
            nearest = planes.nearest(vectors)
            counts += np.bincount(nearest, minlength=len(centroids))
            for number in np.unique(nearest):
                sums[number] += vectors[nearest == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "rows", "sums"])
    partial = rows.select("vector").mapInArrow(add_up, "cluster bigint, rows bigint, sums array<bigint>")
    totals = (partial.where("rows > 0").select("cluster", "rows", F.posexplode("sums").alias("component", "total"))
              .groupBy("cluster", "component").agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    moved = centroids.copy()
    for row in totals.collect():  # one number for each centroid and component
        moved[row["cluster"], row["component"]] = int(row["total"]) // row["rows"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    seed: int = 3, id_column: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for every usable vector.

    The first centroids are the vectors whose id and ``seed`` have the least
    hashes. Each round gives every vector to the nearest centroid and moves the
    centroids to their vectors' means. ``distance`` is squared, in units of
    1 / scale; inertia is its sum.

    Left out are vectors of another length, and those that are null or hold a
    component that is null, not finite or too large for exact 64-bit distances
    (131,072 at the default scale). Repeated rows count each; null ids count as
    empty when centroids are drawn. With fewer vectors than clusters each one
    starts a cluster; no vectors give no rows. Other columns are ignored.
    """
    rows = materialize(integer_vectors(vectors, dimensions, scale, id_column, embedding))
    centroids = _first_centroids(rows, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        moved = _moved(rows, centroids)
        if np.array_equal(moved, centroids):
            break  # all further rounds would change nothing
        centroids = moved
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch.column(1), dimensions)
            nearest = planes.nearest(found)
            apart = found - planes.centroids[nearest]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array((apart * apart).sum(axis=1))],
                                             ["id", "cluster", "distance"])
    id_type = rows.schema["id"].dataType.simpleString()
    assigned = materialize(rows.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"))
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    described = rows.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), centroids[number].tolist()) for number, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
