"""Grouping vectors around centroids, exactly and in whole numbers.

Between two centroids lies a plane: a vector on one side is nearer to the one,
on the other side to the other. A vector finds its centroid in a tournament
over those planes, one sign test a match, so k - 1 tests replace k distances.
All planes and vectors hold whole numbers, so every test is exact and the
result doesn't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.sources.tables import stored

WIDEST = 2**27  # components are held to this size, so that every sum of a test fits 64 bits
ROWS = 4096  # vectors tested at a time


@dataclass
class Bisectors:
    """The planes between all pairs of centroids."""

    centroids: np.ndarray  # centroid, component
    normals: np.ndarray  # loser, winner, component: points from the first to the second
    thresholds: np.ndarray  # loser, winner

    @staticmethod
    def between(centroids: list[list[int]]) -> Bisectors:
        c = np.array(centroids, np.int64)
        squares = np.einsum("ij,ij->i", c, c)
        return Bisectors(c, 2 * (c[None, :, :] - c[:, None, :]), squares[None, :] - squares[:, None])

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller of equally
        near ones: a challenger has the larger number and must be nearer."""
        best = np.zeros(len(vectors), np.int64)
        for challenger in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[best, challenger])
            best[side > self.thresholds[best, challenger]] = challenger
        return best


def _pieces(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Runs of rows with their points as a table of numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            yield part, part.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def whole_points(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """(vec_id, point) of the vectors (vec_id, embedding) with exactly
    ``dimensions`` components, none null or non-finite; each component is
    multiplied by ``scale`` and rounded down."""
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(WIDEST))), F.lit(-float(WIDEST)))).cast("int")
    kept = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", usable))
    return kept.select("vec_id", F.transform("embedding", whole).alias("point"))


def first_centroids(points: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The ``k`` points whose ids have the smallest hashes."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select("point", draw.alias("draw")).orderBy(F.asc_nulls_last("draw"), "point").limit(k).collect()
    return [list(row["point"]) for row in rows]


def move_centroids(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """The means, rounded down, of the points nearest to each centroid. One
    without points stays. Every task sends one sum a centroid."""
    planes, dimensions = Bisectors.between(centroids), len(centroids[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), dimensions), np.int64)
        for _, x in _pieces(batches, dimensions):
            cluster = planes.nearest(x)
            for c in np.unique(cluster):
                mine = x[cluster == c]
                counts[c] += len(mine)
                sums[c] += mine.sum(axis=0)
        for c in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pydict(
                {"cluster": pa.array([c] * dimensions, pa.int32()), "at": pa.array(range(dimensions), pa.int32()),
                 "n": pa.array([counts[c]] * dimensions, pa.int64()), "total": pa.array(sums[c], pa.int64())}
            )

    parts = points.select("point").mapInArrow(add, "cluster int, at int, n long, total long")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    moved = [list(c) for c in centroids]
    for row in parts.groupBy("cluster", "at").agg(exact("n").alias("n"), exact("total").alias("total")).collect():
        moved[row["cluster"]][row["at"]] = int(row["total"]) // int(row["n"])
    return moved


def assign(points: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """(vec_id, cluster, distance): each point's nearest centroid and the
    squared distance to it."""
    planes = Bisectors.between(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _pieces(batches, planes.centroids.shape[1]):
            cluster = planes.nearest(x)
            apart = x - planes.centroids[cluster]
            yield pa.RecordBatch.from_pydict(
                {"vec_id": part.column("vec_id"), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(np.einsum("ij,ij->i", apart, apart))}
            )

    return points.mapInArrow(place, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Group vectors (vec_id, embedding) around ``k`` centroids.

    Returns the members (vec_id, cluster, distance) and the clusters (cluster,
    centroid, cluster_inertia, inertia): the sums of the squared distances over
    a cluster and over all vectors, null beyond 64 bits. Distances are in units
    of 1 / ``scale``.

    Vectors of another length, null ones and those with null or non-finite
    components belong to no cluster. Repeated rows and rows without an id each
    count. Components beyond 2^27 units count as that. With fewer than ``k``
    vectors there are fewer clusters, with none both tables are empty. Other
    columns play no part.
    """
    spark = vectors.sparkSession
    points = stored(whole_points(vectors, dimensions, scale), "points")
    centroids = first_centroids(points, k, seed)
    if not centroids:
        members = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return members, spark.createDataFrame([], "cluster int, centroid array<long>, cluster_inertia long, inertia long")
    for _ in range(rounds):
        moved = move_centroids(points, centroids)
        if moved == centroids:
            break
        centroids = moved
    members = assign(points, centroids)
    sums = {r["cluster"]: int(r["d"]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    fits = lambda n: n if n < 2**63 else None
    rows = [(c, centroid, fits(sums.get(c, 0)), fits(sum(sums.values()))) for c, centroid in enumerate(centroids)]
    return members, spark.createDataFrame(rows, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
