"""K-means clusters of vectors by a VA-file.

Each vector is kept beside an approximation, one of a few cells per
dimension. For every centroid, lookup tables turn a cell into the least and
greatest distance a component in it can have; summed over the dimensions
they bound the distance of the whole vector. Only vectors whose intervals overlap are
compared in full. All arithmetic is on integers, so results are exact and
do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import stored

#: Scaled components at or beyond this would not leave room for a squared distance in 64 bits.
LARGEST = 2**27


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


class Cells:
    """Cells of equal width within four deviations of each dimension's mean;
    the outermost reach to its least and greatest component. Cell i of
    dimension d holds ``edges[d, i]`` to ``edges[d, i + 1] - 1``."""

    def __init__(self, means, deviations, lows, highs, bits: int):
        steps = np.linspace(-4, 4, 2**bits - 1)
        inner = np.rint(np.array(means)[:, None] + np.array(deviations)[:, None] * steps).astype(np.int64)
        lows, highs = np.array(lows, np.int64)[:, None], np.array(highs, np.int64)[:, None]
        self.edges = np.hstack([lows, np.clip(inner, lows, highs + 1), highs + 1])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of every component."""
        return np.stack([np.searchsorted(e[1:-1], x, "right") for e, x in zip(self.edges, vectors.T)], axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What each cell adds at least and at most to the squared distance
        to each centroid, by dimension, cell and centroid.

        Both leave out the square of the vector's distance to the middle of
        the centroids: it is the same for all of them, and intervals
        without it are much narrower.
        """
        middle = np.rint(centroids.mean(axis=0)).astype(np.int64)
        c = (centroids - middle).T[:, None, :]
        ends = [e - middle[:, None] for e in (self.edges[:, :-1], self.edges[:, 1:] - 1)]
        first, last = (c * (c - 2 * e[:, :, None]) for e in ends)
        return np.minimum(first, last), np.maximum(first, last)


def nearest(codes: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, ties to the smaller number, and
    which rows had to be compared in full."""
    low, high = (sum(cell[codes[:, d]] for d, cell in enumerate(table)) for table in tables)
    possible = low <= high.min(axis=1, keepdims=True)
    found = possible.argmax(axis=1)
    overlap = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(overlap):
        full = vectors[overlap]
        # Squared distances without the vector's own square, which is the same for all centroids.
        apart = (centroids**2).sum(axis=1) - 2 * (full @ centroids.T)
        found[overlap] = apart.argmin(axis=1)
    return found, overlap


def _pass(cells: Cells, centroids: np.ndarray, emit: Callable) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch["vector"], centroids.shape[1])
                codes = np.frombuffer(b"".join(batch["cells"].to_pylist()), np.uint8).reshape(len(vectors), -1)
                yield emit(batch, vectors, nearest(codes, vectors, centroids, tables)[0])

    return run


def cluster_vectors(
    vectors: DataFrame, *, clusters: int = 16, dimensions: int = 64, scale: int = 64, rounds: int = 3, seed: int = 1, bits: int = 6
) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids.

    ``vectors`` has vec_id and embedding. Components become
    floor(scale * x). Centroids start as the vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>``; each of ``rounds`` moves them to the
    floored mean of their vectors, and one without vectors stays. Returns
    vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256.

    Vectors take no part if they are NULL, have another length, hold NULL
    or non-finite components, or one that is 2**27 or more once scaled.
    Repeated rows count each. Fewer vectors than clusters make as many
    clusters as there are vectors; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    scaled = vectors.where((F.size("embedding") == dimensions) & fits).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector")
    )
    first = scaled.orderBy(F.asc_nulls_last(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)), "vector")
    centroids = np.array([r["vector"] for r in first.limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")

    spread = scaled.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(
        F.avg("x"), F.coalesce(F.stddev("x"), F.lit(0.0)), F.min("x"), F.max("x")
    ).orderBy("d").collect()
    cells = Cells(*list(zip(*spread))[1:], bits)

    def approximate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.encode(_matrix(batch["vector"], dimensions))
            yield batch.append_column("cells", pa.array([c.tobytes() for c in codes], pa.binary()))

    table = stored(scaled.mapInArrow(approximate, "vec_id long, vector array<long>, cells binary"))

    def sums(batch, full, cluster):
        held = np.unique(cluster)
        return pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(np.bincount(cluster)[held], pa.int64()),
             pa.array([full[cluster == c].sum(axis=0) for c in held], pa.list_(pa.int64()))], ["cluster", "n", "total"]
        )

    for _ in range(rounds):
        parts = table.mapInArrow(_pass(cells, centroids, sums), "cluster int, n long, total array<long>")
        moved = centroids.copy()
        # One row per centroid and dimension.
        for r in parts.select("cluster", "n", F.posexplode("total").alias("d", "x")).groupBy("cluster", "d").agg(F.sum("n").alias("n"), F.sum("x").alias("x")).collect():
            moved[r["cluster"], r["d"]] = r["x"] // r["n"]
        centroids = moved

    def distances(batch, full, cluster):
        apart = ((full - centroids[cluster]) ** 2).sum(axis=1)
        return pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(apart)], ["vec_id", "cluster", "distance"])

    assigned = stored(table.mapInArrow(_pass(cells, centroids, distances), result))
    inertia = {r["cluster"]: r["distance"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    per_cluster = [
        (c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in inertia
    ]
    summary = spark.createDataFrame(per_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
