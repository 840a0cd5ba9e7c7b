"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. Each shard of
the vectors posts them in one inverted file per pivot, with the pivot's
place in the order. A query adds up the footrule distance between its
order and all others from the files of its own pivots, and the nearest
share of each shard is ranked by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.flow import groups

SHARD, QUERY_BLOCK = 16_384, 1024


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    flat = pa.concat_arrays([c.flatten() for c in values.chunks]) if isinstance(values, pa.ChunkedArray) else values.flatten()
    return flat.to_numpy().reshape(len(column), -1).astype(np.float64)


def _orders(vectors: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :depth]


class InvertedFiles:
    """For each pivot, the rows that have it among their nearest, and where."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.rows, self.depth = orders.shape
        by_pivot = np.argsort(orders, axis=None, kind="stable")
        self.row, self.place = by_pivot // self.depth, by_pivot % self.depth
        self.start = np.searchsorted(orders.ravel()[by_pivot], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Footrule distance of every row to an order, up to a constant; a
        missing pivot counts as placed behind the last."""
        rows, gains = [], []
        for place, pivot in enumerate(order):
            part = slice(self.start[pivot], self.start[pivot + 1])
            rows.append(self.row[part])
            gains.append(np.abs(self.place[part] - place) - (self.depth - place))
        return np.bincount(np.concatenate(rows), np.concatenate(gains), self.rows)


def _search(pivots, depth: int, share: float, nearest: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["shard", "block"]):
            asked = group["query"].to_numpy()
            vectors, ids = _matrix(group["embedding"]), group["vec_id"].to_numpy()
            if asked.all() or not asked.any():
                continue
            norms = np.linalg.norm(vectors, axis=1)
            orders = _orders(vectors / norms[:, None], pivots.value, depth)
            rows, queries = np.flatnonzero(~asked), np.flatnonzero(asked)
            files, out = InvertedFiles(orders[rows], len(pivots.value)), []
            first = np.unique(vectors[rows], axis=0, return_index=True)[1]  # copies count once in the share
            take = min(len(first), max(int(share * len(first)), 50 * nearest)) - 1
            for q in queries:
                apart = files.footrule(orders[q])
                near = rows[apart <= np.partition(apart[first], take)[take]]  # with all ties
                near = near[ids[near] != ids[q]]
                score = vectors[near] @ vectors[q] / (norms[near] * norms[q])
                best = np.lexsort((ids[near], -score))[:nearest]
                out.append((np.full(len(best), ids[q]), ids[near][best], score[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return run


def search(
    vectors: DataFrame, is_query, *, nearest: int = 5, pivots: int = 256, depth: int = 64, share: float = 0.3, seed: int = 0
) -> DataFrame:
    """The ``nearest`` other vectors of every row where ``is_query`` holds.

    ``vectors`` has vec_id and embedding. Up to ``pivots`` different vectors,
    drawn by hash, serve as pivots; every vector is indexed. Each shard ranks the
    ``share`` of its different vectors with the smallest footrule distance, ties
    included, by cosine in double precision. Returns (query_id, rank,
    vec_id, score), ties to the smaller vec_id. Rows take no part if the
    vector is NULL, zero, holds NULL or non-finite components, or has another
    length than most; nor do rows without an id.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("query")
    )
    lengths = rows.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"), F.count_if("query"))
    length, total, asked = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0, 0)
    rows = rows.where(F.size("embedding") == length)
    drawn = rows.orderBy(F.xxhash64(F.lit(seed), "vec_id"), "vec_id").limit(4 * pivots).select("embedding").toArrow()["embedding"].to_pylist()
    distinct = list(dict.fromkeys(map(tuple, drawn)))  # a copy of a pivot tells nothing new
    chosen = np.array(distinct[:pivots]).reshape(-1, max(length, 1))
    shared = spark.sparkContext.broadcast(chosen / np.linalg.norm(chosen, axis=1, keepdims=True))
    shards, blocks = max(1, -(-total // SHARD)), max(1, -(-asked // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    indexed = rows.select(own(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("query"), "vec_id", "embedding")
    queries = rows.where("query").select(every(shards).alias("shard"), own(blocks).alias("block"), "query", "vec_id", "embedding")
    found = (
        indexed.union(queries).repartition(shards * blocks, "shard", "block").sortWithinPartitions("shard", "block", "query", "vec_id")
        .mapInArrow(_search(shared, min(depth, len(chosen)), share, nearest), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
