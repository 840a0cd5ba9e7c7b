"""Shared steps of the distributed jobs of this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows, written as a table in the session's shared checkpoint folder."""
    path = work_dir(df.sparkSession, "step")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows of equal keys, group after group, from batches sorted by them.

    Only the current group is held, so groups must be bounded in size.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for k in keys:
            v = batch.column(k).to_numpy(zero_copy_only=False)
            change[1:] |= v[1:] != v[:-1]
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(batch.column(k)[a].as_py() for k in keys)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def bitmap(keys: DataFrame, column: str, bits: int = 22) -> np.ndarray:
    """A set of longs as a bitmap of fixed size, by their lowest ``bits``.

    Small enough to send everywhere whatever the number of keys; with more
    keys it only tells fewer others apart."""
    found = keys.groupBy(F.expr(f"shiftright({column} & {(1 << bits) - 1}, 5)").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 31 as int))")).alias("bits")
    ).toArrow()
    out = np.zeros(1 << (bits - 5), np.uint32)
    out[found["word"].to_numpy()] = found["bits"].to_numpy()
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key (int64) may be in the set; never wrong about a no."""
    low = keys & (len(bitmap) * 32 - 1)
    return (bitmap[low >> 5] >> (low & 31).astype(np.uint32) & 1).astype(bool)


def numbered(df: DataFrame, by: str, name: str, chunk_rows: int = 50_000) -> DataFrame:
    """Add ``name``: numbers from 0 without gaps among rows of equal ``by``.

    A key may hold any share of the rows. Each key is cut by a random draw
    into chunks of about ``chunk_rows`` rows, rows are numbered within
    their chunk, and each chunk starts where the one before it ends.
    ``df`` must be stored, as it is read twice; ``by`` must have few values.
    """
    chunks = max(1, df.count() // chunk_rows)
    df = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(chunks)).cast("int"))
    sizes = df.groupBy(by, "_chunk").count()
    from pyspark.sql import Window

    before = Window.partitionBy(by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col(by).alias("_by"), F.col("_chunk").alias("_c"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(by, "_chunk").orderBy(F.xxhash64(*df.columns))
    return (
        df.withColumn("_n", F.row_number().over(within) - 1)
        .join(starts, (F.col(by) == F.col("_by")) & (F.col("_chunk") == F.col("_c")))
        .withColumn(name, F.col("_start") + F.col("_n"))
        .drop("_by", "_c", "_chunk", "_n", "_start")
    )


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b: long).

    Returns (node, component), one row per node that has an edge;
    component is the smallest node reachable. Alternates two steps until
    nothing changes: each node hands its larger neighbours, then its
    smaller ones, to its smallest neighbour. A node's neighbours are never
    gathered in one place, so a star of any size is safe.
    """
    cols = [F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")]
    edges = stored(edges.where("a <> b").select(*cols).distinct())
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        new = stored(small.union(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        if not _differ(edges, new):
            break
        edges = new
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _differ(a: DataFrame, b: DataFrame) -> bool:
    mark = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("v", "u"))]
    return a.agg(*mark).first() != b.agg(*mark).first()
