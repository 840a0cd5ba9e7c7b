"""Sharding of documents by best-fit-decreasing bin packing.

Documents of equal text stay together. Groups are placed largest first,
each in the shard whose remaining capacity is the tightest that still
holds it. Groups of one size are interchangeable, so the packing runs
over sizes and their counts: what the driver sees is bounded by the
number of size classes (at most about 2,000 per doubling of the size),
not by the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import numbered, stored

KEY = ["size", "text_crc32", "text_hash"]


class FixedShards:
    """Shards of one capacity, searchable by their remaining room."""

    def __init__(self, capacity: float, limit: int | None = None):
        self.capacity, self.limit, self.count = capacity, limit, 0
        self.room: list[tuple[float, int]] = []  # in order, so a search halves it

    def place(self, size: float, n: int) -> list[tuple[int, int]] | None:
        """Put ``n`` groups of ``size`` in the tightest shards with room for
        them; return (shard, how many) runs, or None beyond the limit."""
        runs = []
        while n:
            i = bisect_left(self.room, (size, -1))
            if i == len(self.room):
                if self.count == self.limit:
                    return None
                insort(self.room, (max(self.capacity, size), self.count))
                self.count += 1
                continue
            room, shard = self.room.pop(i)
            take = min(n, max(1, int(room / size)))
            insort(self.room, (room - take * size, shard))
            runs.append((shard, take))
            n -= take
        return runs


def pack(classes: list[tuple[float, int]], capacity: float, limit: int | None = None) -> list | None:
    """Place (size, count) classes, largest size first: runs for each class,
    or None if they need more than ``limit`` shards."""
    shards, out = FixedShards(capacity, limit), []
    for size, n in classes:
        runs = shards.place(size, n)
        if runs is None:
            return None
        out.append(runs)
    return out


def pack_evenly(classes: list[tuple[float, int]], shards: int) -> list:
    """Place the classes in ``shards`` shards at the smallest capacity that
    best fit gets by with, found by halving. A group larger than an even
    share of the rest has a shard to itself."""
    classes, alone, taken = list(classes), [], 0
    total = sum(s * n for s, n in classes)
    while classes and shards - taken > 1 and classes[0][0] > total / (shards - taken):
        size, n = classes[0]
        alone.append((taken, 1))
        taken, total = taken + 1, total - size
        classes[0] = (size, n - 1)
        if n == 1:
            classes.pop(0)
            alone.append(None)
    left = shards - taken
    low = max(total / left, classes[0][0] if classes else 0)
    high, best = low, None
    while best is None:
        high *= 1.02
        best = pack(classes, high, left)
    for _ in range(16):
        middle = (low + high) / 2
        found = pack(classes, middle, left)
        low, high, best = (low, middle, found) if found is not None else (middle, high, best)
    rest = [[(s + taken, n) for s, n in runs] for runs in best]
    first: list[list] = [[]]
    for run in alone:
        first.append([]) if run is None else first[-1].append(run)
    return [*first[:-1], first[-1] + rest[0], *rest[1:]] if rest else first[:-1]


def shard_documents(
    docs: DataFrame, *, shards: int | None = None, capacity: int | None = None,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Assign every document to a shard: ``shards`` of near equal bytes, or
    as few as possible of ``capacity`` bytes.

    Returns (id, size, text_crc32, shard, slot), one row per input row.
    size is the UTF-8 length plus one; NULL and empty texts are one group
    of size 1. slot counts from 0 within the shard. Repeated ids are
    separate rows. A single group larger than the capacity has its own
    shard. An empty table gives no rows.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ))
    low_bits = "greatest(0, length(bin(weight)) - 12)"
    groups = stored(
        rows.groupBy(*KEY).agg(F.sum("size").alias("weight"))
        .withColumn("class", F.expr(f"shiftleft(shiftright(weight, {low_bits}), {low_bits})"))
    )
    found = groups.groupBy("class").agg(F.count("*").alias("n"), F.avg("weight").alias("mean"), F.max("weight").alias("largest")).collect()
    found.sort(key=lambda r: -r["class"])
    # Every group counts as the largest of its class, so that no shard is overfull.
    classes = [(r["mean"] if shards else r["largest"], r["n"]) for r in found]
    runs = pack_evenly(classes, shards) if shards else pack(classes, capacity)
    plan = []
    for r, own in zip(found, runs):
        at = 0
        for shard, n in own:
            plan.append((r["class"], at, at + n, shard))
            at += n
    plan = docs.sparkSession.createDataFrame(plan, "class long, first long, after long, shard int")
    placed = stored(
        numbered(groups, "class", "rank").join(plan, "class")
        .where("rank >= first and rank < after").select(*KEY, "shard")
    )
    out = stored(rows.join(placed, KEY).select("doc_id", "size", "text_crc32", "shard"))
    return numbered(out, "shard", "slot")
