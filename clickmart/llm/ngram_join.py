"""Near duplicates by a set-similarity join on word n-grams.

Two documents link when the Jaccard similarity of their shingle sets
reaches a threshold. The join follows the prefix-filter family:

1. Shingles are put in one global order, rare ones first. Linked sets
   must share a shingle among the first few of each (the prefix).
2. Prefix shingles are posted and grouped. Pairs from one posting list
   pass a length filter. They must then share so many prefix shingles that
   the rest of the sets can make up the overlap; documents that only have a
   passage in common mostly do not.
3. Pairs pass a suffix filter: the sets are cut into ranges of the hash
   space, and the differences in size per range bound the overlap.
4. What is left forms candidate clusters. Each pair of a cluster is
   verified once, exactly, in blocks of ``BLOCK`` documents, and a block
   reports a spanning forest of its links instead of all of them.

Documents with equal shingle sets are one node throughout, so a group of
copies costs as much as one document. Posting lists of over ``LIST``
documents are compared apart: the filters of size and range counts choose the
pairs, and a spanning forest of these stands for all of them. So documents
that only have a common passage do not end up in one large cluster, and a
list leaves no more pairs than it has documents; nothing is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import bitmap, components, groups, in_bitmap, stored
from clickmart.llm.text import pieces, shingles, text_words

COUNTER_BITS = 22  # counters of the rarity sketch; 4 MB where it is used
SLICES = 256
RANGES = 64
LIST = 32
LIST_BLOCK = 4096  # documents of a long list that are compared with as many others at a time
BLOCK = 512


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, part in pieces(column):
        for hashes in text_words(part, fold=True):
            yield shingles(hashes, words)


def set_key(shingle_set: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingle_set.tobytes(), digest_size=8).digest(), "little", signed=True)


def least_overlap(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Smallest overlap at which sets of sizes n and m reach the threshold."""
    return -((-percent * (n + m)) // (100 + percent))


def prefix_length(n, percent: int):
    """How many of n shingles, rare ones first, a linked set must meet."""
    return n + (-percent * n // 100) + 1


def least_shared(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Smallest number of common prefix shingles of linked sets of sizes n and m.

    All shingles that both have up to the end of the prefix that ends first
    are in both prefixes; beyond, that set only has its remaining ones."""
    rest = np.maximum(n - prefix_length(n, percent), m - prefix_length(m, percent))
    return np.maximum(1, least_overlap(n, m, percent) - rest)


def _members(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, row, key, n) per document, and the rarity sketch in slices.
    ``row`` is a hash of the id and the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["doc_id", "row", "key", "n", "slice", "counts"]
        for batch in batches:
            keys, sizes = [], []
            for s in _sets(batch.column(1), words):
                np.add.at(counts, (s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
                keys.append(set_key(s) if len(s) else None)
                sizes.append(len(s))
            none = pa.nulls(len(keys))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names
            )
        if not counts.any():
            return
        none = pa.nulls(SLICES).cast(pa.int64())
        parts = [c.tobytes() for c in np.minimum(counts, 65535).astype("<u2").reshape(SLICES, -1)]
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names
        )

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text"))
    return stored(rows.mapInArrow(run, "doc_id long, row long, key long, n long, slice int, counts binary"))


def _rarity(members: DataFrame) -> np.ndarray:
    """Of each counter, the size class (four per doubling) of its total."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(part, "<u2").astype(np.uint64)
                totals[i] = totals[i] + part if i in totals else part
        for i, t in totals.items():
            level = np.floor(4 * np.log2(t + 1.0)).astype(np.uint8).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([level], pa.binary())], ["slice", "level"])

    found = members.where("slice is not null").select("slice", "counts").repartition("slice")
    levels = dict(found.mapInArrow(run, "slice int, level binary").collect())
    return np.frombuffer(b"".join(levels[i] for i in range(SLICES)) if levels else bytes(1 << COUNTER_BITS), np.uint8)


def _features(docs: DataFrame, words: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """(key, n, prefix, ranges): one row per distinct shingle set."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        for batch in batches:
            rows = []
            for s in _sets(batch.column(0), words):
                n = len(s)
                if not n:
                    continue
                rank = level[(s >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                order = np.argsort(rank, kind="stable")[: prefix_length(n, percent)]  # s is sorted, so ties go by hash
                spread = np.bincount((s >> np.uint64(8) & np.uint64(RANGES - 1)).astype(np.int64), minlength=RANGES)
                rows.append((set_key(s), n, s[order].tobytes(), np.minimum(spread, 65535).astype("<u2").tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                    ["key", "n", "prefix", "ranges"],
                )

    rows = docs.select("text").mapInArrow(run, "key long, n long, prefix binary, ranges binary")
    return stored(rows.dropDuplicates(["key"]))


def _post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, 1000):
            part = batch.slice(i, 1000)
            prefixes = [np.frombuffer(p, np.int64) for p in part.column(2).to_pylist()]
            sizes = [len(p) for p in prefixes]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate(prefixes)),
                pa.array(np.repeat(part.column(0).to_numpy(), sizes)),
                pa.array(np.repeat(part.column(1).to_numpy(), sizes).astype(np.int32)),
            ], ["token", "key", "n"])


def _pair(percent: int):
    """Pairs of documents from posting lists that arrive sorted, with the number
    of lists that must give the pair. A document of a long list is paired with
    the token instead, and has -1 as number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(c).to_numpy() for c in ("token", "key", "n")]
            done = 0 if held is None else len(held[0])
            token, key, n = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            n = n.astype(np.int64)
            rows, out = len(token), []
            # Rows i to i + LIST of one token belong to a long list.
            starts = np.flatnonzero(token[: max(0, rows - LIST)] == token[LIST:])
            long = np.zeros(rows + 1, np.int32)
            np.add.at(long, starts, 1)
            np.add.at(long, starts + LIST + 1, -1)
            long = np.cumsum(long)[:rows] > 0
            out.append((token[long], key[long], np.full(long.sum(), -1, np.int32)))
            for step in range(1, LIST):
                i = np.flatnonzero(token[: max(0, rows - step)] == token[step:])
                if not len(i):
                    break
                i = i[(i + step >= done) & ~long[i]]
                j = i + step
                fits = 100 * n[i] >= percent * n[j]
                i, j = i[fits], j[fits]
                out.append((np.minimum(key[i], key[j]), np.maximum(key[i], key[j]), least_shared(n[i], n[j], percent).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["a", "b", "least"])
            held = [x[-2 * LIST :] for x in (token, key, n)]

    return run


def _pairs(features: DataFrame, percent: int) -> DataFrame:
    """(a, b, least): sets that their prefixes allow to be linked and, with
    ``least`` below 0, the tokens and sets of the long posting lists."""
    posts = features.select("key", "n", "prefix").mapInArrow(_post, "token long, key long, n int")
    return stored(
        posts.repartition("token").sortWithinPartitions("token", "n", "key")
        .mapInArrow(_pair(percent), "a long, b long, least int")
        .groupBy("a", "b").agg(F.min("least").alias("least"), F.count("*").alias("shared"))
        .where("shared >= least").select("a", "b", "least")
    )


def _spreads(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, RANGES).astype(np.int32)


def may_link(n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes n and m with range counts x and y can reach the threshold."""
    apart = np.abs(x - y).sum(1)
    return (n + m - apart) // 2 >= least_overlap(n, m, percent)


def _suffix_filter(percent: int):
    """Keep pairs whose range sizes allow the overlap."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            n, m = batch.column("n").to_numpy(), batch.column("m").to_numpy()
            keep = may_link(n, m, _spreads(batch.column("x")), _spreads(batch.column("y")), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def forest(n: np.ndarray, spread: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spanning forest of the pairs that may be linked, of sets sorted by size."""
    left, edge, out = np.arange(len(n)), [], []
    while len(left):
        if not edge:
            edge, left = [left[0]], left[1:]
        at = edge.pop()
        sizes = n[left]
        low, high = np.searchsorted(sizes, -(-percent * n[at] // 100)), np.searchsorted(sizes, 100 * n[at] // percent, "right")
        near = left[low:high]
        new = near[may_link(n[near], n[at], spread[near], spread[at], percent)]
        if len(new):
            out += [(int(at), int(i)) for i in new]
            edge += new.tolist()
            left = np.setdiff1d(left, new, assume_unique=True)
    return out


def _long_list_pairs(lists: DataFrame, ranges: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs that hold together all sets of a long list that may be linked."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["token", "i", "j"]):
            keys = group.column("key").to_numpy()
            if links := forest(group.column("n").to_numpy(), _spreads(group.column("ranges")), percent):
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(keys[list(a)]), pa.array(keys[list(b)])], ["a", "b"])

    sizes = lists.groupBy("token").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    placed = (
        lists.join(sizes, "token").join(ranges, "key")
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("token", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "key", "n", "ranges")
    )
    return placed.repartition("token", "i", "j").sortWithinPartitions("token", "i", "j", "n", "key").mapInArrow(run, "a long, b long")


def _needed_sets(docs: DataFrame, words: int, keys: DataFrame) -> DataFrame:
    """(key, shingles) of at least the documents whose set is in ``keys``.

    A bitmap of fixed size tells most other documents apart, so their sets
    never leave the task that reads them."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap(keys, "key"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, set()
        for batch in batches:
            rows = []
            for s in _sets(batch.column(0), words):
                key = set_key(s)
                if len(s) and key not in seen and in_bitmap(wanted, np.int64(key)):
                    seen.add(key)
                    rows.append((key, s.tobytes()))
            if rows:
                keys, sets = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], ["key", "shingles"])

    return docs.select("text").mapInArrow(run, "key long, shingles binary")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Exact sizes of all intersections, counted in slices of the shingles."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    column = np.cumsum(count > 1) - 1
    owner, token = owner[shared], column[token[shared]]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    cuts = np.searchsorted(token, np.arange(0, (token[-1] if len(token) else -1) + 1 + width, width))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], token[a:b] - i * width] = 1
        total += has @ has.T
    total = total.astype(np.int64)
    np.fill_diagonal(total, [len(s) for s in sets])
    return total


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """(first of its component, other) for a symmetric matrix of links."""
    left, out = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if not left[root]:
            continue
        left[root], edge = False, [root]
        while len(edge):
            new = np.flatnonzero(linked[edge].any(0) & left)
            left[new] = False
            out += [(root, int(i)) for i in new]
            edge = new
    return out


def _verify(percent: int):
    """Links among the documents of each block pair, as spanning forests."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["cluster", "i", "j"]):
            keys = group.column("key").to_numpy()
            block = group.column("block").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            if len(sets) < 2:
                continue
            n = np.array([len(s) for s in sets])
            both = overlaps(sets)
            linked = 100 * both >= percent * (n[:, None] + n - both)
            if group.column("i")[0] != group.column("j")[0]:
                linked &= block[:, None] != block
            if links := spanning_links(linked):
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(keys[list(a)]), pa.array(keys[list(b)])], ["a", "b"])

    return run


def _linked(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, row, n, first) per document (doc_id, text); first has the
    smallest doc_id of the group and the row that it belongs to, and is NULL
    for documents without words."""
    found = _members(docs, words)
    members = found.where("slice is null").select("doc_id", "row", "key", "n")
    features = _features(docs, words, percent, _rarity(found))
    ranges = features.select("key", "n", "ranges")
    pairs = _pairs(features, percent)
    lists = pairs.where("least < 0").select(F.col("a").alias("token"), F.col("b").alias("key"))
    candidates = (
        pairs.where("least > 0").join(ranges.toDF("a", "n", "x"), "a").join(ranges.toDF("b", "m", "y"), "b")
        .select("a", "b", "n", "m", "x", "y").mapInArrow(_suffix_filter(percent), "a long, b long")
    )
    candidates = candidates.union(_long_list_pairs(lists, ranges, percent))
    clusters = stored(components(candidates).toDF("key", "cluster"))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = stored(clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")))
    blocks = (
        _needed_sets(docs, words, placed).join(placed.hint("shuffle_hash"), "key").dropDuplicates(["key"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "key", "shingles")
    )
    links = (
        blocks.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "key")
        .mapInArrow(_verify(percent), "a long, b long")
    )
    joined = components(links).toDF("key", "root")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    least = members.where("key is not null").groupBy("key").agg(F.min(place).alias("least"))
    least = stored(least.join(joined, "key", "left").withColumn("root", F.coalesce("root", "key")))
    group = least.groupBy("root").agg(F.min("least").alias("first"))
    named = stored(least.join(group, "root").select("key", "first"))
    return members.join(named, "key", "left").select("doc_id", "row", "n", "first")


def link_documents(
    docs: DataFrame, *, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose ``words``-word shingle sets have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Words are lower-cased (A-Z). A text of fewer words is one shingle. A
    NULL text or one without words has no shingles and links with nothing.
    Returns (doc_id, n_shingles, component_id), one row per input row;
    component_id is the smallest doc_id of the group. Repeated rows are
    copies of each other. Shingles and sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return _linked(docs, words, percent).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id")
    )


def drop_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group that ``link_documents`` finds: the one
    with the smallest doc_id, once. Documents without words all stay.

    Rows are told apart by doc_id and text, so an id may have several texts.
    """
    found = _linked(docs.select("doc_id", "text"), words, percent).where("first is not null")
    marked = stored(
        found.groupBy("row").agg(F.max(F.col("row") != F.col("first.row")).alias("gone"), F.count("*").alias("copies"))
        .where("gone or copies > 1").select(F.col("row").alias("_row"), "gone")
    )
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    left = rows.join(marked.hint("shuffle_hash"), "_row", "left_anti")
    repeated = marked.where("not gone")
    if not repeated.isEmpty():
        left = left.unionByName(rows.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.select(*docs.columns)
