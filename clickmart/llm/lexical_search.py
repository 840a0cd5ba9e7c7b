"""The best-matching documents of many queries at once, by dual-tree search.

Queries (items) and documents are both arranged in trees whose nodes hold,
for every term, the greatest value found below them. The product of an item
node and a document node is then at least the score of any item and
document below the two. Where it is less than the weakest kth score that
the items have so far, the whole batch of pairs is left out, which never
changes the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm import text
from clickmart.llm.flow import stored

LEAF, FAN = 32, 8
NO_ID = np.iinfo(np.int64).max  # stands for a NULL doc_id, after all others


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, and the offsets of each text's."""
    data, offsets = text.column_bytes(column)
    starts, ends, bounds = text.word_bounds(data, offsets, text.NOT_IN_TERMS)
    return text.hash_spans(data, starts, ends, fold=True), bounds


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), pa.array(values, pa.int32()))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document its number of terms, and which of the sorted
    ``vocabulary`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for batch in batches:
            for at, part in text.pieces(batch["text"]):
                hashes, bounds = _terms(part)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.searchsorted(bounds, known, "right") - 1
                pairs, times = np.unique(doc * len(vocabulary) + place[known], return_counts=True)
                held = np.bincount(pairs // len(vocabulary), minlength=len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, len(part)), pa.array(np.diff(bounds)), _lists(pairs % len(vocabulary), held), _lists(times, held)],
                    ["doc_id", "n", "terms", "times"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


class ItemTree:
    """Items with similar weightiest terms share nodes. ``levels[0]`` has one
    node per item; each node is a set of terms, as items weigh a term alike."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray):
        self.order = sorted(range(len(items)), key=lambda i: tuple(items[i][np.argsort(-weights[items[i]], kind="stable")][:3]))
        nodes = [items[i] for i in self.order]
        self.levels = [nodes]
        while len(nodes) > 1:
            nodes = [np.unique(np.concatenate(nodes[i : i + FAN])) for i in range(0, len(nodes), FAN)]
            self.levels.append(nodes)

    def products(self, level: int, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each row of ``values`` (one column per term), its sum over the
        terms of each node."""
        sets = [self.levels[level][i] for i in nodes]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
        return np.add.reduceat(values[:, np.concatenate(sets)], starts, axis=1)


class Search:
    """The best ``k`` documents per item among those added so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int):
        self.tree, self.weights, self.k = ItemTree(items, weights), weights, k
        self.scores = np.zeros((len(items), k))
        self.docs = np.full((len(items), k), NO_ID)
        self.compared = 0

    def weakest(self, level: int) -> np.ndarray:
        """The weakest kth score of the items below each node of a level."""
        kth = self.scores[:, -1]
        return np.minimum.reduceat(kth, np.arange(0, len(kth), FAN**level))

    def add(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray) -> None:
        """Search documents ``ids``; ``impact`` is what each unit of a term's
        weight earns them, for pairs of document and term sorted by document."""
        value = impact * self.weights[term]
        # Documents with the same weightiest term become neighbours.
        best = np.zeros(len(ids))
        np.maximum.at(best, doc, value)
        top = np.full(len(ids), -1)
        top[doc[value == best[doc]]] = term[value == best[doc]]
        order = np.lexsort((-best, top))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        by_place = np.argsort(place[doc], kind="stable")
        self.ids, self.row, self.term, self.value = ids[order], place[doc][by_place], term[by_place], value[by_place]
        maxima = np.zeros((-(-len(ids) // LEAF), len(self.weights)))
        np.maximum.at(maxima, (self.row // LEAF, self.term), self.value)
        levels = [maxima]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
        top_items = len(self.tree.levels) - 1
        self._visit(levels, len(levels) - 1, np.array([0]), top_items, np.arange(len(self.tree.levels[top_items])))

    def _visit(self, levels: list[np.ndarray], at: int, nodes: np.ndarray, level: int, items: np.ndarray) -> None:
        """Go down both trees from document ``nodes`` and ``items`` nodes."""
        bounds = self.tree.products(level, items, levels[at][nodes])
        for n in np.argsort(-bounds.max(axis=1), kind="stable"):  # promising ones first, as they raise the kth scores
            left = items[(bounds[n] > 0) & (bounds[n] >= self.weakest(level)[items])]
            if not len(left):
                continue
            if level:
                below = (left[:, None] * FAN + np.arange(FAN)).ravel()
                left = below[below < len(self.tree.levels[level - 1])]
            if at:
                first = nodes[n] * FAN
                self._visit(levels, at - 1, np.arange(first, min(first + FAN, len(levels[at - 1]))), max(level - 1, 0), left)
            elif level:
                self._visit(levels, 0, nodes[n : n + 1], level - 1, left)
            else:
                self._compare(nodes[n], left)

    def _compare(self, leaf: int, items: np.ndarray) -> None:
        a, b = np.searchsorted(self.row, [leaf * LEAF, (leaf + 1) * LEAF])
        ids = self.ids[leaf * LEAF : (leaf + 1) * LEAF]
        values = np.zeros((len(ids), len(self.weights)))
        values[self.row[a:b] - leaf * LEAF, self.term[a:b]] = self.value[a:b]
        scores = self.tree.products(0, items, values).T
        self.compared += scores.size
        better = ((scores > 0) & (scores >= self.scores[items, -1:])).any(axis=1)
        items, scores = items[better], scores[better]
        if len(items):
            scores = np.hstack([self.scores[items], scores])
            docs = np.hstack([self.docs[items], np.broadcast_to(ids, (len(items), len(ids)))])
            order = np.lexsort((docs, -scores), axis=1)[:, : self.k]
            self.scores[items] = np.take_along_axis(scores, order, axis=1)
            self.docs[items] = np.take_along_axis(docs, order, axis=1)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, document, score) of all documents found."""
        item, place = np.nonzero(self.scores > 0)
        return np.array(self.tree.order)[item], self.docs[item, place], self.scores[item, place]


def _best(shared, k: int, documents: int, total: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(*shared.value, k)
        for batch in batches:
            lists, times = batch["terms"], batch["times"].flatten().to_numpy().astype(np.int64)
            doc = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            if len(doc):
                m = 10 + 90 * batch["n"].to_numpy() * documents // total
                impact = 1_000_000_000 * times // (1000 * times + 8 * m[doc])
                search.add(batch["doc_id"].fill_null(NO_ID).to_numpy(), doc, lists.flatten().to_numpy(), impact)
        item, found, score = search.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int32()), pa.array(found, mask=found == NO_ID), pa.array(score.astype(np.int64))], ["item", "doc_id", "score"]
        )

    return run


def _search_block(docs: DataFrame, texts: pa.Array, k: int) -> DataFrame:
    """The best documents of each text, per task: (item, doc_id, score)."""
    hashes, bounds = _terms(texts)
    vocabulary = np.unique(hashes)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item int, doc_id long, score long")
    items = [np.unique(np.searchsorted(vocabulary, hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]
    searched = [i for i, terms in enumerate(items) if len(terms)]
    counts = stored(term_counts(docs, vocabulary))
    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    # One row per term of the items.
    for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in held], np.float64)
    shared = docs.sparkSession.sparkContext.broadcast(([items[i] for i in searched], weights))
    found = counts.mapInArrow(_best(shared, k, documents, max(total, 1)), "item int, doc_id long, score long")
    number = F.element_at(F.lit(searched), F.col("item") + 1).cast("int")
    return found.withColumn("item", number)


def best_documents(docs: DataFrame, items: DataFrame, *, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` documents that score highest for each item.

    ``docs`` has doc_id and text, ``items`` item_id and text. Terms are runs
    of ASCII letters and digits and of all characters beyond ASCII, with A-Z
    lower-cased. A term weighs more the fewer documents hold it; further
    occurrences in a document add ever less, and less in long documents.
    Scores are whole numbers. Returns (item_id, rank, doc_id, score), equal
    scores by doc_id, NULL last. Documents that share no term with an item
    are not returned; NULL texts have no terms. Repeated items are answered
    each, repeated documents found each.

    Different item texts are searched in blocks of about ``block``; each
    block reads all documents, and only the terms of its items are kept of
    them.
    """
    spark = docs.sparkSession
    texts = items.select("text").where("text is not null").distinct()
    blocks = max(1, -(-texts.count() // block))
    dealt = stored(texts.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))))
    out = spark.createDataFrame([], "text string, rank int, doc_id long, score long")
    for b in range(blocks):
        chosen = dealt.where(F.col("block") == b).select("text").toArrow()
        found = _search_block(docs, chosen["text"].combine_chunks(), k)
        place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
        named = spark.createDataFrame(chosen.append_column("item", pa.array(range(len(chosen)), pa.int32())))
        out = out.union(ranked.join(named, "item").select("text", "rank", "doc_id", "score"))
    return items.select("item_id", "text").join(out, "text").select("item_id", "rank", "doc_id", "score")
