"""Language-model scores of texts by Katz back-off.

The probability of a token is its discounted count after the words before
it. Where it was never seen after them, it is its probability after one word
less, times a weight that makes the probabilities after the longer history
add up to exactly one.

The model lives in tables partitioned by gram hash and is never gathered in
one place. Texts are tokenized in blocks. A block asks for each of its
different grams once, so a gram that is everywhere costs one value per
block:

1. ``_totals`` adds up the counts of every gram over all blocks and returns
   them to the blocks that hold it;
2. each block scores its tokens as far as counts allow. One block per gram
   also reports what the gram takes away from the mass of its history;
3. ``_weights`` adds up these reports to the back-off weights that blocks
   asked for, and the blocks finish their scores.

The weights need no recursion over tables: a gram that was seen was seen
after every shorter history too, so its lower probability is a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm import text
from clickmart.llm.flow import groups, stored

BLOCK_TOKENS = 2_000_000
BUCKET_GRAMS = 2_000_000
START, END = np.uint64(1), np.uint64(2)
MULTIPLIER = np.uint64(0xD1B54A32D192ED03)
TURNS = 5  # counts up to this one get their Good-Turing estimate

BLOCK = "block long, docs array<long>, lengths array<int>, train binary, ids binary, words binary"
GRAMS = "block long, bucket int, keys binary, counts binary"
TOTALS = "block long, bucket int, totals binary, tally array<long>"
HISTORIES = "block long, bucket int, keys binary, taken binary, asked binary"
PARTIAL = "docs array<long>, known binary, tokens binary, base binary, score binary, doc binary, history binary, count binary"


def _rows(names: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32())}
    fields = [f.split() for f in names.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole texts as numbers of words, about BLOCK_TOKENS to a row."""
    number = TaskContext.get().partitionId() << 32
    held: list[tuple] = []

    def row() -> pa.RecordBatch:
        nonlocal number
        docs, train, words = zip(*held)
        different, ids, times = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
        frequent = np.argsort(-times, kind="stable")  # small numbers for common words
        place = np.empty(len(frequent), np.int32)
        place[frequent] = np.arange(len(frequent))
        number += 1
        return _rows(BLOCK, [(
            number - 1, list(docs), [len(w) for w in words], np.array(train).tobytes(), place[ids].tobytes(), different[frequent].tobytes()
        )])

    tokens = 0
    for batch in batches:
        for at, part in text.pieces(batch["text"]):
            ids, train = (batch[c].slice(at, len(part)).to_pylist() for c in ("doc_id", "train"))
            for doc, learn, words in zip(ids, train, text.text_words(part, fold=True)):
                held.append((doc, learn, np.concatenate([[START], words, [END]])))
                tokens += len(words) + 2
            if tokens >= BLOCK_TOKENS:
                yield row()
                held, tokens = [], 0
    if held:
        yield row()


class Grams:
    """The different grams of a block, by length. ``at[j]`` gives each
    token's gram of j + 1 words, or -1 where the text is too short."""

    def __init__(self, row: dict, order: int):
        ids, words = np.frombuffer(row["ids"], np.int32), np.frombuffer(row["words"], np.uint64)
        lengths = np.array(row["lengths"])
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.token = place > 0
        learn = np.frombuffer(row["train"], bool)[self.doc]
        word = words[ids]
        gram = word
        self.keys, self.at, self.first, self.counts = [], [], [], []
        for j in range(order):
            if j:
                gram = np.concatenate([[START], text.mix(gram[:-1] * MULTIPLIER + word[1:])])
            whole = np.flatnonzero(place >= j)
            keys, first, inverse = np.unique(gram[whole], return_index=True, return_inverse=True)
            at = np.full(len(ids), -1)
            at[whole] = inverse
            self.keys.append(keys)
            self.at.append(at)
            self.first.append(whole[first])
            self.counts.append(np.bincount(inverse[learn[whole]], minlength=len(keys)))


def _slices(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The bucket of each run of sorted keys."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        yield b, slice(cuts[b], cuts[b + 1])


def _emit_grams(order: int, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                grams = Grams(row, order)
                yield _rows(GRAMS, [
                    (row["block"], j * buckets + b, grams.keys[j][s].tobytes(), grams.counts[j][s].astype(np.int32).tobytes())
                    for j in range(order) for b, s in _slices(grams.keys[j], buckets)
                ])

    return run


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The count of each gram over all blocks, returned to every block that
    has it as twice the count, plus one for the one block that reports it.
    The tally holds the number of grams by count (the last: all larger), and
    the sum of counts; the start of a text is no gram of its own there."""
    for group in groups(batches, ["bucket"]):
        keys, counts = _joined(group["keys"], np.uint64), _joined(group["counts"], np.int32)
        different, inverse = np.unique(keys, return_inverse=True)
        totals = np.bincount(inverse, counts, len(different)).astype(np.int64)
        learnt = np.flatnonzero(counts)
        _, first = np.unique(inverse[learnt], return_index=True)
        reply = totals[inverse] * 2
        reply[learnt[first]] += 1
        real = totals[(totals > 0) & (different != START)]
        tally = [*np.bincount(np.minimum(real, TURNS + 2), minlength=TURNS + 3).tolist(), int(real.sum())]
        ends = np.cumsum([len(k) // 8 for k in group["keys"].to_pylist()])
        yield _rows(TOTALS, [
            (block, bucket, part.tobytes(), tally if i == 0 else None)
            for i, (block, bucket, part) in enumerate(zip(group["block"].to_pylist(), group["bucket"].to_pylist(), np.split(reply, ends[:-1])))
        ])


class Discount:
    """What is left of a count. Counts of up to TURNS get their Good-Turing
    estimate, as far as the counts of counts support one; larger ones lose
    as much as the last of these. Every count loses something, so each
    history has mass left for tokens never seen after it."""

    def __init__(self, tally: list[int]):
        left = [0.0]
        for r in range(1, TURNS + 1):
            estimate = (r + 1) * tally[r + 1] / tally[r] if tally[r] else 0
            if not left[-1] < estimate < r:
                break
            left.append(estimate)
        self.left = np.array(left)
        self.lost = len(left) - 1 - left[-1] if len(left) > 1 else 0.5
        self.different, self.total = sum(tally[1:-1]), tally[-1]
        few = sum(n * (r - left[r]) for r, n in enumerate(tally[: len(left)]))
        #: Share of all tokens that is left for words never seen.
        self.unseen = (few + self.lost * (self.different - sum(tally[1 : len(left)]))) / self.total if self.total else 1.0

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        last = len(self.left) - 1
        return np.where(counts <= last, self.left[np.minimum(counts, last)], counts - self.lost)


def _score(order: int, buckets: int, discounts: list[Discount]):
    """Score every text as far as counts allow, and report and ask for the
    mass of histories."""
    words = discounts[0]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["block"]):
            rows = group.sort_by("bucket")
            row = rows.slice(0, 1).to_pylist()[0]
            grams = Grams(row, order)
            replies = np.split(_joined(rows["totals"].slice(1), np.int64), np.cumsum([len(k) for k in grams.keys])[:-1])
            counts, reports = [r >> 1 for r in replies], [(r & 1).astype(bool) for r in replies]
            # Probability of each gram's last word after the others, if seen.
            chance = [np.where(counts[0] > 0, words(counts[0]) / max(words.total, 1), words.unseen)]
            out = []
            need_doc, need_history, need_count = [], [], []
            token = np.flatnonzero(grams.token)
            score = chance[0][grams.at[0][token]]
            for j in range(1, order):
                history = grams.at[j - 1][grams.first[j] - 1]
                left = discounts[j](counts[j])
                chance.append(left / np.maximum(counts[j - 1][history], 1))
                # The mass that each gram takes from its history, and from the shorter one.
                mine = np.flatnonzero(reports[j])
                size = len(grams.keys[j - 1])
                lower = chance[j - 1][grams.at[j - 1][grams.first[j]]]
                taken = np.stack([np.bincount(history[mine], x[mine], size) for x in (left, lower)], axis=1)
                at = grams.at[j][token]
                seen = (at >= 0) & (counts[j][at] > 0)
                score = np.where(seen, chance[j][at], score)
                before = grams.at[j - 1][token - 1]
                back = np.flatnonzero((at >= 0) & ~seen & (counts[j - 1][before] > 0))
                asked = np.zeros(size, bool)
                asked[before[back]] = True
                sent = np.flatnonzero(asked | (np.bincount(history[mine], minlength=size) > 0))
                number = np.cumsum(asked) - 1 + sum(len(c) for c in need_count)
                need_doc.append(grams.doc[token[back]])
                need_history.append(number[before[back]])
                need_count.append(counts[j - 1][asked])
                out += [
                    (row["block"], (j - 1) * buckets + b, grams.keys[j - 1][sent[s]].tobytes(), taken[sent[s]].tobytes(), asked[sent[s]].tobytes())
                    + (None,) * 8
                    for b, s in _slices(grams.keys[j - 1][sent], buckets)
                ]
            doc, n = grams.doc[token], len(row["docs"])
            count = counts[0][grams.at[0][token]]
            base = np.log10((count + 0.5) / (words.total + 0.5 * (words.different + 1)))
            per_doc = [
                np.bincount(doc, count > 0, n), np.bincount(doc, minlength=n).astype(float), np.bincount(doc, base, n), np.bincount(doc, np.log10(score), n)
            ]
            needs = [np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int32).tobytes() for x in (need_doc, need_history)]
            counted = np.concatenate([np.zeros(0, np.int64), *need_count]).tobytes()
            out.append((row["block"], -1, None, None, None, row["docs"], *(x.tobytes() for x in per_doc), *needs, counted))
            yield _rows(f"{HISTORIES}, {PARTIAL}", out)

    return run


def _weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the grams seen after each history take from its mass and from
    that of the shorter history, returned to the blocks that asked."""
    for group in groups(batches, ["bucket"]):
        group = group.sort_by("block")  # sums in one order, whatever came first
        keys, taken, asked = (_joined(group[c], kind) for c, kind in (("keys", np.uint64), ("taken", np.float64), ("asked", bool)))
        different, inverse = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(inverse, x, len(different)) for x in taken.reshape(-1, 2).T], axis=1)[inverse]
        ends = np.cumsum([len(k) // 8 for k in group["keys"].to_pylist()])[:-1]
        yield _rows("block long, bucket int, sums binary", [
            (block, bucket, part[ask].tobytes())
            for block, bucket, part, ask in zip(group["block"].to_pylist(), group["bucket"].to_pylist(), np.split(sums, ends), np.split(asked, ends))
        ])


def _finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups(batches, ["block"]):
        rows = group.sort_by("bucket")
        row = rows.slice(0, 1).to_pylist()[0]
        known, tokens, base, score = (np.frombuffer(row[c]) for c in ("known", "tokens", "base", "score"))
        doc, history = np.frombuffer(row["doc"], np.int32), np.frombuffer(row["history"], np.int32)
        taken, lower = _joined(rows["sums"].slice(1), np.float64).reshape(-1, 2).T
        weight = np.log10((1 - taken / np.frombuffer(row["count"], np.int64)) / (1 - lower))
        score = score + np.bincount(doc, weight[history], len(score))
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["docs"], pa.int64()), pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )


def score_texts(docs: DataFrame, train, *, order: int = 2) -> DataFrame:
    """The log10 probability of every text under a model of up to ``order``
    words, learnt from the texts for which the column ``train`` holds.

    ``docs`` has doc_id and text. Tokens are words between white space with
    A-Z lower-cased, and one end per text, so a NULL or empty text is one
    token. All words never learnt share one class. Returns doc_id, n_tokens,
    n_known (tokens that were learnt), base_score (word frequencies alone,
    with half a count added), score and train_tokens (all learnt tokens).
    Repeated rows are learnt and scored each. With nothing to learn from,
    every score is 0.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(train, F.lit(False)).alias("train"))
    blocks = stored(rows.mapInArrow(_blocks, BLOCK))
    n_blocks, grams = blocks.agg(F.count("*"), F.coalesce(F.sum(F.length("ids") / 4), F.lit(0))).first()
    parts, buckets = max(1, n_blocks), max(1, -(-int(grams) // BUCKET_GRAMS))

    def dealt(df: DataFrame, by: str, n: int) -> DataFrame:
        return df.repartition(n, by).sortWithinPartitions(by, "bucket" if by == "block" else "block")

    totals = stored(dealt(blocks.mapInArrow(_emit_grams(order, buckets), GRAMS), "bucket", order * buckets).mapInArrow(_totals, TOTALS))
    tally = [[0] * (TURNS + 4) for _ in range(order)]
    length = F.expr(f"bucket div {buckets}").alias("length")
    # A few numbers per gram length.
    for r in totals.select(length, F.posexplode("tally").alias("at", "n")).groupBy("length", "at").agg(F.sum("n").alias("n")).collect():
        tally[r["length"]][r["at"]] = r["n"]
    discounts = [Discount(t) for t in tally]

    asked = blocks.withColumn("bucket", F.lit(-1)).unionByName(totals.drop("tally"), allowMissingColumns=True)
    scored = stored(dealt(asked, "block", parts).mapInArrow(_score(order, buckets, discounts), f"{HISTORIES}, {PARTIAL}"))
    histories = scored.where("bucket >= 0").select("block", "bucket", "keys", "taken", "asked")
    weights = dealt(histories, "bucket", max(1, order - 1) * buckets).mapInArrow(_weights, "block long, bucket int, sums binary")
    partial = scored.where("bucket = -1").drop("keys", "taken", "asked")
    done = dealt(partial.unionByName(weights, allowMissingColumns=True), "block", parts).mapInArrow(
        _finish, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
    return done.withColumn("train_tokens", F.lit(discounts[0].total).cast("long"))
