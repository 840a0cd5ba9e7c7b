"""Removal of passages that occur more than once in a corpus.

Seed and extend: each document is winnowed to anchors (the smallest of
every few hashes of ``GRAM`` words), and anchors that occur at least twice
are the seeds. Every window of the threshold length holds exactly one
anchor, and equal windows hold it in the same place, so only windows
around seeds can repeat. Their hashes, joined over all documents, extend
the seeds in both directions; overlapping windows make up the maximal
repeats, whose words go.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import bitmap, in_bitmap
from clickmart.llm.text import column_bytes, hash_runs, pieces, rightmost_minima, text_words, word_bounds

SEED_BITS = 24


def _anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, and for each window the gram that anchors it."""
    gram = max(1, length * 2 // 7)
    grams = hash_runs(words, gram)
    return grams, rightmost_minima(grams, length - gram + 1)


def _anchor_counts(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in pieces(batch.column(0)):
                found = []
                for words in text_words(part):
                    if len(words) >= length:
                        grams, at = _anchors(words, length)
                        found.append(grams[np.unique(at)])
                if found:
                    anchor, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return run


def _seeded_windows(length: int, seeds):
    """(window, key, start, sure) of every window around a seed.

    Windows that repeat among a few hundred texts are sure already. They
    are dealt out by place instead of hash, and one row without a key
    stands for them, so a passage found everywhere gives no hot group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, part in pieces(batch.column(1)):
                keys, starts, windows = [], [], []
                for i, words in enumerate(text_words(part), first):
                    if len(words) < length:
                        continue
                    grams, at = _anchors(words, length)
                    start = np.flatnonzero(in_bitmap(seeds.value, grams.view(np.int64))[at])
                    if len(start):
                        keys.append(np.full(len(start), ids[i]))
                        starts.append(start.astype(np.int32))
                        windows.append(hash_runs(words, length)[start].view(np.int64))
                if not keys:
                    continue
                key, start, window = map(np.concatenate, (keys, starts, windows))
                values, place, n = np.unique(window, return_inverse=True, return_counts=True)
                sure, known = n[place] > 1, values[n > 1]
                window = np.where(sure, key + start, window)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([window, known])),
                    pa.array(np.concatenate([key, known]), mask=np.arange(len(key) + len(known)) >= len(key)),
                    pa.array(np.concatenate([start, np.zeros(len(known), np.int32)])),
                    pa.array(np.concatenate([sure, np.zeros(len(known), bool)])),
                ], ["window", "key", "start", "sure"])

    return run


def _repeated(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, start) of the windows that are sure or equal to a neighbour, from
    unsure rows sorted by window. The last row waits for the batch after it."""
    held, equal = None, False  # the waiting row, and whether it equals the one before it
    for batch in itertools.chain(batches, [None]):
        if batch is not None and not batch.num_rows:
            continue
        waiting = [b for b in (held, batch) if b is not None]
        if not waiting:
            return
        rows = pa.Table.from_batches(waiting).combine_chunks()
        window = rows["window"].to_numpy()
        same = np.concatenate([[equal], window[1:] == window[:-1], [False]])
        take = (same[:-1] | same[1:] | rows["sure"].to_numpy()) & rows["key"].is_valid().to_numpy()
        if batch is not None:
            take[-1] = False
            held, equal = rows.slice(len(rows) - 1).to_batches()[0], bool(same[-2])
        yield from rows.select(["key", "start"]).filter(pa.array(take)).to_batches()


def _cut(length: int, joined: bool):
    """Take the words of the given windows out of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column(1)
            for first, part in pieces(batch.column(0)):
                texts, totals, removed = [], [], []
                data, offsets = column_bytes(part)
                starts, ends, bounds = word_bounds(data, offsets)
                data = data.tobytes()
                for i in range(len(part)):
                    text = data[offsets[i] : offsets[i + 1]]
                    a, b = bounds[i], bounds[i + 1]
                    at = windows[first + i]
                    gone = np.zeros(b - a + 1, np.int32)
                    if at.is_valid:
                        at = at.values.to_numpy()
                        np.add.at(gone, at, 1)
                        np.add.at(gone, at + length, -1)
                    gone = np.cumsum(gone[:-1]) > 0
                    totals.append(b - a)
                    removed.append(int(gone.sum()))
                    if joined:
                        text = b" ".join(itertools.compress(text.split(), (~gone).tolist()))
                    elif removed[-1]:
                        edge = np.flatnonzero(np.diff(gone, prepend=False, append=False))
                        keep, last = [], 0
                        for x, y in edge.reshape(-1, 2):  # words x to y go, with the space after them
                            keep.append(text[last : starts[a + x] - offsets[i]])
                            last = starts[a + y] - offsets[i] if a + y < b else len(text)
                        text = b"".join([*keep, text[last:]])
                    texts.append(text)
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(first, len(part)) for c in batch.columns[2:]), pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                ], [*batch.schema.names[2:], "text", "n_words", "n_removed"])

    return run


def remove_repeats(
    docs: DataFrame, *, words: int = 50, join_words: bool = False, text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Remove every word that lies in a run of ``words`` words which also
    starts somewhere else, in the same document or another.

    Words are compared as they are. Returns the ``keep`` columns, text,
    n_words and n_removed, one row per input row. What stays keeps its
    spacing, or is joined by single spaces with ``join_words``. A NULL
    text becomes ''. Repeated rows are copies, so their long runs go too.
    All occurrences go, the first one included.
    """
    rows = docs.select(F.xxhash64(*keep, text_col).alias("_key"), F.col(text_col).alias("_text"), *keep)
    counts = rows.select("_text").mapInArrow(_anchor_counts(words), "anchor long, n long")
    repeated = counts.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    seeds = docs.sparkSession.sparkContext.broadcast(bitmap(repeated, "anchor", SEED_BITS))
    windows = rows.select("_key", "_text").mapInArrow(
        _seeded_windows(words, seeds), "window long, key long, start int, sure boolean"
    )
    found = (
        windows.repartition("window").sortWithinPartitions("sure", "window")
        .mapInArrow(_repeated, "key long, start int").groupBy(F.col("key").alias("_row")).agg(F.collect_list("start").alias("_windows"))
    )
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return (
        rows.join(found.hint("shuffle_hash"), F.col("_key") == F.col("_row"), "left")
        .select("_text", "_windows", *keep)
        .mapInArrow(_cut(words, join_words), f"{fields}, text string, n_words long, n_removed long")
    )
