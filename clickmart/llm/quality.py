"""Quality selection by importance resampling.

Two bag-of-n-grams models over hashed features are fitted: one of target
text (documents labelled as good) and one of all raw text. A document's
importance is the ratio of its likelihoods under the two. Adding Gumbel
noise to the log ratios and keeping the largest k draws k documents
without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.flow import stored
from clickmart.llm.text import column_bytes, hash_runs, hash_spans, mix, pieces

BUCKETS = 1 << 16
# Every document weighs as if it had so many n-grams, or long ones would decide alone. At this length,
# good documents differ about as much as the noise of two draws; far above it, noise would decide nothing.
LENGTH = 50
_KIND = np.full(256, 2, np.uint8)  # 0 white space, 1 word, 2 punctuation
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KIND[[*range(0x30, 0x3A), *range(0x41, 0x5B), 0x5F, *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # log ratio of each hashed n-gram
    threshold: float  # log importance from which documents count as wanted


def _features(column: pa.Array) -> Iterator[np.ndarray]:
    """Buckets of each text's tokens and token pairs. A token is a run of
    word characters or of punctuation; case counts."""
    data, offsets = column_bytes(column)
    kind = _KIND[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    starts, ends = np.flatnonzero(change[:-1] & (kind > 0)), np.flatnonzero(change[1:] & (kind > 0)) + 1
    tokens, bounds = hash_spans(data, starts, ends), np.searchsorted(starts, offsets)
    for a, b in zip(bounds[:-1], bounds[1:]):
        both = np.concatenate([tokens[a:b], hash_runs(tokens[a:b], 2)])
        yield (both & np.uint64(BUCKETS - 1)).astype(np.int64)


def _log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of the models, both smoothed by one count at the size of the
    target text, so that what is too rare to be expected there says little."""
    return np.log(target + 1) - np.log(raw * (target.sum() / raw.sum()) + 1)


def _weigh(weights):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in pieces(batch.column(0)):
                total = [LENGTH * weights.value[f].mean() if len(f) else 0.0 for f in _features(part)]
                rest = [c.slice(first, len(part)) for c in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(total, pa.float64())], [*batch.schema.names[1:], "log_weight"])

    return run


def weigh(docs: DataFrame, model: Model, keep: tuple[str, ...], seed: int = 0) -> DataFrame:
    """The ``keep`` columns with log_weight and the noisy draw of each row."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col("text").alias("_text"), (-F.log(-F.log(chance))).alias("_noise"), *keep)
    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return (
        rows.mapInArrow(_weigh(weights), f"_noise double, {fields}, log_weight double")
        .withColumn("draw", F.col("log_weight") + F.col("_noise")).drop("_noise")
    )


def fit(docs: DataFrame, labels: DataFrame, *, sample: int = 40_000, lost: float = 0.001, margin: float = 1.0) -> Model:
    """Fit both models and the threshold.

    ``labels`` (doc_id, quality 0 or 1) is read up to ``sample`` rows, in
    random order: the good ones of one half make up the target text, and
    the other half sets the threshold, ``margin`` below the importance
    that all but the share ``lost`` of its good documents reach. Counts of
    raw text cover every document. Without good labels every document has
    importance 0 and is wanted.
    """
    rows = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = rows.orderBy(F.xxhash64("doc_id", F.lit(7)), "quality").limit(sample).toArrow()
    ids, good = chosen["doc_id"].to_numpy(), chosen["quality"].to_numpy() == 1
    half = mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(1) == 0
    target, check = np.unique(ids[good & half]), np.unique(ids[good & ~half])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            wanted = np.isin(batch.column(1).to_numpy(zero_copy_only=False), target)
            for first, part in pieces(batch.column(0)):
                for i, f in enumerate(_features(part), first):
                    np.add.at(totals[0], f, 1)
                    if wanted[i]:
                        np.add.at(totals[1], f, 1)
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in totals)], ["bucket", "raw", "target"])

    found = (
        docs.select("text", "doc_id").mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    )
    raw, wanted = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[found["bucket"].to_numpy()], wanted[found["bucket"].to_numpy()] = found["raw"].to_numpy(), found["target"].to_numpy()
    if not wanted.any():
        return Model(np.zeros(BUCKETS), -np.inf)
    model = Model(_log_ratio(wanted, raw), -np.inf)
    if not len(check):
        return model
    some = docs.join(F.broadcast(docs.sparkSession.createDataFrame(pa.table({"doc_id": check}))), "doc_id")
    reached = weigh(some, model, ("doc_id",)).toArrow()["log_weight"].to_numpy()
    return Model(model.weights, float(np.quantile(reached, lost)) - margin if len(reached) else -np.inf)


def kth_largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The k-th largest value, found by narrowing a histogram."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    value = F.col(column)
    while low < high:
        part = rows.where(value.between(low, high))
        bin_of = F.least(F.floor((value - low) / (high - low) * 1000), F.lit(999))
        sizes = part.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for _, n, low, high in sorted(sizes.collect(), reverse=True):
            if k <= n:
                break
            k -= n
        if n <= few:
            values = [v for v, in rows.where(value.between(low, high)).select(column).collect()]
            return sorted(values, reverse=True)[k - 1]
    return low


def select_quality(docs: DataFrame, model: Model, *, keep: tuple[str, ...] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Draw as many documents as reach the model's threshold.

    Returns the ``keep`` columns with log_weight, draw and kept, one row
    per input row. A NULL or empty text has importance 0. Repeated rows
    have equal draws, so they are kept or rejected together.
    """
    drawn = stored(weigh(docs, model, ("doc_id",), seed).select("log_weight", "draw"))
    wanted = drawn.where(F.col("log_weight") >= model.threshold).count()
    cut = kth_largest(drawn, "draw", wanted) if wanted else float("inf")
    return weigh(docs, model, keep, seed).withColumn("kept", F.col("draw") >= cut)
