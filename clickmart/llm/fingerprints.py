"""Winnowed fingerprints of documents.

Every run of ``GRAM`` characters is hashed; of each ``WINDOW`` consecutive
hashes the smallest is kept, the rightmost of equals, with its position.
Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore
always share a hash. Windows may reach over the ends of a text, so those that
begin or end with the same ``GRAM`` characters share one too, however short.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.text import mix, rightmost_minima

GRAM, WINDOW = 8, 16
_MIX = 0x9E3779B97F4A7C15


def winnow(text: str) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes and character positions of the text's fingerprint."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(h):
        return h.astype("<u4"), np.zeros(0, np.int64)
    width = 1
    while width < GRAM and len(h) > width:  # a text shorter than GRAM has shorter grams
        h = h[: len(h) - width] * np.uint64(pow(_MIX, width, 2**64)) + h[width:]
        width *= 2
    h = mix(h) >> np.uint64(32)
    around = np.pad(h, WINDOW - 1, constant_values=2**32)  # above all hashes
    at = np.unique(rightmost_minima(around, WINDOW)) - (WINDOW - 1)
    return h[at].astype("<u4"), at


def encoded(hashes: np.ndarray, at: np.ndarray) -> str:
    """The fingerprint as text: 4 bytes of hash and 1 of distance from the
    position before (at most WINDOW), for each kept hash."""
    out = np.zeros((len(at), 5), np.uint8)
    out[:, :4] = hashes.view(np.uint8).reshape(-1, 4)
    out[:, 4] = np.diff(at, prepend=0)
    return base64.b64encode(out.tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the shared hashes over all hashes, repeats counted; two empty
    fingerprints are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (ua, na), (ub, nb) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, ia, ib = np.intersect1d(ua, ub, assume_unique=True, return_indices=True)
    return float(2 * np.minimum(na[ia], nb[ib]).sum() / (len(a) + len(b)))


def with_next(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Lay documents out so that each is followed by the next one.

    Documents go down by doc_id (NULL last), and the last is followed by
    the first. Returns (bucket, extra, doc_id, text), sorted within each
    partition: the rows of a bucket stand together, and the first document
    of the bucket that follows closes it as an ``extra`` row. Bucket
    borders are quantiles of the ids, so what the driver holds depends on
    the number of buckets only.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = F.coalesce("doc_id", F.lit(-(2**63)))
    ids = rows.select(order.cast("double").alias("id"))
    cuts = sorted(set(ids.approxQuantile("id", [i / buckets for i in range(1, buckets)], 0.2 / buckets)))
    bucket = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= order)) if cuts else F.lit(0)
    tops = dict(rows.select(order.alias("id"), bucket.alias("b")).groupBy("b").agg(F.max("id")).collect())
    used = sorted(tops)
    after = dict(zip(used, [*used[1:], *used[:1]]))  # the bucket that a first document also closes
    lookup = lambda of: F.array(*[F.lit(of.get(b)).cast("long") for b in range(len(cuts) + 1)])
    place = lambda b, extra: F.struct(b.cast("int").alias("bucket"), F.lit(extra).alias("extra"))
    here = F.col("_bucket")
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_at", F.explode(F.when(
            order == F.get(lookup(tops), here), F.array(place(here, False), place(F.get(lookup(after), here), True)),
        ).otherwise(F.array(place(here, False)))))
        .select("_at.bucket", "_at.extra", "doc_id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last third is replaced by
    the start of the next document (see ``with_next``).

    Returns (doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next), one row per input row.
    NULL texts count as empty and have the fingerprint ''. Repeated ids
    are separate documents.
    """
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            out = []
            for bucket, extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if last is not None and last[0] == bucket and not last[1]:
                    own = winnow(text)
                    _, _, before_id, before, prints = last
                    cut = len(before) // 3
                    edited = before[: len(before) - cut] + text[:cut]
                    changed = winnow(edited)
                    out.append((
                        before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), encoded(*prints),
                        encoded(*changed), likeness(prints[0], changed[0]), likeness(prints[0], own[0]),
                    ))
                else:
                    own = winnow(text)
                last = (bucket, extra, doc_id, text, own)
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2)], names
                )

    return with_next(docs).mapInArrow(run, schema)
