"""Ready-to-run jobs of this package over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    fingerprints, html_text, katz, lexical_search, merge_dropout, ngram_join, packing, permutation_index, quality, repeats,
    sharding, vector_clusters, warc,
)
from clickmart.session import work_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_by_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in one of 16 shards of near equal bytes."""
    return sharding.shard_documents(_table(spark, source_dir, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(_table(spark, source_dir, "pages"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list the records."""
    files = warc.write_archives(_table(spark, source_dir, "pages"), work_dir(spark, "archives"))
    return warc.read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return fingerprints.fingerprint_edits(_table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.link_documents(_table(spark, source_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document without the 35-word runs that repeat."""
    kept = repeats.remove_repeats(_table(spark, source_dir, "documents"), words=35, join_words=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def resample_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of every document for the labelled quality, and who is drawn."""
    docs = _table(spark, source_dir, "documents")
    return quality.select_quality(docs, quality.fit(docs, _table(spark, source_dir, "labels")))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents in as few sequences of 2048 tokens as found."""
    return packing.pack_documents(_table(spark, source_dir, "documents"))


def encode_with_dropout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with a tenth of the merges left out."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return merge_dropout.encode_documents(_table(spark, source_dir, "documents"), model)


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return permutation_index.search(vectors, F.col("vec_id") % 50 == 0)


def ranked_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model learnt from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scores = katz.score_texts(_table(spark, source_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def cluster_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds of k-means."""
    return vector_clusters.cluster_vectors(_table(spark, source_dir, "embeddings"))
