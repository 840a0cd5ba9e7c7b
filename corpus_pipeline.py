"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir) and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's documents.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import ngram_join, packing, quality, repeats
from clickmart.session import work_dir


def apart(docs: DataFrame) -> tuple[DataFrame, tuple[str, ...]]:
    """The documents with all columns beyond doc_id and text in one, so that
    no stage mistakes them for its own, and the names of its columns."""
    rest = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*rest).alias("_rest") if rest else F.lit(None).alias("_rest")), ("doc_id", "_rest")


def together(found: DataFrame, docs: DataFrame, **changed) -> DataFrame:
    """The columns of ``docs`` again, with those in ``changed`` replaced."""
    own = lambda i, c: F.col(c) if c in ("doc_id", "text") else F.col(f"_rest.c{i}")
    return found.select(*[(changed[c] if c in changed else own(i, c)).alias(c) for i, c in enumerate(docs.columns)])


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels, draws."""
    model = quality.fit(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    rows, keep = apart(docs)
    return together(quality.select_quality(rows, model, keep=("text", *keep)).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its 5-word shingles."""
    return together(ngram_join.drop_duplicates(apart(docs)[0]), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that repeat."""
    rows, keep = apart(docs)
    return together(repeats.remove_repeats(rows, words=50, keep=keep), docs, n_chars=F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_dir(spark, "stage")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
