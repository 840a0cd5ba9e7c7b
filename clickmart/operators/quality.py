"""Data quality checks.

Batch checks return one row per batch: (check, ingestion_date, passed,
observed, expected). ``raise_on_failure`` turns a failed row into an
error, as a loading job must stop on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import CATEGORY_PROPERTY, is_integer_text
from clickmart.operators.staging import dedup_keys


class CheckFailed(RuntimeError):
    """A data quality check did not pass."""


def _check_rows(name: str, df: DataFrame, observed: str, expected: str) -> DataFrame:
    return df.select(
        F.lit(name).alias("check"),
        "ingestion_date",
        F.col(observed).eqNullSafe(F.col(expected)).alias("passed"),
        F.col(observed).cast("long").alias("observed"),
        F.col(expected).cast("long").alias("expected"),
    )


def _batches(raw_events: DataFrame) -> DataFrame:
    return raw_events.select("ingestion_date").distinct()


def check_event_counts(raw_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Staged events per batch equal the batch's distinct raw dedup keys
    (keys with NULL parts count)."""
    expected = dedup_keys(raw_events).groupBy("ingestion_date").agg(F.count("*").alias("expected"))
    observed = staged_events.groupBy("ingestion_date").agg(F.count("*").alias("observed"))
    joined = (
        _batches(raw_events)
        .join(expected, "ingestion_date", "left")
        .join(observed, "ingestion_date", "left")
        .fillna(0, ["expected", "observed"])
    )
    return _check_rows("event_counts", joined, "observed", "expected")


def check_event_ts_not_null(raw_events: DataFrame, staged_events: DataFrame) -> DataFrame:
    """No staged event of a batch lacks a time."""
    nulls = staged_events.groupBy("ingestion_date").agg(
        F.count_if(F.col("event_ts").isNull()).alias("observed")
    )
    joined = (
        _batches(raw_events)
        .join(nulls, "ingestion_date", "left")
        .fillna(0, ["observed"])
        .withColumn("expected", F.lit(0))
    )
    return _check_rows("event_ts_not_null", joined, "observed", "expected")


def check_fact_coverage(raw_events: DataFrame, staged_events: DataFrame, fact_daily_events: DataFrame) -> DataFrame:
    """Every day a batch touched has a row in the daily event fact."""
    touched = (
        staged_events.where(F.col("event_date").isNotNull())
        .select("ingestion_date", F.col("event_date").alias("date_key"))
        .distinct()
    )
    uncovered = (
        touched.join(fact_daily_events.select("date_key").distinct(), "date_key", "left_anti")
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("observed"))
    )
    joined = (
        _batches(raw_events)
        .join(uncovered, "ingestion_date", "left")
        .fillna(0, ["observed"])
        .withColumn("expected", F.lit(0))
    )
    return _check_rows("fact_coverage", joined, "observed", "expected")


def raise_on_failure(checks: DataFrame | list) -> list:
    """The check rows (one per batch and check); raises if one failed."""
    rows = checks.collect() if isinstance(checks, DataFrame) else checks
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = ", ".join(
            f"{r['check']}@{r['ingestion_date']}: observed {r['observed']}, expected {r['expected']}"
            for r in failed
        )
        raise CheckFailed(f"data quality check failed: {detail}")
    return rows


def key_violations(name: str, rows: DataFrame, keys: list[str], scope: list[str] | None = None) -> DataFrame:
    """One row (table_name, null_keys, duplicate_keys, passed) for the rows
    about to be written to a table.

    ``null_keys`` counts rows with a NULL key part; ``duplicate_keys``
    counts non-NULL key values on more than one row, within each ``scope``
    group (a batch) when given.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = rows.groupBy(*(scope or []), *keys).agg(F.count("*").alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~any_null & (F.col("n") > 1)).alias("duplicate_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        "null_keys",
        "duplicate_keys",
        ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("passed"),
    )


def category_value_violations(raw_properties: DataFrame) -> DataFrame:
    """Raw 'categoryid' rows whose value is neither NULL, '' nor a 64-bit
    integer; these must stop the item dimension build."""
    v = F.col("value")
    return raw_properties.where(
        (F.col("property") == CATEGORY_PROPERTY) & v.isNotNull() & (v != "") & ~is_integer_text(v)
    ).select(F.col("itemid").alias("item_id"), "value", "ingestion_date")
