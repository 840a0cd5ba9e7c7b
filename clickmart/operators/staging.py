"""Staging: raw feeds to cleaned, keyed tables.

Every function takes raw rows of any number of batches (rows sharing an
``ingestion_date``) and returns what staging those batches in ascending
date order leaves behind. Batch order is expressed as a grouping key, not
a loop, so one aggregation stages one batch or a whole history alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    epoch_ms_to_utc,
    event_id,
    fail_when,
    passes,
    txn_key,
)


def _kept_row_order() -> Column:
    """Sort key of the row kept per dedup key: smallest lower-cased event,
    then smallest transaction id, NULLs last in both."""
    ev = F.lower("event")
    return F.struct(
        ev.isNull().alias("ev_null"),
        ev.alias("ev"),
        F.col("transactionid").isNull().alias("txn_null"),
        F.col("transactionid").alias("txn"),
    )


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate raw events per batch and normalise them."""
    return normalised_events(one_row_per_event(raw_events))


def one_row_per_event(raw_events: DataFrame) -> DataFrame:
    """The raw row that stands for each event of a batch, its type in lower case.

    Rows of one batch equal in (timestamp, visitorid, itemid, transaction id
    with NULL read as '') are one event. Rows are dealt by their event id, so
    a single shuffle both deduplicates and proves that no event id is shared
    by two batches or by two distinct keys (NULL parts are skipped by the
    hash input); either case raises. The shuffle moves the raw columns only:
    the id, longer than the rest of a row, is made again behind it.
    """
    return _kept_rows(_event_columns(raw_events).repartition(event_id()).groupBy(event_id().alias("event_id")))


def one_row_per_event_in_batches(raw_events: DataFrame) -> DataFrame:
    """Rows of ``one_row_per_event``, dealt by ranges of batches, so that they are
    written by batch without another shuffle. An event id that two batches
    share does not raise here: ``events_per_batch`` finds it."""
    dealt = _event_columns(raw_events).repartitionByRange("ingestion_date", event_id())
    return _kept_rows(dealt.groupBy("ingestion_date", event_id().alias("event_id")))


def _event_columns(raw_events: DataFrame) -> DataFrame:
    return raw_events.select("ingestion_date", "timestamp", "visitorid", "itemid", "event", "transactionid")


def _kept_rows(by_id: GroupedData) -> DataFrame:
    dedup_key = F.struct(
        "ingestion_date",
        "timestamp",
        "visitorid",
        "itemid",
        txn_key().alias("txn_key"),
    )
    grouped = by_id.agg(
        F.min(dedup_key).alias("key_lo"),
        F.max(dedup_key).alias("key_hi"),
        F.min(_kept_row_order()).alias("kept"),
    )
    one_key = passes(
        ~F.col("key_lo").eqNullSafe(F.col("key_hi")),
        F.concat(
            F.lit("event_id "),
            F.col("event_id"),
            F.lit(" is shared by more than one event or batch"),
        ),
    )
    return grouped.where(one_key).select(
        "key_lo.timestamp",
        "key_lo.visitorid",
        F.col("kept.ev").alias("event"),
        "key_lo.itemid",
        F.col("kept.txn").alias("transactionid"),
        "key_lo.ingestion_date",
    )


def normalised_events(events: DataFrame) -> DataFrame:
    """Rows of ``one_row_per_event`` as staged events."""
    event_ts = epoch_ms_to_utc("timestamp")
    return events.select(
        event_id().alias("event_id"),
        F.col("visitorid").alias("visitor_id"),
        F.col("event").alias("event_type"),
        F.col("itemid").alias("item_id"),
        F.col("transactionid").alias("transaction_id"),
        event_ts.alias("event_ts"),
        event_ts.cast("date").alias("event_date"),
        "ingestion_date",
    )


def dedup_keys(raw_events: DataFrame) -> DataFrame:
    """Distinct dedup keys per batch, NULL parts counting as values."""
    return raw_events.select(
        "ingestion_date", "timestamp", "visitorid", "itemid", txn_key().alias("txn_key")
    ).distinct()


def events_per_batch(raw_events: DataFrame) -> dict[dt.date, int]:
    """Number of events in each batch; an event id that two batches share raises.

    Only a hash of each id is shuffled. Where two batches have one hash in
    common, the events behind it are compared in full.
    """
    hashed = F.xxhash64(event_id()).alias("hash")
    batches = raw_events.select(hashed, "ingestion_date").repartition("hash").groupBy("hash").agg(F.min("ingestion_date").alias("first"), F.max("ingestion_date").alias("last"))
    found = batches.groupBy("first").agg(F.count("*").alias("n"), F.count_if(F.col("first") != F.col("last")).alias("shared")).collect()
    if not any(r["shared"] for r in found):
        return {r["first"]: r["n"] for r in found}
    shared = batches.where(F.col("first") != F.col("last")).select("hash")
    one_row_per_event(raw_events.withColumn("hash", hashed).join(shared, "hash", "left_semi")).count()
    return distinct_keys(raw_events)


def distinct_keys(raw_events: DataFrame) -> dict[dt.date, int]:
    """Number of distinct dedup keys in each batch, counted in full."""
    return {r["ingestion_date"]: r["count"] for r in dedup_keys(raw_events).groupBy("ingestion_date").count().collect()}


def _winner_order(*leading: Column) -> Column:
    """Sort key where the maximum is the winning property row: latest
    timestamp with NULL above every time, then larger value, NULL last."""
    return F.struct(
        *leading,
        F.col("timestamp").isNull().alias("ts_null"),
        F.col("timestamp").alias("ts"),
        F.col("value").isNotNull().alias("value_set"),
        F.col("value").alias("value"),
        F.col("ingestion_date").alias("batch"),
    )


def checked_property_keys(raw_properties: DataFrame) -> DataFrame:
    return raw_properties.withColumn(
        "itemid",
        fail_when(
            F.col("itemid").isNull() | F.col("property").isNull(),
            "item property row with NULL itemid or property",
            F.col("itemid"),
        ),
    )


def property_batch_winners(raw_properties: DataFrame, check_keys: bool = True) -> DataFrame:
    """Per batch and (itemid, property), the row that batch stages.

    A NULL itemid or property raises unless ``check_keys`` is off (for
    audits that count such rows instead).
    """
    rows = checked_property_keys(raw_properties) if check_keys else raw_properties
    win = (
        rows
        .groupBy("itemid", "property", "ingestion_date")
        .agg(F.max(_winner_order()).alias("w"))
    )
    return win.select(
        "itemid",
        "property",
        F.col("w.ts").alias("timestamp"),
        F.col("w.value").alias("value"),
        "ingestion_date",
    )


def stage_item_properties(raw_properties: DataFrame) -> DataFrame:
    """Current value per (item, property) after applying batches in date order.

    Within a batch the latest timestamp wins (NULL above all, ties to the
    larger value); across batches the last loaded batch wins even when its
    row is older. Both rules are one lexicographic maximum, so a single
    aggregation with map-side partial maxima does the whole history.
    """
    win = (
        checked_property_keys(raw_properties)
        .groupBy("itemid", "property")
        .agg(F.max(_winner_order(F.col("ingestion_date").alias("load_order"))).alias("w"))
    )
    return win.select(
        F.col("itemid").alias("item_id"),
        "property",
        F.col("w.value").alias("value"),
        epoch_ms_to_utc("w.ts").alias("property_ts"),
        F.col("w.ts").alias("source_timestamp"),
        F.col("w.batch").alias("ingestion_date"),
    )


def staged_property_batches(raw_properties: DataFrame) -> DataFrame:
    """What each batch sets: its winner per (item, property), as staged. Rows are
    dealt by ranges of batches, so one shuffle serves both to find the winners
    and to write them by batch."""
    dealt = checked_property_keys(raw_properties).repartitionByRange("ingestion_date", "itemid", "property")
    return property_batch_winners(dealt, check_keys=False).select(
        F.col("itemid").alias("item_id"),
        "property",
        "value",
        epoch_ms_to_utc("timestamp").alias("property_ts"),
        F.col("timestamp").alias("source_timestamp"),
        "ingestion_date",
    )


def stage_category_tree(raw_tree: DataFrame) -> DataFrame:
    """One row per category; a NULL or repeated categoryid raises."""
    counted = raw_tree.groupBy("categoryid").agg(
        F.count("*").alias("n"),
        F.max(F.struct("ingestion_date", "parentid")).alias("row"),
    )
    checked = fail_when(
        F.col("categoryid").isNull(),
        "category tree row with NULL categoryid",
        fail_when(
            F.col("n") > 1,
            F.concat(F.lit("categoryid "), F.col("categoryid").cast("string"), F.lit(" appears twice")),
            F.col("categoryid"),
        ),
    )
    return counted.select(
        checked.alias("category_id"),
        F.col("row.parentid").alias("parent_id"),
        F.col("row.ingestion_date").alias("ingestion_date"),
    )


def stage_category_tree_per_batch(raw_tree: DataFrame) -> DataFrame:
    """Tree rows renamed, one per category and batch; a NULL categoryid or
    a category twice in one batch raises. Later batches may repeat a
    category: the later row replaces the earlier one when applied."""
    counted = raw_tree.groupBy("categoryid", "ingestion_date").agg(
        F.count("*").alias("n"), F.max("parentid").alias("parentid")
    )
    checked = fail_when(
        F.col("categoryid").isNull(),
        "category tree row with NULL categoryid",
        fail_when(
            F.col("n") > 1,
            F.concat(F.lit("categoryid "), F.col("categoryid").cast("string"), F.lit(" appears twice in a batch")),
            F.col("categoryid"),
        ),
    )
    return counted.select(
        checked.alias("category_id"),
        F.col("parentid").alias("parent_id"),
        "ingestion_date",
    )


def last_set(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows of a keyed table stored by batch: per key, the row of the
    last batch that set it, NULLs included."""
    rest = [c for c in rows.columns if c not in keys and c != "ingestion_date"]
    last = rows.groupBy(*keys).agg(F.max(F.struct("ingestion_date", *rest)).alias("r"))
    return last.select(*[F.col(c) if c in keys else F.col(f"r.{c}").alias(c) for c in rows.columns])
