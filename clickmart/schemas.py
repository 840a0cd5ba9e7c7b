"""Declared schemas of every table the warehouse reads or writes.

Raw tables are the feeds as landed (every column nullable except
``ingestion_date``); staged tables are cleaned and keyed; ``dim_*`` and
``fact_*`` form the star schema the dashboard reads.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Feed columns as they appear in the CSV files (no batch column yet).
EVENT_FEED_COLUMNS = ("timestamp", "visitorid", "event", "itemid", "transactionid")
PROPERTY_FEED_COLUMNS = ("timestamp", "itemid", "property", "value")
TREE_FEED_COLUMNS = ("categoryid", "parentid")

# Integer-typed feed columns; everything else is text.
FEED_INTEGER_COLUMNS = frozenset({"timestamp", "itemid", "categoryid", "parentid"})

RAW_EVENTS = _schema(
    ("timestamp", LongType(), True),
    ("visitorid", StringType(), True),
    ("event", StringType(), True),
    ("itemid", LongType(), True),
    ("transactionid", StringType(), True),
    ("ingestion_date", DateType(), False),
)

RAW_ITEM_PROPERTIES = _schema(
    ("timestamp", LongType(), True),
    ("itemid", LongType(), True),
    ("property", StringType(), True),
    ("value", StringType(), True),
    ("ingestion_date", DateType(), False),
)

RAW_CATEGORY_TREE = _schema(
    ("categoryid", LongType(), True),
    ("parentid", LongType(), True),
    ("ingestion_date", DateType(), False),
)

STG_EVENTS = _schema(
    ("event_id", StringType(), False),
    ("visitor_id", StringType(), True),
    ("event_type", StringType(), True),
    ("item_id", LongType(), True),
    ("transaction_id", StringType(), True),
    ("event_ts", TimestampNTZType(), True),
    ("event_date", DateType(), True),
    ("ingestion_date", DateType(), False),
)

STG_ITEM_PROPERTIES = _schema(
    ("item_id", LongType(), False),
    ("property", StringType(), False),
    ("value", StringType(), True),
    ("property_ts", TimestampNTZType(), True),
    ("source_timestamp", LongType(), True),
    ("ingestion_date", DateType(), False),
)

STG_CATEGORY_TREE = _schema(
    ("category_id", LongType(), False),
    ("parent_id", LongType(), True),
    ("ingestion_date", DateType(), False),
)

DIM_DATE = _schema(
    ("date_key", DateType(), False),
    ("year", ShortType(), True),
    ("quarter", ShortType(), True),
    ("month", ShortType(), True),
    ("month_name", StringType(), True),
    ("week_of_year", ShortType(), True),
    ("day_of_month", ShortType(), True),
    ("day_name", StringType(), True),
)

DIM_ITEM = _schema(
    ("item_id", LongType(), False),
    ("category_id", LongType(), True),
    ("parent_category_id", LongType(), True),
    ("updated_at", TimestampNTZType(), True),
)

FACT_DAILY_EVENTS = _schema(
    ("date_key", DateType(), False),
    ("event_type", StringType(), False),
    ("total_events", LongType(), False),
    ("unique_visitors", LongType(), False),
    ("unique_items", LongType(), False),
)

FACT_ITEM_DAILY = _schema(
    ("date_key", DateType(), False),
    ("item_id", LongType(), False),
    ("views", LongType(), False),
    ("add_to_cart", LongType(), False),
    ("transactions", LongType(), False),
)

CHECK_RESULT = _schema(
    ("check", StringType(), False),
    ("ingestion_date", DateType(), True),
    ("passed", BooleanType(), False),
    ("observed", LongType(), True),
    ("expected", LongType(), True),
)

LOAD_LEDGER = _schema(
    ("file_name", StringType(), False),
    ("run", IntegerType(), False),
    ("ds", DateType(), False),
    ("start_row", LongType(), False),
    ("end_row", LongType(), False),
    ("completed", BooleanType(), False),
    ("updated_at", TimestampType(), True),
)

# Event days of each staged batch: the days its marts must be recomputed for.
BATCH_DAYS = _schema(
    ("ingestion_date", DateType(), False),
    ("event_date", DateType(), True),
    ("staged_events", LongType(), False),
)

# Raw rows set aside by a load, with the reason.
QUARANTINED_EVENTS = StructType([*RAW_EVENTS.fields, StructField("reason", StringType(), False)])
QUARANTINED_PROPERTIES = StructType([*RAW_ITEM_PROPERTIES.fields, StructField("reason", StringType(), False)])

# Written warehouse tables, their schema, key and partition columns.
TABLES: dict[str, tuple[StructType, tuple[str, ...], tuple[str, ...]]] = {
    "raw_events": (RAW_EVENTS, (), ("ingestion_date",)),
    "raw_item_properties": (RAW_ITEM_PROPERTIES, (), ("ingestion_date",)),
    "raw_category_tree": (RAW_CATEGORY_TREE, (), ("ingestion_date",)),
    "quarantined_events": (QUARANTINED_EVENTS, (), ("ingestion_date",)),
    "quarantined_properties": (QUARANTINED_PROPERTIES, (), ("ingestion_date",)),
    "stg_events": (STG_EVENTS, ("event_id",), ("ingestion_date",)),
    "batch_days": (BATCH_DAYS, ("ingestion_date", "event_date"), ("ingestion_date",)),
    "stg_item_properties": (STG_ITEM_PROPERTIES, ("item_id", "property"), ("ingestion_date",)),
    "stg_category_tree": (STG_CATEGORY_TREE, ("category_id",), ("ingestion_date",)),
    "dim_date": (DIM_DATE, ("date_key",), ()),
    "dim_item": (DIM_ITEM, ("item_id",), ("ingestion_date",)),
    "fact_daily_events": (FACT_DAILY_EVENTS, ("date_key", "event_type"), ("date_key",)),
    "fact_item_daily": (FACT_ITEM_DAILY, ("date_key", "item_id"), ("date_key",)),
    "batch_checks": (CHECK_RESULT, ("ingestion_date", "check"), ("ingestion_date",)),
}

# Keyed tables stored as what each batch set; the last batch of a key counts.
MERGED_TABLES = ("stg_item_properties", "stg_category_tree", "dim_item")

STAGED_AND_MART_TABLES = (
    "stg_events",
    "stg_item_properties",
    "stg_category_tree",
    "dim_date",
    "dim_item",
    "fact_daily_events",
    "fact_item_daily",
)
