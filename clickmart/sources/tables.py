"""Reading raw feed tables that already sit in Parquet.

A source folder holds ``visitor_events``, ``item_properties`` and
``category_tree`` as Parquet, in the raw schemas. Columns are selected by
name and cast to the declared types, so scans read only the raw columns
and filters on ``ingestion_date`` reach the Parquet reader.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart import schemas

RAW_TABLE_FILES = {
    "visitor_events": schemas.RAW_EVENTS,
    "item_properties": schemas.RAW_ITEM_PROPERTIES,
    "category_tree": schemas.RAW_CATEGORY_TREE,
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    schema = RAW_TABLE_FILES[name]
    path = os.path.join(source_dir, f"{name}.parquet")
    return conform(spark.read.parquet(path), schema)


def _day_ms(day) -> int:
    """Epoch milliseconds of midnight UTC of a date (or ISO date text)."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return (d - dt.date(1970, 1, 1)).days * 86_400_000


@dataclass(frozen=True)
class RawFeeds:
    """The three raw tables of one source folder."""

    events: DataFrame
    item_properties: DataFrame
    category_tree: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> RawFeeds:
        return cls(
            read_raw_table(spark, source_dir, "visitor_events"),
            read_raw_table(spark, source_dir, "item_properties"),
            read_raw_table(spark, source_dir, "category_tree"),
        )

    def batch(self, ds) -> RawFeeds:
        """Rows of the batches in ``ds`` (one date or a list of dates)."""
        days = ds if isinstance(ds, (list, tuple, set, frozenset)) else [ds]
        cond = F.col("ingestion_date").isin([F.lit(d).cast("date") for d in days])
        return RawFeeds(
            self.events.where(cond),
            self.item_properties.where(cond),
            self.category_tree.where(cond),
        )

    def events_between(self, lo, hi) -> RawFeeds:
        """Only events whose UTC event day can fall in [lo, hi] (inclusive
        dates; None leaves a side open).

        Every row of a dedup group shares its timestamp, so staging the
        kept rows gives exactly the staged events of those days; the
        bounds are widened by a second so the truncation of negative
        times can never drop a row. The filter reaches the Parquet scan.
        """
        ts = F.col("timestamp")
        cond = ts.isNotNull()
        if lo is not None:
            cond = cond & (ts >= _day_ms(lo) - 1000)
        if hi is not None:
            cond = cond & (ts < _day_ms(hi) + 86_400_000 + 1000)
        return RawFeeds(self.events.where(cond), self.item_properties, self.category_tree)

    def as_one_batch(self, ds) -> RawFeeds:
        """All rows stamped with one batch date, as a full load sees them."""
        d = F.lit(ds).cast("date")
        return RawFeeds(
            self.events.withColumn("ingestion_date", d),
            self.item_properties.withColumn("ingestion_date", d),
            self.category_tree.withColumn("ingestion_date", d),
        )
