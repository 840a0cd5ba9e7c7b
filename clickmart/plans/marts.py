"""Staged tables and marts of a set of raw batches, as lazy DataFrames.

``MartSet.from_raw`` gives exactly what processing the batches one by one
in ascending date order would leave in the warehouse, but as plans that
Spark runs in one pass: each rule that depends on batch order is a key
of a single aggregation rather than a loop.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickmart.operators import marts, staging
from clickmart.sources.tables import RawFeeds


@dataclass
class MartSet:
    raw: RawFeeds

    @classmethod
    def from_raw(cls, raw: RawFeeds) -> MartSet:
        return cls(raw)

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> MartSet:
        return cls(RawFeeds.read(spark, source_dir))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stage_events(self.raw.events)

    @cached_property
    def stg_item_properties(self) -> DataFrame:
        return staging.stage_item_properties(self.raw.item_properties)

    @cached_property
    def stg_category_tree(self) -> DataFrame:
        return staging.stage_category_tree(self.raw.category_tree)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.build_dim_date(self.stg_events)

    @cached_property
    def dim_item(self) -> DataFrame:
        return marts.build_dim_item(self.raw.item_properties, self.stg_category_tree)

    @cached_property
    def fact_daily_events(self) -> DataFrame:
        return marts.build_fact_daily_events(self.stg_events)

    @cached_property
    def fact_item_daily(self) -> DataFrame:
        return marts.build_fact_item_daily(self.stg_events)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
