"""Ready-to-run reports over a folder of raw Parquet tables.

Each function takes ``(spark, source_dir)`` plus optional parameters,
reads ``visitor_events``, ``item_properties`` and ``category_tree`` from
the folder, stages and builds the marts as lazy plans (what processing
every batch in date order would store) and returns the report as a
DataFrame. Nothing is written; Spark runs each report as one plan, with
the staging shuffles shared where a plan reads a mart twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.columns import ADD_TO_CART, ALL, UNCATEGORIZED, VIEW
from clickmart.operators import analytics as A
from clickmart.operators import interests, hierarchy, history, marts, quality, reports
from clickmart.plans.dashboard import dashboard_long
from clickmart.plans.marts import MartSet
from clickmart.sources.tables import RawFeeds

LO, HI = A.DEFAULT_LO, A.DEFAULT_HI

# Batch date stamped on every row when a whole folder is one batch.
SINGLE_BATCH_DATE = dt.date(1970, 1, 1)


def _marts(spark: SparkSession, source_dir: str) -> MartSet:
    return MartSet.read(spark, source_dir)


def _marts_for_days(spark: SparkSession, source_dir: str, lo, hi) -> MartSet:
    """Marts restricted to events of [lo, hi], for reports that only read
    those days: the range reaches the raw scan instead of being applied
    after staging the whole table. Repeated event ids outside the range
    are not looked for, as they cannot change these reports."""
    return MartSet.from_raw(RawFeeds.read(spark, source_dir).events_between(lo, hi))


def _labelled(m: MartSet) -> DataFrame:
    return A.labelled_item_facts(m.fact_item_daily, m.dim_item)


# ---- staging and marts ------------------------------------------------------


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).stg_events


def stage_item_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).stg_item_properties


def stage_category_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).stg_category_tree


def impacted_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.impacted_days(_marts(spark, source_dir).stg_events)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).dim_date


def build_dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).dim_item


def build_fact_daily_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).fact_daily_events


def build_fact_item_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return _marts(spark, source_dir).fact_item_daily


def approx_fact_daily_events(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    return marts.build_approx_fact_daily_events(_marts(spark, source_dir).stg_events, rsd)


def flagship_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-selling viewed items when every raw row is one batch,
    over all dates and labels."""
    raw = RawFeeds.read(spark, source_dir).as_one_batch(SINGLE_BATCH_DATE)
    m = MartSet.from_raw(raw)
    return A.top_selling_items(_labelled(m), lo=None, hi=None)


# ---- dashboard panels ---------------------------------------------------------


def events_by_day(spark, source_dir, lo=LO, hi=HI, types=(VIEW,)) -> DataFrame:
    return A.events_by_day(_marts_for_days(spark, source_dir, lo, hi).fact_daily_events, lo, hi, types)


def unique_visitors_by_day(spark, source_dir, lo=LO, hi=HI, pattern=VIEW) -> DataFrame:
    return A.unique_visitors_by_day(_marts_for_days(spark, source_dir, lo, hi).fact_daily_events, lo, hi, pattern)


def event_type_distribution(spark, source_dir, lo=LO, hi=HI, types=(VIEW,)) -> DataFrame:
    return A.event_type_distribution(_marts_for_days(spark, source_dir, lo, hi).fact_daily_events, lo, hi, types)


def total_views(spark, source_dir, lo=LO, hi=HI, parents=ALL, exact=False) -> DataFrame:
    return A.total_views(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, parents, exact)


def total_add_to_cart(spark, source_dir, lo=LO, hi=HI, parents=ALL, exact=False) -> DataFrame:
    return A.total_add_to_cart(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, parents, exact)


def total_transactions(spark, source_dir, lo=LO, hi=HI, parents=ALL, exact=False) -> DataFrame:
    return A.total_transactions(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, parents, exact)


def conversion_by_day(spark, source_dir, lo=LO, hi=HI, pattern=UNCATEGORIZED) -> DataFrame:
    return A.conversion_by_day(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, pattern)


def funnel_by_day(spark, source_dir, lo=LO, hi=HI, pattern=UNCATEGORIZED) -> DataFrame:
    return A.funnel_by_day(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, pattern)


def top_selling_items(spark, source_dir, lo=LO, hi=HI, parents=ALL, exact=False) -> DataFrame:
    return A.top_selling_items(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, parents, exact)


def lowest_conversion_items(spark, source_dir, lo=LO, hi=HI, parents=ALL, exact=False) -> DataFrame:
    return A.lowest_conversion_items(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi, parents, exact)


def visitors_and_item_reach(spark, source_dir, lo=LO, hi=HI, pattern=ADD_TO_CART) -> DataFrame:
    m = _marts_for_days(spark, source_dir, lo, hi)
    return A.visitors_and_item_reach(m.fact_daily_events, m.fact_item_daily, lo, hi, pattern)


def list_event_types(spark, source_dir) -> DataFrame:
    return A.list_event_types(_marts(spark, source_dir).fact_daily_events)


def list_parent_categories(spark, source_dir) -> DataFrame:
    return A.list_parent_categories(_marts(spark, source_dir).dim_item)


def mart_summary(spark, source_dir) -> DataFrame:
    return A.mart_summary(_marts(spark, source_dir).fact_daily_events)


def dashboard(spark, source_dir, lo=LO, hi=HI, types=(VIEW,), parents=ALL) -> DataFrame:
    # The selector lists cover all dates, so the marts are not restricted.
    m = _marts(spark, source_dir)
    return dashboard_long(m.fact_daily_events, m.fact_item_daily, m.dim_item, lo, hi, types, parents)


# ---- reports beside the dashboard --------------------------------------------


def daily_kpis(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.daily_kpis(_marts_for_days(spark, source_dir, lo, hi).fact_daily_events, lo, hi)


def item_daily_conversion(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.item_daily_conversion(_marts_for_days(spark, source_dir, lo, hi).fact_item_daily, lo, hi)


def item_performance(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.item_performance(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi)


def parent_category_daily(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.parent_category_daily(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi)


def top_items_per_parent(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.top_items_per_parent(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi)


def conversion_by_parent(spark, source_dir, lo=LO, hi=HI) -> DataFrame:
    return A.conversion_by_parent(_labelled(_marts_for_days(spark, source_dir, lo, hi)), lo, hi)


def weekly_event_rollup(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return A.weekly_event_rollup(m.fact_daily_events, m.dim_date)


def monthly_event_rollup(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return A.monthly_event_rollup(m.fact_daily_events, m.dim_date)


# ---- quality checks ----------------------------------------------------------


def check_event_counts(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return quality.check_event_counts(m.raw.events, m.stg_events)


def check_event_ts_not_null(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return quality.check_event_ts_not_null(m.raw.events, m.stg_events)


def check_fact_coverage(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return quality.check_fact_coverage(m.raw.events, m.stg_events, m.fact_daily_events)


def check_keys(spark, source_dir) -> DataFrame:
    raw = RawFeeds.read(spark, source_dir)
    return reports.check_keys(raw.events, raw.item_properties, raw.category_tree)


def check_category_values(spark, source_dir) -> DataFrame:
    return quality.category_value_violations(RawFeeds.read(spark, source_dir).item_properties)


# ---- visitors and item history ---------------------------------------------------


def related_items(spark, source_dir) -> DataFrame:
    return interests.related_items(_marts(spark, source_dir).stg_events)


def parent_category_weekly(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return A.parent_category_weekly(_labelled(m), m.dim_date)


def item_availability_timeline(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return history.item_availability_timeline(m.fact_item_daily, m.raw.item_properties)


def item_property_history(spark, source_dir) -> DataFrame:
    return history.item_property_history(RawFeeds.read(spark, source_dir).item_properties)


# ---- audits -------------------------------------------------------------------


def _raw_tables(spark, source_dir) -> dict[str, DataFrame]:
    raw = RawFeeds.read(spark, source_dir)
    return {
        "visitor_events": raw.events,
        "item_properties": raw.item_properties,
        "category_tree": raw.category_tree,
    }


def batch_row_counts(spark, source_dir) -> DataFrame:
    return reports.batch_row_counts(_raw_tables(spark, source_dir))


def raw_null_profile(spark, source_dir) -> DataFrame:
    return reports.raw_null_profile(_raw_tables(spark, source_dir))


def dim_item_tree_drift(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.dim_item_tree_drift(m.dim_item, m.stg_category_tree)


def late_arrival_report(spark, source_dir) -> DataFrame:
    return reports.late_arrival_report(_marts(spark, source_dir).stg_events)


def dedup_report(spark, source_dir) -> DataFrame:
    return reports.dedup_report(RawFeeds.read(spark, source_dir).events)


def hot_key_report(spark, source_dir) -> DataFrame:
    return reports.hot_key_report(RawFeeds.read(spark, source_dir).events)


def event_type_spellings(spark, source_dir) -> DataFrame:
    return reports.event_type_spellings(RawFeeds.read(spark, source_dir).events)


def item_category_coverage(spark, source_dir) -> DataFrame:
    m = _marts(spark, source_dir)
    return reports.item_category_coverage(m.stg_events, m.dim_item, m.stg_category_tree)


def property_state_divergence(spark, source_dir) -> DataFrame:
    return reports.property_state_divergence(RawFeeds.read(spark, source_dir).item_properties)


def batch_recompute_cost(spark, source_dir) -> DataFrame:
    return reports.batch_recompute_cost(_marts(spark, source_dir).stg_events)


def category_ancestry(spark, source_dir) -> DataFrame:
    return hierarchy.category_ancestry(_marts(spark, source_dir).stg_category_tree)


def batch_summary(spark, source_dir) -> DataFrame:
    raw = RawFeeds.read(spark, source_dir)
    return reports.batch_summary(raw.events, raw.item_properties, raw.category_tree)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "dt"}]
