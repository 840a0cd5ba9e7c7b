"""Dashboard panels and the reports built beside them.

All panels read the two daily facts and the item dimension. Inputs are
DataFrames, outputs lazy DataFrames; the date range filter sits on the
fact scan so it prunes ``date_key`` partitions of a stored fact.

Selections follow the dashboard: a type or parent label matches when it
contains a selected string (case-sensitive), so parent ``30`` also
matches ``130``; ``exact=True`` compares whole labels instead. ``ALL``
selects everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    ADD_TO_CART,
    ALL,
    TRANSACTION,
    UNCATEGORIZED,
    VIEW,
    contains_any,
    label_filter,
    midnight,
    parent_label,
    ratio,
    ratio_or_zero,
)

# Dashboard's default time range, inclusive.
DEFAULT_LO = dt.date(2015, 5, 1)
DEFAULT_HI = dt.date(2015, 10, 1)

# Series names of the funnel and reach panels.
FUNNEL_METRICS = ("views", "add_to_cart", "transactions")


def _in_range(df: DataFrame, lo, hi, col: str = "date_key") -> DataFrame:
    """Rows with ``lo <= col <= hi``; a None bound leaves that side open."""
    if lo is not None:
        df = df.where(F.col(col) >= F.lit(lo).cast("date"))
    if hi is not None:
        df = df.where(F.col(col) <= F.lit(hi).cast("date"))
    return df


def labelled_item_facts(fact_item_daily: DataFrame, dim_item: DataFrame, lo=None, hi=None) -> DataFrame:
    """Item facts with the parent label of each item's current category.

    Items missing from the dimension, or with an empty, unknown or root
    category, are UNCATEGORIZED. History counts under the current category.
    """
    facts = _in_range(fact_item_daily, lo, hi)
    dim = dim_item.select("item_id", "parent_category_id")
    return facts.join(dim, "item_id", "left").select(
        "date_key",
        "item_id",
        "views",
        "add_to_cart",
        "transactions",
        parent_label("parent_category_id").alias("label"),
    )


# ---- panels over the daily event fact -------------------------------------


def events_by_day(fact_daily_events: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, types=(VIEW,)) -> DataFrame:
    return (
        _in_range(fact_daily_events, lo, hi)
        .where(contains_any("event_type", types))
        .select(
            F.col("date_key").alias("time"),
            F.col("event_type").alias("metric"),
            "total_events",
        )
        .orderBy("time", "metric")
    )


def unique_visitors_by_day(fact_daily_events: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, pattern=VIEW) -> DataFrame:
    """Distinct visitors per day and matching type; never summed across types."""
    return (
        _in_range(fact_daily_events, lo, hi)
        .where(contains_any("event_type", [pattern]))
        .select(
            F.col("date_key").alias("time"),
            F.col("event_type").alias("metric"),
            F.col("unique_visitors").alias("visitors"),
        )
        .orderBy("time", "metric")
    )


def event_type_distribution(fact_daily_events: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, types=(VIEW,)) -> DataFrame:
    return (
        _in_range(fact_daily_events, lo, hi)
        .where(contains_any("event_type", types))
        .groupBy(F.col("event_type").alias("metric"))
        .agg(F.sum("total_events").cast("long").alias("value"))
        .orderBy(F.desc("value"), "metric")
    )


def list_event_types(fact_daily_events: DataFrame) -> DataFrame:
    return fact_daily_events.select("event_type").distinct().orderBy("event_type")


def mart_summary(fact_daily_events: DataFrame) -> DataFrame:
    return fact_daily_events.agg(
        F.min("date_key").alias("min_date"),
        F.max("date_key").alias("max_date"),
        F.count("*").alias("row_count"),
    )


def daily_kpis(fact_daily_events: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Headline numbers per event day; types must match exactly."""
    et = F.col("event_type")

    def total_of(t: str):
        return F.coalesce(F.sum(F.when(et == t, F.col("total_events"))), F.lit(0)).cast("long")

    per_day = _in_range(fact_daily_events, lo, hi).groupBy("date_key").agg(
        total_of(VIEW).alias("views"),
        total_of(ADD_TO_CART).alias("add_to_cart"),
        total_of(TRANSACTION).alias("transactions"),
        F.coalesce(F.sum(F.when(et == VIEW, F.col("unique_visitors"))), F.lit(0)).cast("long").alias("view_visitors"),
        F.sum("total_events").cast("long").alias("all_events"),
    )
    return per_day.withColumn(
        "conversion_pct", ratio_or_zero("transactions", "views") * 100.0
    ).orderBy("date_key")


# ---- panels over labelled item facts --------------------------------------


def _total(labelled: DataFrame, measure: str, lo, hi, parents, exact) -> DataFrame:
    rows = _in_range(labelled, lo, hi).where(label_filter("label", parents, exact))
    return rows.agg(
        midnight(F.max("date_key")).alias("time"),
        F.sum(measure).cast("long").alias("value"),
    )


def total_views(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False) -> DataFrame:
    return _total(labelled, "views", lo, hi, parents, exact)


def total_add_to_cart(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False) -> DataFrame:
    return _total(labelled, "add_to_cart", lo, hi, parents, exact)


def total_transactions(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False) -> DataFrame:
    return _total(labelled, "transactions", lo, hi, parents, exact)


def _matching_days(labelled: DataFrame, lo, hi, pattern) -> DataFrame:
    return (
        _in_range(labelled, lo, hi)
        .where(contains_any("label", [pattern]))
        .groupBy("date_key")
        .agg(*[F.sum(m).cast("long").alias(m) for m in FUNNEL_METRICS])
    )


def conversion_by_day(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, pattern=UNCATEGORIZED) -> DataFrame:
    """Purchase events per view, in percent, per day; not capped at 100."""
    return (
        _matching_days(labelled, lo, hi, pattern)
        .select(
            midnight("date_key").alias("time"),
            (ratio_or_zero("transactions", "views") * 100.0).alias("value"),
        )
        .orderBy("time")
    )


def funnel_by_day(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, pattern=UNCATEGORIZED) -> DataFrame:
    """Three independent daily volumes, not a per-visitor sequence."""
    days = _matching_days(labelled, lo, hi, pattern)
    return (
        days.unpivot("date_key", list(FUNNEL_METRICS), "metric", "value")
        .select(F.col("date_key").alias("time"), "metric", "value")
        .orderBy("time", "metric")
    )


def item_performance(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False) -> DataFrame:
    """Funnel totals per item over the range, the base of both rankings.

    An item's label is the same on all its rows, so grouping by it too
    costs nothing and keeps it.
    """
    rows = _in_range(labelled, lo, hi).where(label_filter("label", parents, exact))
    per_item = rows.groupBy("item_id", "label").agg(
        F.sum("views").cast("long").alias("views"),
        F.sum("add_to_cart").cast("long").alias("add_to_cart"),
        F.sum("transactions").cast("long").alias("transactions"),
        F.count("*").alias("active_days"),
        F.max("date_key").alias("last_day"),
    )
    return per_item.select(
        "item_id",
        F.col("label").alias("parent_category"),
        "views",
        "add_to_cart",
        "transactions",
        "active_days",
        "last_day",
        ratio("transactions", "views").alias("conversion_rate"),
    )


def top_selling_items(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False, n: int = 10) -> DataFrame:
    """Items with the most purchase events among viewed ones (a top-k report)."""
    perf = item_performance(labelled, lo, hi, parents, exact).where(F.col("views") > 0)
    return (
        perf.orderBy(F.desc("transactions"), "item_id")
        .limit(n)
        .select(
            midnight("last_day").alias("time"),
            "item_id",
            "parent_category",
            "views",
            "add_to_cart",
            "transactions",
            "conversion_rate",
        )
    )


def lowest_conversion_items(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, parents=ALL, exact=False, n: int = 10) -> DataFrame:
    """Viewed items with the lowest purchase-per-view ratio (a bottom-k report)."""
    perf = item_performance(labelled, lo, hi, parents, exact).where(F.col("views") > 0)
    return (
        perf.orderBy("conversion_rate", "item_id")
        .limit(n)
        .select(
            midnight("last_day").alias("time"),
            F.col("item_id").cast("string").alias("metric"),
            F.col("conversion_rate").alias("value"),
        )
    )


def visitors_and_item_reach(
    fact_daily_events: DataFrame,
    fact_item_daily: DataFrame,
    lo=DEFAULT_LO,
    hi=DEFAULT_HI,
    pattern=ADD_TO_CART,
) -> DataFrame:
    """Two stacked daily series: visitors of matching types (NULL on days
    without one) and the number of items viewed that day."""
    visitors = (
        _in_range(fact_daily_events, lo, hi)
        .groupBy("date_key")
        .agg(
            F.sum(
                F.when(contains_any("event_type", [pattern]), F.col("unique_visitors"))
            ).cast("long").alias("value")
        )
        .select(F.col("date_key").alias("time"), F.lit("unique_visitors").alias("metric"), "value")
    )
    items = (
        _in_range(fact_item_daily, lo, hi)
        .groupBy("date_key")
        .agg(F.count_if(F.col("views") > 0).cast("long").alias("value"))
        .select(F.col("date_key").alias("time"), F.lit("unique_items").alias("metric"), "value")
    )
    return visitors.unionByName(items).orderBy("time", "metric")


def list_parent_categories(dim_item: DataFrame) -> DataFrame:
    return (
        dim_item.select(parent_label("parent_category_id").alias("parent_category"))
        .distinct()
        .orderBy("parent_category")
    )


def item_daily_conversion(fact_item_daily: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    return (
        _in_range(fact_item_daily, lo, hi)
        .where(F.col("views") > 0)
        .select(
            "date_key",
            "item_id",
            "views",
            "add_to_cart",
            "transactions",
            ratio("transactions", "views").alias("conversion_rate"),
        )
    )


def parent_category_daily(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    """Daily funnel per parent label; labels of a day add up to its total.

    The item fact has one row per (day, item), so a group's row count is
    its number of distinct items.
    """
    return (
        _in_range(labelled, lo, hi)
        .groupBy("date_key", F.col("label").alias("parent_category"))
        .agg(
            *[F.sum(m).cast("long").alias(m) for m in FUNNEL_METRICS],
            F.count("*").alias("items"),
        )
    )


def conversion_by_parent(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI) -> DataFrame:
    totals = (
        _in_range(labelled, lo, hi)
        .groupBy(F.col("label").alias("parent_category"))
        .agg(*[F.sum(m).cast("long").alias(m) for m in FUNNEL_METRICS])
    )
    return totals.withColumn("conversion_rate", ratio_or_zero("transactions", "views"))


def top_items_per_parent(labelled: DataFrame, lo=DEFAULT_LO, hi=DEFAULT_HI, n: int = 10) -> DataFrame:
    """Per parent label, the n best-selling viewed items (a top-k report).

    The rank filter lets Spark keep only the top n per label in each task
    before the shuffle by label, so a label holding most items does not
    pull them all into one task.
    """
    perf = item_performance(labelled, lo, hi).where(F.col("views") > 0)
    w = Window.partitionBy("parent_category").orderBy(F.desc("transactions"), "item_id")
    return (
        perf.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "parent_category",
            "rank",
            "item_id",
            "views",
            "transactions",
            "conversion_rate",
        )
    )


def weekly_event_rollup(fact_daily_events: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Events per calendar year, ISO week and type. A fact row is one
    (day, type), so the row count of a group is its number of days."""
    return (
        fact_daily_events.join(dim_date.select("date_key", "year", "week_of_year"), "date_key")
        .groupBy("year", "week_of_year", "event_type")
        .agg(F.sum("total_events").cast("long").alias("total_events"), F.count("*").alias("days"))
    )


def monthly_event_rollup(fact_daily_events: DataFrame, dim_date: DataFrame) -> DataFrame:
    return (
        fact_daily_events.join(dim_date.select("date_key", "year", "month", "month_name"), "date_key")
        .groupBy("year", "month", "month_name", "event_type")
        .agg(F.sum("total_events").cast("long").alias("total_events"), F.count("*").alias("days"))
    )


def parent_category_weekly(labelled: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Weekly funnel per parent label, by calendar year and ISO week."""
    return (
        parent_category_daily(labelled, None, None)
        .join(dim_date.select("date_key", "year", "week_of_year"), "date_key")
        .groupBy("year", "week_of_year", "parent_category")
        .agg(*[F.sum(m).alias(m) for m in FUNNEL_METRICS], F.count("*").alias("days"))
    )
