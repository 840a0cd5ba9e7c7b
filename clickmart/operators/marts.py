"""Star schema builders: calendar and item dimensions, daily facts.

Facts are pure functions of staged events, so building them for a set
of days from all batches equals building them at once; distinct counts
are always recomputed from events, never added across batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    ADD_TO_CART,
    CATEGORY_PROPERTY,
    TRANSACTION,
    VIEW,
    category_value_to_id,
    epoch_ms_to_utc,
    passes,
)
from clickmart.operators.staging import property_batch_winners


def impacted_days(staged_events: DataFrame) -> DataFrame:
    """Per batch, the event days its staged events touch, with event counts."""
    return staged_events.groupBy("ingestion_date", "event_date").agg(
        F.count("*").alias("staged_events")
    )


def calendar_rows(dates: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Calendar attributes of distinct non-NULL dates.

    The week is ISO-8601 while the year stays the calendar year, so
    2016-01-01 is year 2016, week 53.
    """
    d = F.col(date_col)
    return (
        dates.select(d.alias("date_key"))
        .where(F.col("date_key").isNotNull())
        .distinct()
        .select(
            "date_key",
            F.year("date_key").cast("smallint").alias("year"),
            F.quarter("date_key").cast("smallint").alias("quarter"),
            F.month("date_key").cast("smallint").alias("month"),
            F.date_format("date_key", "MMM").alias("month_name"),
            F.weekofyear("date_key").cast("smallint").alias("week_of_year"),
            F.dayofmonth("date_key").cast("smallint").alias("day_of_month"),
            F.date_format("date_key", "EEE").alias("day_name"),
        )
    )


def build_dim_date(staged_events: DataFrame) -> DataFrame:
    """Calendar dimension for every day that has staged events."""
    return calendar_rows(staged_events, "event_date")


def category_batch_rows(raw_properties: DataFrame) -> DataFrame:
    """Per batch, the staged 'categoryid' rows of each item, with the value
    parsed. A non-empty value that is not an integer raises, even when a
    later batch would overwrite it, as a batch-by-batch build would."""
    winners = property_batch_winners(
        raw_properties.where(F.col("property") == CATEGORY_PROPERTY)
    )
    return winners.select(
        F.col("itemid").alias("item_id"),
        category_value_to_id("value", "itemid").alias("category_id"),
        epoch_ms_to_utc("timestamp").alias("updated_at"),
        F.col("ingestion_date").alias("batch"),
    )


def resolve_parents(category_rows: DataFrame, staged_tree: DataFrame, history: bool = False) -> DataFrame:
    """Item dimension rows from category rows carrying their ``batch``.

    The parent is one hop up in the tree as staged when the row's batch
    was processed: tree rows of that and earlier batches. A category
    missing from the tree, or a root, gives a NULL parent. With
    ``history`` the tree may hold one row per category and batch, and the
    latest row not after the item's batch applies.
    """
    tree = staged_tree.select(
        F.col("category_id").alias("t_category"),
        F.col("parent_id").alias("t_parent"),
        F.col("ingestion_date").alias("t_batch"),
    )
    joined = category_rows.join(
        tree,
        (F.col("category_id") == F.col("t_category")) & (F.col("t_batch") <= F.col("batch")),
        "left",
    )
    if history:
        joined = joined.groupBy("item_id", "batch", "category_id", "updated_at").agg(
            F.max(F.struct("t_batch", "t_parent")).alias("t")
        ).select("item_id", "batch", "category_id", "updated_at", F.col("t.t_parent").alias("t_parent"))
    return joined.select(
        "item_id",
        "category_id",
        F.col("t_parent").alias("parent_category_id"),
        "updated_at",
        F.col("batch").alias("ingestion_date"),
    )


def latest_category_rows(category_rows: DataFrame) -> DataFrame:
    """The category row of each item from its last batch."""
    last = category_rows.groupBy("item_id").agg(
        F.max(F.struct("batch", "category_id", "updated_at")).alias("r")
    )
    return last.select(
        "item_id",
        F.col("r.category_id").alias("category_id"),
        F.col("r.updated_at").alias("updated_at"),
        F.col("r.batch").alias("batch"),
    )


def build_dim_item(raw_properties: DataFrame, staged_tree: DataFrame) -> DataFrame:
    """Item dimension after all batches: each item's current category and
    that category's direct parent (never the grandparent)."""
    return resolve_parents(latest_category_rows(category_batch_rows(raw_properties)), staged_tree).drop("ingestion_date")


def _dated(staged_events: DataFrame) -> DataFrame:
    return staged_events.where(F.col("event_date").isNotNull())


def build_fact_daily_events(staged_events: DataFrame) -> DataFrame:
    """Per event day and type: events, exact distinct visitors and items.

    Every lower-cased type is its own group, unknown ones included; a
    NULL type on a dated event raises.
    """
    grouped = _dated(staged_events).groupBy("event_date", "event_type").agg(
        F.count("*").alias("total_events"),
        F.count_distinct("visitor_id").alias("unique_visitors"),
        F.count_distinct("item_id").alias("unique_items"),
    )
    typed = passes(F.col("event_type").isNull(), "NULL event type on a dated event")
    return grouped.where(typed).select(
        F.col("event_date").alias("date_key"),
        "event_type",
        "total_events",
        "unique_visitors",
        "unique_items",
    )


def build_fact_item_daily(staged_events: DataFrame) -> DataFrame:
    """Per event day and item: views, cart additions and purchase events.

    Types must match exactly; an item seen only with other types gets
    zeros. A NULL item on a dated event raises.
    """
    et = F.col("event_type")
    grouped = _dated(staged_events).groupBy("event_date", "item_id").agg(
        F.count_if(et == VIEW).alias("views"),
        F.count_if(et == ADD_TO_CART).alias("add_to_cart"),
        F.count_if(et == TRANSACTION).alias("transactions"),
    )
    named = passes(F.col("item_id").isNull(), "NULL item on a dated event")
    return grouped.where(named).select(
        F.col("event_date").alias("date_key"),
        "item_id",
        "views",
        "add_to_cart",
        "transactions",
    )


def fact_item_daily_by_build(staged_events: DataFrame) -> DataFrame:
    """The rows of the daily item fact that each of several builds changes, as
    they are after it. An event counts from the build in its column ``since``
    on; 0 stands for all earlier ones."""
    et = F.col("event_type")
    parts = _dated(staged_events).groupBy("event_date", "item_id", "since").agg(
        F.count_if(et == VIEW).alias("views"),
        F.count_if(et == ADD_TO_CART).alias("add_to_cart"),
        F.count_if(et == TRANSACTION).alias("transactions"),
    )
    named = passes(F.col("item_id").isNull(), "NULL item on a dated event")
    return _after_each(parts.where(named), "item_id", ("views", "add_to_cart", "transactions"))


def fact_daily_events_by_build(staged_events: DataFrame) -> DataFrame:
    """The rows of the daily event fact that each build changes, as for items.
    A visitor or item counts once, from its first event of the day and type on."""
    day_type = ["event_date", "event_type"]
    typed = passes(F.col("event_type").isNull(), "NULL event type on a dated event")
    dated = _dated(staged_events)

    def first_seen(column: str) -> DataFrame:
        return dated.where(F.col(column).isNotNull()).groupBy(*day_type, column).agg(F.min("since").alias("since"))

    parts = dated.groupBy(*day_type, "since").agg(F.count("*").alias("total_events"))
    for column, name in (("visitor_id", "unique_visitors"), ("item_id", "unique_items")):
        parts = parts.unionByName(first_seen(column).groupBy(*day_type, "since").agg(F.count("*").alias(name)), allowMissingColumns=True)
    counts = ("total_events", "unique_visitors", "unique_items")
    new = parts.groupBy(*day_type, "since").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return _after_each(new.where(typed), "event_type", counts)


def _after_each(new: DataFrame, key: str, counts: tuple[str, ...]) -> DataFrame:
    """Counts up to each build, from those that came with it."""
    so_far = Window.partitionBy("event_date", key).orderBy("since")
    totals = new.select(F.col("event_date").alias("date_key"), key, F.col("since").alias("build"), *[F.sum(c).over(so_far).alias(c) for c in counts])
    return totals.where("build > 0")


def build_approx_fact_daily_events(staged_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily event fact with HyperLogLog++ distinct counts.

    One hash aggregation with mergeable sketches instead of the expand and
    two-level shuffle that exact distinct counts need.
    """
    grouped = _dated(staged_events).groupBy("event_date", "event_type").agg(
        F.count("*").alias("total_events"),
        F.approx_count_distinct("visitor_id", rsd).alias("unique_visitors_est"),
        F.approx_count_distinct("item_id", rsd).alias("unique_items_est"),
    )
    return grouped.select(
        F.col("event_date").alias("date_key"),
        "event_type",
        "total_events",
        "unique_visitors_est",
        "unique_items_est",
    )
