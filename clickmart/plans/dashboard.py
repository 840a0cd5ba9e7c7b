"""All dashboard panels under one set of filters.

Whole dashboards compute the facts and the item dimension once, hold them
while the panels run, and release them: the panels themselves are small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.columns import ADD_TO_CART, ALL, UNCATEGORIZED, VIEW, midnight
from clickmart.operators import analytics as A
from clickmart.session import checkpoint_root
from clickmart.sources.warehouse import Warehouse


def dashboard(
    fact_daily_events: DataFrame,
    fact_item_daily: DataFrame,
    dim_item: DataFrame,
    lo=A.DEFAULT_LO,
    hi=A.DEFAULT_HI,
    types=(VIEW,),
    parents=ALL,
) -> dict[str, DataFrame]:
    """Every panel and both selector lists, by name.

    Panels the dashboard pins to a fixed pattern (unique visitors, daily
    conversion, funnel, reach) keep their defaults here, as on screen.
    """
    labelled = A.labelled_item_facts(fact_item_daily, dim_item, lo, hi)
    return {
        "events_by_day": A.events_by_day(fact_daily_events, lo, hi, types),
        "unique_visitors_by_day": A.unique_visitors_by_day(fact_daily_events, lo, hi, VIEW),
        "event_type_distribution": A.event_type_distribution(fact_daily_events, lo, hi, types),
        "total_views": A.total_views(labelled, lo, hi, parents),
        "total_add_to_cart": A.total_add_to_cart(labelled, lo, hi, parents),
        "total_transactions": A.total_transactions(labelled, lo, hi, parents),
        "conversion_by_day": A.conversion_by_day(labelled, lo, hi, UNCATEGORIZED),
        "funnel_by_day": A.funnel_by_day(labelled, lo, hi, UNCATEGORIZED),
        "top_selling_items": A.top_selling_items(labelled, lo, hi, parents),
        "lowest_conversion_items": A.lowest_conversion_items(labelled, lo, hi, parents),
        "visitors_and_item_reach": A.visitors_and_item_reach(
            fact_daily_events, fact_item_daily, lo, hi, ADD_TO_CART
        ),
        "list_event_types": A.list_event_types(fact_daily_events),
        "list_parent_categories": A.list_parent_categories(dim_item),
    }


def _held(result: Callable[..., DataFrame], *marts: DataFrame) -> DataFrame:
    """``result`` of the marts, each computed once and released after."""
    checkpoint_root(marts[0].sparkSession)
    marts = [m.persist() for m in marts]
    try:
        return result(*marts).checkpoint()
    finally:
        for m in marts:
            m.unpersist()


def _long(panel: str, df: DataFrame, time, metric, value) -> DataFrame:
    return df.select(
        F.lit(panel).alias("panel"),
        (midnight(time) if time is not None else F.lit(None).cast("timestamp_ntz")).alias("time"),
        (metric if metric is not None else F.lit(None)).cast("string").alias("metric"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
    )


def dashboard_long(
    fact_daily_events: DataFrame,
    fact_item_daily: DataFrame,
    dim_item: DataFrame,
    lo=A.DEFAULT_LO,
    hi=A.DEFAULT_HI,
    types=(VIEW,),
    parents=ALL,
) -> DataFrame:
    """The whole dashboard as one long table (panel, time, metric, value).

    Ranking panels put the item id in ``metric``; selector lists put the
    option in ``metric`` with no time or value.
    """
    return _held(
        lambda *marts: _all_long(dashboard(*marts, lo, hi, types, parents)),
        fact_daily_events, fact_item_daily, dim_item,
    )


def _all_long(p: dict[str, DataFrame]) -> DataFrame:
    c = F.col
    parts = [
        _long("events_by_day", p["events_by_day"], c("time"), c("metric"), c("total_events")),
        _long("unique_visitors_by_day", p["unique_visitors_by_day"], c("time"), c("metric"), c("visitors")),
        _long("event_type_distribution", p["event_type_distribution"], None, c("metric"), c("value")),
        _long("total_views", p["total_views"], c("time"), F.lit("views"), c("value")),
        _long("total_add_to_cart", p["total_add_to_cart"], c("time"), F.lit("add_to_cart"), c("value")),
        _long("total_transactions", p["total_transactions"], c("time"), F.lit("transactions"), c("value")),
        _long("conversion_by_day", p["conversion_by_day"], c("time"), F.lit("conversion_pct"), c("value")),
        _long("funnel_by_day", p["funnel_by_day"], c("time"), c("metric"), c("value")),
        _long("top_selling_items", p["top_selling_items"], c("time"), c("item_id"), c("transactions")),
        _long("lowest_conversion_items", p["lowest_conversion_items"], c("time"), c("metric"), c("value")),
        _long("visitors_and_item_reach", p["visitors_and_item_reach"], c("time"), c("metric"), c("value")),
        _long("list_event_types", p["list_event_types"], None, c("event_type"), None),
        _long("list_parent_categories", p["list_parent_categories"], None, c("parent_category"), None),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_between(wh: Warehouse, fact: str, lo, hi) -> DataFrame:
    """Days ``lo`` to ``hi`` of a stored fact; other partitions stay unread."""
    return wh.read(fact).where(F.col("date_key").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))


def warehouse_panels(
    spark: SparkSession, warehouse_dir: str, lo=A.DEFAULT_LO, hi=A.DEFAULT_HI, types=(VIEW,), parents=ALL
) -> DataFrame:
    """All panels from the marts stored in a warehouse folder, as one table
    (panel, time, metric, value).

    ``metric`` is the item id for rankings and NULL for panels with a single
    series; ``value`` is the number of purchases for best sellers.
    """
    wh = Warehouse(spark, warehouse_dir)

    def panels(*marts: DataFrame) -> DataFrame:
        out = None
        for name, df in dashboard(*marts, lo, hi, types, parents).items():
            if name.startswith("list_"):
                continue
            first = lambda *names: next((F.col(n) for n in names if n in df.columns), None)
            value = first("value", "total_events", "visitors", "transactions")
            part = _long(name, df, first("time"), first("metric", "item_id"), value)
            out = part if out is None else out.unionByName(part)
        return out

    facts = [stored_between(wh, name, lo, hi) for name in ("fact_daily_events", "fact_item_daily")]
    return _held(panels, *facts, wh.read("dim_item"))
