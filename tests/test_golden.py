"""The two-batch golden case, built at once and batch by batch."""

import datetime as dt

import pytest

from clickmart import schemas
from clickmart.functions.columns import ALL
from clickmart.operators import analytics as A
from clickmart.plans import incremental
from clickmart.plans.marts import MartSet
from clickmart.sources.tables import RawFeeds
from clickmart.sources.warehouse import Warehouse
from tests.golden import B1, B2, d, frames

LO, HI = dt.date(2015, 1, 1), dt.date(2015, 12, 31)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def ts(month, day, h, m, s):
    return dt.datetime(2015, month, day, h, m, s)


@pytest.fixture(scope="module")
def after_b1(spark):
    return MartSet.from_raw(frames(spark, (B1,)))


@pytest.fixture(scope="module")
def after_b2(spark):
    return MartSet.from_raw(frames(spark))


def test_staged_counts_and_ids(after_b1, after_b2):
    assert after_b1.stg_events.count() == 6
    assert after_b2.stg_events.count() == 9
    assert after_b1.stg_item_properties.count() == 4
    assert after_b2.stg_item_properties.count() == 6
    ids = {r["event_id"]: r for r in after_b2.stg_events.collect()}
    assert "dff5b723842005e5172d3a9e08fbb8ac" in ids
    assert ids["58c33c7c659ebd90a527bc6d3aff05f6"]["transaction_id"] == "t1"
    first = ids["dff5b723842005e5172d3a9e08fbb8ac"]
    assert first["event_ts"] == dt.datetime(2015, 6, 1, 0, 0, 0)
    assert first["event_date"] == d(6, 1)


def test_dim_date(after_b2):
    got = rows(after_b2.dim_date, "date_key", "year", "quarter", "month", "month_name", "week_of_year", "day_name")
    assert got == [
        (d(6, 1), 2015, 2, 6, "Jun", 23, "Mon"),
        (d(6, 2), 2015, 2, 6, "Jun", 23, "Tue"),
        (d(6, 3), 2015, 2, 6, "Jun", 23, "Wed"),
    ]


def test_dim_item(after_b1, after_b2):
    cols = ("item_id", "category_id", "parent_category_id", "updated_at")
    assert rows(after_b1.dim_item, *cols) == [
        (10, 6, 11, ts(5, 31, 19, 20, 0)),
        (20, 7, 11, ts(5, 30, 15, 33, 20)),
        (30, 1, None, ts(5, 30, 15, 33, 20)),
    ]
    assert rows(after_b2.dim_item, *cols) == [
        (10, 6, 11, ts(5, 31, 19, 20, 0)),
        (20, 5, 1, ts(5, 19, 1, 46, 40)),
        (30, 1, None, ts(5, 30, 15, 33, 20)),
        (40, None, None, ts(5, 30, 15, 33, 20)),
        (60, 999, None, ts(5, 30, 15, 33, 20)),
    ]


def test_facts(after_b1, after_b2):
    cols = ("date_key", "event_type", "total_events", "unique_visitors", "unique_items")
    assert rows(after_b1.fact_daily_events, *cols) == [
        (d(6, 1), "addtocart", 1, 1, 1),
        (d(6, 1), "transaction", 1, 1, 1),
        (d(6, 1), "view", 3, 3, 2),
        (d(6, 2), "view", 1, 1, 1),
    ]
    assert rows(after_b2.fact_daily_events, *cols) == [
        (d(6, 1), "addtocart", 1, 1, 1),
        (d(6, 1), "transaction", 1, 1, 1),
        (d(6, 1), "view", 4, 4, 2),
        (d(6, 2), "view", 1, 1, 1),
        (d(6, 3), "click", 1, 1, 1),
        (d(6, 3), "transaction", 1, 1, 1),
    ]
    item_cols = ("date_key", "item_id", "views", "add_to_cart", "transactions")
    assert rows(after_b2.fact_item_daily, *item_cols) == [
        (d(6, 1), 10, 2, 1, 1),
        (d(6, 1), 20, 2, 0, 0),
        (d(6, 2), 30, 1, 0, 0),
        (d(6, 3), 40, 0, 0, 1),
        (d(6, 3), 50, 0, 0, 0),
    ]


def test_panels(after_b2):
    m = after_b2
    lab = A.labelled_item_facts(m.fact_item_daily, m.dim_item)
    f = m.fact_daily_events
    assert rows(A.events_by_day(f, LO, HI), "time", "metric", "total_events") == [
        (d(6, 1), "view", 4),
        (d(6, 2), "view", 1),
    ]
    assert [tuple(r) for r in A.event_type_distribution(f, LO, HI, ALL).collect()] == [
        ("view", 5), ("transaction", 2), ("addtocart", 1), ("click", 1)
    ]
    midnight = dt.datetime(2015, 6, 3)
    assert tuple(A.total_views(lab, LO, HI).first()) == (midnight, 5)
    assert tuple(A.total_add_to_cart(lab, LO, HI).first()) == (midnight, 1)
    assert tuple(A.total_transactions(lab, LO, HI).first()) == (midnight, 2)
    assert tuple(A.total_views(lab, LO, HI, ["1"]).first()) == (dt.datetime(2015, 6, 1), 4)
    assert tuple(A.total_views(lab, LO, HI, ["1"], exact=True).first()) == (dt.datetime(2015, 6, 1), 2)
    assert tuple(A.total_views(lab, dt.date(2016, 1, 1), dt.date(2016, 2, 1)).first()) == (None, None)
    assert [tuple(r) for r in A.conversion_by_day(lab, LO, HI).collect()] == [
        (dt.datetime(2015, 6, 2), 0.0), (dt.datetime(2015, 6, 3), 0.0)
    ]
    assert [tuple(r) for r in A.conversion_by_day(lab, LO, HI, "").collect()][0] == (dt.datetime(2015, 6, 1), 25.0)
    assert [tuple(r) for r in A.funnel_by_day(lab, LO, HI).collect()] == [
        (d(6, 2), "add_to_cart", 0), (d(6, 2), "transactions", 0), (d(6, 2), "views", 1),
        (d(6, 3), "add_to_cart", 0), (d(6, 3), "transactions", 1), (d(6, 3), "views", 0),
    ]
    top = A.top_selling_items(lab, LO, HI).collect()
    assert [(r["item_id"], r["conversion_rate"]) for r in top] == [(10, 0.5), (20, 0.0), (30, 0.0)]
    low = A.lowest_conversion_items(lab, LO, HI).collect()
    assert [(r["metric"], r["value"]) for r in low] == [("20", 0.0), ("30", 0.0), ("10", 0.5)]
    reach = [tuple(r) for r in A.visitors_and_item_reach(f, m.fact_item_daily, LO, HI).collect()]
    assert reach == [
        (d(6, 1), "unique_items", 2), (d(6, 1), "unique_visitors", 1),
        (d(6, 2), "unique_items", 1), (d(6, 2), "unique_visitors", None),
        (d(6, 3), "unique_items", 0), (d(6, 3), "unique_visitors", None),
    ]
    assert [r[0] for r in A.list_event_types(f).collect()] == ["addtocart", "click", "transaction", "view"]
    assert [r[0] for r in A.list_parent_categories(m.dim_item).collect()] == ["1", "11", "UNCATEGORIZED"]
    assert tuple(A.mart_summary(f).first()) == (d(6, 1), d(6, 3), 6)


def _stored(wh, name, cols):
    return rows(wh.read(name), *cols)


def test_batch_by_batch_matches_at_once(spark, scratch_dir, after_b2):
    wh = Warehouse(spark, scratch_dir)
    incremental.land_raw(wh, frames(spark))
    for batch in (B1, B2):
        checks = incremental.refresh_marts(spark, wh, [batch])
        assert all(r["passed"] for r in checks)
    for name in ("stg_events", "stg_item_properties", "stg_category_tree", "dim_date", "dim_item",
                 "fact_daily_events", "fact_item_daily"):
        cols = wh.read(name).columns
        assert _stored(wh, name, cols) == rows(after_b2.table(name), *cols), name


def test_replaying_an_older_batch_changes_nothing(spark, scratch_dir):
    raw = frames(spark)
    # Made up for the test: the second batch moves category 7, which item 20 had in the first, and item 10's category 6.
    tree = raw.category_tree.union(spark.createDataFrame([(7, 5, B2), (6, 5, B2)], raw.category_tree.schema))
    wh = Warehouse(spark, scratch_dir)
    incremental.land_raw(wh, RawFeeds(raw.events, raw.item_properties, tree))
    for batch in (B1, B2):
        incremental.refresh_marts(spark, wh, [batch])
    before = {n: sorted(map(str, wh.read(n).collect())) for n in schemas.STAGED_AND_MART_TABLES}
    incremental.refresh_marts(spark, wh, [B1])
    assert {n: sorted(map(str, wh.read(n).collect())) for n in before} == before


def test_replay_and_replacement(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    incremental.land_raw(wh, frames(spark))
    incremental.refresh_marts(spark, wh, [B1, B2])
    before = {n: sorted(map(tuple, wh.read(n).collect())) for n in ("fact_daily_events", "fact_item_daily")}
    incremental.refresh_marts(spark, wh, [B2])
    for n, old in before.items():
        assert sorted(map(tuple, wh.read(n).collect())) == old
    # B2 reloaded without its 06-03 events: that day disappears from the facts.
    ev = frames(spark).events
    stand_in = ev.where((ev.ingestion_date == B2) & (ev.timestamp < 1433289600000))
    incremental.reload_batch(spark, wh, B2, events=stand_in)
    days = {r["date_key"] for r in wh.read("fact_daily_events").collect()}
    assert days == {d(6, 1), d(6, 2)}
    assert {r["date_key"] for r in wh.read("fact_item_daily").collect()} == {d(6, 1), d(6, 2)}
    # Reloaded with no rows at all, B2's late 06-01 view goes too.
    incremental.reload_batch(spark, wh, B2, events=ev.limit(0))
    views = {(r["date_key"], r["event_type"]): r["total_events"] for r in wh.read("fact_daily_events").collect()}
    assert views[(d(6, 1), "view")] == 3
    assert wh.read("stg_events").where("ingestion_date = DATE'2025-01-02'").count() == 0
