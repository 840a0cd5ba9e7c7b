"""Repeated loads, erased visitors, rows set aside and new trees, on made-up feeds."""

import datetime as dt
import os

import pytest

from clickmart.operators.interests import related_items
from clickmart.plans import corrections
from clickmart.sources.tables import RawFeeds
from clickmart.sources.warehouse import Warehouse

EVENTS = "timestamp long, visitorid string, event string, itemid long, transactionid string, ingestion_date date"
PROPERTIES = "timestamp long, itemid long, property string, value string, ingestion_date date"
TREE = "categoryid long, parentid long, ingestion_date date"
T0 = 1433116800000
B1, B2, B3 = (dt.date(2015, 6, d) for d in (2, 3, 4))


def feeds(spark):
    events = [
        (T0, "a", "view", 1, None, B1), (T0, "a", "view", 1, None, B1), (T0 + 1, "b", "view", 1, None, B1),
        (T0, "a", "view", 1, None, B2), (None, "a", "view", 1, None, B2), (T0, "c", None, 1, None, B2), (T0, "c", "view", None, None, B2),
        (T0 + 86_400_000, "a", "addtocart", 2, None, B2),
    ]
    properties = [(T0, 1, "categoryid", "12", B1), (T0, 2, "categoryid", "x", B1), (T0, None, "p", "v", B2), (T0, 3, "categoryid", "11", B2)]
    tree = [(10, None, B1), (11, 10, B1), (12, 11, B1)]
    return RawFeeds(spark.createDataFrame(events, EVENTS), spark.createDataFrame(properties, PROPERTIES), spark.createDataFrame(tree, TREE))


def test_quarantine_purge_and_new_tree(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    for _ in range(2):  # loading again gives the same rows
        got = {tuple(r) for r in corrections.quarantine_load(spark, wh, feeds(spark)).collect()}
        assert got == {
            ("visitor_events", B1, "accepted", 3), ("visitor_events", B2, "accepted", 1), ("visitor_events", B2, "repeated_event", 1),
            ("visitor_events", B2, "null_time", 1), ("visitor_events", B2, "null_type", 1), ("visitor_events", B2, "null_item", 1),
            ("item_properties", B1, "accepted", 1), ("item_properties", B1, "bad_category", 1),
            ("item_properties", B2, "null_item", 1), ("item_properties", B2, "accepted", 1),
        }
    parents = lambda: {r["item_id"]: r["parent_category_id"] for r in wh.read("dim_item").collect()}
    assert parents() == {1: 11, 3: 10}
    tree = spark.createDataFrame([(11, 10), (12, 10)], "categoryid long, parentid long")
    corrections.replace_category_tree(spark, wh, tree, B3)
    assert parents() == {1: 10, 3: 10}
    with pytest.raises(ValueError):
        corrections.replace_category_tree(spark, wh, tree, B3)

    assert corrections.busiest_visitor(wh.read("raw_events")) == ["a"]
    corrections.purge_visitors(spark, scratch_dir, ["a", "never seen"])
    assert [tuple(r) for r in wh.read("fact_daily_events").collect()] == [(dt.date(2015, 6, 1), "view", 1, 1, 1)]
    assert {r["item_id"] for r in wh.read("fact_item_daily").collect()} == {1}
    for table, column in (("raw_events", "visitorid"), ("quarantined_events", "visitorid"), ("stg_events", "visitor_id")):
        assert wh.read(table).where(f"{column} = 'a'").count() == 0
    assert parents() == {1: 10, 3: 10}


def test_a_visitor_with_many_items_is_cut_in_parts(spark):
    rows = [("many", i, "addtocart") for i in range(60)] + [("few", i, "transaction") for i in (3, 7, 7)] + [("x", 1, "view"), (None, 1, "addtocart")]
    staged = spark.createDataFrame(rows, "visitor_id string, item_id long, event_type string")
    got = {(r["item_a"], r["item_b"]): tuple(r)[2:] for r in related_items(staged, items_per_part=7).collect()}
    assert len(got) == 60 * 59 // 2 and got[3, 7] == (2, 2, 2, 1.0) and got[3, 8] == (1, 2, 1, 1.0)
