"""Edge cases of staging, dimensions and checks on small made-up rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from clickmart import schemas
from clickmart.operators import marts, quality, reports, staging
from clickmart.operators.hierarchy import category_ancestry
from clickmart.plans.marts import MartSet
from clickmart.sources.tables import RawFeeds

B1 = dt.date(2025, 1, 1)
B2 = dt.date(2025, 1, 2)
ERRORS = (PySparkException, Py4JJavaError)


def events(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def props(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_ITEM_PROPERTIES)


def tree(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_CATEGORY_TREE)


def test_same_key_keeps_smallest_type(spark):
    df = events(spark, [(1000, "v", "view", 1, None, B1), (1000, "v", "addtocart", 1, "", B1)])
    out = staging.stage_events(df).collect()
    assert len(out) == 1
    assert out[0]["event_type"] == "addtocart"
    assert out[0]["transaction_id"] == ""


def test_types_keep_white_space_and_lower_case(spark):
    df = events(spark, [(1000, "v", "View ", 1, None, B1), (2000, "v", "VIEW", 1, None, B1)])
    types = sorted(r["event_type"] for r in staging.stage_events(df).collect())
    assert types == ["view", "view "]


def test_event_repeated_in_two_batches_raises(spark):
    df = events(spark, [(1000, "v", "view", 1, None, B1), (1000, "v", "view", 1, None, B2)])
    with pytest.raises(ERRORS):
        staging.stage_events(df).collect()


def test_null_parts_hashing_alike_raise(spark):
    # Made-up ids: NULL parts are skipped by the hash, so these two keys collide.
    df = events(spark, [(1000, "7", "view", None, None, B1), (1000, None, "view", 7, None, B1)])
    with pytest.raises(ERRORS):
        staging.stage_events(df).collect()


def test_session_time_zone_changes_nothing(spark):
    df = events(spark, [(1433116800999, "v1", "view", 10, None, B1), (1451606399000, "v", "view", 2, None, B1)])
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = sorted((r["event_ts"], r["event_date"]) for r in staging.stage_events(df).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted((r["event_ts"], r["event_date"]) for r in staging.stage_events(df).collect())
    assert tokyo == utc
    assert utc[0] == (dt.datetime(2015, 6, 1, 0, 0, 0), dt.date(2015, 6, 1))


def test_calendar_new_year(spark):
    dates = spark.createDataFrame([(dt.date(2016, 1, 1),)], "date_key date")
    r = marts.calendar_rows(dates).first()
    assert (r["year"], r["week_of_year"], r["month_name"], r["day_name"]) == (2016, 53, "Jan", "Fri")


def test_null_time_property_wins_and_last_batch_wins(spark):
    df = props(
        spark,
        [
            (5000, 1, "p", "dated", B1),
            (None, 1, "p", "undated", B1),
            (100, 2, "p", "new", B1),
            (1, 2, "p", "old but later", B2),
            (7, 3, "p", None, B1),
            (7, 3, "p", "a", B1),
            (7, 3, "p", "b", B1),
        ],
    )
    got = {r["item_id"]: r["value"] for r in staging.stage_item_properties(df).collect()}
    assert got == {1: "undated", 2: "old but later", 3: "b"}


def test_non_numeric_category_raises_even_if_overwritten(spark):
    p = props(spark, [(1, 1, "categoryid", "n5.000", B1), (1, 1, "categoryid", "5", B2)])
    t = staging.stage_category_tree(tree(spark, [(5, None, B1)]))
    with pytest.raises(ERRORS):
        marts.build_dim_item(p, t).collect()
    bad = quality.category_value_violations(p).collect()
    assert [(r["item_id"], r["value"]) for r in bad] == [(1, "n5.000")]


def test_category_checks_accept_signed_integers(spark):
    p = props(spark, [(1, 1, "categoryid", "+5", B1), (1, 2, "categoryid", "-3", B1),
                      (1, 3, "categoryid", "5.0", B1), (1, 4, "categoryid", " 5", B1),
                      (1, 5, "categoryid", "99999999999999999999", B1), (1, 6, "available", "x", B1)])
    bad = sorted(r["item_id"] for r in quality.category_value_violations(p).collect())
    assert bad == [3, 4, 5]


def test_tree_change_does_not_refresh_other_items(spark):
    raw = RawFeeds(
        events(spark, []),
        props(spark, [(1, 1, "categoryid", "5", B1)]),
        tree(spark, [(5, 1, B2), (1, None, B2)]),
    )
    m = MartSet.from_raw(raw)
    # The item's batch predates the tree rows, so its parent stays NULL.
    assert [tuple(r) for r in m.dim_item.select("item_id", "parent_category_id").collect()] == [(1, None)]
    drift = reports.dim_item_tree_drift(m.dim_item, m.stg_category_tree).collect()
    assert [(r["item_id"], r["stored_parent"], r["current_parent"]) for r in drift] == [(1, None, 1)]


def test_null_item_on_dated_event_breaks_the_item_fact(spark):
    stg = staging.stage_events(events(spark, [(1000, "v", "view", None, None, B1)]))
    with pytest.raises(ERRORS):
        marts.build_fact_item_daily(stg).collect()
    keys = reports.check_keys(
        events(spark, [(1000, "v", "view", None, None, B1)]), props(spark, []), tree(spark, [])
    )
    by_table = {r["table_name"]: r for r in keys.collect()}
    assert by_table["fact_item_daily"]["null_keys"] == 1
    assert not by_table["fact_item_daily"]["passed"]
    assert by_table["stg_events"]["passed"]


def test_batch_checks_fail_on_missing_staged_row(spark):
    raw = events(spark, [(1000, "v", "view", 1, None, B1), (2000, "v", "view", 1, None, B1)])
    staged = staging.stage_events(raw).limit(1)
    rows = quality.check_event_counts(raw, staged).collect()
    assert not rows[0]["passed"]
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_failure(quality.check_event_counts(raw, staged))


def test_empty_batch_passes(spark):
    raw = events(spark, [])
    staged = staging.stage_events(raw)
    assert quality.check_event_counts(raw, staged).collect() == []


def test_category_ancestry_statuses(spark):
    t = staging.stage_category_tree(
        tree(spark, [(1, None, B1), (2, 1, B1), (3, 2, B1), (4, 99, B1), (5, 6, B1), (6, 5, B1)])
    )
    got = {r["category_id"]: (r["root_id"], r["depth"], list(r["path"]), r["status"]) for r in category_ancestry(t).collect()}
    assert got[1] == (1, 0, [1], "ok")
    assert got[3] == (1, 2, [1, 2, 3], "ok")
    assert got[4] == (None, None, [4], "broken")
    assert got[5] == (None, None, [5, 6], "cycle")


def test_dedup_report_counts(spark):
    raw = events(
        spark,
        [
            (1000, "v", "view", 1, None, B1),
            (1000, "v", "view", 1, None, B1),
            (1000, "v", "addtocart", 1, None, B1),
            (2000, "v", "view", 1, None, B1),
        ],
    )
    r = reports.dedup_report(raw).first()
    assert (r["raw_rows"], r["staged_events"], r["removed_rows"], r["exact_repeats"], r["type_conflicts"]) == (4, 2, 2, 1, 1)
