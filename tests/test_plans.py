"""Physical plan properties that matter at scale."""

import os
import re

from clickmart.operators import analytics as A
from clickmart.plans import queries as q
from clickmart.plans.marts import MartSet
from clickmart.sources.warehouse import Warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_report(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    for name in ("flagship_top_sellers", "top_items_per_parent", "dedup_report", "check_keys",
                 "property_state_divergence", "daily_kpis", "raw_null_profile"):
        text = plan_text(getattr(q, name)(spark, small))
        assert "Python" not in text and "ArrowEval" not in text, name


def test_raw_scan_reads_only_needed_columns(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    df = q.event_type_spellings(spark, small)
    text = plan_text(df)
    assert "ReadSchema: struct<event:string>" in text


def test_date_range_prunes_stored_fact_partitions(spark, data_dir, scratch_dir):
    small = os.path.join(data_dir, "sf0.001")
    m = MartSet.read(spark, small)
    wh = Warehouse(spark, scratch_dir)
    wh.overwrite("fact_daily_events", m.fact_daily_events)
    panel = A.events_by_day(wh.read("fact_daily_events"), "2015-06-01", "2015-06-07")
    text = plan_text(panel)
    assert "PartitionFilters: [isnotnull(date_key" in text
    assert len(panel.collect()) <= 7


def test_per_label_top_k_limits_before_the_shuffle(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    text = plan_text(q.top_items_per_parent(spark, small))
    assert "WindowGroupLimit" in text


def test_range_panels_push_the_range_into_the_raw_scan(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    text = plan_text(q.events_by_day(spark, small, "2015-06-01", "2015-06-07"))
    # The bounds apply to the raw millisecond column, before staging.
    assert re.search(r"timestamp#\d+L >= 1433116799000", text)
    assert re.search(r"timestamp#\d+L < 1433721601000", text)


def test_staging_shuffles_raw_rows_once_and_without_their_ids(spark, data_dir):
    text = plan_text(q.stage_events(spark, os.path.join(data_dir, "sf0.001")))
    above, below = text.split("Exchange hashpartitioning")
    assert "Aggregate" in above and "Aggregate" not in below
    assert "event_id" not in below
