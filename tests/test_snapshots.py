"""Snapshots of keyed tables, on made-up properties."""

import datetime as dt

from clickmart.plans import incremental
from clickmart.sources.warehouse import Warehouse

B = [dt.date(2015, 6, d) for d in range(1, 6)]
PROPERTIES = "timestamp long, itemid long, property string, value string"


def load(spark, wh, day, *rows):
    incremental.replace_raw_batch(wh, "raw_item_properties", day, spark.createDataFrame([(1, *r) for r in rows], PROPERTIES))
    incremental.apply_property_batches(wh, [day])


def test_reads_merge_only_batches_after_the_snapshot(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    values = lambda: {(r["item_id"], r["property"]): r["value"] for r in wh.read("stg_item_properties").collect()}
    load(spark, wh, B[0], (1, "categoryid", "7"), (2, "categoryid", "7"))
    load(spark, wh, B[1], (1, "categoryid", "8"))
    load(spark, wh, B[2], (3, "categoryid", "9"))
    before = values()
    assert incremental.compact(wh, after=3) == []
    assert incremental.compact(wh, after=2) == ["stg_item_properties", "dim_item"]
    assert wh.batches_to_merge("dim_item") == [] and values() == before

    # A later batch leaves the snapshot in use.
    load(spark, wh, B[3], (2, "categoryid", "5"))
    assert wh.batches_to_merge("stg_item_properties") == ["2015-06-04"]
    assert values() == {**before, (2, "categoryid"): "5"}
    wh.compact("stg_item_properties")

    # One that it covers does not: item 1 gets back what the first batch set.
    load(spark, wh, B[1], (4, "categoryid", "6"))
    assert len(wh.batches_to_merge("stg_item_properties")) == 4
    assert values() == {(1, "categoryid"): "7", (2, "categoryid"): "5", (3, "categoryid"): "9", (4, "categoryid"): "6"}
    assert {r["item_id"]: r["category_id"] for r in wh.read("dim_item").collect()} == {1: 7, 2: 5, 3: 9, 4: 6}
