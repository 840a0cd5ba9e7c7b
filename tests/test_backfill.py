"""Facts of many batches applied in one run, on made-up events."""

import datetime as dt

import pytest

from clickmart import schemas
from clickmart.operators import marts, staging
from clickmart.plans import incremental
from clickmart.sources.warehouse import Warehouse


def test_backfill_writes_the_facts_of_each_batch_without_a_write_per_batch_and_day(spark, scratch_dir, monkeypatch):
    # Made up for the test: six batches, each with new and late events of the same three days.
    first = dt.date(2025, 1, 4)
    batches = [first + dt.timedelta(days=i) for i in range(6)]
    rows = [
        (1735689600000 + day * 86400000 + i, f"v{(i + day) % 4}", ("view", "addtocart", "transaction")[i % 3], i % 2 + 1, None, b)
        for i, b in enumerate(batches) for day in range(3)
    ]
    repeated = (*rows[0][:5], batches[4])
    written, write = [], Warehouse.replace_partitions
    monkeypatch.setattr(Warehouse, "replace_partitions", lambda self, name, *a, **k: (written.append(name), write(self, name, *a, **k))[1])
    for events, good in ((rows, 6), ([*rows, repeated], 4)):
        raw = spark.createDataFrame(events, schemas.RAW_EVENTS)
        wh = Warehouse(spark, f"{scratch_dir}/{good}")
        wh.replace_partitions("raw_events", raw)
        written.clear()
        if good == 6:
            checks = incremental.backfill(spark, wh, together=3)
            assert [r["ingestion_date"] for r in checks] == [b for b in batches for _ in range(3)]
            assert written.count("fact_item_daily") == 2
        else:  # the fifth batch repeats an event of the first: only those before it count
            with pytest.raises(Exception, match="already staged by another batch"):
                incremental.backfill(spark, wh, together=3)
        staged = staging.stage_events(raw.where(raw.ingestion_date < batches[good]) if good < 6 else raw)
        for name, expected in (("fact_daily_events", marts.build_fact_daily_events(staged)), ("fact_item_daily", marts.build_fact_item_daily(staged))):
            assert sorted(map(tuple, wh.read(name).collect())) == sorted(map(tuple, expected.collect())), (name, good)


def test_published_builds_count_before_they_are_settled(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    wh.replace_partitions("fact_item_daily", spark.createDataFrame([(day, 1, 1, 0, 0), (day, 2, 1, 0, 0)], schemas.FACT_ITEM_DAILY))
    daily = spark.createDataFrame([(day, "view", 5, 1, 1, 1)], "date_key date, event_type string, total_events long, unique_visitors long, unique_items long, build int")
    items = spark.createDataFrame([(day, 1, 2, 0, 0, 1), (day, 1, 3, 0, 0, 2), (other, 1, 9, 0, 0, 3)], "date_key date, item_id long, views long, add_to_cart long, transactions long, build int")
    wh.write_builds({"fact_item_daily": items, "fact_daily_events": daily.union(daily.selectExpr("date_key", "event_type", "6L", "1L", "1L", "2"))})
    before = {(day, 1, 1, 0, 0), (day, 2, 1, 0, 0)}
    assert set(map(tuple, wh.read("fact_item_daily").collect())) == before
    wh.publish_build(1)
    wh.publish_build(2)
    after = {(day, 1, 3, 0, 0), (day, 2, 1, 0, 0)}
    assert set(map(tuple, wh.read("fact_item_daily").collect())) == after
    wh.settle([1, 2])
    assert set(map(tuple, wh.stored("fact_item_daily").collect())) == after
    assert [r["total_events"] for r in wh.stored("fact_daily_events").collect()] == [6]
