"""How often staging moves rows, and what its hashes are checked by, on made-up events."""

import datetime as dt

import pytest

from clickmart import schemas
from clickmart.operators import staging
from clickmart.plans import corrections, incremental
from clickmart.sources.warehouse import Warehouse

B1, B2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
T0 = 1735689600000


def raw_events(spark, *more):
    # Made up for the test: each batch has two events, one of them twice.
    rows = [(T0 + i, "v", "view", i, None, b) for i, b in ((1, B1), (1, B1), (2, B1), (3, B2), (4, B2), (4, B2))]
    return spark.createDataFrame([*rows, *more], schemas.RAW_EVENTS)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_staged_rows_are_shuffled_once(spark, scratch_dir, monkeypatch):
    wh, found, write = Warehouse(spark, scratch_dir), {}, Warehouse.replace_partitions
    wh.replace_partitions("raw_events", raw_events(spark))
    wh.replace_partitions("raw_item_properties", spark.createDataFrame([(T0, 1, "p", "x", B1), (T0 + 1, 1, "p", "y", B1)], schemas.RAW_ITEM_PROPERTIES))

    def watched(self, name, rows, *a, **k):
        found[name] = shuffles(rows) + (not k.get("dealt"))
        write(self, name, rows, *a, **k)

    monkeypatch.setattr(Warehouse, "replace_partitions", watched)
    incremental.refresh_marts(spark, wh, [B1, B2])
    assert (found["stg_events"], found["stg_item_properties"]) == (1, 1)
    assert wh.read("stg_events").count() == 4
    assert [r["value"] for r in wh.read("stg_item_properties").collect()] == ["y"]


def test_events_per_batch_are_exact_where_hashes_agree(spark, monkeypatch):
    assert staging.events_per_batch(raw_events(spark)) == {B1: 2, B2: 2}
    with pytest.raises(Exception, match="shared by more than one event or batch"):
        staging.events_per_batch(raw_events(spark, (T0 + 1, "v", "view", 1, None, B2)))
    monkeypatch.setattr(staging.F, "xxhash64", lambda *_: staging.F.lit(7))  # all ids have one hash
    assert staging.events_per_batch(raw_events(spark)) == {B1: 2, B2: 2}


def test_events_with_an_id_of_their_own_are_judged_without_a_shuffle(spark, scratch_dir):
    incremental.checkpoint_root(spark)
    # Visitor "v::2" with item 3 and visitor "v" with item 2 and transaction "3::" have one id.
    events = raw_events(spark, (T0 + 1, "v", "view", 1, None, B2), (T0, "v::2", "view", 3, "", B1), (T0, "v", "view", 2, "3::", B1))
    judged = corrections.judge_events(events)
    aside = {(r["timestamp"] - T0, r["visitorid"], r["ingestion_date"]) for r in judged.where("reason = 'repeated_event'").collect()}
    assert aside == {(1, "v", B2), (0, "v::2", B1)}
    assert judged.count() == 9
    assert "hashpartitioning(hash" not in judged._jdf.queryExecution().executedPlan().toString()


def test_new_events_are_told_from_staged_ones_by_hashes_first(spark, scratch_dir, monkeypatch):
    wh, joined, join = Warehouse(spark, scratch_dir), [], type(spark.range(0)).join
    wh.replace_partitions("raw_events", raw_events(spark, (T0 + 9, "w", "view", 9, None, B2)))
    incremental.refresh_marts(spark, wh, [B1])
    monkeypatch.setattr(type(spark.range(0)), "join", lambda self, other, on=None, how=None: (joined.append(on), join(self, other, on, how))[1])
    incremental.refresh_marts(spark, wh, [B2])
    assert joined == ["hash"]
    assert wh.read("stg_events").count() == 5
