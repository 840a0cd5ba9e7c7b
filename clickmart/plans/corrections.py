"""Corrections to a running warehouse: faulty rows set aside, visitors
erased, and a new category tree."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.columns import CATEGORY_PROPERTY, event_id, is_integer_text, txn_key
from clickmart.operators import marts
from clickmart.plans import incremental
from clickmart.session import work_dir
from clickmart.sources.records import all_feed_records
from clickmart.sources.tables import RawFeeds
from clickmart.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def _first_reason(**reasons: Column) -> Column:
    return F.coalesce(*[F.when(cond, F.lit(name)) for name, cond in reasons.items()], F.lit(ACCEPTED))


def judge_events(raw_events: DataFrame) -> DataFrame:
    """Raw events with a ``reason``: what would stop a load, or 'accepted'.

    Of several events with one id, the one of the earliest batch is
    accepted, then that of the smallest visitor id, NULL last; exact
    repeats of it are accepted too.
    """
    judged = raw_events.withColumn("reason", _first_reason(
        null_time=F.col("timestamp").isNull(), null_type=F.col("event").isNull(), null_item=F.col("itemid").isNull()
    )).withColumn("hash", F.when(F.col("reason") == ACCEPTED, F.xxhash64(event_id())))
    shared = _shared_ids(judged)
    alone, among = judged.join(shared, "hash", "left_anti"), judged.join(shared, "hash", "left_semi")
    event = F.struct("ingestion_date", F.col("visitorid").isNull().alias("unknown"), "visitorid", "itemid", txn_key().alias("txn"))
    among = among.withColumn("id", event_id()).withColumn("own", event)
    first = among.groupBy("id").agg(F.min("own").alias("first"))
    repeated = among.join(first, "id").withColumn("reason", F.when(~F.col("own").eqNullSafe(F.col("first")), F.lit("repeated_event")).otherwise(F.col("reason")))
    columns = [*raw_events.columns, "reason"]
    return alone.select(*columns).union(repeated.select(*columns))


def _shared_ids(judged: DataFrame) -> DataFrame:
    """Hashes of the ids that several events may have.

    Events of one id have the same text of time, visitor, item and transaction, so
    the batch and the length of the visitor id tell them apart. The hashes are
    stored: knowing how few they are, Spark joins events with them where these are.
    """
    spark, told_apart = judged.sparkSession, ("ingestion_date", "length")
    length = F.coalesce(F.length("visitorid"), F.lit(-1)).alias("length")
    ids = judged.where("hash is not null").select("hash", "ingestion_date", length).repartition("hash").groupBy("hash").agg(
        *[f(c).alias(f"{f.__name__}_{c}") for c in told_apart for f in (F.min, F.max)]
    )
    path = work_dir(spark, "shared-ids")
    ids.where(" or ".join(f"min_{c} <> max_{c}" for c in told_apart)).select("hash").write.parquet(path)
    return spark.read.parquet(path)


def judge_properties(raw_properties: DataFrame) -> DataFrame:
    """Raw item properties with a ``reason``, as for events."""
    value = F.col("value")
    bad = (F.col("property") == CATEGORY_PROPERTY) & value.isNotNull() & (value != "") & ~is_integer_text(value)
    return raw_properties.withColumn("reason", _first_reason(
        null_item=F.col("itemid").isNull(), null_property=F.col("property").isNull(), bad_category=bad
    ))


def quarantine_load(spark: SparkSession, wh: Warehouse, raw: RawFeeds) -> DataFrame:
    """Load all batches of ``raw``, setting faulty rows aside with a reason
    instead of stopping. Returns (table_name, ingestion_date, outcome,
    row_count) from the tables written."""
    events, properties = judge_events(raw.events), judge_properties(raw.item_properties)
    good = F.col("reason") == ACCEPTED
    wh.overwrite("quarantined_events", events.where(~good))
    wh.overwrite("quarantined_properties", properties.where(~good))
    incremental.land_raw(wh, RawFeeds(events.where(good), properties.where(good), raw.category_tree))
    incremental.refresh_marts(spark, wh, incremental.raw_batches(wh))
    parts = []
    for name, accepted, aside in (
        ("visitor_events", "raw_events", "quarantined_events"), ("item_properties", "raw_item_properties", "quarantined_properties")
    ):
        outcomes = wh.read(accepted).select("ingestion_date", F.lit(ACCEPTED).alias("outcome")).union(
            wh.read(aside).select("ingestion_date", "reason")
        )
        parts.append(outcomes.groupBy(F.lit(name).alias("table_name"), "ingestion_date", "outcome").agg(F.count("*").alias("row_count")))
    return parts[0].union(parts[1])


def busiest_visitor(raw_events: DataFrame) -> list[str]:
    """The visitor with most raw rows, ties to the smaller id; none without ids."""
    counts = raw_events.where("visitorid is not null").groupBy("visitorid").count()
    return [r["visitorid"] for r in counts.orderBy(F.desc("count"), "visitorid").limit(1).collect()]


def purge_visitors(spark: SparkSession, warehouse_root: str, visitors: Iterable[str]) -> None:
    """Erase visitors from every file under a warehouse root, earlier loads,
    rows set aside and stored feed records included, and leave the facts as
    if they never came.

    Only the batches that hold them are written again, and only the days
    of these batches are recomputed.
    """
    visitors = list(visitors)
    for records in all_feed_records(spark, warehouse_root):
        records.erase("visitorid", visitors)
    gone = F.coalesce(F.col("visitorid").isin(visitors), F.lit(False))
    for wh in Warehouse(spark, warehouse_root).loads():
        for table in ("quarantined_events", "raw_events"):
            found = wh.read(table).groupBy("ingestion_date").agg(F.count_if(gone).alias("gone"), F.count("*").alias("n")).where("gone > 0").collect()
            if not found:
                continue
            held = [r["ingestion_date"] for r in found]
            wh.replace_partitions(table, wh.read(table, held).where(~gone), emptied=[r["ingestion_date"] for r in found if r["gone"] == r["n"]], dealt=True)
            if table == "raw_events":
                incremental.refresh_marts(spark, wh, held, properties=False)


def replace_category_tree(spark: SparkSession, wh: Warehouse, tree: DataFrame, ds) -> None:
    """Load a category tree (categoryid, parentid) as batch ``ds`` and give
    every item whose category it holds its new parent.

    ``ds`` must be later than every loaded batch. Only items whose parent
    changes are written.
    """
    ds = incremental._as_date(ds)
    if any(b >= ds for b in incremental.raw_batches(wh)):
        raise ValueError(f"{ds} is not later than every loaded batch")
    incremental.replace_raw_batch(wh, "raw_category_tree", ds, tree)
    incremental.apply_property_batches(wh, [ds])
    old = wh.read("dim_item").withColumn("batch", F.lit(ds))
    new = marts.resolve_parents(old, wh.read("stg_category_tree"))
    changed = new.join(old.select("item_id", F.col("parent_category_id").alias("old_parent")), "item_id").where(
        ~F.col("parent_category_id").eqNullSafe(F.col("old_parent"))
    )
    wh.replace_partitions("dim_item", changed, since=ds)
