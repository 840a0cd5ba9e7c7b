"""Audits of the raw feeds, the staging rules and the marts.

Each report is one or two aggregations; where a distinct count would
make Spark expand every input row, rows are first reduced to small
(batch, day) or (key, variant) groups and the distinct counts run on
those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clickmart.functions.columns import (
    CATEGORY_PROPERTY,
    KNOWN_EVENT_TYPES,
    epoch_ms_to_utc,
    event_id,
    null_safe_differs,
    txn_key,
)
from clickmart.operators import marts, staging
from clickmart.operators.quality import key_violations


def batch_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table and batch, repeats included; each table once."""
    parts = [
        df.groupBy("ingestion_date")
        .agg(F.count("*").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "ingestion_date", "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(table_name: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs, empty strings and exact distinct values per column, in
    one pass over the table."""
    aggs = [F.count("*").alias("rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(c == "").alias(f"{f.name}__empty"))
        aggs.append(F.count_distinct(c).alias(f"{f.name}__distinct"))
    one = df.agg(*aggs)
    per_column = []
    for f in df.schema.fields:
        empty = (
            F.col(f"{f.name}__empty")
            if isinstance(f.dataType, StringType)
            else F.lit(None).cast("long")
        )
        per_column.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"{f.name}__nulls").alias("null_count"),
                empty.alias("empty_count"),
                F.col(f"{f.name}__distinct").alias("distinct_count"),
            )
        )
    return one.select(
        F.lit(table_name).alias("table_name"),
        "rows",
        F.inline(F.array(*per_column)),
    ).select("table_name", "column_name", "rows", "null_count", "empty_count", "distinct_count")


def raw_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [column_profile(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dim_item_tree_drift(dim_item: DataFrame, staged_tree: DataFrame) -> DataFrame:
    """Items whose stored parent no longer matches the current tree."""
    tree = staged_tree.select(
        F.col("category_id"), F.col("parent_id").alias("current_parent")
    )
    return (
        dim_item.where(F.col("category_id").isNotNull())
        .join(tree, "category_id", "left")
        .where(null_safe_differs("parent_category_id", "current_parent"))
        .select(
            "item_id",
            "category_id",
            F.col("parent_category_id").alias("stored_parent"),
            "current_parent",
        )
    )


def late_arrival_report(staged_events: DataFrame) -> DataFrame:
    """How many days after its event each staged event arrived."""
    per_pair = (
        staged_events.where(F.col("event_date").isNotNull())
        .groupBy("ingestion_date", "event_date")
        .agg(F.count("*").alias("events"))
        .withColumn("lateness_days", F.datediff("ingestion_date", "event_date"))
    )
    return per_pair.groupBy("lateness_days").agg(
        F.sum("events").cast("long").alias("events"),
        F.count_distinct("ingestion_date").alias("batches"),
        F.count_distinct("event_date").alias("event_days"),
    )


def dedup_report(raw_events: DataFrame) -> DataFrame:
    """Per batch, rows removed by deduplication and why.

    Rows are first reduced to distinct (key, transaction id, event)
    variants with their multiplicity, so a key repeated a million times
    costs one row per map task before the shuffle.
    """
    key = ["ingestion_date", "timestamp", "visitorid", "itemid", "txn_key"]
    variants = (
        raw_events.withColumn("txn_key", txn_key())
        .groupBy(*key, "transactionid", "event")
        .agg(F.count("*").alias("copies"))
    )
    per_key = variants.groupBy(*key).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("whole_rows"),
        F.count_distinct(F.lower("event")).alias("types"),
    )
    per_batch = per_key.groupBy("ingestion_date").agg(
        F.sum("rows").cast("long").alias("raw_rows"),
        F.count("*").alias("staged_events"),
        F.sum("whole_rows").cast("long").alias("distinct_rows"),
        F.count_if(F.col("types") > 1).alias("type_conflicts"),
    )
    return per_batch.select(
        "ingestion_date",
        "raw_rows",
        "staged_events",
        (F.col("raw_rows") - F.col("staged_events")).alias("removed_rows"),
        (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "type_conflicts",
    )


def event_type_spellings(raw_events: DataFrame) -> DataFrame:
    """Raw event texts, what each normalises to and whether marts count it."""
    return raw_events.groupBy("event").agg(F.count("*").alias("raw_rows")).select(
        "event",
        F.lower("event").alias("normalized"),
        F.coalesce(F.lower("event").isin(list(KNOWN_EVENT_TYPES)), F.lit(False)).alias("known"),
        "raw_rows",
    )


def item_category_coverage(staged_events: DataFrame, dim_item: DataFrame, staged_tree: DataFrame) -> DataFrame:
    """Classify every item with events by the state of its category.

    Classes are exclusive and checked in order: no dimension row, empty
    category, stored parent present, category unknown to the tree, root.
    """
    items = staged_events.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    tree = staged_tree.select(
        F.col("category_id").alias("t_category"), F.col("parent_id").alias("t_parent")
    )
    dim = dim_item.select(
        "item_id", "category_id", "parent_category_id", F.lit(True).alias("in_dim")
    )
    joined = items.join(dim, "item_id", "left").join(
        tree, F.col("category_id") == F.col("t_category"), "left"
    )
    cls = (
        F.when(F.col("in_dim").isNull(), "no_category_row")
        .when(F.col("category_id").isNull(), "empty_category")
        .when(F.col("parent_category_id").isNotNull(), "with_parent")
        .when(F.col("t_category").isNull(), "unknown_category")
        .otherwise("root_category")
    )
    counted = joined.select(cls.alias("cls"))
    return counted.agg(
        F.count("*").alias("items"),
        *[
            F.count_if(F.col("cls") == c).alias(c)
            for c in (
                "no_category_row",
                "empty_category",
                "unknown_category",
                "root_category",
                "with_parent",
            )
        ],
    )


def property_state_divergence(raw_properties: DataFrame) -> DataFrame:
    """Keys whose stored value (last loaded batch wins) differs from the
    newest value by time across all batches.

    One aggregation computes both maxima; the newest row's batch is the
    earliest one holding it, via a negated day number in the sort key.
    Rows with a NULL item or property are left out: staging can never
    store them.
    """
    ts = F.col("timestamp")
    v = F.col("value")
    batch_day = F.datediff("ingestion_date", F.lit("1970-01-01").cast("date"))
    keyed = raw_properties.where(F.col("itemid").isNotNull() & F.col("property").isNotNull())
    agg = keyed.groupBy("itemid", "property").agg(
        F.max(
            F.struct(
                F.col("ingestion_date").alias("b"),
                ts.isNull().alias("tn"),
                ts.alias("ts"),
                v.isNotNull().alias("vs"),
                v.alias("v"),
            )
        ).alias("stored"),
        F.max(
            F.struct(
                ts.isNull().alias("tn"),
                ts.alias("ts"),
                v.isNotNull().alias("vs"),
                v.alias("v"),
                (-batch_day).alias("neg_day"),
                F.col("ingestion_date").alias("b"),
            )
        ).alias("newest"),
    )
    return agg.where(
        null_safe_differs("stored.v", "newest.v") | null_safe_differs("stored.ts", "newest.ts")
    ).select(
        F.col("itemid").alias("item_id"),
        "property",
        F.col("stored.v").alias("stored_value"),
        F.col("stored.ts").alias("stored_timestamp"),
        F.col("stored.b").alias("stored_batch"),
        F.col("newest.v").alias("newest_value"),
        F.col("newest.ts").alias("newest_timestamp"),
        F.col("newest.b").alias("newest_batch"),
    )


def batch_recompute_cost(staged_events: DataFrame) -> DataFrame:
    """Per batch, how much the fact refresh rereads for the days it touched.

    Works on the (batch, day) count table, whose size depends on the
    number of batches and days, not on events: a running sum over batches
    per day gives what a day holds once a batch has landed.
    """
    pairs = marts.impacted_days(staged_events)
    dated = pairs.where(F.col("event_date").isNotNull())
    w = Window.partitionBy("event_date").orderBy("ingestion_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative = dated.withColumn("so_far", F.sum("staged_events").over(w))
    per_batch_days = cumulative.groupBy("ingestion_date").agg(
        F.count("*").alias("impacted_days"),
        F.sum("so_far").cast("long").alias("reread_events"),
        F.min("event_date").alias("oldest_day"),
    )
    new_events = pairs.groupBy("ingestion_date").agg(
        F.sum("staged_events").cast("long").alias("new_events")
    )
    return (
        new_events.join(per_batch_days, "ingestion_date", "left")
        .fillna(0, ["impacted_days", "reread_events"])
        .select("ingestion_date", "impacted_days", "new_events", "reread_events", "oldest_day")
    )


def batch_summary(
    raw_events: DataFrame, raw_properties: DataFrame, raw_tree: DataFrame
) -> DataFrame:
    """Per batch: what it loaded and what staging and marts must touch."""
    ev_keys = staging.dedup_keys(raw_events)
    ev = raw_events.groupBy("ingestion_date").agg(F.count("*").alias("raw_events"))
    staged = ev_keys.groupBy("ingestion_date").agg(F.count("*").alias("staged_events"))
    days = (
        ev_keys.where(F.col("timestamp").isNotNull())
        .select("ingestion_date", epoch_ms_to_utc("timestamp").cast("date").alias("d"))
        .distinct()
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("impacted_days"))
    )
    props = raw_properties.groupBy("ingestion_date").agg(F.count("*").alias("raw_properties"))
    keys = (
        raw_properties.select("ingestion_date", "itemid", "property")
        .distinct()
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("property_keys"),
            F.count_distinct(
                F.when(F.col("property") == CATEGORY_PROPERTY, F.col("itemid"))
            ).alias("items_recategorized"),
        )
    )
    tree = raw_tree.groupBy("ingestion_date").agg(F.count("*").alias("tree_rows"))
    batches = (
        raw_events.select("ingestion_date")
        .union(raw_properties.select("ingestion_date"))
        .union(raw_tree.select("ingestion_date"))
        .distinct()
    )
    out = batches
    for part in (ev, staged, days, props, keys, tree):
        out = out.join(part, "ingestion_date", "left")
    cols = [
        "raw_events",
        "staged_events",
        "impacted_days",
        "raw_properties",
        "property_keys",
        "items_recategorized",
        "tree_rows",
    ]
    return out.fillna(0, cols).select("ingestion_date", *[F.col(c).cast("long") for c in cols])


def check_keys(
    raw_events: DataFrame,
    raw_properties: DataFrame,
    raw_tree: DataFrame,
) -> DataFrame:
    """Key checks of every staged and mart table over the rows each batch
    would write, without raising: one row per table."""
    keyed = raw_events.select(
        "ingestion_date",
        event_id().alias("event_id"),
        F.struct("timestamp", "visitorid", "itemid", txn_key().alias("k")).alias("key"),
        F.lower("event").alias("ev"),
        "event",
        "transactionid",
        "visitorid",
        "itemid",
        "timestamp",
    )
    # One candidate row per batch and dedup key, as staging would write.
    per_key = keyed.groupBy("ingestion_date", "key", "event_id").agg(
        F.min(F.struct(F.col("ev").isNull(), F.col("ev"))).alias("k")
    )
    candidates = per_key.select(
        "ingestion_date",
        "event_id",
        F.col("k.ev").alias("event_type"),
        F.col("key.itemid").alias("item_id"),
        F.col("key.visitorid").alias("visitor_id"),
        epoch_ms_to_utc(F.col("key.timestamp")).cast("date").alias("event_date"),
    )
    winners = staging.property_batch_winners(raw_properties, check_keys=False)
    cats = winners.where(F.col("property") == CATEGORY_PROPERTY)
    dated = candidates.where(F.col("event_date").isNotNull())
    fact_days = dated.groupBy("event_date", "event_type").agg(F.count("*").alias("n"))
    item_days = dated.groupBy("event_date", "item_id").agg(F.count("*").alias("n"))
    parts = [
        key_violations("stg_events", candidates, ["event_id"]),
        key_violations(
            "stg_item_properties",
            winners.withColumnRenamed("itemid", "item_id"),
            ["item_id", "property"],
            ["ingestion_date"],
        ),
        key_violations(
            "stg_category_tree",
            raw_tree.withColumnRenamed("categoryid", "category_id"),
            ["category_id"],
            ["ingestion_date"],
        ),
        key_violations(
            "dim_date",
            candidates.select("ingestion_date", F.col("event_date").alias("date_key")).distinct(),
            ["date_key"],
            ["ingestion_date"],
        ),
        key_violations(
            "dim_item",
            cats.withColumnRenamed("itemid", "item_id"),
            ["item_id"],
            ["ingestion_date"],
        ),
        key_violations(
            "fact_daily_events",
            fact_days.withColumnRenamed("event_date", "date_key"),
            ["date_key", "event_type"],
        ),
        key_violations(
            "fact_item_daily",
            item_days.withColumnRenamed("event_date", "date_key"),
            ["date_key", "item_id"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hot_key_report(raw_events: DataFrame) -> DataFrame:
    """Per batch, the visitor and the item on most raw rows, repeats
    included; ties go to the smaller id. NULL ids only count as rows."""

    def top(column: str, name: str) -> DataFrame:
        rows = F.col("rows")
        ranked = F.when(F.col(column).isNotNull(), F.struct((-rows).alias("rank"), F.col(column).alias("id")))
        most = F.coalesce(-F.col("best.rank"), F.lit(0))
        return (
            raw_events.groupBy("ingestion_date", column)
            .agg(F.count("*").alias("rows"))
            .groupBy("ingestion_date")
            .agg(F.sum("rows").alias("raw_rows"), F.min(ranked).alias("best"))
            .select(
                "ingestion_date", "raw_rows", F.col("best.id").alias(f"top_{name}"),
                most.alias(f"{name}_rows"), (most / F.col("raw_rows")).alias(f"{name}_share"),
            )
        )

    return top("visitorid", "visitor").join(top("itemid", "item").drop("raw_rows"), "ingestion_date")
