"""Item properties as they were at any time, from the whole change log.

Staged properties keep one current value, chosen by load order. Here only
the time of a change counts, so late batches alter nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import epoch_ms_to_utc, null_safe_differs
from clickmart.operators.staging import checked_property_keys


def item_property_history(raw_properties: DataFrame) -> DataFrame:
    """Each item property as periods of one value, in epoch milliseconds.

    Of different values at one time the largest counts, NULL below all.
    A period ends where the next begins; the latest has no end. Rows
    without a time are left out, a NULL item or property raises.
    """
    by_time = Window.partitionBy("itemid", "property").orderBy("timestamp")
    by_start = Window.partitionBy("item_id", "property").orderBy("valid_from")
    return (
        checked_property_keys(raw_properties)
        .where("timestamp IS NOT NULL")
        .groupBy("itemid", "property", "timestamp")
        .agg(F.max("value").alias("value"))
        .withColumn("first", F.lag("timestamp").over(by_time).isNull())
        .withColumn("before", F.lag("value").over(by_time))
        .where(F.col("first") | null_safe_differs("value", "before"))
        .select(F.col("itemid").alias("item_id"), "property", "value", F.col("timestamp").alias("valid_from"))
        .withColumn("valid_to", F.lead("valid_from").over(by_start))
    )


def item_availability_timeline(fact_item_daily: DataFrame, raw_properties: DataFrame) -> DataFrame:
    """The daily item fact with each item's availability at the end of the day.

    ``available`` is 1 or 0 as last logged on or before the day, and NULL
    for other values or none. Changes are reduced to one per item and day
    before the days of an item are put in order.
    """
    changes = (
        raw_properties.where("property = 'available' AND itemid IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(F.col("itemid").alias("item_id"), epoch_ms_to_utc("timestamp").cast("date").alias("date_key"))
        .agg(F.max(F.struct("timestamp", "value")).alias("change"))
    )
    so_far = Window.partitionBy("item_id").orderBy("date_key")
    value = F.last("change", ignorenulls=True).over(so_far)["value"]
    return (
        fact_item_daily.join(changes, ["item_id", "date_key"], "full")
        .withColumn("available", F.when(value == "1", 1).when(value == "0", 0))
        .where("views IS NOT NULL")
        .select(
            "date_key", "item_id", "available", "views", "add_to_cart", "transactions",
            F.when(F.col("available") == 0, F.col("views")).otherwise(0).alias("unavailable_views"),
        )
    )
