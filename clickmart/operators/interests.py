"""Items that the same visitors want."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import ADD_TO_CART, TRANSACTION
from clickmart.session import checkpoint_root


def wanted_items(staged_events: DataFrame) -> DataFrame:
    """Each item that a visitor put in the cart or bought, once."""
    wanted = F.col("event_type").isin(ADD_TO_CART, TRANSACTION) & F.col("visitor_id").isNotNull() & F.col("item_id").isNotNull()
    return staged_events.where(wanted).select("visitor_id", "item_id").distinct()


def related_items(staged_events: DataFrame, items_per_part: int = 500) -> DataFrame:
    """Item pairs that at least one visitor wants both of, with how much more
    often than by chance (lift).

    A visitor's items are cut into parts of bounded size. Pairs are formed
    for each two parts in a task of their own, so that a visitor with very
    many items is spread over the cluster. Counts are added up before the
    shuffle by pair.
    """
    checkpoint_root(staged_events.sparkSession)
    wanted = wanted_items(staged_events).checkpoint()
    parts = F.ceil(F.col("n") / items_per_part)
    part = F.pmod(F.xxhash64("item_id"), parts).cast("int")
    lists = (
        wanted.join(wanted.groupBy("visitor_id").agg(F.count("*").alias("n")), "visitor_id")
        .groupBy("visitor_id", part.alias("part")).agg(F.collect_list("item_id").alias("items"))
    )
    left = lists.select("visitor_id", F.col("part").alias("part_a"), F.col("items").alias("items_a"))
    right = lists.select("visitor_id", F.col("part").alias("part_b"), F.col("items").alias("items_b"))
    tasks = left.join(right, "visitor_id").where("part_a <= part_b").repartition("visitor_id", "part_a", "part_b")
    pairs = (
        tasks.select("part_a", "part_b", F.explode("items_a").alias("a"), "items_b")
        .select("part_a", "part_b", "a", F.explode("items_b").alias("b"))
        .where("part_a < part_b or a < b")
        .groupBy(F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")).agg(F.count("*").alias("visitors_both"))
    )
    visitors = wanted.groupBy("item_id").agg(F.count("*").alias("n"))
    everyone = wanted.agg(F.count_distinct("visitor_id").alias("everyone"))
    return (
        pairs.join(visitors.select(F.col("item_id").alias("item_a"), F.col("n").alias("visitors_a")), "item_a")
        .join(visitors.select(F.col("item_id").alias("item_b"), F.col("n").alias("visitors_b")), "item_b")
        .crossJoin(everyone)  # one row
        .select(
            "item_a", "item_b", "visitors_both", "visitors_a", "visitors_b",
            (F.col("visitors_both").cast("double") * F.col("everyone") / (F.col("visitors_a").cast("double") * F.col("visitors_b"))).alias("lift"),
        )
    )
