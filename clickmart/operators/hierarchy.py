"""Walking the category adjacency list beyond the one hop the marts use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import checkpoint_root


def category_ancestry(staged_tree: DataFrame) -> DataFrame:
    """Each category's root, depth and path, walking parent links.

    The walk advances every unresolved category one link per round, as a
    join of the frontier with the tree, until each one reaches a root
    (status 'ok'), a parent missing from the tree ('broken') or a category
    already on its path ('cycle'). Rounds equal the tree height plus one;
    each round's frontier is checkpointed so lineage stays flat.

    ``path`` runs from the root down for 'ok' rows; otherwise it lists the
    ids visited upward, ending before the missing or repeated id.
    """
    checkpoint_root(staged_tree.sparkSession)
    links = staged_tree.select(
        F.col("category_id").alias("node"), F.col("parent_id").alias("node_parent")
    )
    frontier = staged_tree.select(
        "category_id",
        F.array(F.col("category_id")).alias("up"),
        F.col("parent_id").alias("cur"),
    )
    finished: list[DataFrame] = []
    while True:
        step = frontier.join(links, F.col("cur") == F.col("node"), "left")
        status = (
            F.when(F.col("cur").isNull(), F.lit("ok"))
            .when(F.col("node").isNull(), F.lit("broken"))
            .when(F.array_contains("up", F.col("cur")), F.lit("cycle"))
        )
        step = step.withColumn("status", status).checkpoint()
        done = step.where(F.col("status").isNotNull())
        finished.append(
            done.select(
                "category_id",
                F.when(F.col("status") == "ok", F.element_at("up", -1)).alias("root_id"),
                F.when(F.col("status") == "ok", F.size("up") - 1).cast("int").alias("depth"),
                F.when(F.col("status") == "ok", F.reverse("up")).otherwise(F.col("up")).alias("path"),
                "status",
            )
        )
        frontier = step.where(F.col("status").isNull()).select(
            "category_id",
            F.concat("up", F.array(F.col("cur"))).alias("up"),
            F.col("node_parent").alias("cur"),
        )
        if frontier.isEmpty():
            break
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out
