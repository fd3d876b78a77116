"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saletide.workspace import materialize, temporary_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node ID in its component, returned as ``parent``.

    ``edges`` has numeric ``node`` and ``parent`` columns. The smallest node of each component is omitted from the
    result. Each iteration links both endpoints of every edge to the smaller of their minimum neighbours, halving
    path lengths until every component is a star. Only minima are aggregated, so nodes may have any degree. Each
    iteration is checkpointed, so losing an executor recomputes at most one iteration.
    """
    ordered_endpoints = [
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    ]
    with temporary_tables() as checkpoint:
        while True:
            edges = checkpoint(
                edges.filter(F.col("node") != F.col("parent"))
                .select(ordered_endpoints)
                .distinct()
            )
            min_parents_df = materialize(
                edges.groupBy("node").agg(F.min("parent").alias("parent"))
            )
            joined_df = edges.join(min_parents_df.toDF("node", "own"), "node").join(
                min_parents_df.toDF("parent", "other"), "parent", "left"
            )
            labels_df = checkpoint(
                joined_df.select(
                    "node", "own", F.coalesce("other", "parent").alias("other")
                )
            )
            if labels_df.filter(F.col("own") != F.col("other")).isEmpty():
                return min_parents_df
            child_node = F.explode(F.array("node", F.greatest("own", "other")))
            edges = labels_df.select(
                child_node.alias("node"), F.least("own", "other").alias("parent")
            )


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with the smallest node ID in its component."""
    labelled_df = df.join(components.toDF(column, "parent"), column, "left")
    return labelled_df.withColumn(column, F.coalesce("parent", column)).drop("parent")
