"""Connected components of links between documents, by contraction of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """(id, component_id) for every id in the edges (a, b); the component is its smallest id.

    In each round every node joins its smallest neighbour, and the edges are rewritten to the
    joined nodes, so the graph shrinks until no edge is left.  The steps of each round are
    checkpointed, and nothing but a count reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                         F.greatest("a", "b").alias("b")).distinct().checkpoint()
    labels = None
    while links.take(1):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = (both.groupBy(F.col("a").alias("id"))
                  .agg(F.least("id", F.min("b")).alias("parent")).checkpoint())
        if labels is None:
            labels = parent.select("id", F.col("parent").alias("component_id"))
        else:
            labels = (labels.join(parent.withColumnRenamed("id", "component_id"),
                                  "component_id", "left")
                      .select("id", F.coalesce("parent", "component_id").alias("component_id")))
        labels = labels.checkpoint()
        links = (links.join(parent.select(F.col("id").alias("a"), F.col("parent").alias("pa")), "a")
                 .join(parent.select(F.col("id").alias("b"), F.col("parent").alias("pb")), "b")
                 .where("pa <> pb").select(F.least("pa", "pb").alias("a"),
                                           F.greatest("pa", "pb").alias("b"))
                 .distinct().checkpoint())
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return labels
