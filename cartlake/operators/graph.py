"""The co-purchase graph: connected components and weighted PageRank.

Nodes are products; an undirected edge joins two products bought together
in at least a given number of baskets, weighted by that number.  Both
algorithms iterate DataFrame joins and aggregations, checkpointing to the
shared checkpoint folder every few rounds so the plan stays short and a lost
executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.baskets import basket_stats, frequent_pairs, min_count
from cartlake.session import checkpoint_root

CHECKPOINT_EVERY = 5


def copurchase_edges(lines: DataFrame, min_support: float = 0.0005, floor: int = 2) -> DataFrame:
    """(a, b, n) undirected edges with a < b and n({a,b}) >= max(floor, min_support * N)."""
    pairs, items, n = basket_stats(lines)
    return frequent_pairs(pairs, items, min_count(n, min_support, floor))


def _both_directions(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "n")
            .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "n")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(product_id, component_id, size): component_id is the smallest id in the component.

    Min-label propagation: every node takes the smallest label among itself
    and its neighbours until no label changes.
    """
    checkpoint_root(edges.sparkSession)
    links = _both_directions(edges.checkpoint()).select("src", "dst").cache()
    labels = links.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node"))
    labels = labels.checkpoint()
    rounds = 0
    while True:
        offers = (links.join(labels.withColumnRenamed("node", "src"), "src")
                  .select(F.col("dst").alias("node"), "label"))
        updated = (labels.unionByName(offers).groupBy("node")
                   .agg(F.min("label").alias("label")))
        rounds += 1
        updated = updated.checkpoint() if rounds % CHECKPOINT_EVERY == 0 else updated.cache()
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    links.unpersist()
    return (labels.join(sizes, "label")
            .select(F.col("node").alias("product_id"), F.col("label").alias("component_id"),
                    "size"))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_rounds: int = 1000) -> DataFrame:
    """Stationary weighted PageRank with uniform teleport; scores sum to 1.

    A node passes its rank to its neighbours in proportion to edge weight.
    The graph is undirected, so every node has both outgoing and incoming
    edges: no rank is lost to dangling nodes and every node receives inflow.
    Rounds run in batches ending with a checkpoint; iteration stops when no
    node's rank moved by more than ``tolerance`` of its value over a batch,
    which bounds the remaining error far below that (the damped update
    shrinks by a factor ``damping`` each round).
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Edges are read several times; finding them again each time would cost more than all rounds.
    directed = _both_directions(edges.checkpoint())
    out_weight = directed.groupBy("src").agg(F.sum("n").alias("w"))
    transitions = (directed.join(out_weight, "src")
                   .select("src", "dst", (F.col("n") / F.col("w")).alias("p"))
                   .repartition("src").cache())
    n_nodes = out_weight.count()
    if n_nodes == 0:
        transitions.unpersist()
        return out_weight.select(F.col("src").alias("product_id"), F.col("w").cast("double")
                                 .alias("score"))
    teleport = (1.0 - damping) / n_nodes
    ranks = out_weight.select(F.col("src").alias("node"),
                              F.lit(1.0 / n_nodes).alias("rank")).checkpoint()
    done, moved = 0, float("inf")
    while moved >= tolerance:
        if done >= max_rounds:
            raise RuntimeError(f"ranks still move by {moved:g} after {done} rounds")
        previous = ranks
        for _ in range(CHECKPOINT_EVERY):
            ranks = (transitions.join(ranks.withColumnRenamed("node", "src"), "src")
                     .groupBy(F.col("dst").alias("node"))
                     .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("p") * F.col("rank")))
                          .alias("rank")))
            done += 1
        ranks = ranks.checkpoint()
        moved = (ranks.join(previous.withColumnRenamed("rank", "old"), "node")
                 .agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0])
    transitions.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("node").alias("product_id"),
                        (F.col("rank") / F.lit(total)).alias("score"))
