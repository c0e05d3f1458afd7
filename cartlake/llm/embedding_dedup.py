"""Link near-duplicate embeddings through small-world graphs.

Equal vectors are first joined into classes, however many there are.  One vector of each class
goes to a shard, and each shard builds a navigable small-world graph.  Every class then queries
every shard.  A shard audits itself: it compares a sample of its queries with a full scan, and
widens the search beams until the audit passes.  Whatever the graph finds is verified in double
precision, and links are joined into components.

Vectors that are null, zero, or hold null or non-finite components link with nothing, and
neither do vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import components
from cartlake.llm.small_world import SmallWorld
from cartlake.session import checkpoint_root

SHARDS = 8
SHARD_ROWS = 500_000
AUDIT_QUERIES = 64
AUDIT_RECALL = 0.99


class Shard:
    """A graph over one shard's vectors, with a beam that its own audits set."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, least: float):
        self.ids, self.vectors, self.least = ids, _unit(vectors), least
        self.graph = SmallWorld(self.vectors)
        self.beam = 16

    def links(self, ids: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
        """Pairs of these queries with the shard's vectors, smaller id first."""
        queries = _unit(vectors)
        near = self.least - 1e-4  # single precision decides nothing
        audit = np.linspace(0, len(queries) - 1, min(AUDIT_QUERIES, len(queries))).astype(int)
        truth = [np.count_nonzero(self.vectors @ queries[i] >= near) for i in audit]
        while True:
            found, _ = self.graph.within(queries[audit], near, self.beam)
            if len(found) >= AUDIT_RECALL * sum(truth) or self.beam >= len(self.vectors):
                break
            self.beam *= 2
        q, n = self.graph.within(queries, near, self.beam)
        exact = np.concatenate([np.einsum("nd,nd->n", queries[q[k: k + 65536]],
                                          self.vectors[n[k: k + 65536]])
                                for k in range(0, max(1, len(q)), 65536)])
        a, b = ids[q], self.ids[n]
        keep = (exact >= self.least) & (a != b)
        return pd.DataFrame({"a": np.minimum(a, b)[keep], "b": np.maximum(a, b)[keep]})


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _search(least: float):
    """Read shards in order: first the vectors of a shard, then the queries to it."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, shard, parts = None, None, []
        for batch in batches:
            for own, rows in batch.groupby(["shard", "dims"], sort=True):
                if own != key:
                    key, shard, parts = own, None, []
                members, queries = rows[~rows["query"]], rows[rows["query"]]
                if len(members):
                    parts.append(members)
                if not len(queries):
                    continue
                if shard is None and parts:
                    members = pd.concat(parts)
                    shard = Shard(members["rep"].to_numpy(), np.stack(members["embedding"]),
                                  least)
                    parts = []
                if shard is not None:
                    yield shard.links(queries["rep"].to_numpy(), np.stack(queries["embedding"]))

    return search


def near_duplicates(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of (vec_id, embedding)."""
    checkpoint_root(vectors.sparkSession)
    values = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.select("vec_id", values.alias("embedding"))
    usable = (F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    # Equal vectors are known by two independent 64-bit hashes.
    rows = rows.withColumn("key", F.when(usable, F.struct(
        F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("i"))))
    classes = (rows.where("key is not null").groupBy("key")
               .agg(F.min(F.struct("vec_id", "embedding")).alias("first"),
                    F.count("*").alias("copies"))
               .select("key", F.col("first.vec_id").alias("rep"), "copies",
                       F.col("first.embedding").alias("embedding")).checkpoint())
    shards = max(SHARDS, -(-classes.count() // SHARD_ROWS))
    own = F.pmod(F.xxhash64("rep"), F.lit(shards)).cast("int")
    members = classes.select("rep", "embedding", F.size("embedding").alias("dims"),
                             own.alias("shard"), F.lit(False).alias("query"))
    queries = classes.select("rep", "embedding", F.size("embedding").alias("dims"),
                             F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                             F.lit(True).alias("query"))
    pairs = (members.unionByName(queries).repartition(shards, "shard")
             .sortWithinPartitions("shard", "dims", "query", "rep")
             .mapInPandas(_search(least), "a long, b long").distinct().checkpoint())
    sizes = classes.select("rep", "copies")
    linked = (pairs.select(F.col("a").alias("to"), F.col("b").alias("rep"))
              .unionByName(pairs.select(F.col("b").alias("to"), F.col("a").alias("rep")))
              .join(sizes, "rep").groupBy(F.col("to").alias("rep"))
              .agg(F.sum("copies").alias("others")))
    found = (classes.select("key", "rep", "copies").join(linked, "rep", "left")
             .join(components(pairs).withColumnRenamed("id", "rep"), "rep", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
                     .alias("n_links"), F.coalesce("component_id", "rep").alias("component_id")))
    return (rows.select("vec_id", "key").join(found, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
