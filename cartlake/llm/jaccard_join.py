"""Join documents whose sets of five-word shingles have a Jaccard index of at least 0.8.

Exact copies are linked by a hash of their text, and only the first of them is compared with other
documents.  Documents that share a signature (see ``shingle_sets``) are candidates.  A group of
candidates never emits all of its pairs.  First every document is compared with one earlier document, the
one with which it shares the most signatures, and the links found are joined into components.
Only groups that still hold several components go on: their documents are compared across
components, and pairs whose sketches differ too much are dropped inside the join.  What is left
is verified on the whole sets.  Every pair of similar documents is thus either verified or
already connected through others, so the components are exact.

Null texts and texts without words link with nothing.  Rows that repeat an id count as one
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from cartlake.llm.components import components
from cartlake.llm.shingle_sets import bands, shingle_sets, signatures, sketch
from cartlake.llm.tables import WORD, small_side, stored
from cartlake.session import checkpoint_root

LONGS = ArrayType(LongType())
# How often components are joined by single pairs before all pairs between them are compared.
ROUNDS = 2
# Signatures that a task groups at a time.
GROUPED_SIGNATURES = 1 << 21
# Rows of these groups that a task passes on at a time.
ROWS_SENT = 1 << 16
SKETCHES = (StructType().add("n", IntegerType()).add("band", IntegerType())
            .add("sketches", ArrayType(LONGS)))


@F.pandas_udf(LongType())
def n_shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([len(s) for s in shingle_sets(texts)], dtype="int64")


@F.pandas_udf(LONGS)
def _members(texts: pd.Series) -> pd.Series:
    return pd.Series([s.view(np.int64) for s in shingle_sets(texts)], dtype=object)


@F.pandas_udf(SKETCHES)
def _sketches(texts: pd.Series) -> pd.DataFrame:
    """The set's size and band, and its sketches for that band and for the one below."""
    rows = []
    for members in shingle_sets(texts):
        band = int(np.searchsorted(bands(), len(members), side="right")) - 1
        rows.append((len(members), band,
                     [sketch(members, b) for b in (band, band - 1) if b >= 0]))
    return pd.DataFrame(rows, columns=["n", "band", "sketches"])


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with these ids."""
    return docs.join(small_side(ids.distinct().checkpoint()), "id", "left_semi")


def _differ(x: str, y: str) -> Column:
    """A lower bound for the number of members in which two sketched sets differ.

    Both rows have a sketch for the smaller of their bands.
    """
    low = F.least(f"{x}.band", f"{y}.band")
    return F.aggregate(
        F.zip_with(F.get(f"{x}.sketches", F.col(f"{x}.band") - low),
                   F.get(f"{y}.sketches", F.col(f"{y}.band") - low),
                   lambda p, q: F.bit_count(p.bitwiseXOR(q))),
        F.lit(0), lambda total, n: total + n)


def _may_be_similar(x: str, y: str) -> Column:
    """False for sketched rows whose sizes or sketches differ too much to be similar."""
    return ((5 * F.least(f"{x}.n", f"{y}.n") >= 4 * F.greatest(f"{x}.n", f"{y}.n"))
            & (9 * _differ(x, y) <= F.col(f"{x}.n") + F.col(f"{y}.n")))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    pairs = stored(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = _chosen(docs, ids).select("id", _members("text").alias("members"))
    first = sets.select(F.col("id").alias("a"), F.col("members").alias("x"))
    second = sets.select(F.col("id").alias("b"), F.col("members").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return (pairs.join(first, "a").join(second, "b")
            .where(100 * common >= 80 * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _grouped(ids: list[int], found: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """One row (signature, id) for each signature of these documents, of their smallest id.

    The documents of a signature that several of them have follow with that id as ``head``.  The
    rows come in small parts, so that no task holds them several times over.
    """
    own = np.repeat(np.array(ids, dtype=np.int64), [len(f) for f in found])
    signature = np.concatenate(found)
    order = np.lexsort((own, signature))
    signature, own = signature[order], own[order]
    del order
    starts = np.flatnonzero(np.diff(signature, prepend=~signature[:1]))
    counts = np.diff(starts, append=len(signature))
    for first in range(0, len(starts), ROWS_SENT):
        at = starts[first: first + ROWS_SENT]
        yield pd.DataFrame({"signature": signature[at], "id": own[at],
                            "head": pd.array([pd.NA] * len(at), dtype="Int64")})
    several = np.flatnonzero(np.repeat(counts > 1, counts))
    heads = np.repeat(own[starts[counts > 1]], counts[counts > 1])
    for first in range(0, len(several), ROWS_SENT):
        at = several[first: first + ROWS_SENT]
        yield pd.DataFrame({"signature": signature[at], "id": own[at],
                            "head": pd.array(heads[first: first + ROWS_SENT], dtype="Int64")})


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, found, size = [], [], 0
    for batch in batches:
        for own, members in zip(batch["id"].tolist(), shingle_sets(batch["text"])):
            ids.append(own)
            found.append(signatures(members))
            size += len(found[-1])
            if size >= GROUPED_SIGNATURES:
                yield from _grouped(ids, found)
                ids, found, size = [], [], 0
    if size:
        yield from _grouped(ids, found)


def shared_signatures(docs: DataFrame) -> DataFrame:
    """(signature, id, first) of every signature of several documents; first is a smaller id.

    Tasks first group the signatures of their own documents and send on one document of each, so
    that a signature never has more rows in one place than there were groups of documents.  Rows
    that a task has already matched go through the same shuffle, but are dealt by their ids.
    """
    matched = F.when(F.col("head").isNotNull(), F.col("id"))
    group = Window.partitionBy("signature", matched)
    return (docs.select("id", "text").mapInPandas(_sign, "signature long, id long, head long")
            .select("signature", "id", "head", F.min("id").over(group).alias("low"),
                    F.max("id").over(group).alias("high"))
            .where("head is not null or low < high")
            .select("signature", "id", F.coalesce("head", "low").alias("first")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """(a, b) for every document b whose text an earlier document has; a is the first with it.

    Texts without words and ids with several texts are left out.
    """
    text = F.md5("text")
    single = (docs.where(F.col("text").rlike(WORD)).groupBy("id")
              .agg(F.min(text).alias("text"), F.max(text).alias("other"))
              .where("text = other").select("id", "text"))
    first = single.groupBy("text").agg(F.min("id").alias("a"), F.max("id").alias("last"))
    return (single.join(first.where("a < last"), "text").where("a < id")
            .select("a", F.col("id").alias("b")))


def _without_copies(shared: DataFrame, copies: DataFrame) -> DataFrame:
    """The rows of first copies, with the first copy of ``first`` in its place."""
    copies = small_side(copies)
    return (shared.join(copies, F.col("id") == F.col("b"), "left_anti")
            .join(copies, F.col("first") == F.col("b"), "left")
            .select("signature", "id", F.coalesce("a", "first").alias("first")))


def similar_components(docs: DataFrame) -> DataFrame:
    """(id, component_id) of every document that links with another, from ``doc_id, text``."""
    docs = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    checkpoint_root(docs.sparkSession)
    copies = stored(exact_copies(docs))
    shared = stored(_without_copies(shared_signatures(docs), copies))

    sketched = stored(_chosen(docs, shared.select("id")).withColumn("s", _sketches("text"))
                      .select("id", "s.*"))

    best = (shared.where("first < id").groupBy("first", "id").count().groupBy("id")
            .agg(F.max(F.struct("count", (-F.col("first")).alias("first"))).alias("best"))
            .select((-F.col("best.first")).alias("a"), F.col("id").alias("b")))
    best = (best.join(sketched.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketched.alias("y"), F.col("b") == F.col("y.id"))
            .where(_may_be_similar("x", "y")).select("a", "b"))
    links = stored(_verified(best, docs))

    for _ in range(ROUNDS):
        links = stored(links.unionByName(
            _verified(_between_components(shared, links, sketched), docs)))
    left = stored(_one_of_each_group(_mixed(shared, links))).join(sketched, "id")
    across = (left.alias("x").join(left.alias("y"), (
        F.col("x.signature") == F.col("y.signature")) & (F.col("x.id") < F.col("y.id"))
        & (F.col("x.component_id") != F.col("y.component_id")) & _may_be_similar("x", "y"))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())
    return components(stored(links.unionByName(_verified(across, docs)).unionByName(copies)))


def _mixed(shared: DataFrame, links: DataFrame) -> DataFrame:
    """(signature, id, component_id, low, high) of signatures found in several components.

    ``low`` and ``high`` are members of two of these components, drawn anew for each signature.
    """
    placed = (shared.select("signature", "id").join(components(links), "id", "left")
              .withColumn("component_id", F.coalesce("component_id", "id")))
    member = F.struct("component_id", F.xxhash64("signature", "id").alias("draw"), "id")
    ends = (placed.groupBy("signature").agg(F.min(member).alias("low"), F.max(member).alias("high"))
            .where("low.component_id < high.component_id"))
    return placed.join(ends, "signature").distinct()


def _one_of_each_group(placed: DataFrame) -> DataFrame:
    """The rows of one signature for each set of documents that share any.

    Texts with a common passage share many signatures; their pairs are compared once.
    """
    group = (placed.groupBy("signature")
             .agg(F.bit_xor(F.xxhash64("id")).alias("x"),
                  F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")))
    chosen = group.groupBy("x", "y").agg(F.min("signature").alias("signature"))
    return placed.join(chosen.select("signature"), "signature", "left_semi").select(
        "signature", "id", "component_id")


def _between_components(shared: DataFrame, links: DataFrame, sketched: DataFrame) -> DataFrame:
    """Pairs (a, b) from different components: for each document and component the likeliest.

    Every document meets one member of another component for each of its signatures, so the
    pairs grow with the documents, whatever the size of a group.
    """
    other = F.when(F.col("component_id") == F.col("low.component_id"), F.col("high")
                   ).otherwise(F.col("low"))
    pairs = (_mixed(shared, links).select(F.col("id").alias("a"), other.alias("other"))
             .select("a", F.col("other.id").alias("b"), F.col("other.component_id").alias("to"))
             .distinct())
    return (pairs.join(sketched.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketched.alias("y"), F.col("b") == F.col("y.id")).where(_may_be_similar("x", "y"))
            .groupBy("a", "to").agg(F.min_by("b", F.struct(_differ("x", "y"), "b")).alias("b"))
            .select("a", "b"))


def with_components(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row."""
    found = similar_components(docs)
    return (docs.select("doc_id", n_shingles("text").alias("n_shingles"))
            .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
