"""Draw the documents that look most like a target text collection.

A document's weight sums, over all its runs of one to three words, how much more frequent the
run's hash bucket is in the target than in the corpus.  Added noise with a Gumbel distribution
turns the highest scores into a random sample without replacement, in proportion to the
exponentials of the weights.  The noise depends on a seed and the document's id only.

The draw needs no global sort.  A distributed quickselect finds the key of the last winner: it
picks random pivots, counts the keys below and at each of them, and goes on between two pivots.
Only the winners are then sorted and ranked.

A null text has no words.  Documents of fewer words than ``min_words`` are scored, but neither
drawn nor counted.  Equal scores go to the smaller id; repeated rows take part one by one.  A null
id counts as an empty one and comes before all others.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cartlake.llm.word_runs import word_runs
from cartlake.session import run_folder

BUCKETS = 10_000
PIVOTS = 31
MEASURES = (StructType().add("n_words", LongType()).add("n_features", LongType())
            .add("weight", LongType()))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, runs, _ in word_runs(batch["text"], buckets):
                total += np.bincount(runs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "runs": total[used]})

    counts = np.zeros(buckets, dtype=np.int64)
    for row in (texts.select("text").mapInPandas(count, "bucket long, runs long")
                .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()):
        counts[row.bucket] = row.runs
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def measures(text: str, gain: np.ndarray) -> Column:
    """Words, word runs and weight of each text."""
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = np.zeros((len(batch), 3), dtype=np.int64)
            for first, words, runs, owners in word_runs(batch, len(gain)):
                own = out[first: first + len(words)]
                own[:, 0] = words
                own[:, 1] = np.bincount(owners, minlength=len(words))
                # The sums are whole numbers far below 2**53, so doubles hold them exactly.
                own[:, 2] = np.bincount(owners, weights=gain[runs], minlength=len(words))
            yield pd.DataFrame(out, columns=MEASURES.names)

    return F.pandas_udf(measure, MEASURES)(text)


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the id only."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / F.lit(float(1 << 32)))))


def nth_key(keys: DataFrame, n: int, pivots: int = PIVOTS) -> Column:
    """The ``n``-th smallest (from 1) value of the struct column ``key``, as a literal.

    Each pass over the keys splits what is left at random pivots, so the number of passes grows
    with the logarithm of the number of keys.
    """
    kind = keys.schema["key"].dataType

    def literal(key) -> Column:
        return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, kind)])

    left = keys
    while True:
        drawn = left.orderBy(F.rand(random.randrange(1 << 31))).limit(pivots).orderBy("key")
        chosen = [literal(row.key) for row in drawn.collect()]
        counts = keys.agg(*[F.count_if(F.col("key") < p) for p in chosen],
                          *[F.count_if(F.col("key") == p) for p in chosen]).first()
        below, equal = counts[: len(chosen)], counts[len(chosen):]
        high = next((i for i in range(len(chosen)) if below[i] + equal[i] >= n), len(chosen))
        if high < len(chosen) and below[high] < n:
            return chosen[high]
        left = keys
        if high:
            left = left.where(F.col("key") > chosen[high - 1])
        if high < len(chosen):
            left = left.where(F.col("key") < chosen[high])


def ranked(rows: DataFrame, folder: str) -> DataFrame:
    """The rows with their ``rank`` by ``key``, from 1; the sorted rows are stored in ``folder``.

    Sorted partitions number their own rows; one row per partition tells the next ones how many
    come before.
    """
    place = F.monotonically_increasing_id()
    rows.orderBy("key").withColumn("place", place).write.parquet(folder)
    stored = (rows.sparkSession.read.parquet(folder)
              .withColumn("part", F.shiftright("place", 33))
              .withColumn("own", F.col("place").bitwiseAND((1 << 33) - 1)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (stored.groupBy("part").agg(F.count("*").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (stored.join(offsets, "part")
            .withColumn("rank", F.col("before") + F.col("own") + 1)
            .drop("place", "part", "own", "before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
             seed: int = 42) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) of each row of ``doc_id, text``.

    ``rank`` counts the drawn documents, ``percent`` of those with enough words, from the highest
    score down; it is null for all others.  ``target`` holds the texts to resemble.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "resample")
    gain = gains(bucket_counts(docs), bucket_counts(target))
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                 measures("text", gain).alias("m"))
     .select("doc_id", "row", "m.*", (F.col("m.weight") + noise(F.col("doc_id"), seed))
             .alias("score")).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored").withColumn(
        "key", F.struct((-F.col("score")).alias("s"), "doc_id", "row"))
    enough = scored.where(F.col("n_words") >= min_words)
    drawn = enough.count() * percent // 100
    if not drawn:
        return scored.withColumn("rank", F.lit(None).cast("long")).drop("row", "key")
    last = nth_key(enough.select("key"), drawn)
    wins = (F.col("n_words") >= min_words) & (F.col("key") <= last)
    winners = ranked(scored.where(wins), f"{folder}/winners")
    return (scored.where(~wins).withColumn("rank", F.lit(None).cast("long"))
            .unionByName(winners).drop("row", "key"))
