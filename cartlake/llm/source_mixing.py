"""Mix sources to target weights.

Large sources would drown small ones if documents were drawn in proportion.  Temperature mixing
raises every source's share of the tokens to an exponent between 0 and 1 and normalises the
results.  The exponent is found by bisection: the lowest, most even one that repeats no source
more often than allowed, or the highest one that reaches a target entropy.

The weights are then realised without sampling.  A token budget gives each source a number of
passes.  Each full pass is one permutation of all documents of the source; the last pass ends
where the budget does.  All passes are cut into blocks, each of which holds the sources in the
target proportion.

Everything is built from DataFrame functions.  A permutation is an order by hash, and the end
of a last pass is found from token sums over hash ranges, so a source may hold any share of the
rows: only the one range in which its budget ends is ranked row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 50_000
HASH_BITS = 40


def n_tokens(text: Column) -> Column:
    """About how many byte-level tokens a text has, at least 1, so that every row counts.

    A character takes more tokens the more bytes it has: about 0.4 with one byte, 1.2 with two
    and 2 with three.  Unlike words, this also holds in scripts without spaces.
    """
    text = F.coalesce(text, F.lit(""))
    size = 2 * F.octet_length(text).cast("long") - F.char_length(text)
    return F.greatest(F.lit(1), F.ceil(size * 2 / 5)).cast("long")


def temperature_weights(tokens: dict, max_repeats: float | None = 2.0,
                        min_entropy: float | None = None) -> tuple[float, dict]:
    """(exponent, weight of each source) for the sources' token counts.

    With ``min_entropy`` (0 to 1, relative to equal weights) the exponent is the highest that
    reaches it.  Otherwise it is the lowest at which no source is passed over more than
    ``max_repeats`` times while the least repeated source is passed over once.
    """
    total = sum(tokens.values())

    def weights(a: float) -> dict:
        raised = {s: (n / total) ** a for s, n in tokens.items()}
        return {s: w / sum(raised.values()) for s, w in raised.items()}

    def too_uneven(a: float) -> bool:
        w = weights(a).values()
        return -sum(x * math.log(x) for x in w) < min_entropy * math.log(len(tokens)) - 1e-12

    def too_often(a: float) -> bool:
        passes = [x / tokens[s] for s, x in weights(a).items()]
        return max(passes) > max_repeats * min(passes) * (1 + 1e-12)

    low, high = 0.0, 1.0
    if min_entropy is not None and len(tokens) > 1:
        if not too_uneven(high):
            return high, weights(high)
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (low, middle) if too_uneven(middle) else (middle, high)
        return low, weights(low)
    if max_repeats is None or not too_often(low):
        return low, weights(low)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_often(middle) else (low, middle)
    return high, weights(high)


def mix(docs: DataFrame, max_repeats: float | None = 2.0, min_entropy: float | None = None,
        budget: int | None = None, blocks: int = 1000, seed: int = 11) -> DataFrame:
    """Repeat the documents so that sources have their target weights.

    Adds ``n_tokens``, ``weight`` (of the row's source), ``pass`` (0 for the first) and
    ``block``; input columns of these names are replaced.  Without a budget, it is the smallest
    that passes over every source at least once, so no document is lost.  Null is a source of
    its own.  Rows with equal ids are told apart by their text; rows that are equal in both
    stay together.  An empty table stays empty.
    """
    added = ("n_tokens", "weight", "pass", "block")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 64 - HASH_BITS)
    rows = docs.withColumn("n_tokens", n_tokens(F.col("text"))).withColumn("_place", place)
    # The sources are few enough to weigh on the driver; their rows are counted before.
    counts = {r.source: (r.tokens, r.n) for r in
              rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"),
                                         F.count("*").alias("n")).collect()}
    if not counts:
        return docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in
                                  zip(added, ("long", "double", "int", "int"))])
    _, weights = temperature_weights({s: t for s, (t, _) in counts.items()}, max_repeats,
                                     min_entropy)
    if budget is None:
        budget = max(t / weights[s] for s, (t, _) in counts.items())
    quota = {s: budget * weights[s] for s in counts}
    passes = {s: int(quota[s] / t + 1e-9) for s, (t, _) in counts.items()}
    left = {s: quota[s] - passes[s] * t if quota[s] - passes[s] * t > 1e-6 * t else 0.0
            for s, (t, _) in counts.items()}

    ranges = max(1, -(-sum(n for _, n in counts.values()) // RANGE_ROWS))
    in_range = F.floor(F.col("_place") * ranges / F.lit(1 << HASH_BITS)).cast("long")
    rows = rows.withColumn("_range", in_range)
    before = (Window.partitionBy("source").orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    plan = docs.sparkSession.createDataFrame(
        [(s, weights[s], quota[s] / counts[s][0], passes[s], left[s]) for s in counts],
        "source string, weight double, _quota double, _passes int, _left double")
    plan = plan.withColumn("source", F.col("source").cast(docs.schema["source"].dataType))
    sums = (rows.groupBy("source", "_range").agg(F.sum("n_tokens").alias("_sum"))
            .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
            .withColumnRenamed("source", "_source"))
    ends = (sums.join(plan, F.col("_source").eqNullSafe(F.col("source")))
            .where((F.col("_before") < F.col("_left"))
                   & (F.col("_before") + F.col("_sum") >= F.col("_left")))
            .select("_source", F.col("_range").alias("_end"), "_before"))
    # Where in its last range each source's budget ends, as a place in the permutation.
    up_to = Window.partitionBy("_source").orderBy("_place")
    last = (rows.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("_source"))
                      & (F.col("_range") == F.col("_end")))
            .groupBy("_source", "_place", "_before").agg(F.sum("n_tokens").alias("_own"))
            .withColumn("_upto", F.sum("_own").over(up_to) + F.col("_before") - F.col("_own"))
            .join(plan, F.col("_source").eqNullSafe(F.col("source")))
            .where(F.col("_upto") < F.col("_left"))
            .groupBy("_source").agg(F.max("_place").alias("_stop")))
    cuts = (plan.join(last, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "weight", "_quota", "_passes",
                    F.coalesce("_stop", F.lit(-1)).alias("_stop")))
    copies = F.col("_passes") + (F.col("_place") <= F.col("_stop")).cast("int")
    at = (F.col("pass") + F.col("_place") / F.lit(float(1 << HASH_BITS))) / F.col("_quota")
    return (rows.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("_source")))
            .where(copies > 0)
            .withColumn("pass", F.explode(F.sequence(F.lit(0), copies - 1)))
            .withColumn("block", F.least(F.lit(blocks - 1), F.floor(at * blocks)).cast("int"))
            .select(*[F.col(c) for c in docs.columns], *added))
