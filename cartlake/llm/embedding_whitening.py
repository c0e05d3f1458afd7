"""Whiten embeddings: uncorrelated components of equal variance, strongest first.

Embeddings are rounded down to multiples of 1/256, and each distinct vector takes part in the fit
once, however often it occurs.  The scatter of the fitted vectors is summed in whole numbers, so it
does not depend on the order or partitioning of the rows.  Its principal components come from
its exact characteristic polynomial (see ``exact_spectrum``), whose remainders are computed in
parallel.  Only sums over all vectors, as many as a vector has pairs of dimensions, reach Spark's
driver.

Rows are left out if their vector is null, empty, or holds null or non-finite entries or entries
of 2**32 or more.  So are vectors whose length is not the most frequent one.  A component without
variance cannot be whitened and has no rows; nothing is returned if all vectors are equal.  A
``deviation`` that exceeds 64 bits is null.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.exact_spectrum import (coefficients, largest_roots, needed_primes, null_vectors,
                                         remainders)
from cartlake.session import run_folder

STEPS = 256
LARGEST = float(1 << 32)


@dataclass
class Whitening:
    """What the fit found: ``size`` vectors with ``sums``, and components with their spreads."""

    size: int
    sums: list[int]
    vectors: np.ndarray
    deviations: np.ndarray
    explained: list[float]

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.size for s in self.sums])
        return (x - mean) @ self.vectors.T / self.deviations

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """Squared distance of each vector from the mean, times the squared number of vectors."""
        sums = np.array(self.sums, dtype=object)
        reach = self.size * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums))
        if reach ** 2 * x.shape[1] < 1 << 63:
            return ((self.size * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((self.size * x.astype(object) - sums) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): the usable vectors in whole steps."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    common = (rows.groupBy(F.size("embedding").alias("n")).count()
              .orderBy(F.desc("count"), "n").first())
    return (rows.where(F.size("embedding") == (common.n if common else 0))
            .select("vec_id", steps.alias("x")))


def products(x: np.ndarray) -> np.ndarray:
    """The exact sum of the outer products of all rows with themselves."""
    largest = max(1, int(np.abs(x).max(initial=0)))
    rows = (1 << 53) // largest ** 2  # so many products are exact in doubles
    if rows < 16:
        return x.T.astype(object) @ x.astype(object)
    total = np.zeros((x.shape[1],) * 2, dtype=object)
    for k in range(0, len(x), rows):
        part = x[k: k + rows].astype(np.float64)
        total += (part.T @ part).astype(np.int64)
    return total


def scatter(distinct: DataFrame, dims: int) -> np.ndarray:
    """Sums of all products of two entries over the vectors, each with a leading 1."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dims + 1,) * 2, dtype=object)
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"])
                total += products(np.column_stack([np.ones(len(x), dtype=np.int64), x]))
        i, j = np.triu_indices(dims + 1)
        yield pd.DataFrame({"i": i, "j": j, "v": [Decimal(int(v)) for v in total[i, j]]})

    out = np.zeros((dims + 1,) * 2, dtype=object)
    for row in (distinct.mapInPandas(add, "i int, j int, v decimal(38,0)")
                .groupBy("i", "j").agg(F.sum("v").alias("v")).collect()):
        out[row.i, row.j] = out[row.j, row.i] = int(row.v)
    return out


def polynomial(spark, matrix: np.ndarray) -> list[int]:
    """The characteristic polynomial; every task takes some of the primes."""
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"],
                                "values": [remainders(matrix, int(p)) for p in batch["p"]]})

    rows = spark.createDataFrame([(p,) for p in needed_primes(matrix)], "p long")
    tasks = spark.sparkContext.defaultParallelism
    found = rows.repartition(tasks).mapInPandas(reduce, "p long, values array<long>").collect()
    return coefficients({row.p: np.array(row["values"]) for row in found})


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Learn from the distinct vectors ``x``; None if they do not vary."""
    first = distinct.first()
    if first is None:
        return None
    total = scatter(distinct, len(first.x))
    size, sums = int(total[0, 0]), total[0, 1:]
    # The covariance times the squared number of vectors, in whole numbers.
    matrix = size * total[1:, 1:] - np.outer(sums, sums)
    trace = int(np.trace(matrix))
    if not trace:
        return None
    roots = largest_roots(polynomial(distinct.sparkSession, matrix), components)
    return Whitening(size, [int(s) for s in sums], null_vectors(matrix, roots),
                     np.array([math.sqrt(r / size ** 2) for r in roots]),
                     [float(r / trace) for r in roots])


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest difference between the whitened vectors' covariance and the identity."""
    n = len(model.vectors)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n + 1, n + 1))
        for batch in batches:
            if len(batch):
                y = model.apply(np.stack(batch["x"]))
                y = np.column_stack([np.ones(len(y)), y])
                total += y.T @ y
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    total = np.zeros((n + 1, n + 1))
    for row in (distinct.mapInPandas(add, "i int, j int, v double")
                .groupBy("i", "j").agg(F.sum("v").alias("v")).collect()):
        total[row.i, row.j] = row.v / model.size
    covariance = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    return float(np.abs(covariance - np.eye(n)).max())


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """One row per usable row of ``vec_id, embedding`` and component, strongest first.

    ``explained`` is the component's share of the whole variance.  ``identity_error``, the same in
    all rows, says how far the whitened vectors are from uncorrelated ones of variance 1.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)["vec_id"]
    schema = (f"vec_id {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    rows = whole_vectors(vectors)
    folder = run_folder(spark, "whitening")
    rows.select("x").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    model = fit(distinct, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error, found = identity_error(distinct, model), len(model.vectors)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"])
            deviation = pd.Series(model.deviation(x), dtype="Int64")
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(found), "component": list(range(1, found + 1))
                * len(x), "n": model.size, "deviation": deviation.repeat(found).array,
                "whitened": model.apply(x).ravel(), "explained": model.explained * len(x),
                "identity_error": error})

    return rows.mapInPandas(project, schema)
