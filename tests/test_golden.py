"""A tiny star schema with hand-computed answers: orphans, repeats, shared names."""

from __future__ import annotations

import pytest
from cartlake.operators.dashboard import side_by_side


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_percent_rounds_like_the_warehouse(spark):
    from pyspark.sql import functions as F
    from cartlake.functions import percent
    got = spark.range(1).select(percent(F.lit(23) / F.lit(160)).alias("p")).first().p
    assert got == 14.37


def test_side_by_side(spark):
    a = spark.createDataFrame([(1,)], "x long")
    b = spark.createDataFrame([("s", 2.5)], "y string, z double")
    assert rows(side_by_side(a, b)) == [(1, "s", 2.5)]


def test_rank_of_a_graph_without_edges_is_empty(spark):
    from cartlake.operators.graph import pagerank
    assert pagerank(spark.createDataFrame([], "a long, b long, n long")).count() == 0
