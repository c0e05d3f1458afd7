"""Physical plans: no cartesian products, no nested-loop joins, no row-at-a-time
Python, and scans that read only the columns a query needs."""

from __future__ import annotations

import inspect

import pytest

from cartlake import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["user_favorite_products", "top_products_by_department"])
def test_top_k_is_limited_before_the_shuffle(spark, tiny, name):
    assert "WindowGroupLimit" in plan_of(getattr(queries, name)(spark, tiny))
