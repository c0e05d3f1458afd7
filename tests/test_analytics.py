"""Profiles, rates, ordered analyses and data-quality queries against SQL."""

from __future__ import annotations

import unicodedata

import pytest

from cartlake import queries
from cartlake.operators import quality, rates
from tests.conftest import duck


def test_repeated_products_are_found_before_distinct_counts(spark, sf001):
    """Only repeated lines are copied for the distinct counts (Expand reads from the Window)."""
    plan = (queries.repeated_order_products(spark, sf001)
            ._jdf.queryExecution().optimizedPlan().toString())
    assert 0 <= plan.find("Expand") < plan.find("Window")


def _fold(name: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_normalize_product_names_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(
        "SELECT product_id, product_name FROM products WHERE product_name IS NOT NULL").fetchall()
    groups: dict = {}
    for pid, name in rows:
        key = _fold(name)
        if key:
            ids, names = groups.setdefault(key, (set(), set()))
            ids.add(pid)
            names.add(name)
    expected = {k: (len(i), len(n)) for k, (i, n) in groups.items()}
    got = {r.folded_name: (r.num_products, r.num_spellings)
           for r in queries.normalize_product_names(spark, data_dir).collect()}
    assert got == expected
    assert any(n > 1 for _, n in expected.values())


ORDER_COLUMNS = ("order_id long, user_id long, eval_set string, order_number long, order_dow long, "
                 "order_hour_of_day long, days_since_prior_order double")


def orders_of(spark, *rows):
    """Order rows made up for a test, from (order_id, user_id, order_number, gap)."""
    return spark.createDataFrame([(o, u, "prior", n, 1, 1, gap) for o, u, n, gap in rows],
                                 ORDER_COLUMNS)
