"""Approximate aggregates checked against exact answers and their error bounds."""

from __future__ import annotations

import pytest

from cartlake import queries
from tests.conftest import duck

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_users_by_product(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck(data_dir).execute(
        f"SELECT l.product_id, count(DISTINCT o.user_id) FROM {LINES} l "
        "JOIN basket_orders o ON l.order_id = o.order_id GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_buyers
           for r in queries.approx_distinct_users_by_product(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[p] - n) / n for p, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(got[p] == n for p, n in exact.items() if n < 100)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_orders_by_department(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(duck(data_dir).execute(
        f"SELECT pd.department_id, count(DISTINCT l.order_id) FROM {LINES} l JOIN "
        "(SELECT DISTINCT p.product_id, p.department_id FROM products p JOIN departments d "
        "ON p.department_id = d.department_id) pd ON l.product_id = pd.product_id "
        "GROUP BY 1").fetchall())
    got = {r.department_id: r.approx_orders
           for r in queries.approx_distinct_orders_by_department(spark, data_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.03 * n for d, n in exact.items())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = dict(duck(data_dir).execute(
        f"SELECT product_id, count(*) FROM {LINES} GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.product_id: r.est_lines
           for r in queries.approx_heavy_hitter_products(spark, data_dir).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * total for p in got)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_basket_size_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sizes = sorted(r[0] for r in duck(data_dir).execute(
        f"SELECT count(DISTINCT product_id) FROM {LINES} GROUP BY order_id").fetchall())
    n = len(sizes)
    got = {r.q: r.size for r in queries.approx_basket_size_quantiles(spark, data_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, size in got.items():
        lo = sum(s < size for s in sizes)
        hi = sum(s <= size for s in sizes)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_reorder_rate_of_few_orders_is_exact(spark, tiny):
    got = queries.sampled_reorder_rate(spark, tiny).first()
    rate, lines = duck(tiny).execute(
        f"SELECT 100 * avg(reordered), count(*) FROM {LINES}").fetchone()
    assert got.lines_sampled == lines and abs(got.estimate_pct - rate) < 1e-9


def test_reorder_rate_of_many_orders_is_sampled(spark):
    from cartlake.operators.approx import sampled_reorder_rate
    lines = spark.range(80_000).selectExpr("id div 2 order_id", "id % 4 div 2 reordered")
    a, b = (sampled_reorder_rate(lines, seed=7).first() for _ in range(2))
    assert a == b and a.lines_sampled % 2 == 0
    assert 7_000 < a.lines_sampled < 9_000 and abs(a.estimate_pct - 50) < 4
