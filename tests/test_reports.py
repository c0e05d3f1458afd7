"""Reports and dashboard queries against SQL or plain Python over the same tables."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake import queries
from cartlake.operators import dashboard, star
from cartlake.operators.star import known_order_pairs
from cartlake.plans.lake import load_warehouse
from cartlake.plans.warehouse import arranged_fact
from cartlake.schemas import FACT_ORDER_PRODUCT_RANGE
from cartlake.sources.tables import TABLES, table_path
from tests.conftest import compare_with_sql

CASES = [
    (queries.total_orders, dashboard.TOTAL_ORDERS_SQL),
    (queries.total_users, dashboard.TOTAL_USERS_SQL),
    (queries.orders_by_dow, dashboard.ORDERS_BY_DOW_SQL),
    (queries.orders_by_hour, dashboard.ORDERS_BY_HOUR_SQL),
    (queries.orders_by_dow_hour, dashboard.ORDERS_BY_DOW_HOUR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(query(spark, data_dir), sql, data_dir, tol=1e-9)


def plain_reports(data_dir: str) -> dict[str, list[tuple]]:
    """What the reports and charts hold, worked out line by line with dictionaries."""
    raw = {name: [tuple(r.values()) for r in pq.read_table(table_path(data_dir, name)).to_pylist()]
           for name in TABLES}
    aisles, departments = dict(raw["aisles"]), dict(raw["departments"])
    labels, users, flags = defaultdict(set), defaultdict(set), defaultdict(list)
    for product, name, aisle, department in raw["products"]:
        if aisle in aisles and department in departments:
            labels[product].add((name, aisles[aisle], aisle, departments[department], department))
    for order in raw["basket_orders"]:
        users[order[0]].add(order[1])
    held = defaultdict(set)
    for order, product, _, flag in raw["order_products_prior"] + raw["order_products_train"]:
        flags[product].append(flag)
        for user in users.get(order, ()):
            held[product, user].add(order)
    report = [(product, *label, user, len(orders)) for (product, user), orders in held.items()
              for label in labels[product]]
    totals: Counter = Counter()
    level = {"department": defaultdict(set), "aisle": defaultdict(set)}
    for product, name, aisle, aisle_id, department, department_id, user, n in report:
        totals[product, name] += n
        pairs = {(order, product) for order in held[product, user]}
        level["department"][department_id, department] |= pairs
        level["aisle"][aisle_id, aisle] |= pairs
    percent = {p: math.floor(sum(f) / len(f) * 10_000 + 0.5) / 100 for p, f in flags.items()}
    charts = {k: [(*key, len({o for o, _ in pairs}), len(pairs)) for key, pairs in v.items()]
              for k, v in level.items()}
    return {"orders": report, "percent": [(p, percent[p], name, n) for (p, name), n in
                                          totals.items()], **charts}


@pytest.mark.parametrize("pairs", [known_order_pairs])
def test_repeats_are_removed_in_tasks_of_bounded_size(spark, monkeypatch, pairs):
    monkeypatch.setattr(star, "LINES_PER_TASK", 100)
    lines = spark.range(2000).selectExpr("id % 500 AS order_id", "id % 1000 AS product_id")
    orders = spark.range(500).selectExpr("id AS order_id", "id % 7 AS user_id")
    tasks = pairs(lines, orders).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 1000
    assert len(tasks) > 10


def test_many_rows_are_counted_and_stored_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(star, "LINES_PER_TASK", 100)
    rows = spark.range(3000).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("product_id"),
                                    F.lit(1).alias("add_to_cart_order"), F.lit(0).alias("reordered"))
    stored = arranged_fact("fact_order_product", rows, FACT_ORDER_PRODUCT_RANGE)
    sizes = stored.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[0] < 300 and sizes[1] == 3000
