"""Lines that wait for their order or product, and departments for products without one."""

from __future__ import annotations

from collections import Counter

import pytest

from cartlake.operators.quality import classify_lines
from cartlake.operators.suggestions import suggest_departments
from cartlake.plans.quarantine import Quarantine
from cartlake.sources.tables import read_tables

LINE = "order_id long, product_id long, add_to_cart_order long, reordered long"


def found(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect() if columns else df.collect()))


def test_released_lines_end_where_a_full_judgement_puts_them(tmp_path, spark, odd):
    t = read_tables(spark, odd)
    lines = t.order_products_prior, t.order_products_train
    store = Quarantine(spark, str(tmp_path))
    store.take(*lines, t.orders.where("order_id % 10 <> 0"), t.products.where("product_id % 10 <> 0"))
    held = store.waiting().count()
    changes = store.release(t.orders, t.products).collect()
    assert sum(r.lines for r in changes) == held
    assert any(r.issue_after is None for r in changes)

    columns = ["source_file", "order_id", "product_id", "add_to_cart_order", "reordered", "issue"]
    whole = classify_lines(*lines, t.orders, t.products)
    assert found(store.clean(), *columns) == found(whole.where("issue is null"), *columns)
    assert found(store.waiting(), *columns) == found(whole.where("issue is not null"), *columns)
    again = store.release(t.orders, t.products).collect()
    assert again and all(r.issue_before == r.issue_after for r in again)


def test_a_stopped_examination_can_be_repeated(tmp_path, spark, monkeypatch):
    lines = spark.createDataFrame([(1, 1, 1, 0), (1, 1, 1, 0), (2, 1, 1, 0), (3, 9, 1, 1),
                                   (None, 1, 1, 0), (1, 1, 0, 0)], LINE)
    nothing = lines.limit(0)
    orders = spark.createDataFrame([(1,), (3,), (None,)], "order_id long")
    late = spark.createDataFrame([(2,)], "order_id long").unionByName(orders)
    products = spark.createDataFrame([(1,)], "product_id long")
    store = Quarantine(spark, str(tmp_path))
    assert store.clean().count() == store.waiting().count() == 0
    assert store.release(orders, products).count() == 0
    store.take(lines, nothing, orders, products)
    before = found(store.clean()), found(store.waiting())
    assert sum(before[0].values()) == 2 and sum(before[1].values()) == 4

    def stopping(self, state):
        raise KeyboardInterrupt

    monkeypatch.setattr(Quarantine, "_publish", stopping)
    with pytest.raises(KeyboardInterrupt):
        store.release(late, products)
    monkeypatch.undo()
    assert (found(store.clean()), found(store.waiting())) == before

    reader = store.waiting()
    assert found(store.release(late, products)) == Counter([
        ("prior", "no_order", None, 1), ("prior", "no_product", "no_product", 1),
        ("prior", "null_field", "null_field", 1), ("prior", "bad_position", "bad_position", 1)])
    assert found(reader) == before[1]
    store.take(nothing, lines.limit(1), late, products)
    assert found(store.clean(), "source_file", "order_id", "issue_before") == Counter(
        {("prior", 1, None): 2, ("prior", 2, "no_order"): 1, ("train", 1, None): 1})
    assert store.waiting().count() == 3


PRODUCT = "product_id long, product_name string, aisle_id long, department_id long"


def test_suggested_departments_are_known_and_likely(spark):
    products = spark.createDataFrame([
        (1, "Plain Bagel", 1, 1), (2, "Sesame Bagel", 1, 1), (3, "Plain Soap", 2, 2),
        (4, "Hand Soap", 2, 2), (4, "Hand Soap", 2, 2), (5, "Sesame Oil", 3, 3),
        (6, "Onion BAGEL", None, None), (7, "Plain  Soap", None, 99), (8, None, 2, None),
        (9, None, None, None), (10, "Unheard", 77, None), (3, "Soap", None, None)], PRODUCT)
    departments = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "department_id long")
    got = dict(map(tuple, suggest_departments(products, departments).collect()))
    assert got == {6: 1, 7: 2, 8: 2, 9: 1, 10: 1}
    alone = suggest_departments(products.where("product_id > 5"), departments)
    assert {r.department_id for r in alone.collect()} == {1}
    assert suggest_departments(products.limit(0), departments).count() == 0


def test_hidden_departments_are_found_again(spark, sf001):
    t = read_tables(spark, sf001)
    products = t.products.where("product_id is not null")
    hidden = products.selectExpr(
        "product_id", "product_name", "if(product_id % 10 = 0, null, aisle_id) aisle_id",
        "if(product_id % 10 = 0, null, department_id) department_id")
    got = dict(map(tuple, suggest_departments(hidden, t.departments).collect()))
    had = {}
    for r in products.where("product_id % 10 = 0").join(t.departments, "department_id").collect():
        had.setdefault(r.product_id, set()).add(r.department_id)
    # The largest department holds less than a fifth of the products.
    assert sum(got[i] in d for i, d in had.items()) / len(had) > 0.5
