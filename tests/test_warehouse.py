"""Warehouse loads: layout, sorted files, full refresh, refused nulls and pruning."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cartlake.plans.lake import load_warehouse, table_sources
from cartlake.plans.lookups import bucket_row_counts, lines_for_orders, orders_for_users
from cartlake.plans.warehouse import RequiredColumnError, scratch_warehouse
from cartlake.schemas import FACT_ORDER_PRODUCT_RANGE, ORDERS, RangeSpec
from cartlake.sources.tables import read_tables

SMALL = {"fact_order": RangeSpec("user_id", 0, 40_000_000, 100),
         "fact_order_product": RangeSpec("order_id", 0, 40_000_000, 1_000)}


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def loaded(spark, odd):
    wh = scratch_warehouse(spark, ranges=SMALL)
    counts = {r.table_name: r.row_count for r in load_warehouse(wh, table_sources(odd)).collect()}
    return wh, counts


def test_rows_unchanged(spark, odd, loaded):
    wh, counts = loaded
    t = read_tables(spark, odd)
    assert multiset(wh.table("fact_order")) == multiset(t.orders)
    assert multiset(wh.table("fact_order_product")) == multiset(t.lines)
    assert multiset(wh.table("dim_product")) == multiset(t.products)
    assert counts["fact_order_product"] == t.lines.count()
    assert wh.table("fact_order").columns == [f.name for f in ORDERS]


def test_files_hold_their_bucket_sorted(loaded):
    wh, _ = loaded
    location = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name('fact_order_product_store')}")
    path = [r.data_type for r in location.collect() if r.col_name == "Location"][0]
    path = path[len("file:"):] if path.startswith("file:") else path
    files = glob.glob(os.path.join(path, "bucket=*", "*.parquet"))
    assert len({os.path.basename(os.path.dirname(f)) for f in files}) > 5
    spec = SMALL["fact_order_product"]
    for f in files:
        bucket = int(os.path.basename(os.path.dirname(f)).split("=")[1])
        table = pq.read_table(f, columns=["order_id", "add_to_cart_order"])
        assert all(spec.bucket_of(k) == bucket for k in table.column("order_id").to_pylist())
        carts = table.column("add_to_cart_order").to_pylist()
        assert carts == sorted(carts)


def test_bucket_edges():
    spec = FACT_ORDER_PRODUCT_RANGE
    keys = [-1, 0, 99_999, 100_000, 39_999_999, 40_000_000]
    assert [spec.bucket_of(k) for k in keys] == [-1, 0, 0, 1, 399, -1]


def test_bucket_column_matches_python(spark):
    from cartlake.functions import range_bucket
    spec = FACT_ORDER_PRODUCT_RANGE
    keys = [-1, 0, 99_999, 100_000, 39_999_999, 40_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.b for r in df.select(range_bucket(F.col("k"), spec).alias("b")).collect()]
    assert got == [-1, 0, 0, 1, 399, -1]


def test_bucket_counts_cover_all_rows(spark, odd, loaded):
    wh, counts = loaded
    totals = {}
    for r in bucket_row_counts(wh).collect():
        totals[r.table_name] = totals.get(r.table_name, 0) + r.row_count
    assert totals == {"fact_order": counts["fact_order"],
                      "fact_order_product": counts["fact_order_product"]}


def test_lookups_prune_and_match(spark, odd, loaded):
    wh, _ = loaded
    t = read_tables(spark, odd)
    users = [r.user_id for r in t.orders.select("user_id").distinct().orderBy("user_id").take(3)]
    users.append(123_456_789)
    got = orders_for_users(wh, users)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "bucket" in plan
    assert multiset(got) == multiset(t.orders.where(F.col("user_id").isin(users)))
    assert orders_for_users(wh, []).count() == 0
    wanted = t.orders.where("eval_set = 'train'").select("order_id")
    lines = lines_for_orders(wh, wanted)
    expected = t.lines.join(wanted.distinct(), "order_id", "left_semi")
    assert multiset(lines) == multiset(expected.select(*lines.columns))


def test_reload_is_a_full_refresh(spark, tiny):
    wh = scratch_warehouse(spark, ranges=SMALL)
    sources = table_sources(tiny)
    first = multiset(load_warehouse(wh, sources))
    assert multiset(load_warehouse(wh, sources)) == first
    # A smaller source must leave no stale bucket behind.
    t = read_tables(spark, tiny)
    wh.load_fact("fact_order", t.orders.where("user_id < 100"))
    buckets = {r.bucket for r in wh.store("fact_order").select("bucket").distinct().collect()}
    assert buckets == {0}
    assert wh.table("fact_order").count() == t.orders.where("user_id < 100").count()


def test_null_in_required_column_keeps_old_rows(spark, tiny):
    wh = scratch_warehouse(spark, ranges=SMALL)
    t = read_tables(spark, tiny)
    wh.load_fact("fact_order", t.orders)
    before = wh.table("fact_order").count()
    bad = t.orders.withColumn("user_id", F.when(F.col("order_id") % 7 == 0, None)
                              .otherwise(F.col("user_id")))
    with pytest.raises(RequiredColumnError):
        wh.load_fact("fact_order", bad)
    assert wh.table("fact_order").count() == before
    ok = t.orders.withColumn("days_since_prior_order", F.lit(None).cast("double"))
    wh.load_fact("fact_order", ok)


def test_key_frame_lookup_prunes_dynamically(spark, odd, loaded):
    wh, _ = loaded
    t = read_tables(spark, odd)
    users = t.orders.where("eval_set = 'test' AND order_dow = 3").select("user_id")
    got = orders_for_users(wh, users)
    rows = got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan
    expected = t.orders.join(users.distinct(), "user_id", "left_semi").select(*got.columns)
    assert sorted(map(tuple, rows), key=repr) == multiset(expected)


def test_truncate_then_insert_by_name(spark, tiny):
    wh = scratch_warehouse(spark, ranges=SMALL)
    t = read_tables(spark, tiny)
    wh.load_fact("fact_order", t.orders)
    wh.truncate("fact_order")
    assert wh.table("fact_order").count() == 0
    assert wh.table("fact_order").columns == [f.name for f in ORDERS]
    shuffled = t.orders.select(*reversed(t.orders.columns))
    wh.insert("fact_order", shuffled)
    wh.insert("fact_order", shuffled.limit(5))
    assert wh.table("fact_order").count() == t.orders.count() + 5
    assert wh.table("fact_order").exceptAll(t.orders).count() == 5


def test_stage_is_retried_once_then_stops(spark):
    from cartlake.plans.lake import run_stage
    calls = {"flaky": 0, "broken": 0}

    def flaky():
        calls["flaky"] += 1
        if calls["flaky"] == 1:
            raise OSError("made-up transient failure for the test")
        return spark.createDataFrame([("t", 1)], "table_name string, row_count long")

    def broken():
        calls["broken"] += 1
        raise OSError("made-up permanent failure for the test")

    assert [tuple(r) for r in run_stage(flaky, "flaky").collect()] == [("t", 1)]
    assert calls["flaky"] == 2
    with pytest.raises(RuntimeError, match="broken"):
        run_stage(broken, "broken")
    assert calls["broken"] == 2


def test_refused_or_stopped_load_changes_nothing(spark, tiny, tmp_path):
    wh = scratch_warehouse(spark, ranges=SMALL)
    sources = table_sources(tiny)
    tables = ("dim_aisle", "dim_department", "dim_product", "fact_order", "fact_order_product")
    load_warehouse(wh, sources)
    before = {t: multiset(wh.table(t)) for t in tables}
    # A smaller source whose last table has a null in a required column.
    bad = dict(sources)
    for stem, change in (("products", lambda d: d.limit(10)), ("orders", lambda d: d.limit(20)),
                         ("order_products__train", lambda d: d.withColumn(
                             "reordered", F.lit(None).cast("long")))):
        bad[stem] = str(tmp_path / stem)
        change(spark.read.parquet(sources[stem])).write.parquet(bad[stem])
    with pytest.raises(RequiredColumnError):
        load_warehouse(wh, bad)
    assert {t: multiset(wh.table(t)) for t in tables} == before
    # Files without a table, as a write that was killed leaves them.
    for name in ("dim_product", "fact_order_store"):
        spark.sql(f"DROP TABLE {wh.name(name)}")
    load_warehouse(wh, sources)
    assert {t: multiset(wh.table(t)) for t in tables} == before


def test_overflow_bucket_is_spread(spark):
    wh = scratch_warehouse(spark)
    lines = spark.range(40_000).select((F.col("id") + 50_000_000).alias("order_id"),
                                       F.lit(1).alias("product_id"),
                                       F.lit(1).alias("add_to_cart_order"),
                                       F.lit(0).alias("reordered"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wh.load_fact("fact_order_product", lines)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    files = wh.store("fact_order_product").groupBy(F.input_file_name()).count().collect()
    assert len(files) > 4 and max(r["count"] for r in files) < 3 * 40_000 / len(files)
