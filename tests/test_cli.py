"""The command-line runner."""

from __future__ import annotations

from cartlake.__main__ import main


def test_runs_a_query_to_parquet(spark, tiny, tmp_path):
    out = str(tmp_path / "by_dow")
    assert main(["orders_by_dow", tiny, "--out", out]) == 0
    expected = spark.read.parquet(f"{tiny}/basket_orders.parquet").select("order_dow").distinct()
    assert spark.read.parquet(out).count() == expected.count()
