"""Partition-pruned lookups and the spread of fact rows over range partitions.

A filter on a fact's range key alone prunes nothing, because the partition
column is the derived bucket.  The lookups therefore add the bucket of every
wanted key: a static ``bucket IN (...)`` for a list of keys, or a join on
(bucket, key) for a key DataFrame, which lets dynamic partition pruning skip
the buckets the keys cannot reach.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import range_bucket
from cartlake.plans.warehouse import FACTS, Warehouse

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"


def _bucket_sql(key: str) -> str:
    return (f"CASE WHEN {key} >= 0 AND {key} < 40000000 THEN CAST(floor({key} / 100000) AS BIGINT)"
            " ELSE -1 END")


BUCKET_ROW_COUNTS_SQL = f"""
SELECT 'fact_order' AS table_name, {_bucket_sql('user_id')} AS bucket, count(*) AS row_count
FROM basket_orders GROUP BY 2
UNION ALL
SELECT 'fact_order_product', {_bucket_sql('order_id')}, count(*) FROM {LINES} GROUP BY 2
"""
TEST_USERS_ORDERS_SQL = """
SELECT * FROM basket_orders
WHERE user_id IN (SELECT user_id FROM basket_orders WHERE eval_set = 'test')
"""
TRAIN_ORDER_LINES_SQL = f"""
SELECT * FROM {LINES}
WHERE order_id IN (SELECT order_id FROM basket_orders WHERE eval_set = 'train')
"""


def rows_for_keys(wh: Warehouse, fact: str, keys: Iterable[int] | DataFrame) -> DataFrame:
    """All rows of ``fact`` whose range key is among ``keys``, repeats included."""
    schema, _, _ = FACTS[fact]
    spec = wh.ranges[fact]
    declared = [f.name for f in schema]
    store = wh.store(fact)
    if isinstance(keys, DataFrame):
        wanted = (keys.select(F.col(keys.columns[0]).cast("bigint").alias(spec.field))
                  .where(F.col(spec.field).isNotNull()).distinct()
                  .withColumn("bucket", range_bucket(F.col(spec.field), spec)))
        return store.join(wanted, ["bucket", spec.field], "left_semi").select(*declared)
    ids = sorted({int(k) for k in keys if k is not None})
    if not ids:
        return store.where(F.lit(False)).select(*declared)
    buckets = sorted({spec.bucket_of(k) for k in ids})
    return (store.where(F.col("bucket").isin(buckets) & F.col(spec.field).isin(ids))
            .select(*declared))


def orders_for_users(wh: Warehouse, user_ids: Iterable[int] | DataFrame) -> DataFrame:
    return rows_for_keys(wh, "fact_order", user_ids)


def lines_for_orders(wh: Warehouse, order_ids: Iterable[int] | DataFrame) -> DataFrame:
    return rows_for_keys(wh, "fact_order_product", order_ids)


def bucket_row_counts(wh: Warehouse) -> DataFrame:
    """(table_name, bucket, row_count) over the stored partitions of both facts."""
    frames = [wh.store(fact).groupBy("bucket").agg(F.count("*").alias("row_count"))
              .select(F.lit(fact).alias("table_name"), "bucket", "row_count")
              for fact in FACTS]
    return frames[0].unionByName(frames[1])
