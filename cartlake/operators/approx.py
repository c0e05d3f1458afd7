"""Approximate aggregates for large dashboards.

Distinct counts use Spark's HyperLogLog sketches: each task builds a
fixed-size sketch per group and only sketches are shuffled, so neither the
lines nor the distinct keys are ever shuffled or held in one place.  Small
groups stay exact because a sketch keeps the individual hashes until the
group grows past a few hundred keys.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.rates import basket_sizes
from cartlake.operators.star import order_attrs, product_departments

# Sketch sizes: 2^12 registers (about 1.6% standard error) per product, and
# 2^16 registers (about 0.4%) for the handful of departments.
PRODUCT_SKETCH_LG_K = 12
DEPARTMENT_SKETCH_LG_K = 16
# A sample of so many orders gives the reorder rate to about a percentage point.
LEAST_ORDERS = 4000


def approx_distinct_users_by_product(lines: DataFrame, orders: DataFrame,
                                     lg_k: int = PRODUCT_SKETCH_LG_K) -> DataFrame:
    buyers = lines.select("order_id", "product_id").join(order_attrs(orders, "user_id"),
                                                         "order_id")
    return (buyers.groupBy("product_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_buyers")))


def approx_distinct_orders_by_department(lines: DataFrame, products: DataFrame,
                                         departments: DataFrame,
                                         lg_k: int = DEPARTMENT_SKETCH_LG_K) -> DataFrame:
    mapped = lines.select("order_id", "product_id").join(
        product_departments(products, departments), "product_id")
    return (mapped.groupBy("department_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_k)).alias("approx_orders")))


def approx_heavy_hitter_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines.

    Per-product line counts are combined inside each task before the shuffle,
    so the shuffle carries at most one row per product and task, and the
    counts come out exact; the line total is a second aggregate of the same
    per-task counts.
    """
    counts = lines.groupBy("product_id").agg(F.count("*").alias("est_lines")).cache()
    total = counts.agg(F.sum("est_lines")).first()[0] or 0
    out = counts.where(F.col("est_lines") >= F.lit(share * total))
    return out.select("product_id", "est_lines")


def approx_basket_size_quantiles(lines: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Basket-size quantiles with rank error at most 1/accuracy of the baskets."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    sizes = basket_sizes(lines).agg(
        F.percentile_approx("basket_size", qs, accuracy).alias("sizes"))
    return (sizes.select(F.posexplode("sizes").alias("i", "size"))
            .select(qs[F.col("i")].alias("q"), F.col("size").cast("bigint").alias("size")))


def sampled_reorder_rate(lines: DataFrame, fraction: float = 0.01,
                         seed: int | None = None) -> DataFrame:
    """Reorder rate over the lines of a random sample of orders.

    The sample holds ``fraction`` of the orders, or about ``LEAST_ORDERS`` if that is more; so few
    orders are read whole and the rate is exact.  Each order id is kept with probability ``fraction`` by a seeded hash of
    the id, so all lines of an order are kept or dropped together without a
    shuffle; a new seed is drawn for every run unless one is given.
    """
    if seed is None:
        seed = random.SystemRandom().randrange(1 << 31)
    orders = lines.agg(F.count_distinct("order_id")).first()[0]
    fraction = min(1.0, max(fraction, LEAST_ORDERS / max(orders, 1)))
    buckets = 1 << 30
    draw = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(buckets))
    sampled = lines.where(draw < F.lit(int(fraction * buckets)))
    return sampled.agg((F.avg("reordered") * 100).alias("estimate_pct"),
                       F.count("*").alias("lines_sampled"))
