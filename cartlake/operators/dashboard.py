"""Dashboard tiles, charts and tables.

The tiles count distinct keys of basket_orders; the charts count distinct
orders per weekday, hour, department or aisle.  Department and aisle charts
follow the star join of rpt_order_product, so a line counts only when its
order, product, aisle and department all exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import percent
from cartlake.operators.star import by_order, known_order_pairs, product_labels

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"

TOTAL_ORDERS_SQL = "SELECT count(DISTINCT order_id) AS total_orders FROM basket_orders"
TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM basket_orders"
ORDERS_BY_DOW_SQL = """
SELECT order_dow, count(DISTINCT order_id) AS num_orders FROM basket_orders GROUP BY order_dow
"""
ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(DISTINCT order_id) AS num_orders
FROM basket_orders GROUP BY order_hour_of_day
"""
ORDERS_BY_DOW_HOUR_SQL = """
SELECT order_dow, order_hour_of_day, count(DISTINCT order_id) AS num_orders
FROM basket_orders GROUP BY order_dow, order_hour_of_day
"""

def total_orders(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("order_id").alias("total_orders"))


def total_users(orders: DataFrame) -> DataFrame:
    return orders.agg(F.count_distinct("user_id").alias("total_users"))


def orders_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Distinct orders per key value; an order whose rows disagree counts under each."""
    return orders.groupBy(*keys).agg(F.count_distinct("order_id").alias("num_orders"))


def avg_reorder_rate(lines: DataFrame, reordered_percentage: DataFrame) -> DataFrame:
    """Line-weighted reorder percentage beside the mean of per-product percentages.

    The product mean sums whole hundredths as integers, so the result does not
    depend on the order in which partial sums arrive.
    """
    line_weighted = lines.agg(percent(F.avg("reordered")).alias("line_weighted_pct"))
    hundredths = F.round(F.col("reordered_percentage") * 100).cast("bigint")
    product_mean = reordered_percentage.agg(
        F.round(F.sum(hundredths) / F.count(hundredths) / 100, 2).alias("product_mean_pct"))
    return side_by_side(line_weighted, product_mean)


def star_counts(lines: DataFrame, orders: DataFrame, products: DataFrame, aisles: DataFrame,
                departments: DataFrame, level: str) -> DataFrame:
    """Distinct orders and order-product pairs per department or aisle of the star join.

    Lines shrink to distinct (order, product) pairs of existing orders before
    the labels are joined, so the label join sees each pair once.
    """
    keys = {"department": ["department_id", "department"], "aisle": ["aisle_id", "aisle"]}[level]
    dims = product_labels(products, aisles, departments).select("product_id", *keys).distinct()
    labelled = known_order_pairs(lines, orders).join(dims, "product_id").select("order_id", *keys)
    return (by_order(labelled, lines)
            .groupBy("order_id", *keys).agg(F.count("*").alias("products"))
            .groupBy(*keys)
            .agg(F.count("*").alias("num_orders"),
                 F.sum("products").alias("num_order_products")))


def top_products(reordered_percentage: DataFrame, k: int = 10) -> DataFrame:
    """The k most-ordered products with their reorder percentage, ranked 1..k."""
    order = [F.desc("num_of_order"), F.asc("product_id"), F.asc_nulls_first("product_name")]
    top = reordered_percentage.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "product_id", "product_name", "num_of_order",
                    "reordered_percentage"))


def dashboard_summary(orders: DataFrame, lines: DataFrame,
                      reordered_percentage: DataFrame) -> DataFrame:
    return side_by_side(total_orders(orders), total_users(orders),
                        avg_reorder_rate(lines, reordered_percentage))


def side_by_side(*tiles: DataFrame) -> DataFrame:
    """Put one-row frames next to each other as one row.

    Each frame is padded with nulls for the others' columns, the frames are
    unioned, and one global aggregate keeps the single non-null value of each
    column; no join is involved.
    """
    columns = [(c, t) for tile in tiles for c, t in tile.dtypes]
    padded = None
    for tile in tiles:
        own = set(tile.columns)
        frame = tile.select(*[F.col(c) if c in own else F.lit(None).cast(t).alias(c)
                              for c, t in columns])
        padded = frame if padded is None else padded.unionByName(frame)
    return padded.agg(*[F.max(c).alias(c) for c, _ in columns])
