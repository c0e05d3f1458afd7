"""Reorder rates and histograms over one attribute of a line or its order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions import percent
from cartlake.operators.profiles import lines_per_order
from cartlake.operators.star import order_attrs, order_product_pairs

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"


def _by_order_attr_sql(*cols: str) -> str:
    keys = ", ".join(f"o.{c}" for c in cols)
    distinct = ", ".join(cols)
    return f"""
SELECT {keys}, count(*) AS lines, count(*) FILTER (WHERE l.reordered = 1) AS reordered_lines,
       round(count(*) FILTER (WHERE l.reordered = 1) / count(*) * 100, 2) AS reorder_pct
FROM {LINES} l JOIN (SELECT DISTINCT order_id, {distinct} FROM basket_orders) o
  ON l.order_id = o.order_id
GROUP BY {keys}
"""


REORDER_RATE_BY_DOW_HOUR_SQL = _by_order_attr_sql("order_dow", "order_hour_of_day")
REORDER_RATE_BY_ORDER_NUMBER_SQL = _by_order_attr_sql("order_number")
REORDER_RATE_BY_DAYS_SINCE_PRIOR_SQL = _by_order_attr_sql("days_since_prior_order")
REORDER_RATE_BY_CART_POSITION_SQL = f"""
SELECT add_to_cart_order, count(*) AS lines,
       count(*) FILTER (WHERE reordered = 1) AS reordered_lines,
       round(avg(reordered) * 100, 2) AS reorder_pct
FROM {LINES} GROUP BY add_to_cart_order
"""
BASKET_SIZE_DISTRIBUTION_SQL = f"""
SELECT basket_size, count(*) AS num_orders
FROM (SELECT order_id, count(DISTINCT product_id) AS basket_size FROM {LINES} GROUP BY order_id)
GROUP BY basket_size
"""
DAYS_SINCE_PRIOR_DISTRIBUTION_SQL = """
SELECT days_since_prior_order, count(DISTINCT order_id) AS num_orders
FROM basket_orders GROUP BY days_since_prior_order
"""
ORDERS_PER_USER_DISTRIBUTION_SQL = """
SELECT orders_per_user, count(*) AS num_users
FROM (SELECT user_id, count(DISTINCT order_id) AS orders_per_user FROM basket_orders
      GROUP BY user_id)
GROUP BY orders_per_user
"""
FIRST_IN_CART_RATE_SQL = f"""
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE add_to_cart_order = 1) AS first_lines,
       round(count(*) FILTER (WHERE add_to_cart_order = 1) / count(*) * 100, 2) AS first_pct
FROM {LINES} GROUP BY product_id
"""


def reorder_rate_by_order_attr(lines: DataFrame, orders: DataFrame, *cols: str) -> DataFrame:
    """Lines, reordered lines and reorder percentage per order attribute value.

    Lines are first counted per order, so the join to basket_orders carries
    one row per order instead of one per line.  A null attribute is a value
    of its own.
    """
    return (lines_per_order(lines).join(order_attrs(orders, *cols), "order_id")
            .groupBy(*cols)
            .agg(F.sum("lines").alias("lines"),
                 F.sum("reordered_lines").cast("bigint").alias("reordered_lines"))
            .withColumn("reorder_pct", percent(F.col("reordered_lines") / F.col("lines"))))


def reorder_rate_by_cart_position(lines: DataFrame) -> DataFrame:
    return lines.groupBy("add_to_cart_order").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        percent(F.avg("reordered")).alias("reorder_pct"))


def basket_sizes(lines: DataFrame) -> DataFrame:
    """(order_id, basket_size): distinct products per order id of the lines."""
    return (order_product_pairs(lines).groupBy("order_id")
            .agg(F.count("*").alias("basket_size")))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    return basket_sizes(lines).groupBy("basket_size").agg(F.count("*").alias("num_orders"))


def days_since_prior_distribution(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("days_since_prior_order")
            .agg(F.count_distinct("order_id").alias("num_orders")))


def orders_per_user_distribution(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("orders_per_user"))
            .groupBy("orders_per_user").agg(F.count("*").alias("num_users")))


def first_in_cart_rate(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("product_id")
            .agg(F.count("*").alias("lines"),
                 F.count_if(F.col("add_to_cart_order") == 1).alias("first_lines"))
            .withColumn("first_pct", percent(F.col("first_lines") / F.col("lines"))))
