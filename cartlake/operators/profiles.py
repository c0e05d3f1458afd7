"""Per-order, per-user and per-product summaries, and department/aisle rates.

Lines are always both line files, repeats counted.  Joins to basket_orders
go through distinct (order_id, attribute) rows, so repeated order rows never
multiply a line, and orphan lines drop out where an order attribute is
needed.  Large inputs are reduced before they are joined: lines are first
aggregated per order (or per product), which shrinks the data about tenfold
before the shuffle that meets basket_orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions import percent
from cartlake.operators.star import (order_attrs, order_product_pairs, product_aisles,
                                     product_departments)

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"
_PD = """(SELECT DISTINCT p.product_id, p.department_id FROM products p
          JOIN departments d ON p.department_id = d.department_id)"""
_PA = """(SELECT DISTINCT p.product_id, p.aisle_id FROM products p
          JOIN aisles a ON p.aisle_id = a.aisle_id)"""
_OU = "(SELECT DISTINCT order_id, user_id FROM basket_orders)"

ORDER_SUMMARY_SQL = f"""
WITH agg AS (
  SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS distinct_products,
         count(*) FILTER (WHERE reordered = 1) AS reordered_lines
  FROM {LINES} GROUP BY order_id),
dep AS (
  SELECT l.order_id, count(DISTINCT pd.department_id) AS departments
  FROM {LINES} l JOIN {_PD} pd ON l.product_id = pd.product_id GROUP BY l.order_id)
SELECT agg.order_id, lines, distinct_products, reordered_lines,
       CAST(coalesce(dep.departments, 0) AS BIGINT) AS departments
FROM agg LEFT JOIN dep ON agg.order_id = dep.order_id
"""

USER_PROFILE_SQL = f"""
WITH ul AS (SELECT ou.user_id, l.* FROM {LINES} l JOIN {_OU} ou ON l.order_id = ou.order_id),
o AS (SELECT user_id, count(DISTINCT order_id) AS num_orders FROM basket_orders GROUP BY user_id),
g AS (SELECT user_id, avg(days_since_prior_order) AS mean_days_between
      FROM (SELECT DISTINCT user_id, order_id, days_since_prior_order FROM basket_orders)
      GROUP BY user_id),
l AS (SELECT user_id, count(*) AS num_lines, count(DISTINCT product_id) AS distinct_products,
             round(avg(reordered) * 100, 2) AS reorder_pct FROM ul GROUP BY user_id)
SELECT o.user_id, o.num_orders, coalesce(l.num_lines, 0) AS num_lines,
       coalesce(l.distinct_products, 0) AS distinct_products, l.reorder_pct, g.mean_days_between
FROM o LEFT JOIN l ON o.user_id = l.user_id LEFT JOIN g ON o.user_id = g.user_id
"""

PRODUCT_PROFILE_SQL = f"""
WITH b AS (
  SELECT product_id, count(*) AS num_lines, count(DISTINCT order_id) AS num_orders,
         round(avg(reordered) * 100, 2) AS reorder_pct,
         avg(add_to_cart_order) AS mean_cart_position
  FROM {LINES} GROUP BY product_id),
u AS (SELECT l.product_id, count(DISTINCT ou.user_id) AS num_users
      FROM {LINES} l JOIN {_OU} ou ON l.order_id = ou.order_id GROUP BY l.product_id)
SELECT b.product_id, num_lines, num_orders, CAST(coalesce(num_users, 0) AS BIGINT) AS num_users,
       reorder_pct, mean_cart_position
FROM b LEFT JOIN u ON b.product_id = u.product_id
"""

DEPARTMENT_REORDER_RATE_SQL = f"""
SELECT d.department_id, d.department, count(*) AS lines,
       count(*) FILTER (WHERE l.reordered = 1) AS reordered_lines,
       round(count(*) FILTER (WHERE l.reordered = 1) / count(*) * 100, 2) AS reorder_pct
FROM {LINES} l JOIN {_PD} pd ON l.product_id = pd.product_id
JOIN departments d ON pd.department_id = d.department_id
GROUP BY d.department_id, d.department
"""

AISLE_REORDER_RATE_SQL = f"""
SELECT a.aisle_id, a.aisle, count(*) AS lines,
       count(*) FILTER (WHERE l.reordered = 1) AS reordered_lines,
       round(count(*) FILTER (WHERE l.reordered = 1) / count(*) * 100, 2) AS reorder_pct
FROM {LINES} l JOIN {_PA} pa ON l.product_id = pa.product_id
JOIN aisles a ON pa.aisle_id = a.aisle_id
GROUP BY a.aisle_id, a.aisle
"""

TOP_PRODUCTS_BY_DEPARTMENT_SQL = f"""
WITH s AS (SELECT product_id, count(DISTINCT order_id) AS num_orders FROM {LINES}
           GROUP BY product_id),
r AS (SELECT pd.department_id, s.product_id, s.num_orders,
             row_number() OVER (PARTITION BY pd.department_id
                                ORDER BY s.num_orders DESC, s.product_id) AS rank
      FROM s JOIN {_PD} pd ON s.product_id = pd.product_id)
SELECT department_id, CAST(rank AS INTEGER) AS rank, product_id, num_orders FROM r WHERE rank <= 10
"""

USER_FAVORITE_PRODUCTS_SQL = f"""
WITH s AS (SELECT ou.user_id, l.product_id, count(DISTINCT l.order_id) AS num_orders
           FROM {LINES} l JOIN {_OU} ou ON l.order_id = ou.order_id
           GROUP BY ou.user_id, l.product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY num_orders DESC, product_id)
                AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, num_orders FROM r WHERE rank <= 3
"""

USER_DEPARTMENT_MIX_SQL = f"""
WITH x AS (SELECT ou.user_id, pd.department_id, count(*) AS lines
           FROM {LINES} l JOIN {_OU} ou ON l.order_id = ou.order_id
           JOIN {_PD} pd ON l.product_id = pd.product_id
           GROUP BY ou.user_id, pd.department_id)
SELECT user_id, department_id, lines, lines / sum(lines) OVER (PARTITION BY user_id) AS share
FROM x
"""

DEPARTMENT_ORDERS_BY_HOUR_SQL = f"""
SELECT pd.department_id, oh.order_hour_of_day, count(DISTINCT l.order_id) AS num_orders
FROM {LINES} l JOIN {_PD} pd ON l.product_id = pd.product_id
JOIN (SELECT DISTINCT order_id, order_hour_of_day FROM basket_orders) oh
  ON l.order_id = oh.order_id
GROUP BY pd.department_id, oh.order_hour_of_day
"""

DEPARTMENT_ORDERS_BY_DOW_SQL = f"""
SELECT pd.department_id, oh.order_dow, count(DISTINCT l.order_id) AS num_orders
FROM {LINES} l JOIN {_PD} pd ON l.product_id = pd.product_id
JOIN (SELECT DISTINCT order_id, order_dow FROM basket_orders) oh ON l.order_id = oh.order_id
GROUP BY pd.department_id, oh.order_dow
"""

AISLE_ORDERS_BY_HOUR_SQL = f"""
SELECT pa.aisle_id, oh.order_hour_of_day, count(DISTINCT l.order_id) AS num_orders
FROM {LINES} l JOIN {_PA} pa ON l.product_id = pa.product_id
JOIN (SELECT DISTINCT order_id, order_hour_of_day FROM basket_orders) oh
  ON l.order_id = oh.order_id
GROUP BY pa.aisle_id, oh.order_hour_of_day
"""

REORDER_INTERVAL_SQL = f"""
SELECT o.user_id, l.product_id, count(DISTINCT o.order_number) AS num_orders,
       (max(o.order_number) - min(o.order_number)) / (count(DISTINCT o.order_number) - 1)
         AS mean_order_gap
FROM {LINES} l JOIN (SELECT DISTINCT order_id, user_id, order_number FROM basket_orders) o
  ON l.order_id = o.order_id
GROUP BY o.user_id, l.product_id
HAVING count(DISTINCT o.order_number) >= 2
"""

PRODUCT_USER_REACH_SQL = f"""
WITH x AS (SELECT l.product_id, ou.user_id, count(DISTINCT l.order_id) AS n
           FROM {LINES} l JOIN {_OU} ou ON l.order_id = ou.order_id
           GROUP BY l.product_id, ou.user_id)
SELECT product_id, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2)) / count(*) AS repeat_share
FROM x GROUP BY product_id
"""


def _is_reordered() -> F.Column:
    return F.when(F.col("reordered") == 1, 1).otherwise(0)


def lines_per_order(lines: DataFrame) -> DataFrame:
    """(order_id, lines, reordered_lines, reordered_sum) per order id of the lines."""
    return lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.sum(_is_reordered()).alias("reordered_lines"),
        F.sum("reordered").alias("reordered_sum"))


def order_summary(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.sum(_is_reordered()).cast("bigint").alias("reordered_lines"))
    depts = (order_product_pairs(lines)
             .join(product_departments(products, departments), "product_id")
             .groupBy("order_id")
             .agg(F.count_distinct("department_id").alias("departments")))
    return (per_order.join(depts, "order_id", "left")
            .select("order_id", "lines", "distinct_products", "reordered_lines",
                    F.coalesce("departments", F.lit(0)).cast("bigint").alias("departments")))


def user_profile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    users = order_attrs(orders, "user_id")
    by_order = lines_per_order(lines).join(users, "order_id")
    line_stats = by_order.groupBy("user_id").agg(
        F.sum("lines").alias("num_lines"),
        (F.sum("reordered_sum") / F.sum("lines")).alias("reorder_mean"))
    products = (order_product_pairs(lines).join(users, "order_id")
                .select("user_id", "product_id").distinct()
                .groupBy("user_id").agg(F.count("*").alias("distinct_products")))
    order_stats = orders.groupBy("user_id").agg(F.count_distinct("order_id").alias("num_orders"))
    gaps = (order_attrs(orders, "user_id", "days_since_prior_order")
            .groupBy("user_id").agg(F.avg("days_since_prior_order").alias("mean_days_between")))
    return (order_stats.join(line_stats, "user_id", "left")
            .join(products, "user_id", "left")
            .join(gaps, "user_id", "left")
            .select("user_id", "num_orders",
                    F.coalesce("num_lines", F.lit(0)).cast("bigint").alias("num_lines"),
                    F.coalesce("distinct_products", F.lit(0)).cast("bigint")
                    .alias("distinct_products"),
                    percent(F.col("reorder_mean")).alias("reorder_pct"),
                    "mean_days_between"))


def product_profile(lines: DataFrame, orders: DataFrame) -> DataFrame:
    base = lines.groupBy("product_id").agg(
        F.count("*").alias("num_lines"),
        percent(F.avg("reordered")).alias("reorder_pct"),
        F.avg("add_to_cart_order").alias("mean_cart_position"))
    pairs = order_product_pairs(lines)
    n_orders = pairs.groupBy("product_id").agg(F.count("*").alias("num_orders"))
    n_users = (pairs.join(order_attrs(orders, "user_id"), "order_id")
               .select("product_id", "user_id").distinct()
               .groupBy("product_id").agg(F.count("*").alias("num_users")))
    return (base.join(n_orders, "product_id").join(n_users, "product_id", "left")
            .select("product_id", "num_lines", "num_orders",
                    F.coalesce("num_users", F.lit(0)).cast("bigint").alias("num_users"),
                    "reorder_pct", "mean_cart_position"))


def lines_per_product(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count("*").alias("lines"),
                                           F.sum(_is_reordered()).alias("reordered_lines"))


def category_reorder_rate(lines: DataFrame, products: DataFrame, labels: DataFrame,
                          key: str, label: str) -> DataFrame:
    """Reorder rate per department or aisle, through the product's own category id.

    Lines are counted per product first, so only one row per product meets
    the product dimension.
    """
    mapping = (product_departments(products, labels) if key == "department_id"
               else product_aisles(products, labels))
    return (lines_per_product(lines).join(mapping, "product_id")
            .join(labels.select(key, label), key)
            .groupBy(key, label)
            .agg(F.sum("lines").alias("lines"),
                 F.sum("reordered_lines").cast("bigint").alias("reordered_lines"))
            .withColumn("reorder_pct", percent(F.col("reordered_lines") / F.col("lines"))))


def top_products_by_department(lines: DataFrame, products: DataFrame,
                               departments: DataFrame, k: int = 10) -> DataFrame:
    scores = (order_product_pairs(lines).groupBy("product_id")
              .agg(F.count("*").alias("num_orders")))
    w = Window.partitionBy("department_id").orderBy(F.desc("num_orders"), "product_id")
    return (scores.join(product_departments(products, departments), "product_id")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("department_id", F.col("rank").cast("int"), "product_id", "num_orders"))


def user_product_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """(user_id, product_id, num_orders): distinct orders of the user holding the product."""
    return (order_product_pairs(lines).join(order_attrs(orders, "user_id", lines=lines), "order_id")
            .groupBy("user_id", "product_id").agg(F.count("*").alias("num_orders")))


def user_favorite_products(lines: DataFrame, orders: DataFrame, k: int = 3) -> DataFrame:
    # A row_number filter lets Spark keep only k rows per user in each task
    # before the window's shuffle.
    w = Window.partitionBy("user_id").orderBy(F.desc("num_orders"), "product_id")
    return (user_product_orders(lines, orders)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "product_id", "num_orders"))


def user_department_mix(lines: DataFrame, orders: DataFrame, products: DataFrame,
                        departments: DataFrame) -> DataFrame:
    per_pair = lines.groupBy("order_id", "product_id").agg(F.count("*").alias("n"))
    per_user = (per_pair.join(order_attrs(orders, "user_id"), "order_id")
                .groupBy("user_id", "product_id").agg(F.sum("n").alias("n")))
    mix = (per_user.join(product_departments(products, departments), "product_id")
           .groupBy("user_id", "department_id").agg(F.sum("n").cast("bigint").alias("lines")))
    total = F.sum("lines").over(Window.partitionBy("user_id"))
    return mix.select("user_id", "department_id", "lines",
                      (F.col("lines") / total).alias("share"))


def category_orders_by(lines: DataFrame, orders: DataFrame, mapping: DataFrame, key: str,
                       attr: str) -> DataFrame:
    """Distinct orders per (category, order attribute), e.g. department and hour.

    ``mapping`` gives each product its categories (product_id, key).  Each
    order is reduced to its distinct categories before the order attribute
    is joined, so the join carries one row per order and category.
    """
    order_cats = (order_product_pairs(lines).join(mapping, "product_id")
                  .select("order_id", key).distinct())
    return (order_cats.join(order_attrs(orders, attr), "order_id")
            .groupBy(key, attr)
            .agg(F.count_distinct("order_id").alias("num_orders")))


def department_orders_by_hour(lines: DataFrame, orders: DataFrame, products: DataFrame,
                              departments: DataFrame) -> DataFrame:
    return category_orders_by(lines, orders, product_departments(products, departments),
                              "department_id", "order_hour_of_day")


def department_orders_by_dow(lines: DataFrame, orders: DataFrame, products: DataFrame,
                             departments: DataFrame) -> DataFrame:
    return category_orders_by(lines, orders, product_departments(products, departments),
                              "department_id", "order_dow")


def aisle_orders_by_hour(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         aisles: DataFrame) -> DataFrame:
    return category_orders_by(lines, orders, product_aisles(products, aisles), "aisle_id",
                              "order_hour_of_day")


def reorder_interval(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean gap in order numbers between successive purchases of a product by a user.

    For sorted distinct order numbers the mean of successive gaps telescopes to
    (last - first) / (n - 1), so no per-group sort is needed.
    """
    held = (order_product_pairs(lines)
            .join(order_attrs(orders, "user_id", "order_number"), "order_id")
            .select("user_id", "product_id", "order_number").distinct())
    return (held.groupBy("user_id", "product_id")
            .agg(F.count("*").alias("num_orders"),
                 F.max("order_number").alias("last"), F.min("order_number").alias("first"))
            .where(F.col("num_orders") >= 2)
            .select("user_id", "product_id", "num_orders",
                    ((F.col("last") - F.col("first")) / (F.col("num_orders") - 1))
                    .alias("mean_order_gap")))


def product_user_reach(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return (user_product_orders(lines, orders)
            .groupBy("product_id")
            .agg(F.count("*").alias("buyers"),
                 F.count_if(F.col("num_orders") >= 2).alias("repeat_buyers"))
            .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers")))
