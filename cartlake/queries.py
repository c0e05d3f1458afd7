"""Every query of the package as a function of (spark, data_dir).

``data_dir`` is a folder holding the six raw tables as
``<table>.parquet``.  Each function reads them, runs one job and returns its
result DataFrame without collecting it.  Functions that store tables write
them to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.operators import (approx, dashboard, graph, profiles, quality, rates,
                                )
from cartlake.sources.tables import BasketTables, read_tables


# -- dashboard --------------------------------------------------------------------
def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard tile: distinct order ids, including orders without lines."""
    return dashboard.total_orders(read_tables(spark, data_dir).orders)


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard tile: distinct users with at least one order row."""
    return dashboard.total_users(read_tables(spark, data_dir).orders)


def orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard chart: distinct orders per weekday code."""
    return dashboard.orders_by(read_tables(spark, data_dir).orders, "order_dow")


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard chart: distinct orders per hour of day."""
    return dashboard.orders_by(read_tables(spark, data_dir).orders, "order_hour_of_day")


def orders_by_dow_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat map: distinct orders per (weekday code, hour)."""
    return dashboard.orders_by(read_tables(spark, data_dir).orders, "order_dow",
                               "order_hour_of_day")


def orders_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and order-product pairs per department of the star join."""
    t = read_tables(spark, data_dir)
    return dashboard.star_counts(t.lines, t.orders, t.products, t.aisles, t.departments,
                                 "department")


def orders_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and order-product pairs per aisle of the star join."""
    t = read_tables(spark, data_dir)
    return dashboard.star_counts(t.lines, t.orders, t.products, t.aisles, t.departments, "aisle")


# -- profiles ---------------------------------------------------------------------
def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order: lines, distinct products, reordered lines, departments."""
    t = read_tables(spark, data_dir)
    return profiles.order_summary(t.lines, t.products, t.departments)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: orders, lines, distinct products, reorder share, mean gap."""
    t = read_tables(spark, data_dir)
    return profiles.user_profile(t.lines, t.orders)


def product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product: lines, orders, buyers, reorder share, mean cart position."""
    t = read_tables(spark, data_dir)
    return profiles.product_profile(t.lines, t.orders)


def department_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate per department, through each product's own department."""
    t = read_tables(spark, data_dir)
    return profiles.category_reorder_rate(t.lines, t.products, t.departments, "department_id",
                                          "department")


def aisle_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate per aisle."""
    t = read_tables(spark, data_dir)
    return profiles.category_reorder_rate(t.lines, t.products, t.aisles, "aisle_id", "aisle")


def top_products_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products in most distinct orders within each department."""
    t = read_tables(spark, data_dir)
    return profiles.top_products_by_department(t.lines, t.products, t.departments)


def user_favorite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three products held by the most of the user's orders."""
    t = read_tables(spark, data_dir)
    return profiles.user_favorite_products(t.lines, t.orders)


def user_department_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's share of lines per department."""
    t = read_tables(spark, data_dir)
    return profiles.user_department_mix(t.lines, t.orders, t.products, t.departments)


def department_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per department and hour of day."""
    t = read_tables(spark, data_dir)
    return profiles.department_orders_by_hour(t.lines, t.orders, t.products, t.departments)


def department_orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per department and weekday code."""
    t = read_tables(spark, data_dir)
    return profiles.department_orders_by_dow(t.lines, t.orders, t.products, t.departments)


def aisle_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per aisle and hour of day."""
    t = read_tables(spark, data_dir)
    return profiles.aisle_orders_by_hour(t.lines, t.orders, t.products, t.aisles)


def reorder_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and product bought twice or more, the mean gap in order numbers."""
    t = read_tables(spark, data_dir)
    return profiles.reorder_interval(t.lines, t.orders)


def product_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, buyers who bought it once versus repeatedly."""
    t = read_tables(spark, data_dir)
    return profiles.product_user_reach(t.lines, t.orders)


# -- rates and histograms -----------------------------------------------------------
def reorder_rate_by_dow_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate of lines by the weekday and hour of their order."""
    t = read_tables(spark, data_dir)
    return rates.reorder_rate_by_order_attr(t.lines, t.orders, "order_dow", "order_hour_of_day")


def reorder_rate_by_order_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate of lines by the position of their order in the user's history."""
    t = read_tables(spark, data_dir)
    return rates.reorder_rate_by_order_attr(t.lines, t.orders, "order_number")


def reorder_rate_by_days_since_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate of lines by the days since the user's previous order."""
    t = read_tables(spark, data_dir)
    return rates.reorder_rate_by_order_attr(t.lines, t.orders, "days_since_prior_order")


def reorder_rate_by_cart_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate by the position at which a product was added to the cart."""
    return rates.reorder_rate_by_cart_position(read_tables(spark, data_dir).lines)


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of distinct products per order."""
    return rates.basket_size_distribution(read_tables(spark, data_dir).lines)


def days_since_prior_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of days between a user's consecutive orders."""
    return rates.days_since_prior_distribution(read_tables(spark, data_dir).orders)


def orders_per_user_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of orders per user."""
    return rates.orders_per_user_distribution(read_tables(spark, data_dir).orders)


def first_in_cart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, how often it is the first item put in the cart."""
    return rates.first_in_cart_rate(read_tables(spark, data_dir).lines)


# -- data quality ---------------------------------------------------------------------
def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified lines, written as a clean table and a quarantine table."""
    from cartlake.plans.quality import split_lines
    from cartlake.plans.warehouse import scratch_warehouse
    t = read_tables(spark, data_dir)
    return split_lines(scratch_warehouse(spark), t.order_products_prior, t.order_products_train,
                       t.orders, t.products)


def suggest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """A likely department for each product that has none or an unknown one."""
    from cartlake.operators.suggestions import suggest_departments
    t = read_tables(spark, data_dir)
    return suggest_departments(t.products, t.departments)


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly repeated lines collapsed, with their number of copies."""
    return quality.dedupe_lines(read_tables(spark, data_dir).lines)


def orphan_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line file, lines whose order or product is unknown."""
    t = read_tables(spark, data_dir)
    return quality.orphan_lines_report(t.order_products_prior, t.order_products_train, t.orders,
                                       t.products)


def repeated_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that list one product on more than one line."""
    return quality.repeated_order_products(read_tables(spark, data_dir).lines)


def product_dimension_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows that break the dimension's expected shape."""
    t = read_tables(spark, data_dir)
    return quality.product_dimension_issues(t.products, t.aisles, t.departments)


def shared_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names carried by more than one product id."""
    return quality.shared_product_names(read_tables(spark, data_dir).products)


def normalize_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names grouped when they differ only in case, white space or Unicode form."""
    return quality.normalize_product_names(read_tables(spark, data_dir).products)


def order_history_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose order history has gaps, repeats, lost gaps or not one final order."""
    return quality.order_history_issues(read_tables(spark, data_dir).orders)


def repeated_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids delivered on more than one row, with their distinct versions."""
    return quality.repeated_order_ids(read_tables(spark, data_dir).orders)


def cross_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines present in both the prior and the train file."""
    t = read_tables(spark, data_dir)
    return quality.cross_file_lines(t.order_products_prior, t.order_products_train)


# -- warehouse ------------------------------------------------------------------------
def _loaded_warehouse(spark: SparkSession, data_dir: str):
    from cartlake.plans.lake import load_warehouse, table_sources
    from cartlake.plans.warehouse import scratch_warehouse
    wh = scratch_warehouse(spark)
    load_warehouse(wh, table_sources(data_dir))
    return wh


def stage_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two line files as one staging view over the files themselves."""
    from cartlake.plans.lake import register_staging, table_sources
    from cartlake.plans.warehouse import scratch_warehouse
    _, lines = register_staging(scratch_warehouse(spark), table_sources(data_dir))
    return lines


def validate_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the ten required fact columns, checked before a load."""
    from cartlake.plans.lake import validate_required_columns as nulls
    t = read_tables(spark, data_dir)
    return nulls(t.orders, t.lines)


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three dimensions with the raw aisles, departments and products."""
    from cartlake.plans.lake import load_dimensions as load
    from cartlake.plans.warehouse import scratch_warehouse
    t = read_tables(spark, data_dir)
    return load(scratch_warehouse(spark), t.aisles, t.departments, t.products)


def load_fact_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fact_order: declared schema, required columns, user-range partitions."""
    from cartlake.plans.lake import load_fact_order as load
    from cartlake.plans.lake import register_staging, table_sources
    from cartlake.plans.warehouse import scratch_warehouse
    wh = scratch_warehouse(spark)
    orders, _ = register_staging(wh, table_sources(data_dir))
    return load(wh, orders)


def load_fact_order_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fact_order_product from both line files: order-range partitions."""
    from cartlake.plans.lake import load_fact_order_product as load
    from cartlake.plans.lake import register_staging, table_sources
    from cartlake.plans.warehouse import scratch_warehouse
    wh = scratch_warehouse(spark)
    _, lines = register_staging(wh, table_sources(data_dir))
    return load(wh, lines)


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the star schema from the raw tables."""
    from cartlake.plans.lake import load_warehouse as load
    from cartlake.plans.lake import table_sources
    from cartlake.plans.warehouse import scratch_warehouse
    return load(scratch_warehouse(spark), table_sources(data_dir))


def bucket_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per integer-range partition of both facts, to expose skew and overflow."""
    from cartlake.plans.lookups import bucket_row_counts as counts
    return counts(_loaded_warehouse(spark, data_dir))


def _loaded_fact(spark: SparkSession, data_dir: str, fact: str):
    from cartlake.plans.warehouse import scratch_warehouse
    t = read_tables(spark, data_dir)
    wh = scratch_warehouse(spark)
    wh.load_fact(fact, t.orders if fact == "fact_order" else t.lines)
    return wh


def orders_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows of the users whose final order is a hidden test order."""
    from cartlake.plans.lookups import orders_for_users as lookup
    wh = _loaded_fact(spark, data_dir, "fact_order")
    users = read_tables(spark, data_dir).orders.where("eval_set = 'test'").select("user_id")
    return lookup(wh, users)


def lines_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basket lines of every order of the train set (the labelled final baskets)."""
    from cartlake.plans.lookups import lines_for_orders as lookup
    wh = _loaded_fact(spark, data_dir, "fact_order_product")
    orders = read_tables(spark, data_dir).orders.where("eval_set = 'train'").select("order_id")
    return lookup(wh, orders)


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of the co-purchase graph."""
    return graph.connected_components(graph.copurchase_edges(read_tables(spark, data_dir).lines))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of products in the weighted co-purchase graph."""
    return graph.pagerank(graph.copurchase_edges(read_tables(spark, data_dir).lines))


# -- approximate aggregates ---------------------------------------------------------------
def approx_distinct_users_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buyers per product from HyperLogLog sketches."""
    t = read_tables(spark, data_dir)
    return approx.approx_distinct_users_by_product(t.lines, t.orders)


def approx_distinct_orders_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per department from HyperLogLog sketches."""
    t = read_tables(spark, data_dir)
    return approx.approx_distinct_orders_by_department(t.lines, t.products, t.departments)


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products holding at least 1% of all lines."""
    return approx.approx_heavy_hitter_products(read_tables(spark, data_dir).lines)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of basket size."""
    return approx.approx_basket_size_quantiles(read_tables(spark, data_dir).lines)


def sampled_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder rate estimated from a random 1% sample of orders."""
    return approx.sampled_reorder_rate(read_tables(spark, data_dir).lines)


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    from cartlake.session import run_folder
    folder = run_folder(spark, name)
    return f"{folder}/result", f"{folder}/checkpoint"
