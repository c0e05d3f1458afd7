"""Star-schema building blocks shared by the reports and analytics.

Joins to dimensions are left to the planner: a broadcast while the table is
under Spark's size threshold, as aisles and departments always are, and a
sort-merge join with adaptive skew splitting beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_PER_TASK = 1_000_000
COMPARED_ROWS_PER_TASK = 500_000


def by_order(rows: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The rows dealt out by order, about ``LINES_PER_TASK`` or fewer to a task.

    ``lines`` are counted instead of rows that were derived from them.

    Adaptive execution sizes tasks by compressed bytes.  Lines compress so well
    that removing their repeats would then take gigabytes of memory in one task.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = (rows if lines is None else lines).count()
    return rows.repartition(max(least, count // LINES_PER_TASK + 1), "order_id")


def many_tasks(spark: SparkSession, count: int) -> tuple[int, ...]:
    """The number of tasks that get ``LINES_PER_TASK`` rows or fewer, as first arguments of a repartition.

    There are none if a task for each core is enough; adaptive execution then joins small parts.
    With more rows it would join them by compressed bytes, and one task would hold many millions.
    """
    tasks = count // LINES_PER_TASK + 1
    return (tasks,) if tasks > spark.sparkContext.defaultParallelism else ()


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt out by keys, so that each task compares a bounded number of them.

    Grouping them by these keys then needs no counts before the shuffle.  Where hardly any rows that
    are read together share a key, such counts would save nothing and hold whole files in memory.
    """
    return rows.repartition(rows.count() // COMPARED_ROWS_PER_TASK + 1, *keys)


def order_attrs(orders: DataFrame, *cols: str, lines: DataFrame | None = None) -> DataFrame:
    """Distinct (order_id, cols...) rows: what basket_orders says about each order.

    Repeated order rows collapse, so joining lines to this never multiplies a
    line; a revised order with two versions gives the line one row per version.

    Rows are dealt out by order before repeats are removed: hardly any order repeats, so that a
    task would gather nearly all rows of a large file in memory first.  Pass ``lines`` to deal
    them like lines that they will be joined to.
    """
    known = orders.select("order_id", *cols).where(F.col("order_id").isNotNull())
    return by_order(known, lines).distinct()


def product_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct (product_id, department_id) for known, non-null departments."""
    known = (departments.select("department_id").where(F.col("department_id").isNotNull())
             .distinct())
    return (products.select("product_id", "department_id")
            .where(F.col("product_id").isNotNull() & F.col("department_id").isNotNull())
            .distinct()
            .join(known, "department_id", "left_semi"))


def product_aisles(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Distinct (product_id, aisle_id) for known, non-null aisles."""
    known = aisles.select("aisle_id").where(F.col("aisle_id").isNotNull()).distinct()
    return (products.select("product_id", "aisle_id")
            .where(F.col("product_id").isNotNull() & F.col("aisle_id").isNotNull())
            .distinct()
            .join(known, "aisle_id", "left_semi"))


def product_labels(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Distinct labelled product rows: the product joined to its aisle and department.

    Inner joins on the product's own aisle_id and department_id; a product id
    with two names (or two aisles) keeps one row per distinct label.
    """
    return (products.select("product_id", "product_name", "aisle_id", "department_id")
            .join(aisles.select("aisle_id", "aisle"), "aisle_id")
            .join(departments.select("department_id", "department"), "department_id")
            .select("product_id", "product_name", "aisle", "aisle_id", "department",
                    "department_id")
            .distinct())


def order_product_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of the lines: each basket's product set.

    The pairs stay dealt out by order, so joins and counts by order need no further shuffle.
    """
    return by_order(lines.select("order_id", "product_id")).distinct()


def known_order_pairs(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of lines whose order exists in basket_orders."""
    return order_product_pairs(lines).join(
        orders.select("order_id").distinct(), "order_id", "left_semi")
