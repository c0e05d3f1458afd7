"""Landing and loading: archive to lake, lake to warehouse, and the full chain.

* ``land_raw`` reads the six named members of the source archive on the
  executors and overwrites ``<lake>/raw/<stem>`` with each, as Parquet with
  the declared column types.
* ``load_warehouse`` replaces the three dimensions, exposes the raw orders
  and both line files as staging views over the lake files, and refills the
  two facts (required columns checked first, range partitions, sorted files).
* ``refresh_all`` runs landing, loading and the reports in order, retrying
  each stage once and stopping at the first stage that fails twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.plans.reports import build_reports, table_counts
from cartlake.plans.warehouse import Warehouse
from cartlake.schemas import EXPORTS, ORDER_LINES, ORDERS
from cartlake.sources.archive import check_archive, read_archive_table

STEMS = list(EXPORTS)

LINES = "(SELECT * FROM order_products_prior UNION ALL SELECT * FROM order_products_train)"
LOAD_DIMENSIONS_SQL = """
SELECT 'dim_aisle' AS table_name, count(*) AS row_count FROM aisles
UNION ALL SELECT 'dim_department', count(*) FROM departments
UNION ALL SELECT 'dim_product', count(*) FROM products
"""
LOAD_FACT_ORDER_SQL = "SELECT 'fact_order' AS table_name, count(*) AS row_count FROM basket_orders"
LOAD_FACT_ORDER_PRODUCT_SQL = f"""
SELECT 'fact_order_product' AS table_name, count(*) AS row_count FROM {LINES}
"""
LOAD_WAREHOUSE_SQL = (LOAD_DIMENSIONS_SQL + " UNION ALL " + LOAD_FACT_ORDER_SQL
                      + " UNION ALL " + LOAD_FACT_ORDER_PRODUCT_SQL)
STAGE_ORDER_LINES_SQL = f"SELECT order_id, product_id, add_to_cart_order, reordered FROM {LINES}"
VALIDATE_REQUIRED_COLUMNS_SQL = f"""
SELECT 'fact_order' AS table_name, c AS column_name, n AS null_rows FROM (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE user_id IS NULL) AS user_id,
         count(*) FILTER (WHERE eval_set IS NULL) AS eval_set,
         count(*) FILTER (WHERE order_number IS NULL) AS order_number,
         count(*) FILTER (WHERE order_dow IS NULL) AS order_dow,
         count(*) FILTER (WHERE order_hour_of_day IS NULL) AS order_hour_of_day
  FROM basket_orders) UNPIVOT (n FOR c IN (order_id, user_id, eval_set, order_number,
                                           order_dow, order_hour_of_day))
UNION ALL
SELECT 'fact_order_product', c, n FROM (
  SELECT count(*) FILTER (WHERE order_id IS NULL) AS order_id,
         count(*) FILTER (WHERE product_id IS NULL) AS product_id,
         count(*) FILTER (WHERE add_to_cart_order IS NULL) AS add_to_cart_order,
         count(*) FILTER (WHERE reordered IS NULL) AS reordered
  FROM {LINES}) UNPIVOT (n FOR c IN (order_id, product_id, add_to_cart_order, reordered))
"""


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every column nullable, as raw files are read."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema])


def raw_path(lake: str, stem: str) -> str:
    return f"{lake.rstrip('/')}/raw/{stem}"


def land_raw(spark: SparkSession, archive: str, lake: str) -> DataFrame:
    """Publish each of the six exports of ``archive`` as ``<lake>/raw/<stem>``.

    A zip member is read by one task, so the six tables are landed as
    concurrent Spark jobs; the largest member no longer waits for the others.
    All members and their headers are checked before any table is replaced.
    Returns one row per stem with the rows written.
    """
    from concurrent.futures import ThreadPoolExecutor

    check_archive(spark, archive, {stem: schema for stem, (_, schema) in EXPORTS.items()})

    def land(stem: str) -> None:
        _, schema = EXPORTS[stem]
        rows = read_archive_table(spark, archive, stem, nullable(schema))
        rows.write.mode("overwrite").parquet(raw_path(lake, stem))

    with ThreadPoolExecutor(max_workers=len(STEMS)) as pool:
        for done in [pool.submit(land, stem) for stem in STEMS]:
            done.result()
    return _lake_counts(spark, lake)


def _lake_counts(spark: SparkSession, lake: str) -> DataFrame:
    frames = [spark.read.parquet(raw_path(lake, stem))
              .agg(F.lit(stem).alias("table_name"), F.count("*").alias("row_count"))
              for stem in STEMS]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


WAREHOUSE_TABLES = ["dim_aisle", "dim_department", "dim_product", "fact_order",
                    "fact_order_product"]


def load_dimensions(wh: Warehouse, aisles: DataFrame, departments: DataFrame,
                    products: DataFrame) -> DataFrame:
    """Replace the three dimensions whole with the source rows, unchanged."""
    wh.replace("dim_aisle", aisles)
    wh.replace("dim_department", departments)
    wh.replace("dim_product", products)
    return table_counts(wh, ["dim_aisle", "dim_department", "dim_product"])


def load_fact_order(wh: Warehouse, orders: DataFrame) -> DataFrame:
    wh.load_fact("fact_order", orders)
    return table_counts(wh, ["fact_order"])


def load_fact_order_product(wh: Warehouse, staging_lines: DataFrame) -> DataFrame:
    wh.load_fact("fact_order_product", staging_lines)
    return table_counts(wh, ["fact_order_product"])


def lake_sources(lake: str) -> dict[str, str]:
    """Export stem -> path of its landed raw table."""
    return {stem: raw_path(lake, stem) for stem in STEMS}


def table_sources(data_dir: str) -> dict[str, str]:
    """Export stem -> path of its table in a folder of ``<table>.parquet`` files."""
    from cartlake.sources.tables import table_path
    return {stem: table_path(data_dir, name) for stem, (name, _) in EXPORTS.items()}


def register_staging(wh: Warehouse, sources: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Staging views stg_order and stg_order_product over the raw files, not copies."""
    stg_order = wh.register_staging("stg_order", [sources["orders"]], ORDERS)
    stg_lines = wh.register_staging(
        "stg_order_product",
        [sources["order_products__prior"], sources["order_products__train"]], ORDER_LINES)
    return stg_order, stg_lines


def load_warehouse(wh: Warehouse, sources: dict[str, str]) -> DataFrame:
    """Daily full refresh of the star schema from the raw tables at ``sources``."""
    spark = wh.spark
    stg_order, stg_lines = register_staging(wh, sources)
    # Both facts are checked before any table changes.
    orders, lines = wh.typed("fact_order", stg_order), wh.typed("fact_order_product", stg_lines)
    load_dimensions(wh, spark.read.parquet(sources["aisles"]),
                    spark.read.parquet(sources["departments"]),
                    spark.read.parquet(sources["products"]))
    wh.write_fact("fact_order", orders)
    wh.write_fact("fact_order_product", lines)
    return table_counts(wh, WAREHOUSE_TABLES)


def run_stage(stage: Callable[[], DataFrame], name: str, retries: int = 1) -> DataFrame:
    """Run one stage, retrying it ``retries`` times; the last failure propagates."""
    for attempt in range(retries + 1):
        try:
            return _materialize(stage())
        except Exception as error:
            if attempt == retries:
                raise RuntimeError(f"stage {name} failed after {retries + 1} attempts") from error
    raise AssertionError("unreachable")


def _materialize(counts: DataFrame) -> DataFrame:
    """Counts of the tables a stage wrote (a handful of rows), fixed when the stage ends."""
    rows = counts.collect()
    return counts.sparkSession.createDataFrame(rows, counts.schema)


def refresh_all(spark: SparkSession, archive: str, lake: str, wh: Warehouse) -> DataFrame:
    """Archive to lake, lake to warehouse, warehouse to reports, in order."""
    landed = run_stage(lambda: land_raw(spark, archive, lake), "land_raw")
    loaded = run_stage(lambda: load_warehouse(wh, lake_sources(lake)), "load_warehouse")
    built = run_stage(lambda: build_reports(wh), "build_reports")
    return landed.unionByName(loaded).unionByName(built)


def validate_required_columns(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Null counts of the ten required fact columns, before any load."""
    from cartlake.plans.warehouse import null_counts
    return (null_counts(orders, ORDERS, "fact_order")
            .unionByName(null_counts(lines, ORDER_LINES, "fact_order_product")))

