"""Read the six raw basket tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("departments", "aisles", "products", "basket_orders",
          "order_products_prior", "order_products_train")


@dataclass
class BasketTables:
    """The raw exports as DataFrames, read lazily so scans are pruned per query."""

    departments: DataFrame
    aisles: DataFrame
    products: DataFrame
    basket_orders: DataFrame
    order_products_prior: DataFrame
    order_products_train: DataFrame

    @property
    def lines(self) -> DataFrame:
        """Both line files as one multiset: repeats, orphans and cross-file copies kept."""
        return union_lines(self.order_products_prior, self.order_products_train)

    @property
    def orders(self) -> DataFrame:
        return self.basket_orders


def union_lines(prior: DataFrame, train: DataFrame) -> DataFrame:
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return prior.select(*cols).unionByName(train.select(*cols))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_tables(spark: SparkSession, root: str) -> BasketTables:
    """Read ``<root>/<table>.parquet`` for the six basket tables."""
    return BasketTables(**{name: spark.read.parquet(table_path(root, name)) for name in TABLES})
