"""The star-schema warehouse: dimensions, range-partitioned facts and reports.

Layout
------
* Dimensions (``dim_aisle``, ``dim_department``, ``dim_product``) are plain
  managed tables, replaced whole on each load.
* Each fact is stored in ``<fact>_store``: the declared columns plus a
  ``bucket`` column, partitioned by ``bucket`` (an integer range of the range
  key, -1 for keys outside it) and sorted by the clustering key inside each
  file.  Readers use the view ``<fact>``, which shows the declared columns only.
* Raw files are exposed as staging views over the lake files, without copying.

A load checks the required columns before it writes, so a load with a null
in one of them fails and leaves the previous tables as they were.  It writes
to a new folder and switches the table to it at the end, so a reload never
doubles rows and a stopped load leaves the old ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.functions import range_bucket
from cartlake.operators.star import many_tasks
from cartlake.schemas import (FACT_ORDER_PRODUCT_RANGE, FACT_ORDER_RANGE, ORDER_LINES, ORDERS,
                              RangeSpec)

FACTS = {
    # fact -> (declared schema, range partitioning, clustering key)
    "fact_order": (ORDERS, FACT_ORDER_RANGE, "order_id"),
    "fact_order_product": (ORDER_LINES, FACT_ORDER_PRODUCT_RANGE, "add_to_cart_order"),
}


class RequiredColumnError(ValueError):
    """A required fact column holds nulls; the load was refused."""


class Warehouse:
    """A database of warehouse tables stored under one folder."""

    def __init__(self, spark: SparkSession, location: str, database: str = "cartlake",
                 ranges: dict[str, RangeSpec] | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database
        self.ranges = {name: spec for name, (_, spec, _) in FACTS.items()}
        self.ranges.update(ranges or {})
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table, self.database)

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def new_folder(self, table: str) -> str:
        """A folder of its own for each load of a table.

        A load writes beside the rows that readers see and then switches the table to the new
        folder, so a stopped load changes nothing and its files never hinder the next one.
        """
        return f"{self.location}/{table}/load-{uuid.uuid4().hex[:12]}"

    # -- dimensions and reports -------------------------------------------------
    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Create the table if needed and replace all of its rows with ``df``."""
        path = self.new_folder(table)
        df.write.parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        self.spark.catalog.createTable(f"{self.database}.{table}", path, "parquet")
        return self.table(table)

    # -- staging ------------------------------------------------------------------
    def register_staging(self, view: str, paths: list[str], schema: T.StructType) -> DataFrame:
        """Expose lake Parquet files as a staging view, without copying them.

        Each file's own schema is compared with the declared one first: a
        missing column would otherwise read as nulls.
        """
        for path in paths:
            found = {f.name: f.dataType for f in self.spark.read.parquet(path).schema}
            for field in schema:
                if field.name not in found:
                    raise ValueError(f"{path} lacks column {field.name}")
        cols = ", ".join(f"`{f.name}`" for f in schema)
        sources = " UNION ALL ".join(
            f"SELECT {cols} FROM parquet.`{p}`" for p in paths)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(view)} AS {sources}")
        return self.table(view)

    # -- facts --------------------------------------------------------------------
    def create_fact(self, fact: str, location: str | None = None) -> None:
        """Create the fact's store (declared schema plus bucket) and reader view if absent."""
        schema, _, _ = FACTS[fact]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(fact + '_store')} "
                       f"({cols}, bucket BIGINT) USING parquet PARTITIONED BY (bucket) "
                       f"LOCATION '{location or self.new_folder(fact + '_store')}'")
        declared = ", ".join(f"`{f.name}`" for f in schema)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(fact)} AS "
                       f"SELECT {declared} FROM {self.name(fact + '_store')}")

    def truncate(self, table: str) -> None:
        """Empty a stored table and keep its definition."""
        if table in FACTS:
            self.write_fact(table, self.table(table).limit(0))
        else:
            self.replace(table, self.table(table).limit(0))

    def insert(self, table: str, rows: DataFrame) -> None:
        """Append rows to a fact, matching columns by name, with no filter or de-duplication.

        Columns are cast to the declared types and the bucket is derived, so
        rows arriving in another column order land in the right columns.
        """
        schema, _, _ = FACTS[table]
        spec = self.ranges[table]
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
        check_required(typed, schema, table)
        self.create_fact(table)
        (typed.withColumn("bucket", range_bucket(F.col(spec.field), spec))
         .write.insertInto(self.name(table + "_store"), overwrite=False))

    def store(self, fact: str) -> DataFrame:
        """The fact's stored rows with the bucket column, for partition-pruned lookups."""
        return self.table(fact + "_store")

    def typed(self, fact: str, staging: DataFrame) -> DataFrame:
        """Staging rows with the fact's columns, matched by name and cast to declared types.

        Raises if a required column holds a null.
        """
        return typed_fact(fact, staging)

    def load_fact(self, fact: str, staging: DataFrame) -> None:
        """Replace all rows of the fact by those of ``staging``, if these are complete."""
        self.write_fact(fact, self.typed(fact, staging))

    def write_fact(self, fact: str, rows: DataFrame) -> None:
        """Replace all rows of the fact by rows that ``typed`` returned."""
        path, store = self.new_folder(fact + "_store"), self.name(fact + "_store")
        arranged_fact(fact, rows, self.ranges[fact]).write.partitionBy("bucket").parquet(path)
        self.spark.sql(f"DROP TABLE IF EXISTS {store}")
        self.create_fact(fact, path)
        self.spark.sql(f"ALTER TABLE {store} RECOVER PARTITIONS")


def typed_fact(fact: str, staging: DataFrame) -> DataFrame:
    """Rows with the fact's declared columns and types; raises if a required one holds a null."""
    schema, _, _ = FACTS[fact]
    rows = staging.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])
    check_required(rows, schema, fact)
    return rows


def arranged_fact(fact: str, rows: DataFrame, spec: RangeSpec,
                  count: int | None = None) -> DataFrame:
    """The rows with their bucket, dealt and sorted as the fact's files hold them.

    Range partitioning splits a hot bucket, and a hot clustering key within it, over several
    tasks; each task writes sorted files for its range.  ``count`` is the number of rows, if known.
    """
    order = ("bucket", FACTS[fact][2], spec.field)
    tasks = many_tasks(rows.sparkSession, rows.count() if count is None else count)
    return (rows.withColumn("bucket", range_bucket(F.col(spec.field), spec))
            .repartitionByRange(*tasks, *order).sortWithinPartitions(*order))


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if not f.nullable]


def null_counts(df: DataFrame, schema: T.StructType, table_name: str) -> DataFrame:
    """One row per required column: (table_name, column_name, null_rows)."""
    cols = required_columns(schema)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return counts.selectExpr(f"'{table_name}' AS table_name",
                             f"stack({len(cols)}, {stack}) AS (column_name, null_rows)")


def check_required(df: DataFrame, schema: T.StructType, table_name: str) -> None:
    """Raise when any required column holds a null (one aggregate over the data)."""
    bad = [(r.column_name, r.null_rows)
           for r in null_counts(df, schema, table_name).where("null_rows > 0").collect()]
    if bad:
        raise RequiredColumnError(f"{table_name}: nulls in required columns {bad}")


def scratch_warehouse(spark: SparkSession, ranges: dict[str, RangeSpec] | None = None) -> Warehouse:
    """A new, empty warehouse in a fresh folder under the checkpoint root."""
    from cartlake.session import run_folder
    location = run_folder(spark, "warehouse")
    return Warehouse(spark, location, database="cartlake_" + location.rsplit("-", 1)[-1],
                     ranges=ranges)
