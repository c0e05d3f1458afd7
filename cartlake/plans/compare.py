"""Compare two copies of the warehouse's tables row by row, as after moving it."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.star import together


def surplus(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every distinct row that one copy holds more often: its columns, ``copy`` and ``surplus``.

    Columns are matched by name.  Nulls equal only nulls, and text is compared exactly.  Equal rows
    meet in one task, which keeps a single count for them.
    """
    both = (a.withColumn("_sign", F.lit(1).cast("long"))
            .unionByName(b.withColumn("_sign", F.lit(-1).cast("long"))))
    more = F.col("_more")
    return (together(both, *a.columns).groupBy(*a.columns)
            .agg(F.sum("_sign").alias("_more")).where(more != 0)
            .select(*a.columns, F.when(more > 0, "a").otherwise("b").alias("copy"),
                    F.abs(more).alias("surplus")))


def compare_copies(a: Callable[[str], DataFrame], b: Callable[[str], DataFrame],
                   tables: list[str], output: str) -> DataFrame:
    """Store the differing rows of each table as ``<output>/<table>`` and count them.

    ``a`` and ``b`` open a copy's table by name.  Returns (table_name, rows_a, rows_b, only_a,
    only_b), where the last two are sums of surpluses.
    """
    names = ["rows_a", "rows_b", "only_a", "only_b"]

    def compared(table: str) -> DataFrame:
        rows_a, rows_b = a(table), b(table)
        path = f"{output.rstrip('/')}/{table}"
        surplus(rows_a, rows_b).write.parquet(path)
        one = F.lit(1).cast("long").alias("n")
        counted = (rows_a.select(F.lit("rows_a").alias("name"), one)
                   .union(rows_b.select(F.lit("rows_b"), one))
                   .union(rows_a.sparkSession.read.parquet(path)
                          .select(F.concat(F.lit("only_"), "copy"), "surplus")))
        return counted.agg(F.lit(table).alias("table_name"), *[
            F.coalesce(F.sum(F.when(F.col("name") == name, F.col("n"))), F.lit(0)).alias(name)
            for name in names])

    return reduce(DataFrame.unionByName, [compared(table) for table in tables])
