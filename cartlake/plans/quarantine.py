"""A lasting quarantine for basket lines, from which lines are released once they can be loaded.

Lines often arrive before their order or product.  ``take`` judges newly delivered lines: those in
order are clean, the others wait in the quarantine with the first issue found.  ``release`` judges
only the waiting lines again, and those that no longer have an issue become clean.

Under its folder, ``lines`` holds a part for every examination, divided into clean and waiting lines,
and ``examined`` a small file that lists the parts in use after it.  That file is written last.
Readers thus see each line either before or after an examination, never in both tables or in none,
and an examination that was stopped has changed nothing and can be repeated.  Stored clean lines are
not read or written again.  One examination runs at a time.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.operators.quality import classify_lines, judge_lines

LINES = ("source_file string, order_id long, product_id long, add_to_cart_order long, "
         "reordered long, issue_before string, issue string")
EXAMINED = "number long, clean array<string>, waiting array<string>"


class InUse(NamedTuple):
    """The parts that hold the clean and the waiting lines after an examination."""

    number: int = 0
    clean: list[str] = []
    waiting: list[str] = []


class Quarantine:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _in_use(self) -> InUse:
        try:
            examined = self.spark.read.schema(EXAMINED).json(f"{self.folder}/examined")
            last = examined.orderBy(F.desc("number")).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return InUse(*last) if last else InUse()

    def _read(self, parts: list[str], clean: bool) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], LINES)
        stored = (self.spark.read.schema(f"{LINES}, part string, is_clean boolean")
                  .parquet(f"{self.folder}/lines"))
        return (stored.where(F.col("part").isin(parts) & (F.col("is_clean") == clean))
                .drop("part", "is_clean"))

    def clean(self) -> DataFrame:
        """Lines that can be loaded; ``issue_before`` tells what a released line waited for."""
        return self._read(self._in_use().clean, True)

    def waiting(self) -> DataFrame:
        """Lines in quarantine, each with its first issue."""
        return self._read(self._in_use().waiting, False)

    def _write(self, judged: DataFrame) -> str:
        part = uuid.uuid4().hex
        (judged.withColumn("is_clean", F.col("issue").isNull())
         .write.partitionBy("is_clean").parquet(f"{self.folder}/lines/part={part}"))
        return part

    def _publish(self, state: InUse) -> None:
        (self.spark.createDataFrame([tuple(state)], EXAMINED).coalesce(1)
         .write.mode("append").json(f"{self.folder}/examined"))

    def take(self, prior: DataFrame, train: DataFrame, orders: DataFrame,
             products: DataFrame) -> None:
        """Judge delivered lines and add them to the clean lines or to the quarantine."""
        state = self._in_use()
        judged = classify_lines(prior, train, orders, products)
        part = self._write(judged.withColumn("issue_before", F.lit(None).cast("string")))
        self._publish(InUse(state.number + 1, [*state.clean, part], [*state.waiting, part]))

    def release(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Judge the waiting lines again, by the orders and products known now.

        Returns how many lines of each source file went from which issue to which; a null
        ``issue_after`` counts the released ones.
        """
        state = self._in_use()
        waiting = self._read(state.waiting, False)
        part = self._write(judge_lines(
            waiting.drop("issue_before").withColumnRenamed("issue", "issue_before"),
            orders, products))
        self._publish(InUse(state.number + 1, [*state.clean, part], [part]))
        examined = self._read([part], True).unionByName(self._read([part], False))
        return (examined.groupBy("source_file", "issue_before", F.col("issue").alias("issue_after"))
                .agg(F.count("*").alias("lines")))
