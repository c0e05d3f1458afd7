"""A table of everything that was ever delivered, with the days on which it was valid.

Each delivery holds a whole table, such as all products, and overwrites the one before.  The
history keeps one row for every version (a distinct row) and unbroken run of deliveries that hold
it: ``valid_from`` is the first day of the run and ``valid_to`` the day of the first delivery
without it, or null while it lasts.

Under its folder, ``ended`` holds the runs that each day ended, ``lasting`` the others, and ``days``
one small file for each delivery taken.  That file is written last.  A delivery stopped before it has
changed nothing for readers and can be taken again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class History:
    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.versions = schema.names
        self.schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema]
                                   + [T.StructField("valid_from", T.IntegerType()),
                                      T.StructField("valid_to", T.IntegerType())])

    def last_day(self) -> int | None:
        """Day of the latest delivery taken."""
        try:
            days = self.spark.read.schema("day int").json(f"{self.folder}/days")
            return days.agg(F.max("day")).first()[0]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _lasting(self, day: int | None) -> DataFrame:
        if day is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._slot(day))

    def _slot(self, day: int) -> str:
        # Two folders in turn: readers of the latest day are not disturbed by the next delivery.
        return f"{self.folder}/lasting/{day % 2}"

    def take(self, delivery: DataFrame, day: int) -> None:
        """Update the history with the delivery of a day; days follow each other without a gap.

        The latest delivery taken again changes nothing.  Nulls equal nulls, text is compared
        exactly, and rows repeated within a delivery count once.
        """
        last = self.last_day()
        if day == last:
            return
        if last is not None and day != last + 1:
            raise ValueError(f"day {day} cannot follow day {last}")
        known = self._lasting(last).select(*self.versions, "valid_from", F.lit(False).alias("held"))
        given = delivery.select(*self.versions, F.lit(None).cast("int").alias("valid_from"),
                                F.lit(True).alias("held"))
        runs = (known.unionByName(given).groupBy(*self.versions)
                .agg(F.coalesce(F.min("valid_from"), F.lit(day)).alias("valid_from"),
                     F.max("held").alias("held")))
        (runs.where("not held").select(*self.versions, "valid_from", F.lit(day).alias("valid_to"))
         .write.mode("overwrite").parquet(f"{self.folder}/ended/day={day}"))
        (runs.where("held")
         .select(*self.versions, "valid_from", F.lit(None).cast("int").alias("valid_to"))
         .write.mode("overwrite").parquet(self._slot(day)))
        (self.spark.range(1).select(F.lit(day).alias("day")).coalesce(1)
         .write.mode("append").json(f"{self.folder}/days"))

    def table(self) -> DataFrame:
        """All versions with their validity, as of the latest delivery taken."""
        last = self.last_day()
        if last is None:
            return self._lasting(None)
        ended = (self.spark.read.schema(T.StructType([*self.schema, T.StructField("day", T.IntegerType())]))
                 .parquet(f"{self.folder}/ended").where(F.col("day") <= last).drop("day"))
        return ended.unionByName(self._lasting(last))

    def on(self, day: int) -> DataFrame:
        """The distinct rows of a day's delivery."""
        valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
        return self.table().where(valid).select(*self.versions)
