"""Read the corpus tables and split their rows for training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.session import run_folder
from cartlake.sources.tables import table_path

# Where a character that is no white space makes a word.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model may learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a result column, replacing any input column whose name equals it in any case."""
    clash = [c for c in df.columns if c.lower() == name.lower()]
    return df.withColumn("_result", value).drop(*clash).withColumnRenamed("_result", name)


TEXT_BATCH_BYTES = 2 << 20


def small_batches(spark: SparkSession) -> None:
    """Pass rows to Python about ``TEXT_BATCH_BYTES`` at a time, unless the session names a size.

    By default a batch holds up to 64 MB.  Python and the executor keep several copies of it, and
    most of the memory that these took stays with their processes.
    """
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(size, None) is None:
        spark.conf.set(size, str(TEXT_BATCH_BYTES))


# Up to this many values a table is sent to all tasks; a larger one is joined by a shuffle.
BROADCAST_VALUES = 2_000_000


def small_side(df: DataFrame, values: Column | int = 1) -> DataFrame:
    """Ask for a broadcast if a count of its values proves that the stored table is small."""
    total = df.agg(F.sum(F.lit(values) if isinstance(values, int) else values)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_VALUES else df


def stored(df: DataFrame) -> DataFrame:
    """The rows, written to a new folder and read back.

    This cuts the lineage, and unlike a checkpoint also what the optimizer infers about the rows.
    In a job of many steps those inferences would multiply until planning takes minutes.
    """
    folder = run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)
