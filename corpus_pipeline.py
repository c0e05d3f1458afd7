"""Prepare a document corpus for language-model training, from raw rows to packed sequences.

Each stage reads what the stage before it wrote, so a run that is stopped loses one stage at
most.  All stages but the last return the columns of ``documents``:

1. ``quality`` drops documents that the quality classifier rejects.
2. ``near_duplicates`` keeps one document of each group of similar ones.
3. ``secrets`` masks credentials in the texts.
4. ``mixture`` repeats documents until their sources have the target weights, in mixed order.
5. ``packing`` cuts the tokenized texts into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import (jaccard_join, packing, quality_classifier, secret_scan,
                          source_mixing)
from cartlake.llm.tables import is_held_out, read, small_batches, small_side
from cartlake.session import run_folder

MIN_QUALITY = 0.3


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; it learns from this corpus's labels."""
    small_batches(spark)
    labels = read(spark, data_dir, "labels").where(~is_held_out(F.col("doc_id")))
    scored = quality_classifier.score(docs, quality_classifier.fit(docs, labels), "_score")
    return scored.where(F.col("_score") >= MIN_QUALITY).drop("_score")


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar documents."""
    small_batches(spark)
    others = (jaccard_join.similar_components(docs).where("id <> component_id")
              .select(F.col("id").alias("doc_id")).checkpoint())
    return docs.join(small_side(others), "doc_id", "left_anti").select(docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential."""
    small_batches(spark)
    masked = secret_scan.redact(secret_scan.scan(docs))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.char_length("text"))
                                   .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document at least once, repeated and ordered by the mixture of the sources."""
    mixed = source_mixing.mix(docs)
    order = ("block", F.xxhash64("doc_id", "pass"))
    return (mixed.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in a training sequence."""
    small_batches(spark)
    return packing.pack(docs, packing.default_ranks_file())


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixture", mixture),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
