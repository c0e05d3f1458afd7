"""Suggest a department for products that have none, from the names and aisles of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# How many products without the trait every trait is blended with: little, since most words that
# name a kind of product occur in one department only.
BLEND = 0.5


def _traits(products: DataFrame) -> DataFrame:
    """(product_id, department_id, trait) of each word and aisle of a product, and "" for all."""
    words = F.split(F.lower(F.coalesce("product_name", F.lit(""))), r"\s+")
    aisle = F.array_compact(F.array(F.concat(F.lit("aisle\t"), F.col("aisle_id").cast("string"))))
    return products.select("product_id", "department_id", F.explode(F.array_distinct(
        F.concat(F.array(F.lit("")), words, aisle))).alias("trait")).distinct()


def suggest_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """(product_id, department_id) for each product of which no row has a known department.

    Every trait of a product speaks for the departments in which it is more common than elsewhere
    (naive Bayes).  Counts are combined before any join, so a trait meets at most one row for each
    department, however many products share it.  A product without any known trait gets the
    largest department; ties go to the smaller id.
    """
    known = departments.select("department_id").where("department_id is not null").distinct()
    placed = products.join(known, "department_id", "left_semi")
    open_products = products.join(placed.select("product_id"), "product_id", "left_anti")

    # Each known department counts as one more product, so that it can be suggested at all.
    counts = (_traits(placed).select("department_id", "trait")
              .unionByName(known.withColumn("trait", F.lit("")))
              .groupBy("department_id", "trait").agg(F.count("*").alias("n")))
    # One row for each department, so one task may hold them all.
    everything = Window.partitionBy("trait")
    shares = (counts.where("trait = ''")
              .select("department_id", (F.col("n") / F.sum("n").over(everything)).alias("share")))
    share = F.col("share")
    votes = (counts.join(shares, "department_id")
             .select("trait", F.col("department_id").alias("choice"),
                     F.when(F.col("trait") == "", F.log(share))
                     .otherwise(F.log1p(F.col("n") / (BLEND * share))).alias("vote")))
    scores = (_traits(open_products).select("product_id", "trait").distinct().join(votes, "trait")
              .groupBy("product_id", "choice").agg(F.sum("vote").alias("score")))
    return (scores.groupBy("product_id")
            .agg(F.max(F.struct(F.round("score", 9).alias("score"),
                                   (-F.col("choice")).alias("smaller"))).alias("best"))
            .select("product_id", (-F.col("best.smaller")).alias("department_id")))
