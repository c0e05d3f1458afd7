"""Quarantine: route raw lines to a clean table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.operators.quality import classify_lines
from cartlake.plans.warehouse import Warehouse


def split_lines(wh: Warehouse, prior: DataFrame, train: DataFrame, orders: DataFrame,
                products: DataFrame) -> DataFrame:
    """Write loadable lines to ``clean_lines`` and the rest, tagged, to ``quarantined_lines``.

    The classification is written once to a staging table, so both outputs
    come from one pass over the raw lines and the lineage is cut there.
    Returns every classified line, read back from the two tables.
    """
    wh.replace("classified_lines", classify_lines(prior, train, orders, products))
    staged = wh.table("classified_lines")
    wh.replace("clean_lines", staged.where(F.col("issue").isNull()))
    wh.replace("quarantined_lines", staged.where(F.col("issue").isNotNull()))
    return wh.table("clean_lines").unionByName(wh.table("quarantined_lines"))
