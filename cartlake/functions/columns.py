"""Column expressions: rounding, range buckets and name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.schemas import RangeSpec


def percent(ratio: Column) -> Column:
    """A ratio as a percentage rounded half up to two places, in double arithmetic.

    The multiplication comes first and the rounding second, so 23 of 160
    gives 14.37 (the double 14.374999...), as the warehouse computes it.
    """
    return F.round(ratio * F.lit(100), 2)


def range_bucket(key: Column, spec: RangeSpec) -> Column:
    """Bucket number of an integer-range partition; -1 for keys outside the range."""
    inside = (key >= F.lit(spec.start)) & (key < F.lit(spec.end))
    bucket = F.floor((key - F.lit(spec.start)) / F.lit(spec.interval)).cast("bigint")
    return F.when(inside, bucket).otherwise(F.lit(-1).cast("bigint"))


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Unicode NFKC form, default case folding, trimmed, inner white space collapsed.

    Spark has no NFKC normalisation or full case folding, so this is an
    Arrow-batched pandas function; it runs on executors, a batch at a time.
    """
    return names.map(_fold)
