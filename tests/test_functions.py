"""Column functions against plain Python definitions, on generated inputs."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cartlake.functions import fold_name, range_bucket
from cartlake.schemas import RangeSpec


@settings(max_examples=20, deadline=None)
@given(keys=st.lists(st.one_of(st.none(), st.integers(-10**9, 10**9)), min_size=1, max_size=50),
       start=st.integers(-1000, 1000), width=st.integers(1, 10**6), buckets=st.integers(1, 500))
def test_range_bucket_matches_python(spark, keys, start, width, buckets):
    spec = RangeSpec("k", start, start + width * buckets, width)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = [r.b for r in df.select(range_bucket(F.col("k"), spec).alias("b")).collect()]
    assert got == [spec.bucket_of(k) for k in keys]


def test_fold_name_examples(spark):
    # Made-up product names: decomposed accents, odd spacing and full-width letters.
    names = ["Cre\u0300me Bru\u0302le\u0301e", "crème  brûlée ", "  CRÈME\tBRÛLÉE",
             "Ｔｅａ", "tea", "Straße", "STRASSE", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.f for r in df.select(fold_name(F.col("name")).alias("f")).collect()]
    assert got[0] == got[1] == got[2] == "crème brûlée"
    assert got[3] == got[4] == "tea"
    assert got[5] == got[6] == "strasse"
    assert got[7] == ""
    assert got[8] is None
