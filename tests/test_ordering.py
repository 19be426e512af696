"""The bucketed ordering operators equal plain whole-key window functions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewatch.operators.ordering import (
    index_in_order, previous_in_order, rank_within, running_max_in_order,
)

rows = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 60),
                          st.one_of(st.none(), st.integers(-5, 5))),
                min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows, st.sampled_from([1, 7, 100]))
def test_bucketed_operators_match_windows(spark, data, width):
    df = spark.createDataFrame(data, "k string, t int, v int")
    bucket = F.floor(F.col("t") / width)
    whole = Window.partitionBy("k").orderBy("t")
    expected = df.select(
        "k", "t", F.row_number().over(whole).alias("rank"),
        F.lag("v").over(whole).alias("prev_v"),
        F.max("v").over(whole.rowsBetween(Window.unboundedPreceding, 0)).alias("run_max"))
    got = rank_within(df, ["k"], [F.col("t").asc()], bucket)
    got = previous_in_order(got, ["k"], "t", ["v"], bucket)
    got = running_max_in_order(got, ["k"], "t", "v", "run_max", bucket)
    cols = ["k", "t", "rank", "prev_v", "run_max"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == \
        sorted(map(tuple, expected.select(cols).collect()), key=str)


def test_index_in_order(spark):
    df = spark.createDataFrame([(n,) for n in [5, 3, 9, 1_000_001, 2_000_000, 7]], "n long")
    got = [r.idx for r in index_in_order(df, "n", chunk=4).orderBy("n").collect()]
    assert got == [0, 1, 2, 3, 4, 5]
