"""Global and grouped numbering against plain windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from scorebook.operators import numbering as N


def _skewed(spark):
    # One hot group holding most rows, a few small ones, and a NULL group.
    rows = [("hot", i, i % 3) for i in range(3000)] + [("cold", i, 1) for i in range(7)] + [(None, i, 2) for i in range(5)]
    return spark.createDataFrame(rows, "g string, t int, v int")


def test_grouped_running_sums_equal_windows(spark):
    df = _skewed(spark)
    got = N.grouped_running_sums(df, ["g"], [F.col("t").asc()], {"s": F.col("v"), "n": F.lit(1)}, partitions=8)
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("g", "t", "v", F.sum("v").over(w).alias("s"), F.count(F.lit(1)).over(w).alias("n"))
    assert sorted(map(tuple, got.select("g", "t", "v", "s", "n").collect()), key=str) == sorted(
        map(tuple, want.collect()), key=str
    )


def test_dense_number_equals_a_window(spark):
    df = _skewed(spark)
    got = N.dense_number(df, [F.col("g").asc_nulls_last(), F.col("t").asc()], "k", partitions=8)
    want = df.select("g", "t", F.row_number().over(Window.orderBy(F.col("g").asc_nulls_last(), "t")).alias("k"))
    assert sorted(map(tuple, got.select("g", "t", "k").collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_weighted_numbering_gives_first_numbers(spark):
    df = spark.createDataFrame([(i, (i % 4) + 1) for i in range(200)], "t int, w int")
    got = {r.t: r.k for r in N.dense_number(df, [F.col("t").asc()], "k", weight="w", partitions=5).collect()}
    expected, start = {}, 1
    for i in range(200):
        expected[i] = start
        start += (i % 4) + 1
    assert got == expected
