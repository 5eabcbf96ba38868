"""The output-balanced pair join gives exactly the plain join's rows, hot keys included."""

from pyspark.sql import functions as F

from chargegrid.operators.pairs import pair_join


def test_pair_join_matches_plain_join_with_hot_key(spark):
    # One key holds most rows on both sides; a tiny budget forces it to be salted.
    left = spark.createDataFrame(
        [("hot", i) for i in range(60)] + [("cold", 100 + i) for i in range(3)] + [(None, 999)], "k string, a int"
    )
    right = spark.createDataFrame(
        [("hot", i) for i in range(40)] + [("cold", 7)] + [("lonely", 1)] + [(None, 5)], "k string, b int"
    )
    got = pair_join(left, right, "k", target_rows=100)
    expected = left.join(right, "k")
    assert got.count() == 60 * 40 + 3
    assert sorted(map(tuple, got.select("k", "a", "b").collect())) == sorted(map(tuple, expected.select("k", "a", "b").collect()))


def test_pair_join_with_repeated_left_rows(spark):
    # Identical left rows hash to the same slice but must each be paired.
    left = spark.createDataFrame([("x", 1)] * 10, "k string, a int")
    right = spark.createDataFrame([("x", j) for j in range(10)], "k string, b int")
    got = pair_join(left, right, "k", target_rows=5)
    assert got.count() == 100
    assert got.groupBy("b").count().where(F.col("count") != 10).count() == 0
