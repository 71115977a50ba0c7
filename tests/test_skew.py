"""Salted joins equal plain joins, also with a hot key made of equal rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from weblytics.operators.skew import hot_keys, salted_join, spread_hot_keys


@pytest.fixture(scope="module")
def sides(spark):
    # Key 1 is hot: 300 left rows, 100 of them equal; key 9 has no right rows.
    left = ([(1, i % 7, "a") for i in range(200)] + [(1, 3, "same")] * 100
            + [(k, v, "b") for k in (2, 3, 9) for v in range(4)])
    right = [(1, r) for r in range(5)] + [(2, 0), (2, 2), (3, 1), (4, 5)]
    return (spark.createDataFrame(left, "k long, lv long, tag string"),
            spark.createDataFrame(right, "k long, rv long"))


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_the_hot_key_is_found(sides):
    left, right = sides
    hot, n = hot_keys(left, right, ["k"], rows_per_task=50)
    salts = {r["k"]: r["_salts"] for r in hot.collect()}
    assert n > 1 and salts.get(1, 0) > 1 and set(salts) == {1}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("with_condition", [False, True])
def test_salted_join_equals_the_plain_join(sides, how, with_condition):
    left, right = sides
    cols = ["k", "lv", "tag", "rv"]
    renamed = right.withColumnRenamed("k", "rk")
    cond = [F.col("k") == F.col("rk")]
    extra = None
    if with_condition:
        extra = F.col("lv") <= F.col("rv")
        cond.append(extra)
    plain = left.join(renamed, cond, how).drop("rk")
    salted = salted_join(left, right, ["k"], how, extra, rows_per_task=50)
    assert _bag(salted, cols) == _bag(plain, cols)


def test_spreading_keeps_every_row(sides):
    left, _ = sides
    spread = spread_hot_keys(left, ["k"], partitions=6)
    assert spread.rdd.getNumPartitions() == 6
    assert _bag(spread, left.columns) == _bag(left, left.columns)
