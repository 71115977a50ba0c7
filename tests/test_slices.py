"""Sums over common keys, made slice by slice, against plain loops."""

import math
import random
from pathlib import Path

import pytest

from weblytics.operators import slices
from weblytics.operators.slices import meet_in_slices


def _exchanges_after_the_sums(df) -> int:
    """Shuffles between the tasks that add up the terms and the result."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan
    return plan.split("FlatMapGroupsInArrow")[0].count("Exchange")


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(12), rng.randrange(9), rng.randrange(11) / 2) for i in range(60)]
    return spark.createDataFrame(rows, "rating_id long, user_id long, item_id long, pref double")


@pytest.mark.parametrize("best", [None, 2])
def test_slices_equal_a_plain_loop(spark, best):
    rng = random.Random(3)
    vectors = {(i, k): rng.randrange(3) / 2 for i in range(8) for k in range(6) if rng.random() < 0.6}
    cells = {(r, k, o): float(rng.randrange(3)) for r in "ab" for k in range(7) for o in range(8) if rng.random() < 0.5}
    want = {}
    for (i, k), x in vectors.items():
        for (r, key, o), y in cells.items():
            if key == k and o != i:
                n, total = want.get((r, i, o), (0, 0.0))
                want[r, i, o] = n + 1, total + x * y
    if best:
        order = lambda place: (-want[place][1], place[2])
        want = {p: want[p] for r in "ab" for i in range(8)
                for p in sorted((q for q in want if q[:2] == (r, i)), key=order)[:best]}
    met = meet_in_slices(spark.createDataFrame([(*p, x) for p, x in vectors.items()], "id long, key long, x double"),
                         spark.createDataFrame([(*p, y) for p, y in cells.items()], "run string, key long, other long, y double"),
                         lambda x, y: x * y, lambda n, total: total, best=best, skip_own="id", partitions=5).collect()
    got = {(r.run, r.id, r.other): (r.n_terms, r.score) for r in met}
    assert len(got) == len(met) and want.items() <= got.items()
    assert best or got == want


def test_slices_and_parts_fit_in_memory_and_move_little():
    assert slices._slices_and_parts(8_000_000, 430_000, 350_000, 16) == (16, 1)
    assert slices._slices_and_parts(100, 100, 0, 16) == (4, 4)
    many_slices, many_parts = slices._slices_and_parts(900_000_000, 30_000_000, 0, 24)
    assert many_slices * slices.MOST_CELLS >= 900_000_000 and many_parts * slices.MOST_ENTRIES >= 30_000_000


def test_an_infinite_value_stays_in_its_columns(spark):
    vectors = spark.createDataFrame([(1, 1, math.inf), (1, 2, 2.0)], "id long, key long, x double")
    cells = spark.createDataFrame([("", 1, 5, 1.0), ("", 1, 6, 1.0), ("", 2, 7, 3.0)], "run string, key long, other long, y double")
    met = meet_in_slices(vectors, cells, lambda x, y: x * y, lambda n, total: total, partitions=1)
    assert {r.other: r.score for r in met.collect()} == {5: math.inf, 6: math.inf, 7: 6.0}
