"""Preference vectors and the evaluation on later ratings; all ratings are made up."""

import datetime as dt

import numpy as np
import pytest
from weblytics.operators.factors import learn_factors, predict
from weblytics.operators.ratings import latest_preferences
from weblytics.operators.util import numbered
from weblytics.plans import rating_reports

LOG = "rating_id long, user_id long, movie_id long, pref double, rated_at timestamp, channel string"


def _gap(groups, other, prefs, penalty):
    """The vectors that are best for the given ones of the other side, one row per preference."""
    best = np.zeros_like(other)
    for group in np.unique(groups):
        rows = np.flatnonzero(groups == group)
        block = other[rows]
        best[rows] = np.linalg.solve(block.T @ block + penalty * len(rows) * np.eye(other.shape[1]), block.T @ prefs[rows])
    return best


def test_saved_vectors_fit_and_cannot_be_improved_one_side_at_a_time(spark, sf001, tmp_path):
    saved = rating_reports.rating_factor_job(spark, sf001, str(tmp_path / "factors"))
    prefs = latest_preferences(spark.read.parquet(f"{sf001}/rating_log.parquet"))
    again = spark.read.parquet(str(tmp_path / "factors"))
    assert saved.dtypes == again.dtypes == [("kind", "string"), ("id", "bigint"), ("factors", "array<float>")]
    vectors = {(r.kind, r.id): np.array(r.factors, dtype=float) for r in again.collect()}
    rows = predict(prefs, again).toPandas()
    assert len(vectors) == rows.user_id.nunique() + rows.item_id.nunique()
    assert all(len(v) == 10 and np.isfinite(v).all() for v in vectors.values())
    users = np.stack([vectors["user", u] for u in rows.user_id])
    movies = np.stack([vectors["movie", m] for m in rows.item_id])
    pref = rows.pref.to_numpy()
    assert np.allclose(rows.prediction, (users * movies).sum(axis=1))

    def cost(u, m):
        return ((pref - (u * m).sum(axis=1)) ** 2).sum() + 0.1 * ((u ** 2).sum() + (m ** 2).sum())

    assert np.sqrt(((pref - rows.prediction) ** 2).mean()) <= 0.2 + 0.6 * pref.std()
    assert cost(_gap(rows.user_id.to_numpy(), movies, pref, 0.1), movies) >= 0.99 * cost(users, movies)
    assert cost(users, _gap(rows.item_id.to_numpy(), users, pref, 0.1)) >= 0.99 * cost(users, movies)


def test_vectors_of_large_ids_and_unknown_pairs(spark):
    schema = "user_id long, item_id long, pref double"
    big = 1 << 40
    prefs = spark.createDataFrame([(big + u, -m, float(1 + (u + m) % 5)) for u in range(6) for m in range(5)], schema)
    factors = learn_factors(prefs, rank=2, iterations=3)
    assert {r.id for r in factors.filter("kind = 'user'").collect()} == {big + u for u in range(6)}
    pairs = spark.createDataFrame([(big, 0, "x"), (7, 0, "y")], "user_id long, item_id long, note string")
    got = {r.note: r.prediction for r in predict(pairs, factors).collect()}
    assert got["x"] == pytest.approx(1, abs=2) and got["y"] is None
    assert learn_factors(prefs.limit(0)).collect() == []


def test_numbers_are_dense(spark):
    ids = spark.range(0, 50_000, 7).withColumnRenamed("id", "key")
    numbers = sorted(r.n for r in numbered(ids, "key", "n").collect())
    assert numbers == list(range(len(numbers)))


def _log(spark, rows):
    day = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(k, u, m, p, day + dt.timedelta(days=d), "web") for k, u, m, p, d in rows], LOG)


@pytest.mark.parametrize("rows", [[], [(1, 1, 1, 4.0, 0), (1, 1, 1, 4.0, 0)]])
def test_evaluation_without_test_pairs_still_has_two_rows(spark, tmp_path, rows):
    _log(spark, rows).write.parquet(str(tmp_path / "rating_log.parquet"))
    got = sorted(map(tuple, rating_reports.recommender_holdout_job(spark, str(tmp_path)).collect()))
    assert got == [("item_cf", 0, 0, 0, 0, None, None), ("user_cf", 0, 0, 0, 0, None, None)]
