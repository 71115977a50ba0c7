"""Rating events into the two rating models the recommenders use.

* ``rating_events`` (R): every event with a preference, one row per event id.
  Re-ratings of the same user and movie all stay; item CF counts them all.
* ``latest_preferences`` (P): one preference per user and movie, the latest
  event winning (equal times go to the larger event id); user CF uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_events(rating_log: DataFrame, id_col: str = "rating_id", user_col: str = "user_id",
                  item_col: str = "movie_id", pref_col: str = "pref",
                  extra: list[str] | None = None) -> DataFrame:
    """R: ``rating_id, user_id, item_id, pref`` (+ ``extra``), re-deliveries removed.

    Copies of an event share its id and every other column, so keeping one row
    per id is exact.
    """
    extra = extra or []
    return (rating_log.filter(F.col(pref_col).isNotNull())
            .select(F.col(id_col).alias("rating_id"), F.col(user_col).alias("user_id"),
                    F.col(item_col).alias("item_id"), F.col(pref_col).alias("pref"), *extra)
            .dropDuplicates(["rating_id"]))


def latest_preferences(rating_log: DataFrame, user_col: str = "user_id", item_col: str = "movie_id",
                       pref_col: str = "pref", time_col: str = "rated_at",
                       id_col: str = "rating_id") -> DataFrame:
    """P: ``user_id, item_id, pref, rated_at, rating_id`` of the winning event.

    ``max_by`` aggregates partially before the shuffle, so a very active user
    costs no more than their number of distinct movies.
    """
    winner = F.max_by(F.struct(F.col(pref_col).alias("pref"), F.col(time_col).alias("rated_at"),
                               F.col(id_col).alias("rating_id")),
                      F.struct(F.col(time_col), F.col(id_col)))
    return (rating_log.filter(F.col(pref_col).isNotNull())
            .groupBy(F.col(user_col).alias("user_id"), F.col(item_col).alias("item_id"))
            .agg(winner.alias("w"))
            .select("user_id", "item_id", "w.pref", "w.rated_at", "w.rating_id"))


def last_line_preferences(ratings: DataFrame, order_col: str) -> DataFrame:
    """One preference per (user_id, item_id): the row with the largest ``order_col``."""
    return (ratings.groupBy("user_id", "item_id")
            .agg(F.max_by("pref", F.col(order_col)).alias("pref")))


def distinct_users(prefs: DataFrame) -> DataFrame:
    return prefs.select("user_id").distinct()


def movie_rating_summary(events: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue movie: rating count, distinct raters, mean preference.

    Ratings are aggregated per movie first (count distinct runs as a two-level
    aggregation, so a movie rated by millions stays spread out), then joined to
    the catalogue, which keeps movies without ratings with zero counts.
    """
    per_movie = events.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("pref").alias("mean_pref"))
    return (movies.select("movie_id", "title")
            .join(per_movie, F.col("movie_id") == F.col("item_id"), "left")
            .select("movie_id", "title",
                    F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                    F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"),
                    "mean_pref"))
