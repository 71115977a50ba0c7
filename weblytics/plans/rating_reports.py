"""Rating reports and recommenders over a folder of parquet tables.

Inputs: ``rating_log`` (rating events), ``rating_lines`` (raw export lines),
``movies`` (catalogue). Item CF counts every rating event (R); user CF uses
the latest preference per user and movie (P).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblytics.operators import factors, holdout, item_cf, rated_sets, user_cf
from weblytics.operators import ratings as rt
from weblytics.session import scratch_path
from weblytics.sinks.tables import write_and_reload
from weblytics.sinks.text import write_keyed_text
from weblytics.sources.ratings import parse_ratings, quarantine_ratings
from weblytics.sources.tables import read_table

LINE_ID = ["file_path", "line_no"]


def _events(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    return rt.rating_events(read_table(spark, tables_dir, "rating_log"), extra=extra)


def _prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.latest_preferences(read_table(spark, tables_dir, "rating_log"))


def _stored_prefs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cf.stored_preferences(_prefs(spark, tables_dir))


def _cooc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf.item_cooccurrence(_events(spark, tables_dir))


# Rating export lines ---------------------------------------------------------

def ratings_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed export lines as typed ratings; duplicates kept."""
    return parse_ratings(read_table(spark, tables_dir, "rating_lines"), keep=LINE_ID)


def rating_line_quarantine(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Lines that are not ratings, with the reason, stored as parquet."""
    bad = quarantine_ratings(read_table(spark, tables_dir, "rating_lines"), keep=LINE_ID)
    return write_and_reload(spark, bad, out_path or scratch_path(spark, "rating_quarantine"))


def preference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One preference per (user, item): the last line in (file_path, line_no) order."""
    scanned = parse_ratings(read_table(spark, tables_dir, "rating_lines"), keep=LINE_ID)
    ordered = scanned.withColumn("_order", F.struct("file_path", "line_no"))
    return rt.last_line_preferences(ordered, "_order")


# Item CF ------------------------------------------------------------------------

def user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf.user_vectors(_events(spark, tables_dir))


def item_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf.item_postings(_events(spark, tables_dir))


def item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf.item_pairs(_events(spark, tables_dir))


def item_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cooc(spark, tables_dir)


def partial_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return item_cf.partial_products(events, item_cf.item_cooccurrence(events))


def item_cf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return item_cf.item_cf_scores(events, item_cf.item_cooccurrence(events))


def item_cf_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _events(spark, tables_dir)
    return item_cf.item_cf_top_n(events, item_cf.item_cooccurrence(events), 10)


def item_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return item_cf.item_neighbors(_cooc(spark, tables_dir), 10)


def item_cf_scores_recent_users(spark: SparkSession, tables_dir: str,
                                window_hours: int = 24) -> DataFrame:
    """Scores of users active within ``window_hours`` of the latest rating.

    The matrix is defined by all ratings, but only the target users' rows are
    computed (see ``item_cf.item_cf_scores_for_users``).
    """
    events = _events(spark, tables_dir, extra=["rated_at"])
    latest = events.select(F.max("rated_at")).scalar()
    recent = events.filter(F.col("rated_at") >= latest - F.expr(f"INTERVAL {int(window_hours)} HOURS"))
    return item_cf.item_cf_scores_for_users(events, recent.select("user_id"))


def key_sorted_output(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Co-occurrence matrix as ``a:b<TAB>n`` text sorted by key; the sorted rows."""
    keyed = item_cf.cooccurrence_key(_cooc(spark, tables_dir))
    out_path = out_path or scratch_path(spark, "cooccurrence_sorted")
    write_keyed_text(keyed, out_path, F.col("key"), F.col("n").cast("string"),
                     mode="overwrite", sort_by=[F.col("key")])
    written = spark.read.text(out_path).select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"))
    return written.orderBy("key")


def movie_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.movie_rating_summary(_events(spark, tables_dir), read_table(spark, tables_dir, "movies"))


# User CF --------------------------------------------------------------------------

def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.distinct_users(_prefs(spark, tables_dir))


def user_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cf.user_similarity(_stored_prefs(spark, tables_dir))


def _neighbors(prefs: DataFrame) -> DataFrame:
    return user_cf.user_neighbors(user_cf.user_similarity(prefs, nearest=2), 2)


def user_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _neighbors(_stored_prefs(spark, tables_dir))


def unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefs = _stored_prefs(spark, tables_dir)
    return user_cf.unseen_candidates(prefs, _neighbors(prefs))


def user_cf_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefs = _stored_prefs(spark, tables_dir)
    return user_cf.user_cf_estimates(prefs, _neighbors(prefs), 2)


def user_cf_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefs = _stored_prefs(spark, tables_dir)
    return user_cf.user_cf_top_n(user_cf.user_cf_estimates(prefs, _neighbors(prefs), 2), 3)


# Models and their evaluation -------------------------------------------------------

def rating_factor_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Learn vectors of ten numbers for all users and movies and save them as parquet.

    Returns the saved table: kind ('user' or 'movie'), id, factors. Later jobs
    read it and score any pair with ``factors.predict``.
    """
    learned = factors.learn_factors(_prefs(spark, tables_dir), rank=10, penalty=0.1)
    return write_and_reload(spark, learned, out_path or scratch_path(spark, "rating_factors"))


def recommender_holdout_job(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Recommend from all but the last ``days`` of ratings and count what users rated in those days.

    One row per method ('item_cf': 10 best movies, 'user_cf': up to 3), see
    ``holdout.hit_rates``.
    """
    log = read_table(spark, tables_dir, "rating_log")
    training, held_out = holdout.split_by_time(log.filter(F.col("pref").isNotNull()), "rated_at", days)
    training = write_and_reload(spark, training, scratch_path(spark, "training_ratings"))
    events, prefs = rt.rating_events(training), user_cf.stored_preferences(rt.latest_preferences(training))
    pairs = write_and_reload(spark, holdout.new_pairs(rt.rating_events(held_out), events), scratch_path(spark, "test_pairs"))
    tested = events.join(pairs.select("user_id").distinct(), "user_id", "left_semi")
    return holdout.hit_rates(pairs, {
        "item_cf": item_cf.item_cf_top_n(tested, item_cf.item_cooccurrence(events), 10),
        "user_cf": user_cf.user_cf_top_n(user_cf.user_cf_estimates(prefs, _neighbors(prefs), 2), 3)})


# Common sets of movies ---------------------------------------------------------------

def movie_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of three or more movies that at least 5 users and 2% of all users have all rated."""
    return rated_sets.movie_sets(_events(spark, tables_dir))


def similar_rater_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of users whose sets of rated movies overlap by at least 0.4, to spot double accounts."""
    return rated_sets.similar_raters(_events(spark, tables_dir))
