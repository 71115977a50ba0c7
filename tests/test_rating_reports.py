"""Rating reports and recommenders against their DuckDB statements (sf0.01)."""

import pytest

from helpers import assert_same_bag, duck_rows, spark_rows
from weblytics.plans import rating_reports as reports
from weblytics.plans import rating_sql as sql

CASES = [
    ("ratings_scan", sql.RATINGS_SCAN),
    ("rating_line_quarantine", sql.RATING_LINE_QUARANTINE),
    ("preference_table", sql.PREFERENCE_TABLE),
    ("user_vectors", sql.USER_VECTORS),
    ("item_postings", sql.ITEM_POSTINGS),
    ("item_pairs", sql.ITEM_PAIRS),
    ("item_cooccurrence", sql.ITEM_COOCCURRENCE),
    ("partial_products", sql.PARTIAL_PRODUCTS),
    ("item_cf_scores", sql.ITEM_CF_SCORES),
    ("item_cf_top_n", sql.ITEM_CF_TOP_N),
    ("item_neighbors", sql.ITEM_NEIGHBORS),
    ("item_cf_scores_recent_users", sql.ITEM_CF_SCORES_RECENT_USERS),
    ("key_sorted_output", sql.KEY_SORTED_OUTPUT),
    ("movie_rating_summary", sql.MOVIE_RATING_SUMMARY),
    ("distinct_users", sql.DISTINCT_USERS),
    ("user_similarity", sql.USER_SIMILARITY),
    ("user_neighbors", sql.USER_NEIGHBORS),
    ("unseen_candidates", sql.UNSEEN_CANDIDATES),
    ("user_cf_estimates", sql.USER_CF_ESTIMATES),
    ("user_cf_top_n", sql.USER_CF_TOP_N),
    ("recommender_holdout_job", sql.RECOMMENDER_HOLDOUT_JOB),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, statement):
    df = getattr(reports, name)(spark, sf001)
    assert_same_bag(spark_rows(df), duck_rows(statement, sf001), name)


def test_key_sorted_output_is_in_byte_order(spark, sf001):
    keys = [r["key"] for r in reports.key_sorted_output(spark, sf001).collect()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_scan_and_quarantine_partition_the_input(spark, sf001):
    total = spark.read.parquet(f"{sf001}/rating_lines.parquet").count()
    kept = reports.ratings_scan(spark, sf001).count()
    dropped = reports.rating_line_quarantine(spark, sf001).count()
    assert kept + dropped == total
