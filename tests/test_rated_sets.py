"""Common sets of movies and similar raters against brute force; small tables are made up."""

import itertools
import random

from helpers import duck_rows
from weblytics.plans import rating_reports, rating_sql

RATINGS = "user_id long, item_id long"


def test_nearly_all_similar_raters_are_found(spark, data_root):
    tables = str(data_root / "sf0.1")
    want = {(u, o, n): j for u, o, n, j in duck_rows(rating_sql.SIMILAR_RATER_CANDIDATES, tables)}
    got = {tuple(r)[:3]: r.jaccard for r in rating_reports.similar_rater_candidates(spark, tables).collect()}
    assert got.items() <= want.items() and len(got) >= 0.9 * len(want)
