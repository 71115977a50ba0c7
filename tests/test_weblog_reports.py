"""Web-log reports against their DuckDB statements over the sf0.01 tables."""

import pytest

from helpers import assert_same_bag, duck_rows, spark_rows
from weblytics.plans import weblog_reports as reports
from weblytics.plans import weblog_sql as sql

CASES = [
    ("access_log_table", sql.ACCESS_LOG_TABLE),
    ("valid_requests", sql.VALID_REQUESTS),
    ("allowlisted_requests", sql.ALLOWLISTED_REQUESTS),
    ("page_views", sql.PAGE_VIEWS),
    ("log_event_time", sql.LOG_EVENT_TIME),
    ("log_hour_bucket", sql.LOG_HOUR_BUCKET),
    ("log_referer_domain", sql.LOG_REFERER_DOMAIN),
    ("malformed_log_lines", sql.MALFORMED_LOG_LINES),
    ("hourly_requests", sql.HOURLY_REQUESTS),
    ("hourly_page_views", sql.HOURLY_PAGE_VIEWS),
    ("referer_domain_views", sql.REFERER_DOMAIN_VIEWS),
    ("user_agent_views", sql.USER_AGENT_VIEWS),
    ("distinct_visitors_per_page", sql.DISTINCT_VISITORS_PER_PAGE),
    ("top_clients", sql.TOP_CLIENTS),
    ("status_counts", sql.STATUS_COUNTS),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, statement):
    df = getattr(reports, name)(spark, sf001)
    assert_same_bag(spark_rows(df), duck_rows(statement, sf001), name)


def test_approx_visitors_within_five_percent(spark, sf001):
    approx = {r["request"]: (r["pv"], r["visitors_estimate"])
              for r in reports.approx_distinct_visitors_per_page(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_rows(sql.DISTINCT_VISITORS_PER_PAGE, sf001)}
    assert approx.keys() == exact.keys()
    for page, (pv, visitors) in exact.items():
        assert approx[page][0] == pv
        assert abs(approx[page][1] - visitors) <= 0.05 * visitors


def test_page_views_sum_to_allowlisted(spark, sf001):
    total = sum(r["pv"] for r in reports.page_views(spark, sf001).collect())
    assert total == reports.allowlisted_requests(spark, sf001).count()
