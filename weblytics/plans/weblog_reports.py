"""Web-log reports over a folder of parquet tables.

Inputs: ``weblog_lines`` (file_path, line_no, line), one row per raw log line,
and ``site_pages`` (page_id, path, section, tracked). Every function takes the
session and the tables folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weblytics.operators import page_graph
from weblytics.operators import weblog as wl
from weblytics.session import scratch_path
from weblytics.sinks.tables import write_and_reload
from weblytics.sources.tables import read_table

ID_COLS = ["file_path", "line_no"]


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.access_log_table(read_table(spark, tables_dir, "weblog_lines"), keep=ID_COLS)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.valid_requests(_log(spark, tables_dir))


def _allowlisted(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = wl.tracked_paths(read_table(spark, tables_dir, "site_pages"))
    return wl.allowlisted_requests(_valid(spark, tables_dir), pages)


def access_log_table(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse every log line into the eight-field record and store it as parquet."""
    out_path = out_path or scratch_path(spark, "access_log_table")
    return write_and_reload(spark, _log(spark, tables_dir), out_path)


def valid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _valid(spark, tables_dir).select(*ID_COLS, "request", "status")


def allowlisted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _allowlisted(spark, tables_dir).select(*ID_COLS, "request")


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.page_views(_allowlisted(spark, tables_dir))


def log_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.with_event_time(_log(spark, tables_dir)).select(
        *ID_COLS, "time_local", "event_time", "time_label")


def log_hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.with_hour_bucket(_log(spark, tables_dir)).select(*ID_COLS, "hour_bucket")


def log_referer_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.with_referer_domain(_log(spark, tables_dir)).select(
        *ID_COLS, "http_referer", "referer_domain")


def malformed_log_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Quarantine unparseable lines with their reason, stored as parquet."""
    bad = wl.malformed_log_lines(read_table(spark, tables_dir, "weblog_lines"), keep=ID_COLS)
    out_path = out_path or scratch_path(spark, "malformed_log_lines")
    return write_and_reload(spark, bad, out_path)


def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.hourly_requests(_valid(spark, tables_dir))


def hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.hourly_page_views(_allowlisted(spark, tables_dir))


def referer_domain_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.referer_domain_views(_valid(spark, tables_dir))


def user_agent_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.user_agent_views(_valid(spark, tables_dir))


def distinct_visitors_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.distinct_visitors_per_page(_allowlisted(spark, tables_dir))


def approx_distinct_visitors_per_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.approx_distinct_visitors_per_page(_allowlisted(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.top_clients(_valid(spark, tables_dir))


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wl.status_counts(_log(spark, tables_dir))


def _page_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests with a readable time for any page of the site, stored once."""
    pages = read_table(spark, tables_dir, "site_pages").select("path")
    hits = wl.with_event_time(wl.allowlisted_requests(_valid(spark, tables_dir), pages))
    hits = hits.select(*ID_COLS, "remote_addr", "request", "event_time").filter("event_time IS NOT NULL")
    return write_and_reload(spark, hits, scratch_path(spark, "page_hits"))


def page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every page of the site by how visitors move between pages."""
    links = page_graph.page_links(_page_hits(spark, tables_dir), ID_COLS)
    return page_graph.page_importance(read_table(spark, tables_dir, "site_pages").select("path"),
                                      write_and_reload(spark, links, scratch_path(spark, "page_links")))


def visit_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences that at least 5 clients and 5% of all clients follow."""
    return page_graph.visit_paths(_page_hits(spark, tables_dir), ID_COLS)
