"""Access-log parsing, validation and traffic reports.

``access_log_table`` turns raw lines into the eight-field record; every report
below starts from it, so Catalyst prunes the fields a report does not read
and the per-page filters run before any shuffle. Counts use partial (map-side)
aggregation, which keeps a crawler address that sends a tenth of all lines
from overloading one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.functions import logfields as lf
from weblytics.operators.util import top_n_by_count

# The tracked pages of the original site, for callers without a page table.
DEFAULT_TRACKED_PAGES = ["/about", "/black-ip-list", "/finance-rhive-repurchase/",
                         "/hadoop-family-roadmap/", "/hadoop-hive-intro/",
                         "/hadoop-zookeeper-intro/", "/hadoop-mahout-roadmap/"]


def access_log_table(lines: DataFrame, line_col: str = "line",
                     keep: list[str] | None = None) -> DataFrame:
    """Eight log fields plus ``valid``, one row per input line.

    Short lines (under 12 tokens) have all fields NULL and ``valid`` false.
    ``keep`` names input columns carried along (default: all but the line).
    """
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    # Tokenize once. The one-element generator stops Catalyst from copying the
    # tokenizer into every filter that later reports push down (valid, page).
    tokenized = lines.select(*keep, F.explode(F.array(lf.tokens(F.col(line_col)))).alias("_tok"))
    t = F.col("_tok")
    return tokenized.select(
        *keep,
        lf.token(t, 0).alias("remote_addr"),
        lf.token(t, 1).alias("remote_user"),
        lf.time_local(t).alias("time_local"),
        lf.token(t, 6).alias("request"),
        lf.token(t, 8).alias("status"),
        lf.token(t, 9).alias("body_bytes_sent"),
        lf.token(t, 10).alias("http_referer"),
        lf.user_agent(t).alias("http_user_agent"),
        lf.valid_flag(t).alias("valid"),
    )


def malformed_log_lines(lines: DataFrame, line_col: str = "line",
                        keep: list[str] | None = None) -> DataFrame:
    """Lines that cannot be parsed, unchanged, with the first ``reason``."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    return (lines.select(*keep, F.col(line_col),
                         lf.malformed_reason(lf.tokens(F.col(line_col))).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def valid_requests(log: DataFrame) -> DataFrame:
    """Complete records with a status below 400 (3xx redirects included)."""
    return log.filter(F.col("valid"))


def tracked_paths(site_pages: DataFrame) -> DataFrame:
    """Paths of the pages whose views are reported."""
    return site_pages.filter(F.col("tracked")).select(F.col("path").alias("_page"))


def allowlisted_requests(valid: DataFrame, pages: DataFrame | list[str]) -> DataFrame:
    """Valid requests whose path equals a tracked page exactly.

    ``pages`` is a one-column table of paths (see ``tracked_paths``) or a
    list. Spark broadcasts the table when its statistics show that it is small.
    """
    if isinstance(pages, list):
        return valid.filter(F.col("request").isin(pages))
    paths = pages.select(F.col(pages.columns[0]).alias("_page"))
    return valid.join(paths, F.col("request") == F.col("_page"), "left_semi")


def page_views(allowlisted: DataFrame) -> DataFrame:
    """Hits per tracked page: request, pv."""
    return allowlisted.groupBy("request").agg(F.count(F.lit(1)).alias("pv"))


def with_event_time(log: DataFrame) -> DataFrame:
    """Adds ``event_time`` (logged wall clock, zone ignored) and ``time_label``."""
    return (log.withColumn("event_time", lf.event_time(F.col("time_local")))
               .withColumn("time_label", lf.time_label(F.col("event_time"))))


def with_hour_bucket(log: DataFrame) -> DataFrame:
    """Adds ``hour_bucket`` (yyyyMMddHH of the logged time)."""
    return log.withColumn("hour_bucket", lf.hour_bucket(lf.event_time(F.col("time_local"))))


def with_referer_domain(log: DataFrame) -> DataFrame:
    """Adds ``referer_domain`` by the plain text rule of ``logfields.referer_domain``."""
    return log.withColumn("referer_domain", lf.referer_domain(F.col("http_referer")))


def hourly_requests(valid: DataFrame) -> DataFrame:
    """Valid requests per logged hour; unparseable times are left out.

    The NULL hour is dropped after aggregating, so the time parser runs once
    per line instead of again inside a pushed-down filter.
    """
    return (with_hour_bucket(valid)
            .groupBy("hour_bucket").agg(F.count(F.lit(1)).alias("requests"))
            .filter(F.col("hour_bucket").isNotNull()))


def hourly_page_views(allowlisted: DataFrame) -> DataFrame:
    """Tracked-page hits per logged hour and page."""
    return (with_hour_bucket(allowlisted)
            .groupBy("hour_bucket", "request").agg(F.count(F.lit(1)).alias("pv"))
            .filter(F.col("hour_bucket").isNotNull()))


def referer_domain_views(valid: DataFrame) -> DataFrame:
    """Valid requests per referring site."""
    return (with_referer_domain(valid)
            .groupBy("referer_domain").agg(F.count(F.lit(1)).alias("requests")))


def user_agent_views(valid: DataFrame) -> DataFrame:
    """Valid requests per user-agent text (first two agent tokens)."""
    return valid.groupBy("http_user_agent").agg(F.count(F.lit(1)).alias("requests"))


def distinct_visitors_per_page(allowlisted: DataFrame) -> DataFrame:
    """Hits and exact distinct client addresses per tracked page."""
    return allowlisted.groupBy("request").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("remote_addr").alias("visitors"))


def approx_distinct_visitors_per_page(allowlisted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Hits and HyperLogLog++ estimate of distinct addresses per tracked page.

    Each page keeps a fixed-size sketch whatever its traffic. With the default
    relative standard deviation of 1%, a 5% error is five standard deviations.
    """
    return allowlisted.groupBy("request").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("visitors_estimate"))


def top_clients(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` addresses with most valid requests: rank, remote_addr, requests.

    Counting is a partial aggregation; only the final ``n`` rows are ranked.
    """
    counts = valid.groupBy("remote_addr").agg(F.count(F.lit(1)).alias("requests"))
    return top_n_by_count(counts, "requests", "remote_addr", n)


def status_counts(log: DataFrame) -> DataFrame:
    """Parsed lines per status text, valid or not; short lines are not counted."""
    return (log.filter(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("lines")))
