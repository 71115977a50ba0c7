"""Small hand-made cases: wall-clock hours, file order, folder guards, empty stream tables, saved scores."""

import pytest
from pyspark.sql import functions as F

from weblytics.functions import logfields
from weblytics.streaming import reports as streams


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this hour does not exist in New York
        row = spark.range(1).select(F.to_timestamp_ntz(F.lit("2026-03-08 02:30:00")).alias("ts")).select(
            logfields.hour_bucket(F.col("ts")), logfields.time_label(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026030802", "2026.03.08:02:30:00")


def test_stream_tables_are_empty_before_the_first_result(spark, tmp_path):
    readers = [streams.read_page_views, streams.read_hourly_page_views, streams.read_word_count,
               streams.read_preferences, streams.read_cooccurrence]
    for reader in readers:
        assert reader(spark, str(tmp_path / "none")).collect() == []
