"""Streaming reports: incremental results equal the batch results, across restarts."""

import tempfile

from pyspark.sql import functions as F
from weblytics.operators import weblog as wl
from weblytics.streaming import changelog
from weblytics.streaming import reports as streams

ONCE = {"availableNow": True}


def _events(spark, rows):
    return spark.createDataFrame(rows, "rating_id long, user_id long, item_id long")


# Made-up access-log lines for the test.
LINES = [
    '10.0.0.1 - - [18/Sep/2013:06:49:57 +0800] "GET /about HTTP/1.1" 200 5 "-" "curl/8.0"',
    '10.0.0.2 - - [18/Sep/2013:07:10:00 +0000] "GET /about HTTP/1.1" 302 5 "-" "Mozilla/5.0 (X11)"',
    '10.0.0.3 - - [18/Sep/2013:07:11:00 +0000] "GET /about/ HTTP/1.1" 200 5 "-" "curl/8.0"',
    '10.0.0.4 - - [18/Sep/2013:05:00:00 +0000] "GET /jobs HTTP/1.1" 200 5 "-" "curl/8.0"',
    '10.0.0.5 - - [18/Sep/2013:08:00:00 +0000] "GET /about HTTP/1.1" 404 5 "-" "curl/8.0"',
    'truncated line',
    '',
]


def test_page_view_stream_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="pv-stream-")
    src, table, ckpt = f"{root}/src", f"{root}/table", f"{root}/ckpt"
    pages = ["/about", "/jobs"]
    arrivals = [LINES[:3], LINES[3:], LINES[:2]]  # the last file repeats two lines
    for i, lines in enumerate(arrivals):
        spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1) \
            .write.mode("append").text(f"{src}/part{i}")
        streams.start_page_views(spark, src, table, ckpt, pages, trigger=ONCE).awaitTermination()
        streams.start_hourly_page_views(spark, src, table + "_h", ckpt + "_h", pages,
                                        trigger=ONCE).awaitTermination()
    got = {r["request"]: r["pv"] for r in streams.read_page_views(spark, table).collect()}
    assert got == {"/about": 4, "/jobs": 1}
    all_lines = spark.createDataFrame([(x,) for a in arrivals for x in a], "line string")
    batch = wl.hourly_page_views(wl.allowlisted_requests(
        wl.valid_requests(wl.access_log_table(all_lines, keep=[])), pages))
    hourly = streams.read_hourly_page_views(spark, table + "_h")
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, batch.collect()))


def test_preference_upserts_keep_the_latest(spark):
    root = tempfile.mkdtemp(prefix="prefs-stream-")
    src, table, ckpt = f"{root}/src", f"{root}/table", f"{root}/ckpt"
    schema = "rating_id long, user_id long, movie_id long, pref double, rated_at timestamp_ntz"
    arrivals = [
        [(1, 7, 10, 3.0, "2026-03-02 10:00:00"), (2, 7, 11, 4.0, "2026-03-02 10:00:00")],
        # A late event (older time) and a null pref must not replace newer values.
        [(3, 7, 10, 1.0, "2026-03-01 09:00:00"), (4, 7, 11, None, "2026-03-03 00:00:00"),
         (5, 7, 10, 5.0, "2026-03-02 10:00:00")],
        # The first batch again: merging the same events changes nothing.
        [(1, 7, 10, 3.0, "2026-03-02 10:00:00"), (2, 7, 11, 4.0, "2026-03-02 10:00:00")],
    ]
    for i, rows in enumerate(arrivals):
        df = spark.createDataFrame(rows, "rating_id long, user_id long, movie_id long, pref double, t string")
        df.select("rating_id", "user_id", "movie_id", "pref",
                  F.to_timestamp_ntz("t").alias("rated_at")).write.mode("append").parquet(src)
        streams.start_preference_upserts(spark, src, schema, table, ckpt, trigger=ONCE).awaitTermination()
    got = {(r["movie_id"]): (r["pref"], r["rating_id"]) for r in streams.read_preferences(spark, table).collect()}
    assert got == {10: (5.0, 5), 11: (4.0, 2)}


def test_keyed_tables_are_folded_into_bases(spark, tmp_path):
    """Sums and latest rows stay right when batches are folded, repeated, or a fold is cut short."""
    cells, prefs = str(tmp_path / "cells"), str(tmp_path / "prefs")
    total, latest = {}, {}
    for batch in [0, 1, 2, 3, 3, 4]:  # batch 3 runs twice, as after a failure
        rows = [(k, batch, 1 + batch) for k in range(batch % 3, 4)]
        streams.COOCCURRENCE_CELLS.merge(spark.createDataFrame([(a, 0, n) for a, _, n in rows], "item_a long, item_b long, n long"),
                                         cells, batch, fold_every=2)
        day = (batch * 3) % 5  # not in order of arrival
        events = spark.createDataFrame([(1, k, float(b), f"2026-03-0{day + 1} 10:00:00", b) for k, b, _ in rows],
                                       "user_id long, movie_id long, pref double, t string, rating_id long")
        streams.PREFERENCES.merge(events.withColumn("rated_at", F.to_timestamp_ntz("t")).drop("t"), prefs, batch, fold_every=2)
        for k, b, n in rows:
            total[k, b] = n
            latest[k] = max(latest.get(k, (-1, -1)), (day, b))
    (tmp_path / "cells" / "_bases" / "4-cut-short").mkdir()
    expected = {k: sum(n for (key, _), n in total.items() if key == k) for k in range(4)}
    assert {r.item_a: r.n for r in streams.COOCCURRENCE_CELLS.read(spark, cells).collect()} == expected
    assert {r.movie_id: r.rating_id for r in streams.PREFERENCES.read(spark, prefs).collect()} == {
        k: b for k, (_, b) in latest.items()}
    log = changelog.read_log(spark, cells, streams.COOCCURRENCE_CELLS.schema)
    assert {r.batch_id for r in log.select("batch_id").distinct().collect()} == {3, 4}


def test_visits_join_when_late_lines_arrive(spark, tmp_path):
    line = '{} - - [08/Mar/2026:{} +0000] "GET {} HTTP/1.1" 200 5 "-" "Agent x"'  # made up
    arrivals = [[("1.1.1.1", "10:00:00", "/a"), ("1.1.1.1", "10:50:00", "/c"), ("2.2.2.2", "09:00:00", "/x")],
                [("1.1.1.1", "10:25:00", "/b"), ("1.1.1.1", "12:00:00", "/d")], [("1.1.1.1", "09:59:00", "/first")]]
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    counts = []
    for k, rows in enumerate(arrivals):
        (tmp_path / "src" / f"web{k}").mkdir(parents=True)
        (tmp_path / "src" / f"web{k}" / "a.log").write_text("\n".join(line.format(*r) for r in rows) + "\ncut off\n")
        streams.start_visits(spark, src, table, ckpt, trigger=ONCE).awaitTermination()
        counts.append(streams.read_visits(spark, table).count())
    assert counts == [3, 3, 3]
    got = {(r.remote_addr, r.entry_request, r.exit_request, r.requests) for r in streams.read_visits(spark, table).collect()}
    assert got == {("1.1.1.1", "/first", "/c", 4), ("1.1.1.1", "/d", "/d", 1), ("2.2.2.2", "/x", "/x", 1)}
