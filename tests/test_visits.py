"""Visits against a plain loop over sorted requests; all rows are made up."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import functions as F

from weblytics.operators.visits import client_visits

START = dt.datetime(2026, 3, 8, 0, 0)
SCHEMA = "remote_addr string, event_time timestamp_ntz, file string, line_no long, request string, referer_domain string"


def _plain_visits(rows):
    visits, last = [], {}
    for client, time, file, line, request, referer in sorted(
            (r for r in rows if r[1] is not None), key=lambda r: (r[0], r[1], r[2].encode(), r[3])):
        if client not in last or time - last[client][2] > dt.timedelta(minutes=30):
            last[client] = [client, time, time, 0, request, request, referer]
            visits.append(last[client])
        last[client][2], last[client][5] = time, request
        last[client][3] += 1
    return sorted(map(tuple, visits))


def test_visits_equal_a_plain_loop(spark):
    draw = random.Random(1)
    minutes = [0, 30, 60, 61, 91, 122]  # gaps of exactly 30 minutes do not split
    rows = [("edge", START + dt.timedelta(minutes=m), "b", k, f"/{k}", "-") for k, m in enumerate(minutes)]
    for k in range(3000):  # a crawler without pauses, and visitors; files hold late lines
        client = "crawler" if k % 3 else f"10.0.0.{draw.randrange(40)}"
        time = START + dt.timedelta(seconds=draw.randrange(3 * 86_400))
        rows.append((client, time, draw.choice("abB"), k, f"/p{draw.randrange(9)}", draw.choice(["x.org", '"-"'])))
    rows += rows[:50] + [("nobody", None, "a", 1, "/", "-")]
    draw.shuffle(rows)
    got = client_visits(spark.createDataFrame(rows, SCHEMA), ["file", "line_no"])
    assert sorted(map(tuple, got.collect())) == _plain_visits(rows)
    assert sum(r.requests for r in got.collect()) == len(rows) - 1


def test_hours_that_a_clock_change_skips_still_count(spark):
    rows = [("a", START + dt.timedelta(minutes=m), "f", m, f"/{m}", "-") for m in (119, 140, 175)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = client_visits(spark.createDataFrame(rows, SCHEMA), ["line_no"]).select(
            F.col("start_time").cast("string"), "requests").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, got)) == [("2026-03-08 01:59:00", 2), ("2026-03-08 02:55:00", 1)]


def _line(addr, time, path, status=200, referer="-"):
    return f'{addr} - - [08/Mar/2026:{time} +0000] "GET {path} HTTP/1.1" {status} 5 "{referer}" "Agent x"'
