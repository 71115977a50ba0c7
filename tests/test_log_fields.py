"""Log-line parsing rules on hand-written lines (made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from weblytics.functions import logfields as lf
from weblytics.operators import weblog as wl

BASE = '10.0.0.1 - bob [18/Sep/2013:06:49:57 +0800] "GET /about HTTP/1.1" 200 5 "-" "curl/8.0"'

# (line, valid, counted as a tracked page view, malformed reason)
CASES = [
    (BASE, True, True, None),
    (BASE.replace(" 200 ", " 399 "), True, True, None),
    (BASE.replace(" 200 ", " 301 "), True, True, None),
    (BASE.replace(" 200 ", " 400 "), False, False, None),
    (BASE.replace(" 200 ", " - "), False, False, "bad_status"),
    (BASE.replace(" 200 ", " 99999999999 "), False, False, "bad_status"),
    (BASE.replace("/about ", "/about/ "), True, False, None),
    (BASE.replace("/about ", "/about?x=1 "), True, False, None),
    (BASE.replace(' "curl/8.0"', " "), False, False, "short"),
    (BASE.replace(" [", "  ["), False, False, "no_time"),
    ("", False, False, "short"),
    ("     ", False, False, "short"),
]


def test_validity_page_match_and_reasons(spark):
    lines = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, line string")
    log = {r["i"]: r for r in wl.access_log_table(lines).collect()}
    tracked = {r["i"] for r in wl.allowlisted_requests(
        wl.valid_requests(wl.access_log_table(lines)), ["/about"]).collect()}
    reasons = {r["i"]: r["reason"] for r in wl.malformed_log_lines(lines).collect()}
    for i, (_, valid, counted, reason) in enumerate(CASES):
        assert log[i]["valid"] is valid, CASES[i][0]
        assert (i in tracked) is counted, CASES[i][0]
        assert reasons.get(i) == reason, CASES[i][0]


def test_fields_of_the_sample_line(spark):
    line = ('222.68.172.190 - - [18/Sep/2013:06:49:57 +0000] "GET /images/my.jpg HTTP/1.1" 200 19939 '
            '"http://www.angularjs.cn/A00n" "Mozilla/5.0 (Windows NT 6.1) AppleWebKit/537.36"')
    row = wl.with_referer_domain(wl.with_hour_bucket(wl.with_event_time(wl.access_log_table(
        spark.createDataFrame([(line,)], "line string"))))).first()
    assert (row["remote_addr"], row["remote_user"], row["time_local"], row["request"], row["status"],
            row["body_bytes_sent"], row["http_referer"], row["http_user_agent"]) == (
        "222.68.172.190", "-", "18/Sep/2013:06:49:57", "/images/my.jpg", "200", "19939",
        '"http://www.angularjs.cn/A00n"', '"Mozilla/5.0 (Windows')
    assert row["valid"] is True
    assert row["time_label"] == "2013.09.18:06:49:57"
    assert row["hour_bucket"] == "2013091806"
    assert row["referer_domain"] == "www.angularjs.cn"


def test_referer_domain_rule(spark):
    cases = [('"-"', '"-"'), ('"a.cn/"', '"a.cn/"'), ('"https://a.b:8080/x"', "a.b:8080"),
             ('"http://h.com?q=1"', "h.com?q=1"), ('"/local/path"', "/local/path"),
             ('"ftp://h.com/x"', "ftp:"), ('"HTTP://h.com/x"', "HTTP:"), (None, None)]
    df = spark.createDataFrame([(r,) for r, _ in cases], "r string")
    got = [row[0] for row in df.select(lf.referer_domain("r")).collect()]
    assert got == [want for _, want in cases]


def test_event_time_is_strict_and_ignores_the_zone(spark):
    cases = [("18/Sep/2013:06:49:57", dt.datetime(2013, 9, 18, 6, 49, 57)),
             ("18/SEP/2013:06:49:57", dt.datetime(2013, 9, 18, 6, 49, 57)),
             ("29/feb/2024:23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
             ("31/Sep/2013:06:49:57", None), ("29/Feb/2023:00:00:00", None),
             ("8/Sep/2013:06:49:57", None), ("18/Sept/2013:06:49:57", None),
             ("2013-09-18T06:49:57", None), ("18/Sep/2013:06:49:57x", None),
             ("18/Sep/2013:24:00:00", None), ("18/Sep/2013:06:49:60", None), (None, None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [row[0] for row in df.select(lf.event_time(F.col("t"))).collect()]
    assert got == [want for _, want in cases]
