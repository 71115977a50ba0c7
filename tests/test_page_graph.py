"""Links, importance and paths of pages against plain computations; small tables are made up."""

import datetime as dt
import itertools
import random

import numpy as np

from helpers import assert_same_bag, duck_rows, spark_rows
from weblytics.operators import page_graph
from weblytics.plans import weblog_reports, weblog_sql

HITS = "remote_addr string, event_time timestamp_ntz, line_no long, request string"


def _hits(spark, trails):
    """Hits of clients on pages, one letter each, 20 minutes apart."""
    start = dt.datetime(2026, 3, 2)
    rows = [(client, start + dt.timedelta(minutes=20 * k), k, page)
            for client, trail in trails.items() for k, page in enumerate(trail)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, HITS)


def _solved(pages, links):
    place = {page: k for k, page in enumerate(pages)}
    moves = np.zeros((len(pages), len(pages)))
    for source, target, n in links:
        moves[place[target], place[source]] = n
    out = moves.sum(axis=0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(pages))
    return np.linalg.solve(np.eye(len(pages)) - 0.85 * moves, np.full(len(pages), 0.15 / len(pages)))


def test_importance_solves_the_equations(spark):
    links = page_graph.page_links(_hits(spark, {"x": "abbacad", "y": "ba", "z": "d", "w": "aaab" * 5}), ["line_no"])
    found = {tuple(r) for r in links.collect()}
    assert found == {("a", "b", 6), ("b", "a", 6), ("a", "c", 1), ("c", "a", 1), ("a", "d", 1)}
    pages = spark.createDataFrame([(p,) for p in "abcde"], "path string")
    got = sorted(map(tuple, page_graph.page_importance(pages, links).collect()))
    assert [(p, n) for p, n, _ in got] == [("a", 7), ("b", 6), ("c", 1), ("d", 1), ("e", 0)]
    assert np.allclose([v for _, _, v in got], _solved("abcde", found), atol=1e-9)
    alone = page_graph.page_importance(pages.limit(0), links.limit(0))
    assert alone.columns == ["path", "links_in", "importance"] and alone.collect() == []


def test_importance_of_the_site(spark, sf001):
    hits = weblog_reports._page_hits(spark, sf001)
    links = duck_rows(weblog_sql.PAGE_LINKS, sf001)
    assert_same_bag(spark_rows(page_graph.page_links(hits, weblog_reports.ID_COLS)), links, "links")
    got = weblog_reports.page_importance(spark, sf001).collect()
    assert np.allclose([r.importance for r in got], _solved([r.path for r in got], links), atol=1e-9)


def _follows(trail, pattern):
    rest = iter(trail)
    return all(page in rest for page in pattern)


def test_paths_equal_all_subsequences(spark):
    draw = random.Random(3)
    trails = {f"c{k}": "".join(draw.choices("abcd", [4, 3, 2, 1], k=draw.randrange(1, 7))) for k in range(12)}
    trails["crawler"] = "dabca" * 4
    merged = {c: "".join(page for page, _ in itertools.groupby(t)) for c, t in trails.items()}
    want = set()
    for size in range(2, 21):
        found = {(p, sum(_follows(t, p) for t in merged.values())) for p in
                 {"".join(s) for t in merged.values() if len(t) <= 6 for s in itertools.combinations(t, size)}}
        want |= {(p, n) for p, n in found if n >= 4}
    got = page_graph.visit_paths(_hits(spark, trails), ["line_no"], least_clients=2, least_share=0.25)  # 3.25 of 13
    assert {("".join(r.pages), r.clients) for r in got.collect()} == want and want
    assert page_graph.visit_paths(_hits(spark, {"x": "ab"}), ["line_no"]).collect() == []
