"""Reports on a few rows, with results worked out by hand."""

from weblytics.operators import ratings, weblog, words


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _line(address, hour, page, status, referer="-", agent="Mozilla/5.0 (X11)"):
    """A made-up access-log line."""
    return (f'{address} - - [18/Sep/2013:{hour}:10:00 +0000] "GET {page} HTTP/1.1" {status} 5 "{referer}" "{agent}"',)


def test_log_reports(spark):
    lines = spark.createDataFrame([
        _line("10.0.0.1", "06", "/about", 200, "http://a.example/x"), _line("10.0.0.1", "06", "/about", 304, "http://a.example/y"),
        _line("10.0.0.2", "07", "/about", 200, agent="curl/8.0 (cli)"), _line("10.0.0.2", "07", "/jobs", 404),
        _line("10.0.0.3", "07", "/other", 200, "http://b.example/"), ("cut short",)], "line string")
    log = weblog.access_log_table(lines, keep=[])
    valid = weblog.valid_requests(log)
    tracked = weblog.allowlisted_requests(valid, ["/about", "/jobs"])
    assert _rows(weblog.hourly_requests(valid)) == [("2013091806", 2), ("2013091807", 2)]
    assert _rows(weblog.status_counts(log)) == [("200", 3), ("304", 1), ("404", 1)]
    assert _rows(weblog.distinct_visitors_per_page(tracked)) == [("/about", 3, 2)]
    assert sorted(r.requests for r in weblog.referer_domain_views(valid).collect()) == [1, 1, 2]
    assert sorted(r.requests for r in weblog.user_agent_views(valid).collect()) == [1, 3]


def test_words_are_counted_per_document(spark):
    lines = spark.createDataFrame([("a", "x y x"), ("b", "x"), ("a", "y\tx"), ("b", " ")], "doc_path string, line string")
    tokens = words.whitespace_tokens(lines, keep=["doc_path"])
    assert _rows(words.word_count(tokens, by=["doc_path"])) == [("a", "x", 3), ("a", "y", 2), ("b", "x", 1)]


def test_movie_summary_keeps_movies_without_ratings(spark):
    events = spark.createDataFrame([(1, 5, 2.0), (1, 5, 4.0), (2, 5, 3.0)], "user_id long, item_id long, pref double")
    movies = spark.createDataFrame([(5, "Five"), (6, "Six")], "movie_id long, title string")
    assert _rows(ratings.movie_rating_summary(events, movies)) == [(5, "Five", 3, 2, 3.0), (6, "Six", 0, 0, None)]
