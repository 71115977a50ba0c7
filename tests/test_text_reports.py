"""Word-count reports: DuckDB agreement, tokenizer edge cases and sketch bounds."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_bag, duck_rows, spark_rows
from weblytics.functions.text import space_piece_array, whitespace_token_array
from weblytics.operators import words as wd
from weblytics.plans import text_reports as reports
from weblytics.plans import text_sql as sql

CASES = [
    ("whitespace_tokens", sql.WHITESPACE_TOKENS),
    ("space_tokens", sql.SPACE_TOKENS),
    ("word_count", sql.WORD_COUNT),
    ("word_count_ranked", sql.WORD_COUNT_RANKED),
    ("top_words", sql.TOP_WORDS),
    ("word_count_per_document", sql.WORD_COUNT_PER_DOCUMENT),
    ("keyed_text_sink", sql.KEYED_TEXT_SINK),
    ("document_keywords", sql.DOCUMENT_KEYWORDS),
    ("title_search_job", sql.TITLE_SEARCH_JOB),
]


@pytest.mark.parametrize("name,statement", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, statement):
    df = getattr(reports, name)(spark, sf001)
    assert_same_bag(spark_rows(df), duck_rows(statement, sf001), name)


TOKEN_CASES = [
    ("", [], [""]),
    ("  ", [], []),
    (" a  b  ", ["a", "b"], ["", "a", "", "b"]),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("a\x0bb\fc", ["a\x0bb", "c"], ["a\x0bb\fc"]),
    ("A a a,", ["A", "a", "a,"], ["A", "a", "a,"]),
    ("x y 　z", ["x y", "　z"], ["x y", "　z"]),
    ("emoji \U0001F600 ok", ["emoji", "\U0001F600", "ok"], ["emoji", "\U0001F600", "ok"]),
]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r["i"]: (list(r["ws"]), list(r["sp"])) for r in df.select(
        "i", whitespace_token_array("line").alias("ws"), space_piece_array("line").alias("sp")).collect()}
    for i, (_, ws, sp) in enumerate(TOKEN_CASES):
        assert got[i] == (ws, sp), TOKEN_CASES[i]


def test_ranked_order_is_descending(spark, sf001):
    counts = [r["n"] for r in reports.word_count_ranked(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_word_count_sums_to_token_count(spark, sf001):
    total = reports.word_count(spark, sf001).agg(F.sum("n")).first()[0]
    assert total == reports.whitespace_tokens(spark, sf001).count()


def test_approx_top_words_bounds(spark, sf001):
    exact = {r[0]: r[1] for r in duck_rows(sql.WORD_COUNT, sf001)}
    total = sum(exact.values())
    got = {r["word"]: r["n_estimate"] for r in reports.approx_top_words(spark, sf001).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in got, word
    for word, est in got.items():
        assert exact[word] >= 0.0009 * total
        assert abs(exact[word] - est) <= 0.0001 * total


def test_frequent_words_among_more_words_than_are_tracked(spark):
    # A skewed token stream over many partitions with far more words than the sketch tracks.
    rows = [("w%d" % i,) for i in range(5000)] + [("hot",)] * 3000 + [("warm",)] * 300
    tokens = spark.createDataFrame(rows, "word string").repartition(7)
    got = {r["word"]: r["n_estimate"]
           for r in wd.approx_frequent_words(tokens, support=0.1, error=0.05).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.05 * len(rows)

