"""Keywords, word pairs and word search on small made-up lines, against values computed by hand."""

import math

import pytest

from helpers import duck_rows
from weblytics.operators import search
from weblytics.operators.keywords import document_keywords, unicode_words, word_pairs
from weblytics.plans import text_reports, text_sql


def test_words_are_letters_marks_and_numbers_in_full_lower_case(spark):
    lines = ["it's x_1, İstanbul ΟΔΟΣ Σ!", "étude 𝐀b 3½", "", None, "-- ..."]
    got = unicode_words(spark.createDataFrame([(t,) for t in lines], "line string")).collect()
    assert [r.word for r in got] == ["it", "s", "x", "1", "i̇stanbul", "οδος", "σ", "étude", "𝐀b", "3½"]


def test_keywords_rank_ties_by_word_and_count_repeated_lines(spark):
    lines = [("a", "one Two two common"), ("a", "zeta é common"), ("b", "common one"), ("b", "common one"), ("c", "common"),
             ("d", "..."), ("e", "common " + " ".join(f"w{k:02}" for k in range(12)))]
    words = unicode_words(spark.createDataFrame(lines, "doc string, line string"), keep=["doc"])
    got = {}
    for options in ({}, {"partitions": 4}):  # the second run splits common words between tasks
        got = {}
        for r in document_keywords(words, "doc", **options).orderBy("doc", "rank").collect():
            got.setdefault(r.doc, []).append((r["rank"], r.word, r.n, r.weight))
        once, half = round(math.log(4), 6), round(math.log(2), 6)
        assert got["a"] == [(1, "two", 2, round(2 * math.log(4), 6)), (2, "zeta", 1, once), (3, "é", 1, once),
                            (4, "one", 1, half), (5, "common", 2, 0.0)]
        assert got["b"] == [(1, "one", 2, round(2 * math.log(2), 6)), (2, "common", 2, 0.0)]
        assert got["c"] == [(1, "common", 1, 0.0)] and "d" not in got
        assert [w for _, w, _, _ in got["e"]] == [f"w{k:02}" for k in range(10)]
    assert document_keywords(words.limit(0), "doc").collect() == []


def test_word_pairs_equal_hand_computed_ratios(spark):
    lines = [("New York, new-YORK",), ("new york a b",), ("a",), ("b a b a b a",), (None,)]
    pairs = [("new", "york"), ("york", "new"), ("new", "york"), ("new", "york"), ("york", "a"), ("a", "b"),
             ("b", "a"), ("a", "b"), ("b", "a"), ("a", "b"), ("b", "a")]
    want = {}
    for first, second in set(pairs):
        cells = [(sum((p[0] == first) == x and (p[1] == second) == y for p in pairs), x, y)
                 for x in (True, False) for y in (True, False)]
        expected = [sum((p[0] == first) == x for p in pairs) * sum((p[1] == second) == y for p in pairs) / len(pairs)
                    for _, x, y in cells]
        ratio = 2 * sum(n * math.log(n / e) for (n, _, _), e in zip(cells, expected, strict=True) if n)
        if cells[0][0] > expected[0] and ratio >= 5:
            want[first, second] = (cells[0][0], pytest.approx(ratio))
    got = word_pairs(spark.createDataFrame(lines, "line string"), least_ratio=5, partitions=3).collect()
    assert {(r.first_word, r.second_word): (r.n, r.ratio) for r in got} == want and ("new", "york") in want
    assert word_pairs(spark.createDataFrame([], "line string")).collect() == []


def test_word_pairs_match_sql(spark, sf001):
    rounded = lambda rows: sorted((a, b, n, round(ratio, 5)) for a, b, n, ratio in rows)
    assert rounded(text_reports.word_pairs(spark, sf001).collect()) == rounded(duck_rows(text_sql.WORD_PAIRS, sf001))


def test_a_saved_index_answers_later_searches(spark, tmp_path):
    lines = [("b", "red fish"), ("a", "red fish"), ("c", "blue fish fish"), ("d", "...")]
    index = str(tmp_path / "index")
    search.write_index(unicode_words(spark.createDataFrame(lines, "doc string, line string"), keep=["doc"]), "doc", index)
    titles = spark.createDataFrame([("Red, RED!",), ("Red, RED!",), ("a fish",), ("unknown",), (None,)], "title string")
    got = {}
    for r in search.search(spark, index, titles, "title", n=2).orderBy("title", "rank").collect():
        got.setdefault(r.title, []).append((r["rank"], r.doc, r.score))
    red = round(math.log(1 + 1.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 / (7 / 3))), 6)
    assert got["Red, RED!"] == [(1, "a", red), (2, "b", red)]
    assert [doc for _, doc, _ in got["a fish"]] == ["c", "a"] and set(got) == {"Red, RED!", "a fish"}
