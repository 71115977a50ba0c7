"""Bounded top-n ranking of counted keys."""

from weblytics.operators.util import top_n_by_count


def test_ties_go_to_the_smaller_key(spark):
    counts = spark.createDataFrame(
        [("b", 5), ("a", 5), ("c", 9), ("d", 1), ("é", 5), ("Z", 5)], "word string, n long")
    got = [tuple(r) for r in top_n_by_count(counts, "n", "word", 4).collect()]
    # Byte order: upper case before lower case, accented letters after ASCII.
    assert got == [(1, "c", 9), (2, "Z", 5), (3, "a", 5), (4, "b", 5)]


def test_fewer_rows_than_n_and_empty_input(spark):
    counts = spark.createDataFrame([("x", 2), ("y", 3)], "word string, n long")
    assert [tuple(r) for r in top_n_by_count(counts, "n", "word", 10).collect()] == [
        (1, "y", 3), (2, "x", 2)]
    empty = counts.filter("n < 0")
    assert top_n_by_count(empty, "n", "word", 10).count() == 0


def test_ranks_are_independent_of_partitioning(spark):
    rows = [(f"k{i:03d}", (i * 37) % 11) for i in range(300)]
    counts = spark.createDataFrame(rows, "word string, n long")
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:25]
    for parts in (1, 7, 32):
        got = top_n_by_count(counts.repartition(parts), "n", "word", 25).collect()
        assert [(r.word, r.n) for r in got] == expected
        assert [r.rank for r in got] == list(range(1, 26))
