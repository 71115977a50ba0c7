"""Tokenizing and counting words.

Tokenizers are generator expressions (``posexplode``) inside the scan stage;
counts are partial aggregations, so even Zipf-heavy words are summed map-side
before the shuffle and no task sees all occurrences of one word.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.functions.text import space_piece_array, whitespace_token_array
from weblytics.operators.util import top_n_by_count


def _explode_tokens(lines: DataFrame, tokens, keep: list[str]) -> DataFrame:
    return (lines.select(*keep, F.posexplode(tokens).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("bigint")))


def whitespace_tokens(lines: DataFrame, line_col: str = "line",
                      keep: list[str] | None = None) -> DataFrame:
    """One row per white-space token: ``keep`` columns, pos (0-based), word."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    return _explode_tokens(lines, whitespace_token_array(F.col(line_col)), keep)


def space_tokens(lines: DataFrame, line_col: str = "line",
                 keep: list[str] | None = None) -> DataFrame:
    """One row per single-space piece (empty pieces kept): ``keep``, pos, word."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    return _explode_tokens(lines, space_piece_array(F.col(line_col)), keep)


def word_count(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Occurrences per word (and per ``by`` columns): ``*by, word, n``."""
    by = by or []
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def ranked_by_count(counts: DataFrame) -> DataFrame:
    """All words from most to least frequent (ties by word, byte order)."""
    return counts.orderBy(F.desc("n"), F.asc("word"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words ranked 1..n; ties by word ascending.

    Only ``n`` rows per partition move (see ``top_n_by_count``).
    """
    return top_n_by_count(counts, "n", "word", n)


def approx_frequent_words(tokens: DataFrame, support: float = 0.001,
                          error: float = 0.0001) -> DataFrame:
    """Words occurring in at least ``support`` of all tokens, with estimates.

    Spark's frequent-items sketch counts in bounded memory: with m tracked
    items an estimate is at most 3.5 / m of all N tokens above the exact count
    and never below it. So every word with ``support * N`` occurrences is
    reported, and none with fewer than ``(support - error) * N``.
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    tracked = math.ceil(3.5 / error)
    at_most = min(math.ceil(1 / (support - error)), tracked)  # so many words can reach the support
    found = tokens.agg(F.call_function("approx_top_k", F.col("word"), F.lit(at_most), F.lit(tracked)).alias("top"),
                       F.count(F.lit(1)).alias("total"))
    return (found.select("total", F.inline("top"))
            .filter(F.col("count") >= support * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").alias("n_estimate")))
