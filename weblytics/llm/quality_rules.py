"""Judge texts by a table of thresholds over length, symbol, stop-word and line ratios.

``measures`` states what is measured, ``DEFAULT_RULES`` within which bounds a
text is kept. Both are compiled into plain column expressions over one row, so
judging a table takes one scan, without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8  # words in a repeated passage

# Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "with", "as", "on", "are", "it", "at", "from", "by",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "im", "sich", "für", "auf", "ein", "eine", "nicht", "dem",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "en", "est", "que", "dans", "pour", "qui", "par", "sur", "au",
    "el", "los", "las", "y", "del", "se", "por", "con", "para", "su", "al", "lo", "una", "no",
]


class Rule(NamedTuple):
    """A text passes if ``least <= measure <= most``; either bound may be None."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = [
    Rule("too few words", "n_words", least=20),
    Rule("repeated passages", "repeated_words", most=0.3),
    Rule("word length", "word_length", least=2, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("exclamation marks", "exclamations_per_word", most=0.1),
    Rule("few stop words", "stop_words", least=0.05),
    Rule("repeated lines", "repeated_lines", most=0.5),
]


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def _window(words: Column, first: Column) -> list[Column]:
    return [F.get(words, first + k) for k in range(WINDOW_WORDS)]


def _each_window(words: Column, value) -> Column:
    """``value(first)`` for the first place of every window of words; empty for short texts."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), value))


def with_measures(docs: DataFrame, text_col: str = "text", into: str = "measures") -> DataFrame:
    """``docs`` with a struct of counts and ratios of every whole text; a null text counts as empty.

    Counts: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside windows of eight words that occur at least
    twice in the text, the first occurrence included). Ratios are 0 for texts
    without words or lines. An existing column ``into`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != into]
    # Everything travels in one struct, so that no column name can clash with those made here.
    split = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).select(
        "row", "text", F.regexp_extract_all("text", F.lit(WORD), 0).alias("words"),
        F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD)).alias("lines"))
    words = F.col("words")
    hashed = split.withColumn("hashes", _each_window(words, lambda i: F.xxhash64(*_window(words, i))))
    # Unequal hashes prove that nothing repeats. Only other texts sort their windows, by hash and then by the words.
    sorted_windows = F.sort_array(_each_window(words, lambda i: F.struct(
        F.get("hashes", i).alias("hash"), F.array(*_window(words, i)).alias("words"), i.alias("first"))))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    windows = F.col("windows")
    same = lambda w, other: F.coalesce((w["hash"] == other["hash"]) & (w["words"] == other["words"]), F.lit(False))
    twice = F.sort_array(F.transform(
        F.filter(windows, lambda w, k: same(w, F.get(windows, k - 1)) | same(w, F.get(windows, k + 1))), lambda w: w["first"]))
    starts = F.col("starts")
    # A window adds its words up to the start of the next repeated one.
    covered = F.aggregate(F.transform(starts, lambda first, k: F.least(
        F.coalesce(F.get(starts, k + 1) - first, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))), F.lit(0), lambda a, b: a + b)
    counted = (hashed.withColumn("windows", F.when(repeats, sorted_windows)).withColumn("starts", twice)
               .select("row", F.size("lines").alias("n_lines"), F.struct(
                   F.size(words).cast("long").alias("n_words"),
                   F.length(_without(F.col("text"), " \t\n\u000b\f\r")).cast("long").alias("word_chars"),
                   _occurrences(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words")).alias("n"),
                   _occurrences(F.col("text"), "!").alias("n_exclamations"),
                   F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words")))
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    n_words = F.col("n.n_words")
    return counted.select("row.*", F.struct(
        "n.*", ratio(F.col("n.word_chars"), n_words).alias("word_length"),
        ratio(F.col("n.n_symbols"), n_words).alias("symbols_per_word"),
        ratio(F.col("n_exclamations"), n_words).alias("exclamations_per_word"),
        ratio(F.col("n_stop_words"), n_words).alias("stop_words"),
        ratio(F.col("n.n_dup_lines"), F.col("n_lines")).alias("repeated_lines"),
        ratio(F.col("n.n_repeat_words"), n_words).alias("repeated_words")).alias(into))


def broken_rules(measures: Column, rules: Iterable[Rule] = DEFAULT_RULES) -> Column:
    """The names of the ``rules`` that a text breaks, in their order; empty for texts to keep."""
    def outside(rule: Rule) -> Column:
        value = measures[rule.measure]
        low = F.lit(False) if rule.least is None else value < rule.least
        return low if rule.most is None else low | (value > rule.most)

    return F.array_compact(F.array(F.lit(None).cast("string"), *(F.when(outside(r), F.lit(r.name)) for r in rules)))
