"""Words that set a document apart from the rest of a corpus, and words that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblytics.functions.text import unicode_word_array
from weblytics.operators.skew import salted_join
from weblytics.operators.words import word_count
from weblytics.session import scratch_path
from weblytics.sinks.tables import write_and_reload

WEIGHT_DECIMALS = 6


def unicode_words(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per word (letters, marks and numbers, in lower case): ``keep`` columns, word."""
    keep = [c for c in lines.columns if c != line_col] if keep is None else keep
    return lines.select(*keep, F.explode(unicode_word_array(line_col)).alias("word"))


def document_keywords(words: DataFrame, doc_col: str, n: int = 10, **skew) -> DataFrame:
    """Per document the ``n`` words of highest weight: ``doc_col``, rank, word, n, weight.

    A word's weight is its number of occurrences in the document times the
    logarithm of all documents over those with the word, rounded to six
    decimals; equal weights go to the smaller word. Counts per document are
    stored once: document frequencies and the number of documents come from
    them. Very common words meet their frequency in several tasks.
    """
    spark = words.sparkSession
    counts = write_and_reload(spark, word_count(words.select(doc_col, "word"), by=[doc_col]),
                              scratch_path(spark, "document_words"))
    documents = counts.select(doc_col).distinct().count()
    frequencies = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    weight = F.round(F.col("n") * F.ln(F.lit(float(documents)) / F.col("_df")), WEIGHT_DECIMALS)
    best = Window.partitionBy(doc_col).orderBy(F.desc("weight"), F.asc("word"))
    return (salted_join(counts, frequencies, ["word"], **skew).withColumn("weight", weight)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select(doc_col, F.col("rank").cast("bigint"), "word", "n", "weight"))


def word_pairs(lines: DataFrame, line_col: str = "line", least_ratio: float = 10.83, **skew) -> DataFrame:
    """Neighbouring words that meet far more often than by chance: first_word, second_word, n, ratio.

    ``ratio`` is the likelihood ratio of the pair's two-by-two table of counts;
    10.83 leaves one pair in a thousand that only chance brought together. Pairs
    do not span lines. The pairs of very common words meet their totals in
    several tasks.
    """
    spark = lines.sparkSession
    words = lines.select(unicode_word_array(line_col).alias("words")).filter(F.size("words") > 1)
    neighbours = F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda k: F.struct(
        F.get("words", k).alias("first_word"), F.get("words", k + 1).alias("second_word")))
    pairs = write_and_reload(spark, words.select(F.inline(neighbours)).groupBy("first_word", "second_word")
                             .agg(F.count(F.lit(1)).alias("n")), scratch_path(spark, "word_pairs"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    counted = pairs
    for word, count in (("first_word", "f"), ("second_word", "s")):
        counted = salted_join(counted, pairs.groupBy(word).agg(F.sum("n").alias(count)), [word], **skew)
    n, f, s, every = F.col("n"), F.col("f").cast("double"), F.col("s").cast("double"), F.lit(float(total))
    surplus = n - f * s / every  # all four counts differ from chance by this much, up or down

    def term(count: Column, expected: Column, difference: Column) -> Column:
        return F.when(count > 0, count * F.log1p(difference / expected)).otherwise(0.0)

    ratio = 2 * (term(n, f * s / every, surplus) + term(f - n, f * (every - s) / every, -surplus)
                 + term(s - n, (every - f) * s / every, -surplus)
                 + term(every - f - s + n, (every - f) * (every - s) / every, surplus))
    return (counted.filter(surplus > 0).withColumn("ratio", ratio).filter(F.col("ratio") >= least_ratio)
            .select("first_word", "second_word", "n", "ratio"))
