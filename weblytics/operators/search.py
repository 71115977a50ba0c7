"""A stored word index of a corpus and ranked search in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblytics.functions.text import unicode_word_array
from weblytics.operators.skew import salted_join
from weblytics.operators.words import word_count
from weblytics.sinks.tables import write_table

SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SCORE_DECIMALS = 6


def write_index(words: DataFrame, doc_col: str, path: str) -> None:
    """Index ``words`` (one row per word of a document) under ``path``, which must not exist yet.

    ``postings`` holds word, doc, n and the weight of the word in the document,
    sorted by word so that a search reads few row groups.
    """
    spark = words.sparkSession
    counts_path = f"{path}/counts"
    write_table(word_count(words.select(F.col(doc_col).alias("doc"), "word"), by=["doc"]), counts_path)
    counts = spark.read.parquet(counts_path)
    lengths = counts.groupBy("doc").agg(F.sum("n").alias("length"))
    corpus = lengths.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length"))  # one row
    sized = counts.join(lengths, "doc").crossJoin(F.broadcast(corpus))
    frequencies = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.ln(1 + (F.col("documents") - F.col("df") + 0.5) / (F.col("df") + 0.5))
    relative = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * relative)
    postings = salted_join(sized, frequencies, ["word"]).select("word", "doc", "n", weight.alias("weight"))
    write_table(postings.repartitionByRange("word", "doc").sortWithinPartitions("word"), f"{path}/postings")


def search(spark: SparkSession, path: str, texts: DataFrame, text_col: str, n: int = 10) -> DataFrame:
    """The ``n`` documents of the index that best match each distinct text: ``text_col``, rank, doc, score.

    A score adds the weights of the text's distinct words that the document
    has. Equal scores go to the smaller document name; texts without a known
    word have no row.
    """
    wanted = texts.select(text_col).distinct().select(
        text_col, F.explode(F.array_distinct(unicode_word_array(text_col))).alias("word"))
    postings = spark.read.parquet(f"{path}/postings").select("word", "doc", "weight")
    scores = salted_join(postings, wanted, ["word"]).groupBy(text_col, "doc").agg(
        F.round(F.sum("weight"), SCORE_DECIMALS).alias("score"))
    best = Window.partitionBy(text_col).orderBy(F.desc("score"), F.asc("doc"))
    return (scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select(text_col, F.col("rank").cast("bigint"), "doc", "score"))
