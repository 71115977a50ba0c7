"""Word-count reports over the ``text_lines`` table (doc_path, line_no, line).

Each stored row is one line of a document; documents stored twice count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblytics.operators import keywords, search
from weblytics.operators import words as wd
from weblytics.session import scratch_path
from weblytics.sinks.text import keyed_lines, number_text, write_lines
from weblytics.sources.tables import read_table

LINE_ID = ["doc_path", "line_no"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def _ws_tokens(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return wd.whitespace_tokens(_lines(spark, tables_dir), keep=keep or [])


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.whitespace_tokens(_lines(spark, tables_dir), keep=LINE_ID)


def space_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.space_tokens(_lines(spark, tables_dir), keep=LINE_ID)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_count(_ws_tokens(spark, tables_dir))


def word_count_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space pieces counted and listed by count, descending."""
    return wd.ranked_by_count(wd.word_count(wd.space_tokens(_lines(spark, tables_dir), keep=[])))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.top_words(wd.word_count(_ws_tokens(spark, tables_dir)), 100)


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.approx_frequent_words(_ws_tokens(spark, tables_dir), support=0.001, error=0.0001)


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.word_count(_ws_tokens(spark, tables_dir, keep=["doc_path"]), by=["doc_path"])


def keyed_text_sink(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Save word counts as ``word<TAB>n`` text (replacing the folder) and read it back."""
    out_path = out_path or scratch_path(spark, "word_counts")
    counts = wd.word_count(_ws_tokens(spark, tables_dir))
    write_lines(keyed_lines(counts, F.col("word"), number_text(F.col("n"))), out_path,
                mode="overwrite")
    return spark.read.text(out_path).select(F.col("value").alias("line"))


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 words that set each document apart from the rest of the corpus."""
    return keywords.document_keywords(keywords.unicode_words(_lines(spark, tables_dir), keep=["doc_path"]), "doc_path", 10)


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring words that belong together, such as names and set phrases."""
    return keywords.word_pairs(_lines(spark, tables_dir))


def title_search_job(spark: SparkSession, tables_dir: str, index_path: str | None = None) -> DataFrame:
    """Index the corpus and list the 10 documents that best match every movie title.

    The index stays under ``index_path``; ``search.search`` reads it again without the corpus.
    """
    index_path = index_path or scratch_path(spark, "word_index")
    search.write_index(keywords.unicode_words(_lines(spark, tables_dir), keep=["doc_path"]), "doc_path", index_path)
    movies = read_table(spark, tables_dir, "movies").select("movie_id", "title")
    return movies.join(search.search(spark, index_path, movies, "title"), "title").select(
        "movie_id", "rank", F.col("doc").alias("doc_path"), "score")
