"""Prepare a text corpus for training, stage by stage.

``STAGES`` lists (name, function) pairs. Each function takes (spark, docs,
tables_dir) and returns a DataFrame, which is written as Parquet and read again
as the next stage's ``docs``. All stages but the last return the columns of the
``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblytics.llm.mixing import in_training_order, mix_sources, word_count
from weblytics.llm.packing import pack_documents
from weblytics.llm.pii import fit_pii_model, redact
from weblytics.llm.reports import word_bpe_tokenizer
from weblytics.llm.scratch import stored, stored_place
from weblytics.llm.simhash import drop_near_duplicates
from weblytics.llm.toxicity import drop_toxic
from weblytics.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    return redact(docs, model=fit_pii_model(docs), length_col="n_chars")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in training order, as often as the mix of sources takes them."""
    whole = docs.select(F.struct("*").alias("doc"), "doc_id", "source", word_count().alias("size"))
    return in_training_order(mix_sources(whole, F.col("size"), [1.0, 2.0, 3.0])).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens in the training order of ``docs``, one row with its ids per piece of a document."""
    return pack_documents(docs, word_bpe_tokenizer(), max_tokens=4096, place=stored_place(), keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
