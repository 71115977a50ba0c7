"""Queries over a folder of tables: each applies one operator to its whole table.

Every function takes (spark, tables_dir) and returns one row per document,
page, vector or search hit.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblytics.llm import pii, quality_rules, simhash
from weblytics.llm.embedding_dedup import embedding_groups
from weblytics.llm.lattice_lm import lattice_scores
from weblytics.llm.main_text import extract_main_text, fit_page_model
from weblytics.llm.mixing import mix_sources, with_places, word_count
from weblytics.llm.nearest import nearest_vectors
from weblytics.llm.packing import pack_documents
from weblytics.llm.scratch import stored
from weblytics.llm.toxicity import toxicity_scores
from weblytics.llm.url_filter import canonical_url, judge_urls
from weblytics.llm.whitening import common_length, finite, fit_whitening, moments
from weblytics.sources.tables import read_table


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint, component_id."""
    return simhash.simhash_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels: doc_id, held_out, score, predicted."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scores = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"),
                             learn_from=fold != 0)
    return scores.select("doc_id", (fold == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts and digest of the fixed patterns' spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = pii.pii_spans(docs, model=pii.fit_pii_model(docs))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    in_order = F.array_sort(F.transform(F.concat("fixed", "added"), lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"]).alias("place"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(F.col("fixed")), 256).alias("base_sha256"),
                        joined(in_order).alias("spans"), F.size("added").alias("n_added"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents by source weights 1, 2 and 3: doc_id, size, source_size, target, taken."""
    docs = stored(read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count().alias("size")),
                  "document-sizes")
    mixed = with_places(mix_sources(docs, F.col("size"), [1.0, 2.0, 3.0]))
    return mixed.select("doc_id", "size", F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"),
                        (F.col("size") * F.size("mix_places")).alias("taken"), "mix_positions", "mix_places")


def word_bpe_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The definition of the tokenizer that sequences are packed for, from a folder or TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens, one row per piece of a document.

    ``tokenizer_dir`` holds the tokenizer's file; the default is TOKENIZER_DIR.
    """
    return pack_documents(read_table(spark, tables_dir, "documents"), word_bpe_tokenizer(tokenizer_dir), max_tokens=4096)


URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page again: page_id, host, path, rule, verdict.

    Where no rule fits, addresses that came back under more than one page are
    blocked as crawler traps.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    repeated = (pages.select(canonical_url(F.col("url")).alias("canonical")).groupBy("canonical").count()
                .filter("count > 1").select("canonical"))
    return judge_urls(pages, repeated, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one: query_id, rank, vec_id, score."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within a label: vec_id, n_links, component_id, kept."""
    return embedding_groups(read_table(spark, tables_dir, "embeddings"), least_cosine=0.98)


def text_probabilities(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them, with word-frequency figures.

    ``tokenizer_dir`` holds the vocabulary's file; the default is TOKENIZER_DIR.
    """
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    scores = lattice_scores(read_table(spark, tables_dir, "documents"), model, fold != 0)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages: page_id, url, text, n_chars."""
    pages = read_table(spark, tables_dir, "pages")
    texts = extract_main_text(pages.select("page_id", "url", "html"), fit_page_model(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are worth keeping, by the default threshold table, with the counts behind it.

    ``base_failed`` marks texts that are short or mostly repeated; ``broken_rules``
    names every rule that a document breaks.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    broken = quality_rules.broken_rules(F.col("measures"))
    return (quality_rules.with_measures(docs).select("doc_id", *(f"measures.{c}" for c in counts), broken.alias("broken_rules"))
            .select("doc_id", *counts, failed.alias("base_failed"),
                    (~failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """All embeddings on their first principal axes, each scaled to unit variance; one row per vector and axis.

    Components are first turned into whole steps of 1/1024, so that ``deviation``,
    the squared distance from the mean times the squared number of vectors, is
    exact; it is null where it does not fit a long. Vectors that are null or hold
    null or non-finite entries are left out, and so are those of another length
    than most have. ``identity_error`` is measured on the whitened rows.
    """
    table = read_table(spark, tables_dir, "embeddings")
    steps = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 1024) + 100_000).cast("double"))
    vectors = table.filter(finite(F.col("embedding"))).select("vec_id", steps.alias("x"))
    vectors = vectors.filter(F.size("x") == common_length(vectors, "x"))
    model = fit_whitening(vectors, "x", components)
    n, axes = model.moments.count, len(model.variances)
    sums = F.array(*(F.lit(int(s)) for s in model.moments.sums)).cast("array<bigint>")
    apart = F.zip_with("x", sums, lambda x, s: (n * x.cast("bigint") - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    whitened = stored(vectors.select("vec_id", deviation.try_cast("bigint").alias("deviation"),
                                     model.apply(F.col("x")).alias("whitened")), "whitened-vectors")
    error = np.abs(moments(whitened, "whitened", axes).covariance - np.eye(axes)).max(initial=0.0)
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(float(error)).alias("identity_error"))
