"""Toxicity scores from the nearest labelled documents by TF-IDF cosine.

1. Every word of a text counts, by its first five and its first seven
   characters, so that inflected forms meet. These terms are hashed to a fixed
   number of features, which bounds all tables over terms.
2. Document frequencies come from all documents, as partial sums of the tasks. A
   feature's weight is its inverse document frequency times its relevance: how
   much more often labelled toxic documents hold it than clean ones.
3. A bounded sample of labelled documents is kept as an inverted index in
   blocks, with the largest weight of every feature in every block. A search
   adds up these maxima, visits the most promising blocks first and stops when no
   other block can hold a nearer example, so its result is the exact top k.
4. The votes of the neighbours, weighted by their cosine and smoothed by the
   overall rate, are calibrated on labelled documents outside the index; the
   neighbours are the evidence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.llm.row_keys import match_rows, text_key

BEGINNINGS = (5, 7)
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-"
FEATURES = 1 << 20
BLOCK = 1024
FREQUENT = 0.04  # share of the examples from which on a feature's weights are stored for all of them
_MEMO_WORDS = 150_000  # some 40 MB for each Python worker


class TermCounter:
    """Counts the features of texts; remembers the features of words it has seen."""

    def __init__(self) -> None:
        self._known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct features of a text and how many of its words carry each; none for null or empty texts."""
        counts: dict[int, int] = {}
        known = self._known
        for word, n in Counter((text or "").lower().split()).items():
            features = known.get(word)
            if features is None:
                if len(known) >= _MEMO_WORDS:
                    known.clear()
                features = known[word] = word_features(word)
            for feature in features:
                counts[feature] = counts.get(feature, 0) + n
        return np.fromiter(counts, np.int32, len(counts)), np.fromiter(counts.values(), np.float64, len(counts))


# One per Python worker: later tasks of a worker find the words of earlier ones.
count_terms = TermCounter()


def word_features(word: str) -> tuple[int, ...]:
    """The features of a white-space word: hashes of its beginnings, without outer punctuation."""
    bare = word.strip(PUNCTUATION)
    beginnings = {bare[:n] for n in BEGINNINGS} if bare else ()
    return tuple(crc32(b.encode("utf-8", "replace")) % FEATURES for b in beginnings)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts (one column) and, for every feature, of those that hold it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            total += len(batch)
            for text in batch.iloc[:, 0]:
                held[count_terms(text)[0]] += 1
        if total:
            present = np.flatnonzero(held)
            yield pd.DataFrame({"feature": np.append(present, -1), "held": np.append(held[present], total)})

    sums = texts.mapInPandas(run, "feature int, held long").groupBy("feature").agg(F.sum("held").alias("held")).toPandas()
    frequencies = np.zeros(FEATURES + 1, np.int64)  # the last place takes the number of texts
    frequencies[sums["feature"].to_numpy(np.int64)] = sums["held"]
    return int(frequencies[-1]), frequencies[:-1]


@dataclass(frozen=True)
class Example:
    """A labelled document by its features."""

    id: object
    toxic: int
    features: np.ndarray
    counts: np.ndarray


def feature_weights(total: int, frequencies: np.ndarray, examples: list[Example]) -> np.ndarray:
    """Inverse document frequency times the squared relevance for the label toxic."""
    held = np.zeros((2, FEATURES))
    for example in examples:
        held[example.toxic, example.features] += 1
    relevance = np.log2(2 + held[1] / np.maximum(held[0], 1))
    return ((np.log((1 + total) / (1 + frequencies)) + 1) * relevance ** 2).astype(np.float32)


class NeighbourIndex:
    """Labelled examples by feature, in blocks with their maxima, for exact top-k cosine search."""

    def __init__(self, weights: np.ndarray, examples: list[Example], k: int, prior_weight: float) -> None:
        # Like stands next to like, so that the maxima of a block tell more.
        examples = sorted((e for e in examples if len(e.features)), key=lambda e: -e.toxic)
        self.weights, self.k, self.prior_weight = weights, k, prior_weight
        self.ids = [e.id for e in examples]
        self.toxic = np.array([e.toxic for e in examples], np.float64)
        self.rate = float(self.toxic.mean()) if examples else 0.0
        self.slope, self.shift = 1.0, 0.0
        held = np.zeros(FEATURES, np.int64)
        for e in examples:
            held[e.features] += 1
        often = held > FREQUENT * len(examples)
        # Rows of the tables below; features that a table does not hold share its last, empty row.
        self.common, self.rare = _rows(often & (held > 0)), _rows(~often & (held > 0))
        self.rows = np.zeros((self.common.max(initial=0) + 1, len(examples)), np.float32)
        self.blocks, maxima = [], []
        for first in range(0, len(examples), BLOCK):
            part = examples[first:first + BLOCK]
            features = np.concatenate([e.features for e in part])
            owner = np.repeat(np.arange(len(part)), [len(e.features) for e in part])
            values = np.concatenate([self.vector(e.features, e.counts) for e in part])
            most = np.zeros(FEATURES)
            np.maximum.at(most, features, values)
            maxima.append(most)
            self.rows[self.common[features], first + owner] = np.where(often[features], values, 0)
            order = np.argsort(self.rare[features], kind="stable")
            order = order[~often[features[order]]]
            starts = np.searchsorted(self.rare[features[order]], np.arange(self.rare.max(initial=0) + 2))
            self.blocks.append((first, len(part), starts, owner[order].astype(np.int32), values[order]))
        self.bounds = _rows(held > 0)
        self.block_max = np.zeros((np.count_nonzero(held) + 1, len(maxima)))
        for block, most in enumerate(maxima):
            self.block_max[:-1, block] = most[held > 0]

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of length one over all features of a text."""
        weighted = (1 + np.log(counts)) * self.weights[features]
        return weighted / np.sqrt(weighted @ weighted)

    def nearest(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Example numbers and cosines of the k nearest, nearest first, ties to the earlier example."""
        query, common, rare = self.vector(features, counts), self.common[features], self.rare[features]
        bound = query @ self.block_max[self.bounds[features]]
        often = common < len(self.rows) - 1
        query_often, common = query[often].astype(np.float32), common[often]
        found, near = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            # The slack covers the rounding of sums taken in another order.
            if len(near) == self.k and bound[block] < near[-1] - 1e-5:
                break
            first, size, starts, owner, values = self.blocks[block]
            start = starts[rare]
            length = starts[rare + 1] - start
            posting = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
            cosines = np.bincount(owner[posting], values[posting] * np.repeat(query, length), size)
            cosines = cosines + query_often @ self.rows[common, first:first + size]
            least = np.partition(cosines, -self.k)[-self.k] if size > self.k else 0.0
            hits = np.flatnonzero((cosines >= least) & (cosines > 0))
            found, near = np.concatenate((found, hits + first)), np.concatenate((near, cosines[hits]))
            best = np.lexsort((found, -near))[:self.k]
            found, near = found[best], near[best]
        return found, near

    def share(self, features: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """The neighbours' weighted share of the label toxic, and their ids; the overall rate for a text without words."""
        if not len(features):
            return self.rate, []
        found, near = self.nearest(features, counts)
        share = (near @ self.toxic[found] + self.prior_weight * self.rate) / (near.sum() + self.prior_weight)
        return float(share), [self.ids[e] for e in found]

    def calibrate(self, examples: list[Example]) -> None:
        """Fit how shares turn into probabilities, on examples that are not in the index."""
        if len({e.toxic for e in examples}) < 2:
            return
        odds = _log_odds(np.array([self.share(e.features, e.counts)[0] for e in examples]))
        toxic = np.array([e.toxic for e in examples])
        # Targets short of 0 and 1 keep the slope finite where the classes are separate.
        wanted = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))
        inputs, fit = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
            slope = inputs.T @ (wanted - p) - 0.01 * (fit - [1.0, 0.0])
            step = np.linalg.solve((inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2), slope)
            fit = fit + np.clip(step, -2, 2)
        if fit[0] > 0:
            self.slope, self.shift = float(fit[0]), float(fit[1])

    def score(self, features: np.ndarray, counts: np.ndarray) -> tuple[float, list]:
        """The probability of the label toxic, and the ids of the neighbours that voted."""
        share, evidence = self.share(features, counts)
        if not evidence or not 0 < share < 1:
            return share, evidence
        return float(1 / (1 + np.exp(-np.clip(self.slope * _log_odds(share) + self.shift, -500, 500)))), evidence


def _rows(held: np.ndarray) -> np.ndarray:
    """Numbers from 0 for the features that are ``held``, and the next one for all others."""
    return np.where(held, np.cumsum(held) - 1, held.sum()).astype(np.int32)


def _log_odds(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def _labelled_examples(texts: DataFrame, sample: DataFrame) -> list[Example]:
    """The texts (id, text) of the labelled ``sample`` (id, toxic), by id; repeated rows are one example."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counted = [count_terms(text) for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "toxic": batch["toxic"], "features": [f for f, _ in counted],
                                "counts": [c for _, c in counted]})

    id_type = texts.schema["id"].dataType.simpleString()
    found = (texts.select("id", "text").join(sample, "id").dropDuplicates(["id"])
             .mapInPandas(run, f"id {id_type}, toxic int, features array<int>, counts array<double>"))
    return [Example(r["id"], r["toxic"], np.array(r["features"], np.int32), np.array(r["counts"], np.float64))
            for r in sorted(found.collect(), key=lambda r: r["id"])]


def toxicity_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", *, learn_from: Column | None = None, max_labelled: int = 3000,
                    neighbours: int = 15, prior_weight: float = 0.5, keyed: bool = False) -> DataFrame:
    """Score every row of ``docs`` by its nearest labelled examples.

    ``labels`` has ``id_col`` and ``label_col`` (1 toxic, 0 not; other values
    and null ids teach nothing; an id labelled both ways counts as toxic).
    ``learn_from``, a condition on ``id_col``, restricts the labels that may be
    learned from. At most ``max_labelled`` of them, picked by a hash of the id,
    are used: two thirds as examples, the rest for calibration.

    Returns one row per input row: ``id_col``, ``score`` (0 to 1) and
    ``evidence``, the ids of the labelled documents that voted; with ``keyed``
    also ``text_key``, which tells rows of equal id apart. A text without
    words (null too) gets the overall share of toxic examples; without usable
    labels the score is 0.
    """
    ids = F.col(id_col)
    labelled = labels.filter(F.col(label_col).isin(0, 1) & ids.isNotNull())
    if learn_from is not None:
        labelled = labelled.filter(learn_from)
    labelled = labelled.groupBy(ids.alias("id")).agg(F.max(label_col).cast("int").alias("toxic"))
    chosen = labelled.orderBy(F.xxhash64("id"), "id").limit(max_labelled).toPandas()
    spark, text, key = docs.sparkSession, F.col(text_col), ["text_key"] * keyed
    texts = docs.select(ids.alias("id"), text.alias("text"), *[text_key(text).alias(c) for c in key])

    sample = F.broadcast(spark.createDataFrame(chosen, labelled.schema))  # at most max_labelled rows
    known = _labelled_examples(texts, sample) if len(chosen) else []
    taught = [e for k, e in enumerate(known) if k % 3 < 2]
    weights = feature_weights(*document_frequencies(texts.select("text")), taught)
    fitted = NeighbourIndex(weights, taught, neighbours, prior_weight)
    fitted.calibrate([e for k, e in enumerate(known) if k % 3 == 2])
    index = spark.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [index.value.score(*count_terms(t)) for t in batch["text"]]
            yield pd.DataFrame({id_col: batch["id"], **{c: batch[c] for c in key}, "score": [s for s, _ in scored],
                                "evidence": [e for _, e in scored]})

    id_type = docs.schema[id_col].dataType.simpleString()
    return texts.mapInPandas(run, f"`{id_col}` {id_type}, " + "text_key string, " * keyed
                             + f"score double, evidence array<{id_type}>")


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.5, **options) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more.

    Every row is judged by its own text, also where ids are null or shared.
    """
    scores = toxicity_scores(docs, labels, id_col, text_col, keyed=True, **options)
    toxic = scores.filter(F.col("score") >= threshold).select(F.col(id_col).alias("id"), "text_key").distinct()
    return match_rows(docs, toxic, id_col, text_col, "left_anti")
