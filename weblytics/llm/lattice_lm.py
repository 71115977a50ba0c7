"""Probability of texts under a subword lattice.

A word is a path through a lattice of vocabulary pieces: every way to cut it
into pieces is a segmentation, its probability the product of its pieces'. The
forward recursion sums over all of them. The pieces come from an existing
tokenizer; their probabilities are learned from the words of the training
documents, and each such word is also a piece of its own, with its frequency.
A word that a text already holds is likelier to come again: words are drawn as
from an urn that gets a copy of each word drawn. The order of the words then
does not matter, so each distinct word is scored once, and a text adds up its
distinct words with their counts, and its end.

Frequent words are looked up where a text is read. Only the others travel, to
meet the table of distinct words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.llm.scratch import stored

START = "▁"  # marks the start of a word in the vocabulary's pieces
END = ""          # the end of a text, counted as a word
_FLUSH_WORDS = 400_000
_PSEUDO = 0.1
_LN_10 = math.log(10)


def text_words(text: str | None) -> list[str]:
    """Runs of anything but ASCII white space, with A-Z lower-cased."""
    return [w.decode() for w in (text or "").encode("utf-8", "replace").lower().split()]


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(text, learn) in, (word, count in training texts) out; a word seen only elsewhere counts 0."""
    counts: Counter = Counter()

    def table() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    for batch in batches:
        for text, learn in zip(batch["text"], batch["learn"], strict=True):
            words = text_words(text)
            words.append(END)
            if learn:
                counts.update(words)
            else:
                for word in words:
                    counts.setdefault(word, 0)
            if len(counts) > _FLUSH_WORDS:
                yield table()
                counts.clear()
    if counts:
        yield table()


class PieceLattice:
    """Forward recursion over the segmentations of a word, in natural logarithms."""

    def __init__(self, counts: dict[str, float], stops: float):
        """``counts`` has every piece of the vocabulary, ``stops`` is the number of words they came from."""
        first = math.log(sum(n for p, n in counts.items() if p.startswith(START)) or 1)
        later_total = sum(n for p, n in counts.items() if not p.startswith(START)) + stops + 1
        later = math.log(later_total)
        self.stop = math.log(stops or 1) - later
        self.escape = -later  # a character spelled by its bytes
        lengths: dict[str, set[int]] = {}
        for piece in counts:
            lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {ending: tuple(found) for ending, found in lengths.items()}  # of the pieces with an ending
        self.pieces = {p: math.log(n) - (first if p.startswith(START) else later) for p, n in counts.items() if n > 0}

    def log_probability(self, word: str) -> float:
        """Natural log of the summed probability of all segmentations of ``word``."""
        text = START + word
        pieces, lengths, forward = self.pieces, self.lengths, [0.0]
        for end in range(1, len(text) + 1):
            last = text[end - 1]
            score = pieces.get(last)
            if score is None:  # not in the vocabulary: spelled by its bytes
                score = self.escape - len(last.encode("utf-8", "replace")) * math.log(256)
            arcs = [forward[end - 1] + score]
            for length in lengths.get(text[end - 2:end], ()) if end > 1 else ():
                if length <= end and (score := pieces.get(text[end - length:end])) is not None:
                    arcs.append(forward[end - length] + score)
            best = max(arcs)
            forward.append(best + math.log(sum([math.exp(a - best) for a in arcs])) if len(arcs) > 1 else best)
        return forward[-1] + self.stop


def _learn_pieces(words: DataFrame, model: bytes) -> PieceLattice:
    """Piece frequencies over the distinct training words, as cut by the tokenizer."""
    import sentencepiece
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import sentencepiece
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        counts: Counter = Counter()
        for batch in batches:
            for cut in tokenizer.encode(batch["word"].tolist(), out_type=str, num_threads=1):
                counts.update(cut)
        if counts:
            yield pd.DataFrame({"piece": list(counts), "n": list(counts.values())})

    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    vocabulary = {tokenizer.id_to_piece(k): _PSEUDO for k in range(tokenizer.get_piece_size())
                  if not (tokenizer.is_control(k) or tokenizer.is_unknown(k) or tokenizer.is_byte(k))}
    # At most one row per piece of the vocabulary and per character outside it is used.
    known = F.broadcast(words.sparkSession.createDataFrame(pd.DataFrame({"piece": list(vocabulary)})))
    for row in words.mapInPandas(run, "piece string, n long").join(known, "piece").groupBy("piece").agg(
            F.sum("n").alias("n")).collect():
        vocabulary[row["piece"]] += row["n"]
    return PieceLattice(vocabulary, float(words.count()))


def lattice_scores(docs: DataFrame, model: bytes, learn: Column, id_col: str = "doc_id", text_col: str = "text", *,
                   urn_words: float = 1600.0, frequent_words: int = 200_000) -> DataFrame:
    """Log10 probabilities of the texts of ``docs``, learned from the rows that satisfy ``learn``.

    ``model`` is a sentencepiece vocabulary file. Returns per row: ``id_col``,
    ``learned`` (whether it was learned from), ``n_tokens`` (words and one
    end), ``n_known`` (those that occur in training texts), ``train_tokens``,
    ``base_score`` (words by their smoothed frequency alone) and ``score``.

    ``urn_words`` is how many words the urn holds before a text begins: with
    fewer, repeated words count for less surprise; with very many, words are
    independent.

    A null or empty text is just an end. Repeated rows are scored and counted
    each. ``frequent_words`` bounds the words that tasks look up in memory; it
    changes no result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(
        learn, F.lit(False)).alias("learn"))
    counted = stored(texts.select("text", "learn").mapInPandas(_count_words, "word string, n long")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = counted.filter("n > 0")
    total, distinct, once = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                                      F.count_if(F.col("n") == 1)).first()
    lattice = docs.sparkSession.sparkContext.broadcast(_learn_pieces(known.filter(F.col("word") != END), model))
    # A word not seen before is about as likely as one seen once.
    spelled = min(max(once / total, 1e-6), 0.5) if total else 1.0
    base_total = total + _PSEUDO * (distinct + 1)

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(score=[_word_score(lattice.value.log_probability(w), n, total, spelled)
                                      for w, n in zip(batch["word"], batch["n"], strict=True)])

    words = stored(counted.withColumn("base", F.log10((F.col("n") + _PSEUDO) / base_total)).mapInPandas(
        score_words, "word string, n long, base double, score double"), "word-scores")
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(words, frequent_words))

    def score_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row of sums per text, and one per further word of a text."""
        for batch in batches:
            sums, rest = [], []
            for row, text in zip(batch["row"], batch["text"], strict=True):
                base = known = 0
                counts = Counter(text_words(text))
                counts[END] += 1
                length = counts.total()
                score = (math.lgamma(urn_words) - math.lgamma(urn_words + length)) / _LN_10 + len(counts) * urn_log
                for word, times in counts.items():
                    if found := frequent.value.get(word):
                        known += times
                        base += times * found[0]
                        score += found[1] if times == 1 else found[1] + _repeats(urn_words * 10 ** found[1], times)
                    else:
                        rest.append((row, word, times))
                sums.append((length, known, base, score))
            whole = pd.DataFrame(sums, columns=["n_tokens", "n_known", "base", "score"], index=batch.index)
            yield batch[["row", "id", "learn"]].assign(word=None, times=0, **whole)
            if rest:
                yield pd.DataFrame(rest, columns=["row", "word", "times"]).assign(
                    id=None, learn=None, n_tokens=0, n_known=0, base=0.0, score=0.0)[columns]

    id_type = docs.schema[id_col].dataType.simpleString()
    urn_log = math.log10(urn_words)
    columns = ["row", "id", "learn", "word", "times", "n_tokens", "n_known", "base", "score"]
    parts = stored(texts.withColumn("row", F.monotonically_increasing_id()).mapInPandas(
        score_texts, f"row long, id {id_type}, learn boolean, word string, times long, n_tokens long, n_known long, "
                     "base double, score double"), "text-scores")
    in_urn = urn_words * F.pow(F.lit(10.0), "score")
    again = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("times") - 1), F.lit(0.0),
                        lambda total, drawn: total + F.log10(in_urn + drawn))
    rare = (parts.filter(F.col("word").isNotNull()).select("row", "word", "times")
            .join(words, "word").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.col("base")).alias("more_base"),
        F.sum(F.when(F.col("times") == 1, F.col("score")).otherwise(F.col("score") + again)).alias("more_score")))
    more = lambda name: F.coalesce(F.col(f"more_{name}"), F.lit(0))
    return parts.filter(F.col("word").isNull()).join(rare, "row", "left").select(
        F.col("id").alias(id_col), F.col("learn").alias("learned"), "n_tokens",
        (F.col("n_known") + more("known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more("base")).alias("base_score"), (F.col("score") + more("score")).alias("score"))


def _word_score(spelling: float, n: int, total: int, spelled: float) -> float:
    """Log10 of the word's probability: as a piece of its own, or spelled from pieces."""
    spelling += math.log(spelled)
    if n:
        whole = math.log(n / total) + math.log1p(-spelled)
        high, low = max(whole, spelling), min(whole, spelling)
        spelling = high + math.log1p(math.exp(low - high))
    return spelling / _LN_10


def _repeats(in_urn: float, times: int) -> float:
    """Log10 of what the second to last draws of a word add, of which the urn first held ``in_urn``."""
    return (math.lgamma(in_urn + times) - math.lgamma(in_urn + 1)) / _LN_10


def _frequent(words: DataFrame, at_most: int) -> dict[str, tuple[float, float]]:
    """(base, score) of the most frequent training words: all with a count that at most so many words reach."""
    reached, least = 0, None
    for n, times in sorted(words.filter("n > 0").groupBy("n").count().collect(), reverse=True):
        reached += times
        if reached > at_most:
            break
        least = n
    if least is None:
        return {}
    return {r["word"]: (r["base"], r["score"]) for r in words.filter(F.col("n") >= least).collect()}
