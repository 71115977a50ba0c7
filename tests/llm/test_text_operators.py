"""Text operators against brute force and exact round trips, on small made-up texts."""

import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from weblytics.llm import packing, pii, simhash, toxicity
from weblytics.llm.boosting import fit_boosted_trees
from weblytics.llm.lattice_lm import START, PieceLattice, lattice_scores
from weblytics.llm.slice_hash import xxh64_slices

ODD_TEXTS = [None, "", " \t\n", "one", "One TWO", "É à b", "x" * 5000, "a b c " * 3000, "a\vb\fc"]


def test_slices_hash_like_the_library():
    data = random.Random(1).randbytes(2000)
    starts = np.array([0, 1, 5, 1900, 3, 2000])
    for length in (*range(0, 70), 100):
        lengths = np.minimum(length, len(data) - starts)
        assert xxh64_slices(data, starts, lengths, 42).tolist() == [
            xxhash.xxh64_intdigest(data[a:a + n], 42) for a, n in zip(starts, lengths, strict=True)]


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    span = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + span]), 42) for i in range(len(words) - span + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_a_plain_count_of_bits():
    assert simhash.text_fingerprints(ODD_TEXTS, 3).tolist() == [_plain_fingerprint(t) for t in ODD_TEXTS]


@pytest.mark.parametrize("bits", [1, 3, 5])
def test_linked_fingerprints_always_share_a_chain_key(bits):
    draw = random.Random(bits)
    keys = simhash._chain_keys(bits)
    turned = lambda x, by: (x << by | x >> (64 - by)) & (2 ** 64 - 1) if by else x
    for _ in range(2000):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << k for k in draw.sample(range(64), bits))
        assert any(turned(a, by) & mask == turned(b, by) & mask for by, mask in keys)


def test_simhash_groups_equal_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(50)]
    texts = [" ".join(draw.choices(words, k=80)) for _ in range(12)]
    near = [" ".join([*t.split()[:-1], "changed"]) for t in texts for _ in range(2)]  # made-up near copies
    rows = list(enumerate([*texts, *near, *texts[:3], *ODD_TEXTS], start=1))
    rows = [*rows, rows[0], (None, texts[1]), (None, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = simhash.simhash_groups(docs).collect()
    prints = [_plain_fingerprint(t) for _, t in rows]
    parts = {p: {p} for p in prints}
    for a, b in itertools.combinations(set(prints), 2):
        if (a ^ b).bit_count() <= 3 and parts[a] is not parts[b]:
            parts[a] |= parts[b]
            for p in parts[b]:
                parts[p] = parts[a]
    first = lambda p: min(i for (i, _), q in zip(rows, prints, strict=True) if q in parts[p] and i is not None)
    assert sorted(map(repr, ((r.doc_id, r.fingerprint, r.component_id) for r in got))) == sorted(
        map(repr, ((i, f"{p:016x}", first(p)) for (i, _), p in zip(rows, prints, strict=True))))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({first(p) for p in prints})


def test_extra_columns_of_any_name_pass_through_the_filters(spark):
    names = ["text_key", "_id", "_key", "_own_key", "_named_key", "_NAMED_ID", "id", "toxic", "score"]
    docs = spark.createDataFrame([(1, "a b c d", *names), (2, "a b c d", *names), (3, None, *names)],
                                 "doc_id long, text string, " + ", ".join(f"`{c}` string" for c in names))
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for left, kept in ((simhash.drop_near_duplicates(docs), [1, 3]), (toxicity.drop_toxic(docs, labels), [1, 2, 3])):
        assert left.columns == docs.columns
        assert sorted((r.doc_id, *r[2:]) for r in left.collect()) == [(k, *names) for k in kept]


def test_texts_with_null_or_shared_ids_are_dropped_one_by_one(spark):
    draw = random.Random(9)
    texts = [" ".join(f"w{draw.randint(0, 999)}" for _ in range(60)) for _ in range(6)]  # made-up texts, far apart
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs).collect()
    assert sorted(r.text for r in kept) == sorted(texts[:5])
    # "grumbo" stands for an insult in the made-up language.
    taught = [(100 + k, f"{texts[5]} {'grumbo' if k % 4 == 0 else 'fine'}", int(k % 4 == 0)) for k in range(200)]
    insults = [(None, "you grumbo"), (7, "a grumbo")]
    docs = spark.createDataFrame([*rows, *insults, *[r[:2] for r in taught]], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in taught], "doc_id long, toxic int")
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == sorted([t for _, t in rows] + [t for _, t, y in taught if not y])


def test_groups_of_an_empty_table(spark):
    assert simhash.simhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_fixed_spans_equal_the_plain_patterns():
    draw = random.Random(2)
    pieces = ["@", "a.b", "x_y", "-", ".", "+", " ", "(", ")", "4111 1111 1111 1111", "10.0.0.1", "999.1.1.1", "+1 (269) 555-0100",
              "12", "7", "\n", "é", "a@b.co"]  # made-up contact data
    for _ in range(3000):
        text = "".join(draw.choices(pieces, k=draw.randint(0, 12)))
        plain = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, text)
                 if kind == "email" or pii._valid(kind, m[0])]
        assert pii.find_spans(text)[0] == plain, text


def test_numbers_side_by_side_are_told_apart(spark):
    # Made-up numbers: test cards and phone numbers reserved for fiction.
    cards = ["4111111111111111", "4012888888881881", "5555555555554444", "5105105105105100"]
    alone = [t for k in range(60) for t in (
        f"call +1 (2{k:02d}) 555-01{k:02d} now", f"paid with {cards[k % 4]} today", f"from 10.{k}.3.{k} again")]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate([*alone, None, ""])], "doc_id long, text string")
    model = pii.fit_pii_model(docs)
    text = "so +1 (269) 555-0100 4111111111111111 then"
    fixed, added = pii.find_spans(text, model)
    assert not [s for s in fixed if s[0] == "phone"]
    assert ("phone", 3, 20) in added
    assert pii.redact_text(text, model) == "so [PHONE] [CARD] then"
    redacted = pii.redact(docs, model=model).collect()
    assert len(redacted) == docs.count() and redacted[-2].text is None and redacted[-1].text == ""


@pytest.fixture(scope="module")
def pii_model(spark):
    # Invented sentences with phone numbers reserved for fiction.
    rows = [(k, f"The river house at noon, call +1 (2{k:02d}) 555-01{k:02d} about stones and evening light") for k in range(60)]
    return pii.fit_pii_model(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("before, written, kind", [  # made-up contact data
    ("tel. ", "555-010-0199", "phone"), ("or ", "(269) 555-0100", "phone"), ("phone ", "2695550100", "phone"),
    ("ring ", "0269 555 0100", "phone"), ("mail ", "ann.lee [at] example [dot] org", "email"),
    ("write to ", "bob7 at example dot com", "email"), ("", "ann(at)example.org", "email"),
    ("card ", "4 1 1 1 1 1 1 1 1 1 1 1 1 1 1 1", "card")])
def test_other_ways_of_writing_are_found(pii_model, before, written, kind):
    text = f"{before}{written}, she said"
    fixed, added = pii.find_spans(text, pii_model)
    assert [*fixed, *added] == [(kind, len(before), len(before) + len(written))]


@pytest.mark.parametrize("text", [
    "on 2026-03-02 10:15 and 02.03.2026", "look at example.com today", "they met at noon dot", "1 000 000 people of 7 500 000",
    "id 7f2695550100ab", "10 22 31 45 57 63 71 88 94", "ISBN 978-3-16-148410-1", "we ate at home. Then", "", None])
def test_plain_numbers_and_phrases_stay(pii_model, text):
    assert pii.find_spans(text, pii_model) == ([], [])


def test_long_tables_of_numbers_take_seconds(pii_model):
    text = " ".join(f"{k * 37 % 100:02d}" for k in range(330_000))  # 1 MB
    start = time.perf_counter()
    pii.find_spans(text, pii_model)
    assert time.perf_counter() - start < 60  # comparing all proposals with each other takes hours


def test_toxicity_learns_words_and_their_forms(spark):
    draw = random.Random(3)
    plain = [f"word{k}" for k in range(300)]
    def text(toxic):  # "grumbo..." stands for an insult in the made-up language
        return " ".join([*draw.choices(plain, k=30), *([f"grumbo{draw.randint(0, 99)}"] if toxic else [])])
    rows = [(k, text(k % 5 == 0), int(k % 5 == 0)) for k in range(400)]
    docs = spark.createDataFrame([*[(k, t) for k, t, _ in rows], (1000, None), (1001, ""), (1002, "A grumboxyz!")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(scores) == 403
    assert all((scores[k] >= 0.5) == bool(y) for k, _, y in rows[300:])
    assert scores[1002] > 0.5 > scores[1000] == scores[1001]
    assert toxicity.drop_toxic(docs, labels).count() == 322
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def _plain_cosines(weights, one, others):
    """Cosines of the weighted log counts of one text with others, word by word."""
    def vector(text):
        counts = Counter(f for w in text.lower().split() for f in toxicity.word_features(w))
        return {f: (1 + math.log(n)) * float(weights[f]) for f, n in counts.items()}

    def product(a, b):
        return sum(v * b.get(f, 0.0) for f, v in a.items())

    query, rest = vector(one), [vector(t) for t in others]
    return [product(query, v) / math.sqrt(product(query, query) * product(v, v)) for v in rest]


def test_block_maxima_find_the_exact_nearest_examples():
    draw = random.Random(0)
    text = lambda: " ".join(f"{draw.choice('abcdefgh')}{draw.randint(0, 99)}" for _ in range(draw.randint(1, 40)))
    texts = sorted({text() for _ in range(1300)})
    count_terms = toxicity.TermCounter()
    examples = [toxicity.Example(k, k % 7 // 6, *count_terms(t)) for k, t in enumerate(texts)]
    weights = toxicity.feature_weights(5000, np.arange(toxicity.FEATURES) % 900, examples)
    index = toxicity.NeighbourIndex(weights, examples, 10, 0.5)
    assert len(index.blocks) == 2
    for query in [text() for _ in range(25)] + texts[:5]:
        found, near = index.nearest(*count_terms(query))
        plain = _plain_cosines(weights, query, texts)
        assert np.allclose(near, sorted(plain, reverse=True)[:10], atol=1e-6)
        assert np.allclose([plain[index.ids[e]] for e in found], near, atol=1e-6)


def test_lattice_sums_all_segmentations():
    lattice = PieceLattice({START: 1, START + "a": 3, "a": 2, "b": 2, "ab": 4, "bab": 1, "aba": 2}, 5)
    def total(rest):
        return 1.0 if not rest else sum(
            math.exp(lattice.pieces[rest[:n]]) * total(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in lattice.pieces)
    for word in ("a", "ab", "abab", "babab", "aabbab"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total(START + word)) + lattice.stop)
    assert math.isfinite(lattice.log_probability("é" * 20_000))


@pytest.mark.parametrize("frequent_words", [0, 1000])
def test_text_probability_draws_words_one_by_one(spark, frequent_words):
    texts = ["a b a c a", "b b b", "a", "b", "c", "zzq", "zzq a zzq zzq", None, "", "A\tb"]
    docs = spark.createDataFrame([(k, t, k not in (5, 6)) for k, t in enumerate(texts)],
                                 "doc_id long, text string, learn boolean").repartition(40)  # some tasks get no row
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    got = {r.doc_id: r for r in lattice_scores(docs, model, F.col("learn"), urn_words=20.0,
                                               frequent_words=frequent_words).collect()}
    end = 10 ** got[7].score
    # A one-word text is the word's own probability, then the end as the second draw.
    single = {w: 10 ** got[k].score / (20 * end / 21) for w, k in (("a", 2), ("b", 3), ("c", 4), ("zzq", 5))} | {"": end}
    for k, text in enumerate(texts):
        words, expected = [*(text or "").lower().split(), ""], 0.0
        for drawn, word in enumerate(words):
            expected += math.log10((20 * single[word] + words[:drawn].count(word)) / (20 + drawn))
        assert got[k].score == pytest.approx(expected), text
        assert got[k].n_tokens == len(words) and got[k].n_known == len(words) - words.count("zzq")


def test_best_two_fit_fills_sequences_without_gaps():
    draw = np.random.default_rng(1)
    lengths = np.concatenate([draw.integers(1, 65, 3000), [64, 64, 1]])
    sequence, offset = packing.best_two_fit(lengths, 64)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 64 and len(filled) <= 1.01 * lengths.sum() / 64
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    same = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:] == np.where(same, ends[:-1], 0)).all()


def test_sequences_follow_the_stored_training_order(spark):
    import corpus_pipeline
    from weblytics.llm.scratch import stored
    docs = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("doc_id"), F.col("id").alias("due"),
                                    F.repeat(F.lit("word "), (F.col("id") % 900).cast("int")).alias("text"))
    rows = corpus_pipeline.packed(spark, stored(docs.orderBy("due").drop("due"), "in-order"), "").collect()
    due = {k * 7919 % 5000: k for k in range(5000)}
    places = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append(due[r.doc_id])
    stretches = [sorted({p // packing.STRETCH for p in places[s]}) for s in sorted(places)]
    assert len(rows) == 5000 and stretches == sorted(stretches) and all(len(s) == 1 for s in stretches)


def test_packing_holds_few_ids_at_a_time(monkeypatch):
    import pyarrow as pa
    from weblytics.llm.reports import word_bpe_tokenizer
    monkeypatch.setattr(packing, "TOKENS_PER_BATCH", 500)
    texts = ["word " * (k % 90) for k in range(300)] + [None, "word " * 3000]
    batches = list(packing._cut(pa.array(texts), packing.WordTokenizer(word_bpe_tokenizer()), 1, 1000, True))
    assert [(r, n) for pieces, _ in batches for r, n, *_ in pieces] == [*((k, 0) for k in range(302)), (301, 1), (301, 2), (301, 3)]
    assert all([len(i) for i in ids] == [p[3] for p in pieces] for pieces, ids in batches)
    assert max(sum(map(len, ids[:-1])) for _, ids in batches[:-1]) < 500
    sizes = [0, 3, 7, 1, 20, 0, 4]
    rows = iter(range(sum(sizes)))
    parts = [pa.record_batch({"n": pa.array([next(rows) for _ in range(size)], pa.int64())}) for size in sizes]
    assert [t["n"].to_pylist() for t in packing._tables(iter(parts), 5)] == [list(range(k, min(k + 5, 35))) for k in range(0, 35, 5)]


def test_pieces_hold_the_tokenizers_own_ids(spark):
    from tokenizers import Tokenizer
    from weblytics.llm.reports import word_bpe_tokenizer
    definition = word_bpe_tokenizer()
    plain = Tokenizer.from_str(definition)
    texts = [*ODD_TEXTS, "Don't stop, e.g. NOW... it's 3.5% É. é", "a,b., c.. .", " x\u0085y <|endoftext|> z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, definition, max_tokens=512).collect()
    for k, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k)
        assert own == [(n, at, len(ids[at:at + 512]), zlib.crc32(ids[at:at + 512].tobytes()))
                       for n, at in enumerate(range(0, len(ids), 512))]


def test_boosted_trees_learn_an_interaction():
    draw = np.random.default_rng(4)
    rows = draw.random((4000, 5))
    answers = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = fit_boosted_trees(rows[:3000], answers[:3000])
    assert ((model.probability(rows[3000:]) > 0.5) == answers[3000:]).mean() > 0.97
