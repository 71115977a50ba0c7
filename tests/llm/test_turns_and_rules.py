"""Conversation repair, quality rules and whitening against brute force on small made-up tables."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblytics.llm import quality_rules, reports
from weblytics.llm.conversations import repair_reports, repaired_turns, with_empty_conversations
from weblytics.llm.spectral import principal_axes
from weblytics.llm.turn_repair import ROLES, RepairPlan
from weblytics.llm.whitening import common_length, finite, fit_whitening, moments

TURNS = "conv_id long, turn long, role string, text string"


def _least_audit(turns, bound):
    """(cost, letters) of the best of all edits that cost at most ``bound``, by trying them."""
    best = (bound, "~")

    def extend(place, roles, cost, letters):
        nonlocal best
        if cost > best[0]:
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, letters))
        for role in "ua":
            extend(place, roles + role, cost + 2, letters + "I")
        if place < len(turns):
            role, fault = ROLES[turns[place] >> 2] or "x", turns[place] & 3
            extend(place + 1, roles, cost + 3, letters + "D")
            if fault < 2:
                extend(place + 1, roles + role, cost + fault, letters + "K")
                for given in "ua":
                    extend(place + 1, roles + given, cost + fault + 2, letters + "R")

    extend(0, "", 0, "")
    return best


def test_edits_are_the_cheapest_and_least_of_all():
    draw = random.Random(3)
    for size in [0, 1, 2, 3, 4] * 40:
        turns = bytes(4 * draw.randrange(4) + draw.choice([0, 0, 0, 1, 2, 3]) for _ in range(size))
        plan = RepairPlan(turns)
        letters = "".join(letter for edits in plan.edits() for letter, _ in edits)
        assert (plan.cost, letters) == _least_audit(turns, plan.cost)


def test_checkpoints_do_not_change_a_long_repair():
    draw = random.Random(4)
    turns = bytes(4 * draw.randrange(4) + draw.choice([0, 0, 1, 2]) for _ in range(5000))
    plan, whole = RepairPlan(turns), RepairPlan(turns)
    whole.block = len(turns) + 1  # one block: every cost vector at once
    assert list(plan.edits()) == list(whole.edits())


def test_reports_and_turns_of_odd_conversations(spark):
    rows = [  # invented chat turns
        (1, 0, "user", "Hi there."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "No end"), (2, 4, "assistant", " \t"),
        (3, None, None, None), (3, None, "assistant", "A?"),
        (None, 5, "user", "No id."), (None, 6, "assistant", "None.")]
    turns = spark.createDataFrame(rows, TURNS).withColumn("place", F.lit("another column"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    all_ids = spark.createDataFrame([(k,) for k in (1, 1, 2, 3, 4, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in with_empty_conversations(repair_reports(turns), all_ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi there.\nassistant:Hello!")),
        2: (2, 1, 1, 1, 2, 9, "KDRD", digest("user:One.\nassistant:No end")),
        3: (0, 1, 0, 0, 1, 5, "DIK", digest("user:\nassistant:A?")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:No id.\nassistant:None."))}
    kept = sorted(tuple(r)[1:] for r in repaired_turns(turns).filter("conv_id = 3").collect())
    assert kept == [(0, "user", ""), (1, "assistant", "A?")]
    assert repair_reports(turns.limit(0)).collect() == []


def _plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    draw = random.Random(5)
    texts = {k: "".join(draw.choice(["a", "b", "é ", "😀#"]) + draw.choice([" ", " ", "\n", "\t\x0b"])
                        for _ in range(draw.choice([0, 3, 8, 9, 30, 300]))) for k in range(120)}
    texts |= {200: " \n\n", 201: "x " * 5000, 202: "a b\na b\na b \n\n\n", 203: "w" * 100_000}
    rows = [(k, t, "old", 1) for k, t in texts.items()] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, measures string, words int")
    judged = quality_rules.with_measures(docs)
    assert judged.columns == ["doc_id", "text", "words", "measures"]
    got = {r.doc_id: tuple(r.measures)[:5] for r in judged.collect()}
    assert got == {k: _plain_measures(t) for k, t in texts.items()} | {None: (0, 0, 0, 0, 0)}
    assert quality_rules.with_measures(docs.limit(0)).collect() == []


def test_rules_name_what_a_text_breaks(spark):
    good = "The house of the old man is at the end of a road, and it was built with stone from the hill."
    texts = [good, good.upper().replace(" ", "!! "), "one two three", good.replace(" ", "### "), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    broken = quality_rules.broken_rules(F.col("measures"))
    got = dict(quality_rules.with_measures(docs).select("doc_id", broken).collect())
    assert got[0] == [] and got[1] == ["exclamation marks", "few stop words"]
    assert got[2] == ["too few words", "few stop words"] and "symbols" in got[3]
    assert got[4] == ["too few words", "word length", "few stop words"]


@pytest.mark.parametrize("kind", ["graded", "equal", "low rank", "whole numbers", "single"])
def test_axes_equal_a_dense_solver(kind):
    draw = np.random.default_rng(7)
    a = {"graded": np.cov(draw.standard_normal((300, 40)).T * np.geomspace(1, 1e-4, 40)[:, None]),
         "equal": np.diag([2.0] * 5 + [5.0] * 3 + [1.0]), "low rank": np.cov(draw.standard_normal((5, 30)).T),
         "whole numbers": np.array([[2.0, 1, 0], [1, 2, 0], [0, 0, 3]]), "single": np.array([[4.0]])}[kind]
    values, axes = principal_axes(a)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * np.abs(a).max(), rtol=0)
    assert np.allclose(axes.T @ axes, np.eye(len(a)), atol=1e-13)
    assert np.allclose(a @ axes, axes * values, atol=1e-13 * np.abs(a).max())


def test_whitened_vectors_have_unit_covariance(spark, tmp_path):
    draw = np.random.default_rng(8)
    good = (draw.standard_normal((200, 12)) * np.arange(1, 13)).tolist()
    rows = [(k, v) for k, v in enumerate(good + good[:3])] + [
        (900, None), (901, [None] * 12), (902, [math.inf] * 12), (903, [math.nan] * 12), (904, [1.0] * 3), (None, [0.5] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = reports.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(np.array(good + good[:3] + [[0.5] * 12], dtype=np.float32).astype(float) * 1024) + 100_000
    n = len(x)
    assert len(got) == 8 * n and set(got.n) == {n} and set(got.component) == set(range(1, 9))
    want = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    first = got[got.component == 1]
    assert sorted(first.deviation) == sorted(want)
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert first.explained.iloc[0] == pytest.approx(values[0] / values.sum(), rel=1e-12)
    assert got.identity_error.max() < 1e-12
    assert got.groupby("component").whitened.agg(lambda w: (w ** 2).mean()).tolist() == pytest.approx([1.0] * 8)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    assert common_length(same, "v") == 2 and same.filter(finite(F.col("v"))).count() == 3
    model = fit_whitening(same, "v")
    assert [r[0] for r in same.select(model.apply(F.col("v"))).collect()] == [[0.0, 0.0]] * 3
    assert model.explained.tolist() == [0.0, 0.0]
    empty = fit_whitening(same.limit(0), "v")
    assert empty.moments.count == 0 and same.limit(0).select(empty.apply(F.col("v"))).collect() == []
    assert list(itertools.chain(*moments(same, "v", 2).covariance)) == [0.0] * 4
