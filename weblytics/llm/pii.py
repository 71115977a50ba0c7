"""Personal data in texts: email and IP addresses, card and phone numbers.

Fixed patterns with their checks (address parts up to 255, Luhn, digit counts)
find the plain cases. They miss numbers that stand side by side, because a
greedy pattern runs from one into the next: "+1 (269) 555-0000 4111 ...". They
also miss phone numbers without a country code and emails that are written out
("ann [at] example dot org"). For these, generators propose every span that
could be one, overlapping each other; boosted trees weigh format and
surroundings of each proposal, and a threshold per kind, calibrated for
precision on held-back examples, decides. Spans of the fixed patterns always
stay.

The trees learn from the texts themselves: numbers that the patterns find
alone in their surroundings are known answers, and setting some of them side by
side gives the hard cases with their answers. National phone numbers, written
emails, and the dates, amounts and phrases that look like them are made up
between words of the texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.llm.boosting import BoostedTrees, fit_boosted_trees

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Every IP, card and phone number lies inside such a run.
_RUN = re.compile(r"[+0-9][+0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_PHONE_WORD = re.compile(r"\b(?:tele?|phone|telephone|telefon|call|fax|mobile|cell|handy|ring)\b", re.IGNORECASE)
_OTHER_WORD = re.compile(r"card|visa|pay|ip|host|server", re.IGNORECASE)
_MAIL_WORD = re.compile(r"mail|contact|write|reach", re.IGNORECASE)
_WRITTEN_AT = re.compile(r" ?[\[({] ?(?:at|@) ?[\])}] ?| at | @ ", re.IGNORECASE)
_WRITTEN_DOT = r"(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot |\.)"
_WRITTEN_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{_WRITTEN_DOT}[A-Za-z0-9-]+)+", re.IGNORECASE)
_DOTS = re.compile(_WRITTEN_DOT, re.IGNORECASE)
_MAX_GAP = 3  # characters between two digit groups of one number
_CONTEXT_CHARS = 24
_SCORED_AT_ONCE = 20_000
_WORD = re.compile(r"(?<![A-Za-z0-9])[A-Za-z]{2,12}(?![A-Za-z0-9])")
_BEFORE, _SNIPPET = 24, 160


def _luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()]
    doubled = [d * 2 - 9 if d > 4 else d * 2 for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _digit_count(number: str) -> int:
    return sum(c.isdigit() for c in number)


def _valid_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        return _valid_ip(text)
    if kind == "card":
        return 13 <= _digit_count(text) <= 19 and _luhn(text)
    return 9 <= _digit_count(text) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, @ and dotted domain, found from the @ signs."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))


def _run_spans(run: str, offset: int) -> list[Span]:
    return [(kind, m.start() + offset, m.end() + offset)
            for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE))
            for m in pattern.finditer(run) if _valid(kind, m[0])]


def _number_proposals(text: str, run: re.Match) -> Iterator[tuple[Span, list[float]]]:
    """Windows of digit groups of a run that satisfy the checks of a kind, with their features.

    A window has at most 19 digits, so their number grows with the run only.
    """
    first, last = run.span()
    groups = [m.span() for m in _DIGITS.finditer(text, first, last)]
    total = list(accumulate((e - s for s, e in groups), initial=0))
    gaps = [text[e:s] for (_, e), (s, _) in pairwise(groups)]
    pluses = text.find("+", first, last), text.rfind("+", first, last)
    for i, (start, _) in enumerate(groups):
        plus = start > first and text[start - 1] == "+"
        bracket = start > 0 and text[start - 1] == "("
        before = text[max(0, start - _CONTEXT_CHARS):start]
        phone_word, other_word = bool(_PHONE_WORD.search(before)), bool(_OTHER_WORD.search(before))
        apart = not text[start - bracket - 1:start - bracket].isalnum()
        for j in range(i, len(groups)):
            digits = total[j + 1] - total[i]
            if digits > 19 or j > i and (len(gaps[j - 1]) > _MAX_GAP or "+" in gaps[j - 1]):
                break
            if digits < 4:
                continue
            end, between = groups[j][1], gaps[i:j]
            kinds = []
            if plus:
                if 9 <= digits <= 15:
                    kinds.append(("phone", start - 1))
            elif 7 <= digits <= 12 and apart and not text[end:end + 1].isalnum() and (
                    phone_word or j > i and (bracket or text[start] == "0"
                                             or [e - s for s, e in groups[i:j + 1]] in ([3, 3, 4], [3, 4]))):
                kinds.append(("phone", start - (bracket and ")" in "".join(between))))
            if digits >= 13 and all(g in (" ", "-") for g in between) and _luhn(text[start:end]):
                kinds.append(("card", start))
            if between == [".", ".", "."] and _valid_ip(text[start:end]):
                kinds.append(("ip", start))
            for kind, begin in kinds:
                sizes = [e - s for s, e in groups[i:j + 1]]
                left, right = text[max(first, begin - 1):begin], text[end:min(last, end + 1)]
                yield (kind, begin, end), [
                    KINDS.index(kind), digits, len(sizes), sizes[0], sizes[-1], max(sizes), min(sizes), len(set(between)),
                    float(text[begin] == "(" or any("(" in g for g in between)), float(plus), int(text[start]),
                    total[i], total[-1] - total[j + 1], float(left in ("", " ")), float(right in ("", " ")),
                    float(right in (".", "-", "(")), groups[j + 1][1] - groups[j + 1][0] if j + 1 < len(groups) else 0,
                    groups[i - 1][1] - groups[i - 1][0] if i else 0, float(pluses[1] >= end),
                    float(0 <= pluses[0] < begin), float(phone_word), float(other_word), 0.0, 0.0, 0.0]


def _email_proposals(text: str) -> Iterator[tuple[Span, list[float]]]:
    """Emails with a written-out or spaced @, with their features."""
    for sign in _WRITTEN_AT.finditer(text):
        start = sign.start()
        while start > 0 and text[start - 1] in _LOCAL:
            start -= 1
        domain = _WRITTEN_DOMAIN.match(text, sign.end())
        if start == sign.start() or not domain:
            continue
        dots = _DOTS.findall(domain[0])
        local, ending = text[start:sign.start()], _DOTS.split(domain[0])[-1]
        yield ("email", start, domain.end()), [
            KINDS.index("email"), len(local), len(dots), len(ending), *(0.0,) * 18,
            float(sign[0].strip().lower() != "at") + float(any(d != "." for d in dots)) * 2,
            float(not local.isalpha()), float(bool(_MAIL_WORD.search(text, max(0, start - _CONTEXT_CHARS), start)))]


def _proposals(text: str) -> Iterator[tuple[Span, list[float]]]:
    yield from _email_proposals(text)
    for run in _RUN.finditer(text):
        yield from _number_proposals(text, run)


@dataclass
class PiiModel:
    """Boosted trees over proposals, with the least probability that redacts a span of each kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def choose(self, text: str, fixed: list[Span]) -> list[Span]:
        """The most probable proposals above their thresholds that overlap neither each other nor ``fixed``."""
        taken = bytearray(len(text))
        for _, start, end in fixed:
            taken[start:end] = b"x" * (end - start)
        good: list[tuple[float, Span]] = []
        proposals = (p for p in _proposals(text) if taken.find(b"x", p[0][1], p[0][2]) < 0)
        while some := list(islice(proposals, _SCORED_AT_ONCE)):
            scores = self.trees.probability(np.array([f for _, f in some], np.float64)).tolist()
            good += [(-score, span) for score, (span, _) in zip(scores, some, strict=True)
                     if score >= self.thresholds[span[0]]]
        chosen = []
        for _, (kind, start, end) in sorted(good):
            if taken.find(b"x", start, end) < 0:
                taken[start:end] = b"x" * (end - start)
                chosen.append((kind, start, end))
        return chosen


def find_spans(text: str | None, model: PiiModel | None = None) -> tuple[list[Span], list[Span]]:
    """(spans of the fixed patterns, spans the model adds), each as (kind, start, end) by kind, then start.

    Offsets count code points, the end is exclusive. Null and empty texts hold nothing.
    """
    text = text or ""
    fixed = [*_emails(text), *(s for run in _RUN.finditer(text) for s in _run_spans(run[0], run.start()))]
    order = lambda s: (KINDS.index(s[0]), s[1])
    return sorted(fixed, key=order), sorted(model.choose(text, fixed) if model else [], key=order)


def _made_up(draw: random.Random, words: list[str]) -> tuple[str, str, str]:
    """A word before it, a made-up number or phrase, and the kind of personal data it is, or an empty text."""
    number = lambda *sizes: [str(draw.randrange(10 ** (n - 1), 10 ** n)) for n in sizes]
    word = lambda: draw.choice(words)
    form = draw.randrange(10)
    if form < 3:
        a, b, c = number(3, 3, 4)
        bare = draw.random() < 0.2
        written = a + b + c if bare else draw.choice([
            f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a} {b}{c}", f"0{a} {b} {c}", f"(0{a}) {b}{c}",
            f"0{a[0]} {a[1:]} {b[:2]} {c[:2]} {c[2:]}"])
        return (draw.choice(["tel.", "phone", "call", "Tel:", "fax", "mobile:"]) if bare or draw.random() < 0.5 else word(),
                written, "phone")
    if form < 6:
        year, month, day = draw.randint(1900, 2100), draw.randint(1, 12), draw.randint(1, 28)
        return word(), draw.choice([
            f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{month:02}-{day:02}-{year}", f"{day:02} {month:02} {year}",
            " ".join(number(*[draw.choice((1, 2, 3, 4))] * draw.randint(3, 12))),
            " ".join(f"{draw.randrange(100):02}" for _ in range(draw.randint(4, 20))), " ".join(number(3, 3, 3)),
            " ".join(f"0.{n}" for n in number(*[draw.randint(2, 6)] * draw.randint(1, 6))), "-".join(number(3, 1, 5, 3, 1)),
            f"{year}-{year + draw.randint(1, 9)}"]), ""
    if form < 8:
        name = draw.choice([word(), f"{word()}.{word()}", f"{word()}{draw.randrange(100)}"])
        sign, dot = draw.choice([(" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"),
                                 (" @ ", "."), (" [at] ", ".")])
        ending = draw.choice(["com", "org", "net", "de", "fr", "es", "info", "co.uk".replace(".", dot)])
        return draw.choice([word(), "mail", "contact", "email:"]), f"{name}{sign}{word()}{dot}{ending}", "email"
    return word(), draw.choice([f"{word()} at {word()}.{draw.choice(['com', 'org', 'de'])}", f"{word()} at {word()}.{word()}",
                                f"{word()} at {word()} dot {word()}ing", f"{word()} @ {word()}.{word()}ing"]), ""


def _lessons(snippets: list[str], seed: int = 7, made_up: int = 4000) -> tuple[np.ndarray, np.ndarray]:
    """Features and answers of proposals in known surroundings, side by side, and for made-up numbers and emails."""
    rows, answers = [], []

    def learn(text: str, truth: set[Span]) -> None:
        for span, features in _proposals(text):
            rows.append(features)
            answers.append(span in truth)

    known = []
    for text in snippets:
        spans = [s for run in _RUN.finditer(text) for s in _run_spans(run[0], run.start())]
        if len(spans) == 1:
            learn(text, set(spans))
            known.append((spans[0][0], text[spans[0][1]:spans[0][2]]))
    draw = random.Random(seed)
    for _ in range(len(known)):
        text, truth = "so ", set()
        for kind, number in draw.choices(known, k=draw.choice((2, 2, 3))):
            truth.add((kind, len(text), len(text) + len(number)))
            text += number + " "
        learn(text + "then", truth)
    words = [w for text in snippets for w in _WORD.findall(text)] or ["so", "then", "river"]
    for _ in range(made_up):
        before, written, kind = _made_up(draw, words)
        start = len(before) + 1
        learn(f"{before} {written}{draw.choice(['.', ',', ' ', ''])} {draw.choice(words)}",
              {(kind, start, start + len(written))} if kind else set())
    return np.array(rows, np.float64), np.array(answers, np.float64)


def fit_pii_model(docs: DataFrame, text_col: str = "text", *, max_snippets: int = 4000,
                  precision: float = 0.99) -> PiiModel:
    """Learn to tell numbers apart from the first ``max_snippets`` texts with a number run.

    The model learns from the surroundings of the first such run of a text, 160
    characters in all; made-up examples teach it where there is none.
    """
    found = F.regexp_instr(text_col, F.lit(_RUN.pattern))
    snippet = F.substring(text_col, F.greatest(found - _BEFORE, F.lit(1)), F.lit(_SNIPPET))
    snippets = [r[0] for r in docs.filter(found > 0).select(snippet).head(max_snippets)]
    rows, answers = _lessons(snippets)
    held_back = np.arange(len(rows)) % 3 == 0
    trees = fit_boosted_trees(rows[~held_back], answers[~held_back])
    scores = trees.probability(rows[held_back])
    thresholds = {}
    for number, kind in enumerate(KINDS):
        own = rows[held_back][:, 0] == number
        order = np.argsort(-scores[own])
        right = np.cumsum(answers[held_back][own][order]) / np.arange(1, own.sum() + 1)
        enough = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(scores[own][order][enough[-1]])) if len(enough) else 2.0
    return PiiModel(trees, thresholds)


def pii_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              model: PiiModel | None = None) -> DataFrame:
    """Per row of ``docs``: ``id_col``, ``fixed`` and ``added``, arrays of (kind, start, end).

    Every row gives one row, repeated ones too; a text without findings has empty arrays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t, shared.value) for t in batch["text"]]
            yield pd.DataFrame({id_col: batch["id"], "fixed": [f for f, _ in found], "added": [a for _, a in found]})

    span = "array<struct<kind: string, start: long, end: long>>"
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, f"`{id_col}` {id_type}, fixed {span}, added {span}")


def redact_text(text: str | None, model: PiiModel | None = None) -> str | None:
    """The text with every found span replaced by its kind in brackets; overlapping spans go as one."""
    if not text:
        return text
    fixed, added = find_spans(text, model)
    out, done = [], 0
    for kind, start, end in sorted([*fixed, *added], key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, text_col: str = "text", model: PiiModel | None = None,
           length_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced.

    ``length_col`` names a column that holds the text's length in characters
    and is brought up to date. Other columns, null texts and the number of rows
    stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact_text(t, shared.value), na_action="ignore")

    clean = docs.withColumn(text_col, redacted(F.col(text_col)))
    if length_col is None:
        return clean
    return clean.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType))
