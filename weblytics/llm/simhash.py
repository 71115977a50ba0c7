"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of eight segments. If two
fingerprints differ in at most ``d`` bits, then some segment starts a chain in
which, for every length ``l``, the first ``l`` segments differ in at most
``l * d / 8`` bits together. For three bits these budgets are 0, 0, 1, 1, 1,
2, 2, 3: two segments in a row are equal and at most one of the next three
differs. So two fingerprints that link share a key made of the two equal
segments and two of the next three, 32 bits in all. They meet on such a key by
an equality join, pass the budgets of the longer chain, and only then the full
Hamming check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.llm.components import connected_components
from weblytics.llm.groups import comparison_groups, map_groups
from weblytics.llm.row_keys import match_rows, text_key
from weblytics.llm.scratch import stored
from weblytics.llm.slice_hash import xxh64_slices

SEED = 42
SEGMENTS = 8
SEGMENT_BITS = 8
BLOCK_ROWS = 4096
_SLICE = 16_384
_RUN_CHARS = 500_000


def text_fingerprints(texts: list[str | None], shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text as an unsigned number; zero for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    Every shingle counts as often as it occurs; a text with fewer words than a
    shingle is one shingle. A bit is set if more than half the hashes set it.
    The texts are hashed together, slice by slice.
    """
    split = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    words = [w for ws in split for w in ws]
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends + 1))
    span = np.minimum(counts, shingle_words)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = np.flatnonzero(place <= (counts - span)[text])  # the first word of every shingle
    ones = np.zeros((len(texts), 64), np.int64)
    for at in range(0, len(first), _SLICE):
        word = first[at:at + _SLICE]
        owner = text[word]
        hashes = xxh64_slices(joined, starts[word], ends[word + span[owner] - 1] - starts[word], SEED)
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        cuts = np.concatenate(([0], np.flatnonzero(owner[1:] != owner[:-1]) + 1))
        ones[owner[cuts]] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int32)
    majority = ones * 2 > (counts - span + 1)[:, None]
    return np.packbits(majority, axis=1).view(">u8").astype(np.uint64).ravel()


def _pieces(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in runs of about ``_RUN_CHARS`` characters, a longer text by itself."""
    run, chars = [], 0
    for t in texts:
        if run and chars + len(t or "") > _RUN_CHARS:
            yield run
            run, chars = [], 0
        run.append(t)
        chars += len(t or "")
    if run:
        yield run


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, *, keyed: bool = False) -> DataFrame:
    """(id, fingerprint) per row of ``docs``, with ``keyed`` also text_key; the fingerprint's bits are a signed long."""
    key = ["text_key"] * keyed

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({**{c: batch[c] for c in ["id", *key]}, "fingerprint": np.concatenate(
                [np.zeros(0, np.int64), *(text_fingerprints(run, shingle_words).view(np.int64)
                                          for run in _pieces(batch["text"].tolist()))])})

    id_type = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col)
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), *[text_key(text).alias(c) for c in key]).mapInPandas(
        run, f"id {id_type}, " + "text_key string, " * keyed + "fingerprint long")


def _budgets(max_bits: int) -> list[int]:
    return [length * max_bits // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _chain_keys(max_bits: int) -> list[tuple[int, int]]:
    """(left rotation, mask) of every key on which linked fingerprints can meet.

    The chain is followed up to the last length whose budget is one bit: all
    its segments but one are equal, and the leading ones always are.
    """
    budgets = _budgets(max_bits)
    equal, length = budgets.count(0), sum(b <= 1 for b in budgets)
    if equal == 0 or equal == SEGMENTS:
        raise ValueError("max_bits must be from 1 to 7")
    segment = lambda k: ((1 << SEGMENT_BITS) - 1) << (64 - SEGMENT_BITS * (k + 1))
    chain = sum(segment(k) for k in range(length))
    masks = [chain & ~segment(k) for k in range(equal, length)] or [chain]
    return [(SEGMENT_BITS * start, mask) for start in range(SEGMENTS) for mask in masks]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _rotated(bits: Column, by: int) -> Column:
    return bits if by == 0 else F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by))


def _linked(max_bits: int):
    """Compare the fingerprints of one group; return edges that span its linked ones.

    Whatever an already linked fingerprint reaches is taken out of the search,
    so a tight group of near copies costs few passes and yields a tree, not
    all of its pairs.
    """
    budgets = _budgets(max_bits)

    def compare(group: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        bits = np.unique(group["fingerprint"]).view(np.uint64)
        by = np.uint64(group["rotation"][0])
        ring = bits if by == 0 else (bits << by) | (bits >> np.uint64(64 - int(by)))
        left, right = [], []
        rest = np.arange(len(bits))
        while len(rest) > 1:
            reached, rest = [rest[0]], rest[1:]
            while reached and len(rest):
                at = reached.pop()
                differing = ring[rest] ^ ring[at]
                near = np.ones(len(rest), bool)
                for length, budget in enumerate(budgets, 1):
                    if length == SEGMENTS or budget != budgets[length]:  # the longest chain of each budget
                        chain = differing >> np.uint64(64 - SEGMENT_BITS * length)
                        near[near] = np.bitwise_count(chain[near]) <= budget
                hits = rest[near]
                left.append(np.full(len(hits), bits[at]))
                right.append(bits[hits])
                reached.extend(hits)
                rest = rest[~near]
        if not left:
            return {}
        return {"left": np.concatenate(left).view(np.int64), "right": np.concatenate(right).view(np.int64)}

    return compare


def fingerprint_links(distinct: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Edges (left, right) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``. Fingerprints that differ in
    at most ``max_bits`` bits are connected by the edges, directly or through
    others that are.
    """
    keys = F.array(*[F.struct(F.lit(by).alias("rotation"), F.lit(_signed(mask)).alias("mask"),
                              _rotated(F.col("fingerprint"), by).bitwiseAND(F.lit(_signed(mask))).alias("key"))
                     for by, mask in _chain_keys(max_bits)])
    index = distinct.select("fingerprint", F.inline(keys))
    groups = comparison_groups(index, ["rotation", "mask", "key"], "fingerprint", block_rows)
    return map_groups(groups.select("fingerprint", "rotation", "_group"), _linked(max_bits),
                      "left long, right long").distinct()


def _components(prints: DataFrame, max_bits: int, *first: Column) -> DataFrame:
    """(fingerprint, component) and the aggregates ``first`` for each distinct fingerprint of ``prints``."""
    distinct = prints.groupBy("fingerprint").agg(*first)
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    parts = connected_components(links, "left", "right").withColumnRenamed("node", "fingerprint")
    return distinct.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id of the group, the row's
    own included. Texts that are null or hold no words have fingerprint zero
    and form a group with each other. A row with a null id belongs to its
    group without naming it; a group of null ids only has a null component_id.
    Repeated rows are kept; other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    labelled = _components(prints, max_bits, F.min("id").alias("first_id"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each SimHash group, the one with the smallest id.

    Repeated rows of that document are repeated copies, so only one stays. A
    document with a null id stays only if its group has no other id. Documents
    of different groups never replace each other, even if they share an id.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words, keyed=True), "fingerprints")
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_key")
    kept = (_components(prints, max_bits, F.min(row).alias("first")).groupBy("component")
            .agg(F.min("first").alias("first")).select("first.id", "first.text_key"))
    return match_rows(docs, kept, id_col, text_col, "left_semi", once=True)
