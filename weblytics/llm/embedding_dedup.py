"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and a vector lies in the cell of the filter with the
largest product. Directions are a product code: the space is turned at random,
so that no columns weigh more than others, and cut into four blocks with a few
random code words each; every combination of code words is a direction.

Two vectors at the least cosine or above are both within half of its angle of
their midpoint. So each vector joins every filter whose cell may hold such a
midpoint, which the code words of each block tell without looking at each
direction. The pairs then meet in the filter of their midpoint and are verified.

Equal vectors are compared once, as a class with a size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.llm.components import connected_components
from weblytics.llm.groups import comparison_groups, map_groups
from weblytics.llm.scratch import stored
from weblytics.llm.vectors import matrix, usable

CODE_BLOCKS = 4
CELL_ROWS = 16
SQUARED_DEVIATIONS = 25
BLOCK_ROWS = 1024
_SEED = 11


class ProductCode:
    """Random unit code words for each block of columns of the turned space."""

    def __init__(self, dimensions: int, words: int):
        draw = np.random.default_rng(_SEED)
        self.turn = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
        widths = [len(part) for part in np.array_split(np.arange(dimensions), min(CODE_BLOCKS, dimensions))]
        self.ends = np.cumsum(widths)[:-1]
        codes = [draw.standard_normal((words, width)) for width in widths]
        # A block of one column has two directions only.
        self.codes = [np.unique(c / np.linalg.norm(c, axis=1, keepdims=True), axis=0) for c in codes]
        self.sizes = tuple(len(c) for c in self.codes)

    def products(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each block, the products of the rows of ``unit`` with the code words."""
        return [part @ c.T for part, c in zip(np.split(unit @ self.turn, self.ends, axis=1), self.codes, strict=True)]

    def near_filters(self, unit: np.ndarray, least_cosine: float) -> list[np.ndarray]:
        """For each row, all filters whose cells may hold its midpoint with a vector at ``least_cosine`` or above.

        A code word becomes the best of its block only after a move across the
        planes between it and each better word. The squares of these moves add
        up over the blocks, to the squared tangent of half the angle at most.
        In the turned space the way to the midpoint has a random direction, so
        that only its share of one column counts, with five standard deviations
        of room; up to 25 columns this is the full bound.
        """
        lowest = least_cosine - 1e-6  # covers rounding
        reach = (1 - lowest) / (1 + lowest) * min(1.0, SQUARED_DEVIATIONS / unit.shape[1])
        moves = []
        for table, code in zip(self.products(unit), self.codes, strict=True):
            apart = np.linalg.norm(code[:, None] - code[None, :], axis=2) + np.eye(len(code))
            moves.append(np.stack([((table - table[:, [w]]) / apart[w]).max(axis=1) ** 2 for w in range(len(code))], axis=1))
        found = []
        for row in range(len(unit)):
            total, names = np.zeros(1), np.zeros(1, np.int64)
            for move in moves:
                sums = total[:, None] + move[row]
                at, word = np.nonzero(sums <= reach)
                total, names = sums[at, word], names[at] * move.shape[1] + word
            found.append(names)
        return found

    def midpoints_in(self, unit: np.ndarray, number: int) -> np.ndarray:
        """Which pairs of rows have their midpoint in the cell of filter ``number``."""
        inside = np.ones((len(unit), len(unit)), bool)
        for table, best in zip(self.products(unit), np.unravel_index(number, self.sizes), strict=True):
            for word in range(table.shape[1]):
                lead = table[:, best] - table[:, word]
                if word < best:  # a tie goes to the first word
                    inside &= lead[:, None] + lead[None, :] > 0
                elif word > best:
                    inside &= lead[:, None] + lead[None, :] >= 0
        return inside


@lru_cache(maxsize=4)
def product_code(dimensions: int, words: int) -> ProductCode:
    """The code for vectors of a length, made once per Python worker."""
    return ProductCode(dimensions, words)


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _filter_rows(least_cosine: float, words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                for at in range(0, len(part), BLOCK_ROWS):
                    rows = part.iloc[at:at + BLOCK_ROWS]
                    found = product_code(length, words).near_filters(_unit(rows["vector"]), least_cosine)
                    yield pd.DataFrame({"rep": rows["rep"], "label": rows["label"], "length": length, "filters": found})
    return run


def _linked(least_cosine: float, words: int):
    """Verify the vectors of a filter; count each link in the filter of its midpoint."""
    def compare(group: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        unit = _unit(group["vector"])
        linked = unit @ unit.T >= least_cosine
        np.fill_diagonal(linked, False)
        if not linked.any():
            return {}
        rows = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(rows, rows)]
        own, block, reps, sizes = (group[c][rows] for c in ("_own", "_block", "rep", "size"))
        linked &= product_code(unit.shape[1], words).midpoints_in(unit[rows], group["filter"][0])
        linked &= own[:, None] | (block[:, None] != block[None, :])
        links = linked @ sizes
        parent, rest = reps.copy(), links > 0
        for start in np.flatnonzero(rest):  # a spanning tree for each part of the group
            reached = [start] if rest[start] else []
            rest[start] = False
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & rest)
                parent[new], rest[new] = reps[at], False
                reached.extend(new)
        some = links > 0
        return {"rep": reps[some], "parent": parent[some], "links": links[some]}

    return compare


def embedding_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", *, least_cosine: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least_cosine`` or more.

    Returns per row of ``vectors``: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, its own
    included) and ``kept`` (true for that smallest id). A vector that is null,
    all zero, or holds nulls or non-finite numbers links with nothing, nor does
    one without a label or id.

    Up to 25 columns all such pairs are found. Above, a pair is missed only if
    the random turn puts its difference five standard deviations off, whatever
    the vectors look like and however many there are. The number of filters
    grows with the table, so that their cells stay small.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    valid = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))
    # Two hashes of 64 bits tell vectors apart.
    key = ["label", "key_a", "key_b"]
    keyed = valid.withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit("b"), "vector")})
    members = stored(keyed.select("id", *key), "vector-members")
    classes = members.groupBy(*key).agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("size"))
    reps = stored(valid.join(classes.select(F.col("rep").alias("id"), "size"), "id").dropDuplicates(["id"])
                  .select(F.col("id").alias("rep"), "label", "vector", "size"), "vector-classes")
    words = max(2, int(np.ceil((reps.count() / CELL_ROWS) ** (1 / CODE_BLOCKS))))

    types = {f.name: f.dataType.simpleString() for f in reps.schema}
    decoded = stored(reps.select("rep", "label", "vector").mapInPandas(
        _filter_rows(least_cosine, words), f"rep {types['rep']}, label {types['label']}, length int, "
        "filters array<long>"), "filters")
    index = decoded.select("rep", "label", "length", F.explode("filters").alias("filter"))
    groups = (comparison_groups(index, ["label", "length", "filter"], "rep", BLOCK_ROWS)
              .join(reps.select("rep", "vector", "size"), "rep"))
    found = stored(map_groups(groups.drop("label", "length"), _linked(least_cosine, words),
                              f"rep {types['rep']}, parent {types['rep']}, links long"), "vector-links")

    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "rep", "parent").withColumnRenamed("node", "rep")
    described = (classes.join(links, "rep", "left").join(parts, "rep", "left").select(
        *key, (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id")))
    linked = members.join(described, key).select("id", "n_links", "component_id")
    single = rows.filter(~(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("vector")))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(single).select(
        F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
