"""Nearest vectors by inner product with a vantage-point tree per shard.

The triangle inequality needs a distance. With one more coordinate that lifts
every vector to the same length M, the vectors of largest inner product with a
query are its nearest points: d^2 = |q|^2 + M^2 - 2 q.x.

Vectors are dealt to shards by hash. Queries visit every shard in blocks, each
shard returns its best hits, and a ranking per query keeps the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblytics.llm.vectors import matrix, usable

LEAF_ROWS = 512
_ROUNDING = 1e-9  # relative to the largest possible product


@dataclass
class _Node:
    rows: np.ndarray | None = None  # of a leaf
    vantage: np.ndarray | None = None
    children: tuple = ()  # (node, least and largest distance from the vantage point)


class VantageTree:
    """Vectors of one shard; ``search`` finds the best inner products for a block of queries.

    ``factor`` relaxes pruning: a subtree is passed over if its least possible
    distance times ``factor`` exceeds the k-th best distance so far. With 1 the
    result is exact; larger factors look at less and may miss hits.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, factor: float = 1.0):
        self.ids, self.vectors, self.longest, self.factor = ids, vectors, longest, factor
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.lifted = np.column_stack([vectors, np.sqrt(np.maximum(longest ** 2 - squares, 0))])
        self.root = self._build(np.argsort(ids, kind="stable"))

    def _build(self, rows: np.ndarray) -> _Node:
        if len(rows) <= LEAF_ROWS:
            return _Node(rows=rows)
        vantage = self.lifted[rows[len(rows) // 2]]
        distances = np.linalg.norm(self.lifted[rows] - vantage, axis=1)
        order = np.argsort(distances, kind="stable")  # halves by rank: equal distances cannot unbalance the tree
        halves = np.array_split(order, 2)
        return _Node(vantage=vantage, children=tuple(
            (self._build(rows[h]), distances[h[0]], distances[h[-1]]) for h in halves))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query number, vector id, product) of the k best other vectors of every query."""
        self.queries, self.query_ids, self.k = queries, query_ids, k
        self.lengths = np.einsum("ij,ij->i", queries, queries)
        self.slack = _ROUNDING * self.longest * np.sqrt(self.lengths)
        self.worst = np.full(len(queries), -np.inf)
        self.hits = (np.zeros(0, np.int64), np.zeros(0, self.ids.dtype), np.zeros(0))
        self._visit(self.root, np.arange(len(queries)))
        return self.hits

    def _visit(self, node: _Node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if node.rows is not None:
            self._compare(node.rows, asking)
            return
        to_vantage = np.sqrt(np.maximum(
            self.lengths[asking] + self.longest ** 2 - 2 * self.queries[asking] @ node.vantage[:-1], 0))
        least = [np.maximum(np.maximum(low - to_vantage, to_vantage - high), 0) for _, low, high in node.children]
        inner_first = to_vantage <= node.children[0][2]
        for near in (0, 1):  # every query sees its nearer half first
            mine = inner_first == (near == 0)
            for child in (near, 1 - near):
                reach = np.sqrt(np.maximum(self.lengths[asking] + self.longest ** 2 - 2 * (
                    self.worst[asking] - self.slack[asking]), 0))
                self._visit(node.children[child][0], asking[mine & (least[child] * self.factor <= reach)])

    def _compare(self, rows: np.ndarray, asking: np.ndarray) -> None:
        products = self.queries[asking] @ self.vectors[rows].T
        products[self.query_ids[asking][:, None] == self.ids[rows][None, :]] = -np.inf
        bound = self.worst[asking]
        if len(rows) > self.k:
            bound = np.maximum(bound, np.partition(products, -self.k, axis=1)[:, -self.k])
        q, r = np.nonzero((products >= (bound - self.slack[asking])[:, None]) & (products > -np.inf))
        q, r = asking[q], rows[r]
        # The block product rounds by position; equal vectors must give equal scores.
        exact = (self.queries[q] * self.vectors[r]).sum(axis=1)
        number, ids, score = (np.concatenate(x) for x in zip(self.hits, (q, self.ids[r], exact), strict=True))
        order = np.lexsort((ids, -score, number))
        number, ids, score = number[order], ids[order], score[order]
        place = np.arange(len(number)) - np.searchsorted(number, number)
        kept = place < self.k
        self.hits = number[kept], ids[kept], score[kept]
        last = place == self.k - 1
        self.worst[number[last]] = score[last]


def nearest_vectors(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                    k: int = 20, factor: float = 1.0, shard_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that satisfies ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, nearest
    first, ties to the smaller id; fewer rows if there are fewer candidates. A
    query is never its own candidate. Vectors that are null, all zero, or hold
    nulls or non-finite numbers take no part, nor do null ids; only vectors of
    equal length are compared. Repeated rows are candidates each.
    """
    rows = vectors.filter(F.col(id_col).isNotNull() & usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("size"),
        is_query.alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.sqrt(F.max(square)), F.lit(0.0))).first()
    shards = max(1, -(-total // shard_rows))
    stored = rows.select("id", "vector", "size", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                         F.lit(False).alias("asks"))
    asking = rows.filter("asks").select("id", "vector", "size", F.explode(
        F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "asks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, ids, held, tree = None, [], [], None
        for batch in batches:
            for (size, shard, asks), part in batch.groupby(["size", "shard", "asks"], sort=True):
                if now != (size, shard):
                    now, ids, held, tree = (size, shard), [], [], None
                if not asks:
                    ids.append(part["id"].to_numpy())
                    held.append(matrix(part["vector"]))
                    continue
                if not ids:  # a shard without vectors of this length
                    continue
                tree = tree or VantageTree(np.concatenate(ids), np.concatenate(held), longest * (1 + 1e-12), factor)
                query_ids = part["id"].to_numpy()
                number, found, score = tree.search(query_ids, matrix(part["vector"]), k)
                yield pd.DataFrame({"query_id": query_ids[number], id_col: found, "score": score})

    id_type = vectors.schema[id_col].dataType.simpleString()
    hits = (stored.unionByName(asking).repartition(shards, "size", "shard")
            .sortWithinPartitions("size", "shard", "asks")
            .mapInPandas(run, f"query_id {id_type}, `{id_col}` {id_type}, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return (hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", id_col, "score"))
