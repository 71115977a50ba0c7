"""Sparse vectors against a sparse matrix, slice by slice.

A user's scores for all items, or likenesses to all other users, are sums over
the items the user rated: one term for every pair of a vector's entry and a cell
in the matrix row of the same key. There are far more terms than entries and
cells, and about as many results as users times columns. So neither is shuffled:
the columns of the matrix are dealt to slices and the vectors to parts, each
slice meets each part in one task, and a task adds up its terms in memory, one
vector after the other. What moves is each cell once per part and each vector once
per slice. There are no more slices and parts than the cores and the memory ask
for, since each one more is another copy. When only the best results of a vector
are wanted, a task passes on no more than those.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblytics.operators.skew import shuffle_partitions

ENTRIES_PER_TASK = 250_000  # smaller inputs get fewer tasks
TASKS_PER_CORE = 2
MOST_CELLS = 4_000_000  # of a slice, about 100 MB
MOST_ENTRIES = 8_000_000  # of a part, about 130 MB
DENSE_SHARE = 4  # rows that fill more than one in so many columns are added up whole
HUGE = 1e100
ROWS_PER_BATCH = 200_000


def meet_in_slices(vectors: DataFrame, cells: DataFrame, term: Callable | tuple[Callable, ...], score: Callable, *,
                   best: int | None = None, decimals: int | None = None, skip_own: str | None = None,
                   without: DataFrame | None = None, least_terms: int = 1, partitions: int | None = None) -> DataFrame:
    """Every vector's results for the columns it meets: run, id, other, n_terms, score.

    ``vectors`` has id, key, x (longs and a double), each (id, key) once;
    ``cells`` has run, key, other, y, each (run, key, other) once. Every vector
    meets the matrix of every run. ``term(x, y)`` is summed over common keys in
    their ascending order; ``score(n_terms, total)`` turns sums into results. Both get numpy arrays.
    Several terms, as a tuple, give ``score`` as many totals.

    ``best`` keeps, for each vector, run and slice, the highest scores (rounded to
    ``decimals``; ties to the smaller column), which include the vector's best overall.
    ``skip_own`` leaves out columns: 'id', the vector's own id; 'keys', its own keys.
    ``without`` (id, other) names further columns to leave out for a vector. Columns
    met by fewer than ``least_terms`` terms have no result.
    Both inputs are read more than once, so pass stored tables where they are costly.
    """
    n_cells = max(cells.count(), 1)
    n_entries, n_vectors = vectors.agg(F.count(F.lit(1)), F.approx_count_distinct("id")).first()
    n_entries = max(n_entries + (0 if without is None else without.count()), 1)
    slices, parts = _slices_and_parts(n_cells, n_entries, n_vectors * (best or 0), partitions or min(
        shuffle_partitions(cells), TASKS_PER_CORE * cells.sparkSession.sparkContext.defaultParallelism,
        math.ceil((n_cells + n_entries) / ENTRIES_PER_TASK)))

    task = lambda slice_, part: (slice_ * parts + part).cast("int").alias("task")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    no_keys = F.lit(None).cast("array<long>").alias("left_out")
    copied_rows = (cells.withColumn("slice", F.pmod(F.xxhash64("run", "other"), F.lit(slices)))
                   .groupBy("run", "slice", "key").agg(F.collect_list(F.struct("other", "y")).alias("row"))
                   .withColumn("part", numbers(parts))
                   .select(task(F.col("slice"), F.col("part")), F.lit(False).alias("is_vector"), "run", F.col("key").alias("id"),
                           F.col("row.other").alias("keys"), F.col("row.y").alias("values"), no_keys))
    whole = vectors.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "x"))).alias("row"))
    if without is None:
        whole = whole.withColumn("left_out", no_keys)
    else:
        whole = whole.join(without.groupBy("id").agg(F.collect_list("other").alias("left_out")), "id", "left")
    copied_vectors = (whole.withColumn("slice", numbers(slices))
                      .select(task(F.col("slice"), F.pmod(F.xxhash64("id"), F.lit(parts))), F.lit(True).alias("is_vector"),
                              F.lit(None).cast("string").alias("run"), "id", F.col("row.key").alias("keys"), F.col("row.x").alias("values"), "left_out"))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        matrix = _Matrix(table.filter(pc.invert(table["is_vector"])))
        found = _results(table.filter(table["is_vector"]), matrix, term if isinstance(term, tuple) else (term,),
                         score, best, decimals, skip_own, least_terms)
        for run, *columns in _in_batches(found):
            yield pa.RecordBatch.from_arrays([matrix.runs.take(pa.array(run)), *map(pa.array, columns)],
                                             ["run", "id", "other", "n_terms", "score"])

    # Each task gets a partition of its own, sized by its work and not by the little that it reads.
    return (copied_rows.unionByName(copied_vectors).repartitionById(slices * parts, "task").groupBy("task")
            .applyInArrow(meet, "run string, id long, other long, n_terms long, score double"))


def _slices_and_parts(n_cells: int, n_entries: int, n_best: int, tasks: int) -> tuple[int, int]:
    """Of all ways to make about ``tasks`` tasks that fit in memory, the one that moves least.

    Cells are copied to every part; vectors, and the best results that come back, to and from every slice.
    """
    least_slices, least_parts = math.ceil(n_cells / MOST_CELLS), math.ceil(n_entries / MOST_ENTRIES)
    ways = [(max(math.ceil(tasks / parts), least_slices), parts) for parts in range(least_parts, max(tasks, least_parts) + 1)]
    return min(ways, key=lambda way: n_cells * way[1] + (n_entries + n_best) * way[0])


class _Matrix:
    """The rows of a slice. Columns are numbered by run, then by ``other``."""

    def __init__(self, rows: pa.Table) -> None:
        runs = pc.dictionary_encode(rows["run"], null_encoding="encode").combine_chunks()
        self.runs = runs.dictionary
        (others, starts), (ys, _) = _lists(rows["keys"]), _lists(rows["values"])
        others, place = np.unique(others, return_inverse=True)
        run_of_cell = np.repeat(runs.indices.to_numpy().astype(np.int64), np.diff(starts))
        columns, place = np.unique(run_of_cell * len(others) + place, return_inverse=True)
        self.others = others[columns % max(len(others), 1)]
        self.run_starts = np.searchsorted(columns, np.arange(len(self.runs) + 1) * len(others))
        keys = np.repeat(rows["id"].to_numpy(), np.diff(starts))
        order = np.argsort(keys, kind="stable")
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.starts, self.places, self.ys = np.append(starts, len(keys)), place[order], ys[order]
        self._whole: dict[int, tuple[np.ndarray, np.ndarray, bool]] = {}

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where there is none."""
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[rows] == keys, rows, -1)

    def add(self, row: int, x: float, terms: tuple[Callable, ...], n_terms: np.ndarray, totals: np.ndarray) -> None:
        """Add the terms of ``x`` and one row; no column occurs twice in a row."""
        cells = slice(self.starts[row], self.starts[row + 1])
        if (cells.stop - cells.start) * DENSE_SHARE <= len(self.others):
            places = self.places[cells]
            n_terms[places] += 1
            for total, term in zip(totals, terms):
                total[places] += term(x, self.ys[cells])
            return
        if row not in self._whole:
            present, ys = np.zeros((2, len(self.others)))
            present[self.places[cells]], ys[self.places[cells]] = 1, self.ys[cells]
            self._whole[row] = present, ys, bool((np.abs(ys) < HUGE).all())
        present, ys, usual = self._whole[row]
        n_terms += present
        for total, term in zip(totals, terms):
            if usual and abs(x) < HUGE:
                total += term(x, ys) * present
            else:  # zero times infinity would spoil the other columns
                np.add(total, term(x, ys), out=total, where=present > 0)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries, and where each row's entries start (one more at the end). A null list is empty."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy()
    return pc.list_flatten(column).to_numpy(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _results(vectors: pa.Table, matrix: _Matrix, terms: tuple[Callable, ...], score: Callable, best: int | None,
             decimals: int | None, skip_own: str | None, least_terms: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(run, id, columns, numbers of terms, scores) of one vector and run after the other."""
    if not len(vectors) or not len(matrix.keys):
        return
    (keys, starts), (xs, _), (left_out, left_starts) = (_lists(vectors[c]) for c in ("keys", "values", "left_out"))
    rows = matrix.find(keys)
    n_terms, totals = np.zeros(len(matrix.others)), np.zeros((len(terms), len(matrix.others)))
    for i, own in enumerate(vectors["id"].to_numpy()):
        entries = slice(starts[i], starts[i + 1])
        n_terms[:], totals[:] = 0, 0
        for row, x in zip(rows[entries], xs[entries]):
            if row >= 0:
                matrix.add(row, x, terms, n_terms, totals)
        skipped = [left_out[left_starts[i]:left_starts[i + 1]]]
        if skip_own:
            skipped.append(keys[entries] if skip_own == "keys" else np.array([own]))
        skipped = np.concatenate(skipped)
        for run, (first, end) in enumerate(zip(matrix.run_starts, matrix.run_starts[1:])):
            others, counts = matrix.others[first:end], n_terms[first:end]
            if len(skipped):
                at = np.minimum(np.searchsorted(others, skipped), len(others) - 1)
                counts[at[others[at] == skipped]] = 0
            met = np.flatnonzero(counts >= least_terms)
            scores = score(counts[met], *totals[:, first:end][:, met])
            if best is not None and len(met) > best:
                kept = _highest(scores if decimals is None else np.round(scores, decimals), best)
                met, scores = met[kept], scores[kept]
            if len(met):
                yield np.full(len(met), run), np.full(len(met), own), others[met], counts[met].astype(np.int64), scores


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores; of equal ones the first. NaN is the highest, as in Spark."""
    last = np.partition(scores, len(scores) - n)[len(scores) - n]
    if np.isnan(last):
        return np.flatnonzero(np.isnan(scores))[:n]
    above = np.flatnonzero((scores > last) | np.isnan(scores))
    return np.concatenate([above, np.flatnonzero(scores == last)[:n - len(above)]])


def _in_batches(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """The same columns, joined to batches of about ``ROWS_PER_BATCH`` rows."""
    held, size = [], 0
    for columns in found:
        held.append(columns)
        size += len(columns[0])
        if size >= ROWS_PER_BATCH:
            yield [np.concatenate(c) for c in zip(*held)]
            held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]
