"""Compare the rows of each key with each other, in bounded pieces.

Candidate search files every item under several keys and then compares items
that share one. A key that very many items share must not be compared in one
task. ``comparison_groups`` cuts such a key's rows into blocks and forms one
group per pair of blocks, so that any two rows of a key still meet in at least
one group and no group holds more than about ``2 * block_rows`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = "_group"


def comparison_groups(rows: DataFrame, keys: list[str], spread_by: str, block_rows: int) -> DataFrame:
    """``rows`` of keys that at least two rows share, with a group id per pair of blocks.

    ``spread_by`` names the column that deals rows to blocks; rows with equal
    values stay together. Keys with a null never match. Two rows of one block
    also meet in the block's groups with others: to treat every pair once, skip
    pairs of equal ``_block`` where ``_own`` is false.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size")).filter("_size > 1")
    blocks = F.ceil(F.col("_size") / F.lit(block_rows)).cast("int")
    block = F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int")
    pair = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                       lambda j: F.struct(F.least("_block", j).alias("a"), F.greatest("_block", j).alias("b")))
    return (rows.join(sizes, keys)
            .withColumn("_blocks", blocks).withColumn("_block", block)
            .withColumn("_pair", F.explode(pair))
            .withColumn(GROUP, F.xxhash64(*keys, "_pair.a", "_pair.b"))
            .withColumn("_own", F.col("_pair.a") == F.col("_pair.b"))
            .drop("_size", "_blocks", "_pair"))


def map_groups(rows: DataFrame, compare: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]],
               schema: str) -> DataFrame:
    """Apply ``compare`` to the rows of each group of ``comparison_groups``.

    ``compare`` takes and returns columns as arrays; an empty dict adds no
    rows. Groups are streamed in order of their id, so that only the rows of
    one group and one Arrow batch are held at a time. Keys whose group ids
    collide are compared together: ``compare`` must itself tell what matches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {}
        last = None
        for batch in batches:
            if not len(batch):
                continue
            ids = batch[GROUP].to_numpy()
            columns = {c: batch[c].to_numpy() for c in batch.columns if c != GROUP}
            made: list[dict[str, np.ndarray]] = []
            starts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1), len(ids)]
            for start, end in zip(starts, starts[1:], strict=False):
                if last is not None and ids[start] != last:
                    made.append(compare({c: np.concatenate(v) for c, v in held.items()}))
                    held = {}
                last = ids[start]
                for c, values in columns.items():
                    held.setdefault(c, []).append(values[start:end])
            yield from _table(made)
        if held:
            yield from _table([compare({c: np.concatenate(v) for c, v in held.items()})])

    return rows.repartition(GROUP).sortWithinPartitions(GROUP).mapInPandas(run, schema)


def _table(parts: list[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
    parts = [p for p in parts if p]
    if parts:
        yield pd.DataFrame({c: np.concatenate([p[c] for p in parts]) for c in parts[0]})
