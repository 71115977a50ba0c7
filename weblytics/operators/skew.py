"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When a single user or
movie holds a third of all ratings, that task does a third of the work alone
(for self-joins, a square of it). ``salted_join`` finds such hot keys with a
partial aggregation, splits each hot key's left rows over several salt values
and copies its right rows once per salt, so the hot key is joined by many
tasks. Cold keys keep salt 0 and are not copied. The result is exactly the
plain join.

The work of a key is (left rows) x (right rows), the number of joined rows it
produces. The join gets N = ceil(total work / ``rows_per_task``) partitions,
at most the session's shuffle partition count, and a key is hot when its work
exceeds ``total / N``, the fair share of one task; it gets
``ceil(work * N / total)`` salts, so every salt does about a fair share. At
most N keys can be hot, which bounds the hot-key table (collected and
broadcast) whatever the data size.

Both sides are repartitioned into N partitions on (key, salt). The CF joins
multiply rows (one rating meets a whole matrix row), so their inputs are small
next to their output; left to itself, adaptive execution would merge the
small input partitions into a few tasks that then produce all of the output.
Sizing the width by the output keeps every task near ``rows_per_task``.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

SALT = "_salt"
_SALTS = "_salts"


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_work(left: DataFrame, right: DataFrame | None, on: list[str]) -> DataFrame:
    """Per key: left rows times right rows (just left rows without ``right``)."""
    left_rows = left.groupBy(*on).agg(F.count(F.lit(1)).cast("double").alias("_work"))
    if right is None:
        return left_rows
    right_rows = right.groupBy(*on).agg(F.count(F.lit(1)).alias("_r"))
    return left_rows.join(right_rows, on).select(*on, (F.col("_work") * F.col("_r")).alias("_work"))


def hot_keys(left: DataFrame, right: DataFrame | None, on: list[str], partitions: int | None = None,
             rows_per_task: int = 1_000_000) -> tuple[DataFrame, int]:
    """The hot keys with their salt counts, and the join width N.

    At most two small jobs: the total work, then (when N > 1) the keys above
    ``total / N`` (at most N rows, collected and turned into a broadcastable
    table).
    """
    # One row per key, kept for the two passes below so the inputs are read once.
    work = _key_work(left, right, on).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = work.agg(F.sum("_work")).first()[0] or 0.0
        n = partitions or max(1, min(shuffle_partitions(left), math.ceil(total / rows_per_task)))
        share = max(total / n, 1.0)
        # Fewer than n keys can each exceed total / n, so this collects under n rows.
        # With one task no key can exceed the total, and the pass is skipped.
        hot = [] if n == 1 else (
            work.filter(F.col("_work") > share)
            .select(*on, F.least(F.ceil(F.col("_work") / share), F.lit(n)).cast("int").alias(_SALTS))
            .collect())
    finally:
        work.unpersist()
    schema = work.select(*on).schema.add(_SALTS, IntegerType())
    return left.sparkSession.createDataFrame(hot, schema), n


def spread_hot_keys(df: DataFrame, on: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition ``df`` by ``on``, spreading each hot key's rows over several tasks.

    Cold keys stay whole in one partition, so a per-key aggregation right
    after is complete within each task for them.
    """
    hot_table, n = hot_keys(df, None, on, partitions or shuffle_partitions(df))
    hot = F.broadcast(hot_table)
    return (df.join(hot, on, "left")
            .withColumn(SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                        .otherwise(F.pmod(F.xxhash64(*df.columns), F.col(_SALTS)).cast("int")))
            .drop(_SALTS)
            .repartition(n, *on, SALT)
            .drop(SALT))


def salted_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner",
                condition: Column | None = None, *, partitions: int | None = None,
                rows_per_task: int = 1_000_000) -> DataFrame:
    """Equi-join on ``on`` (plus an optional extra ``condition``) that splits hot keys.

    ``how`` may be 'inner' or 'left'; every left row meets every matching
    right row exactly once, as in the plain join. Columns other than ``on``
    must not clash between the sides. ``partitions`` fixes the join width
    (default: sized by the work, see the module notes). A hot key's left rows are split and its
    right rows copied, so put the side with more rows per hot key on the left.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot_table, n = hot_keys(left, right, on, partitions, rows_per_task)
    hot = F.broadcast(hot_table)
    # A deterministic salt, so a retried task sends every row to the same place.
    salted_left = (left.join(hot, on, "left")
                   .withColumn(SALT, F.when(F.col(_SALTS).isNull(), F.lit(0))
                               .otherwise(F.pmod(F.xxhash64(*left.columns), F.col(_SALTS)).cast("int")))
                   .drop(_SALTS)
                   .repartition(n, *on, SALT))
    copied_right = (right.join(hot, on, "left")
                    .withColumn(SALT, F.explode(
                        F.when(F.col(_SALTS).isNull(), F.array(F.lit(0)))
                         .otherwise(F.sequence(F.lit(0), F.col(_SALTS) - 1))))
                    .drop(_SALTS)
                    .repartition(n, *on, SALT))
    keys = [*on, SALT]
    if condition is None:
        joined = salted_left.join(copied_right, keys, how)
    else:
        # Both sides often come from one DataFrame: renaming the right keys
        # keeps the equality from resolving to one column on both sides.
        right_keys = {k: f"_right_{k}" for k in keys}
        renamed = copied_right.withColumnsRenamed(right_keys)
        cond = [F.col(k) == F.col(r) for k, r in right_keys.items()]
        joined = salted_left.join(renamed, [*cond, condition], how).drop(*right_keys.values())
    return joined.drop(SALT)
