"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 4096


def top_n_by_count(counts: DataFrame, count_col: str, key_col: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``count_col`` (ties: smaller ``key_col``), ranked 1..n.

    ``orderBy`` + ``limit`` plans as a per-partition top-n and one merge of at
    most n rows per partition. The n winners are then gathered into a single
    array of at most n entries, sorted by (-count, key) and numbered by their
    position; no unbounded sort or window runs in one task.
    """
    top = counts.orderBy(F.desc(count_col), F.asc(key_col)).limit(n)
    entry = F.struct((-F.col(count_col)).alias("_neg"), F.col(key_col).alias(key_col),
                     F.col(count_col).alias(count_col))
    gathered = top.agg(F.sort_array(F.collect_list(entry)).alias("_top"))
    return (gathered.select(F.posexplode("_top").alias("_pos", "_row"))
            .select((F.col("_pos") + 1).cast("bigint").alias("rank"),
                    F.col(f"_row.{key_col}").alias(key_col), F.col(f"_row.{count_col}").alias(count_col)))


def numbered(ids: DataFrame, id_col: str, into: str) -> DataFrame:
    """``ids`` (distinct, one column) with a dense 32-bit number from 0.

    Ids are numbered within hash buckets, whose offsets come from one small
    table of bucket sizes, so no task sorts all ids. The numbers depend only on
    the ids. More than 2**31 ids end in an error.
    """
    bucketed = ids.select(id_col, F.pmod(F.xxhash64(id_col), F.lit(NUMBERING_BUCKETS)).alias("_bucket"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # at most one row per bucket
    offsets = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy(id_col)) - 1
    return (bucketed.withColumn("_place", place).join(F.broadcast(offsets), "_bucket")
            .select(id_col, (F.col("_offset") + F.col("_place")).cast("int").alias(into)))
