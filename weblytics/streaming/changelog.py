"""A keyed table kept as a changelog of micro-batches.

Plain parquet has no MERGE, so a streaming sink here writes each micro-batch
into its own ``batch_id=N`` folder with dynamic partition overwrite. A batch
that is replayed after a failure (same id, same input) overwrites exactly its
own folder, which makes the sink exactly-once together with the query's
checkpoint. Readers fold the changelog: the latest row per key, or the sum of
increments per key.

Every few batches the writer stores the folded table as a new base. Readers
take the newest finished base and the batches after it, so reading costs the
same however long a stream has been running. Bases and batches are never
changed or deleted once written, which keeps running readers safe.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"
BASES = "_bases"  # Spark skips such a folder when it reads the batches beside it
FOLD_EVERY = 16


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch as partition ``batch_id``, replacing a previous attempt."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH).parquet(path))


def _newest_base(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The last batch that the newest finished base holds, and its folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path, BASES)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    bases = [s.getPath() for s in files.listStatus(folder)]
    done = [(int(b.getName().split("-")[0]), b.toString()) for b in bases
            if files.exists(spark._jvm.org.apache.hadoop.fs.Path(b, "_SUCCESS"))]
    return max(done, default=None)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows of the newest base and of all batches after it, each with its ``batch_id``.

    ``schema`` names the columns without the batch id. Before the first result
    is stored, or the folder exists, the table is empty.
    """
    full = f"{schema}, {BATCH} long"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], full)
    log = spark.read.schema(full).parquet(path)
    if (base := _newest_base(spark, path)) is None:
        return log
    last, stored = base
    return (spark.read.schema(schema).parquet(stored).withColumn(BATCH, F.lit(last).cast("long"))
            .unionByName(log.filter(F.col(BATCH) > last)))


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, brought up to date by every micro-batch.

    ``fold`` turns rows of ``schema`` (and their ``batch_id``) from several
    batches into one row per key; folding a folded table again with later
    batches must give the same as folding all batches at once.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        return self.fold(read_log(spark, path, self.schema))

    def merge(self, df: DataFrame, path: str, batch_id: int, fold_every: int = FOLD_EVERY) -> None:
        """Insert or update the rows of a batch; merging the same batch again changes nothing."""
        write_batch(df, path, batch_id)
        if (batch_id + 1) % fold_every == 0:
            # A folder of its own for every attempt: one that was cut short is never read.
            self.read(df.sparkSession, path).write.parquet(f"{path}/{BASES}/{batch_id}-{uuid.uuid4().hex}")

    def sink(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        """A ``foreachBatch`` function that merges every (transformed) micro-batch."""
        def run(batch: DataFrame, batch_id: int) -> None:
            self.merge(transform(batch) if transform else batch, path, batch_id)
        return run


def latest_per_key(log: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """Fold a changelog to one row per key: the row with the greatest ``order``.

    Without ``order`` the row of the latest batch wins, which is right for
    sinks that receive the current value of every updated key.
    """
    values = [c for c in log.columns if c not in keys and c != BATCH]
    ordering = F.struct(*(order or [F.col(BATCH)]))
    folded = log.groupBy(*keys).agg(F.max_by(F.struct(*values), ordering).alias("_row"))
    return folded.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def sum_per_key(log: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Fold a changelog of increments: the sum of ``value`` per key."""
    return log.groupBy(*keys).agg(F.sum(value).alias(value))
