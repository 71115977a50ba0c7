"""Parquet table output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists",
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and return the written table.

    The returned DataFrame reads the files, so later steps start from stored
    data instead of recomputing the lineage.
    """
    write_table(df, path, mode, partition_by)
    return spark.read.parquet(path)
