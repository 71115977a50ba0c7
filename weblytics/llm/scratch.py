"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts the lineage and survives lost executors: later steps read
files that every executor reaches. Tables that a returned DataFrame still reads
stay in the folder; whoever owns ``spark.checkpoint.dir`` clears it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblytics.session import scratch_path
from weblytics.sinks.tables import write_and_reload


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return the stored table."""
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the path, so that the caller can drop the table again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    return write_and_reload(spark, df, path), path


def stored_place() -> Column:
    """The place of a row in the sorted table that Spark wrote, as text that sorts alike; for tables read from files."""
    part = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("long")
    return F.format_string("%012d %020d", part, F.col("_metadata.row_index"))


def drop_stored(df: DataFrame, path: str) -> None:
    """Delete a table written by ``stored_at`` that nothing reads any more."""
    jvm = df.sparkSession._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
