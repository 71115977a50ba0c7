"""Append item-CF scores to a relational result table over JDBC.

The table has the columns ``userid, itemid, predictScore``. Every partition
writes its own rows in batches, so no single process holds the whole export.
Appending is not idempotent: running an export twice adds the rows twice, and
a retried task can repeat its batch. Connection details (URL, user, password,
driver) come from the caller; none are built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("userid", "itemid", "predictScore")


def scores_for_export(scores: DataFrame, user_col: str = "user_id", item_col: str = "item_id",
                      score_col: str = "score") -> DataFrame:
    """Rename and type score columns for the result table."""
    return scores.select(F.col(user_col).cast("bigint").alias("userid"),
                         F.col(item_col).cast("bigint").alias("itemid"),
                         F.col(score_col).cast("double").alias("predictScore"))


def append_scores_jdbc(scores: DataFrame, url: str, table: str,
                       properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Append typed score rows to ``table`` at ``url``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    scores.select(*RESULT_COLUMNS).write.jdbc(url, table, mode="append", properties=props)


def read_table_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=dict(properties or {}))
