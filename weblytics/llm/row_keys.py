"""A key by which rows are told apart when their ids are null or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key(text: Column) -> Column:
    """A digest of the text; together with the id it names a row and its repeated copies."""
    return F.md5(F.coalesce(text, F.lit("")))


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name (in any letter case)."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def match_rows(docs: DataFrame, named: DataFrame, id_col: str, text_col: str, how: str, once: bool = False) -> DataFrame:
    """``docs`` semi or anti joined to the distinct rows (id, text_key) of ``named``; ``once`` drops repeated copies."""
    own, other, other_id = (free_name(docs.columns, c) for c in ("_own_key", "_named_key", "_named_id"))
    named = named.select(F.col("id").alias(other_id), F.col("text_key").alias(other))
    matched = docs.withColumn(own, text_key(F.col(text_col))).join(
        named, F.col(id_col).eqNullSafe(F.col(other_id)) & (F.col(own) == F.col(other)), how)
    return (matched.dropDuplicates([id_col, own]) if once else matched).drop(own)
