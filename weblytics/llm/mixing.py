"""Order documents for training so that sources follow weight schedules over time.

Each source has a weight that changes linearly from the start of training to its
end. The integral of the weight is the source's demand; demands are scaled to
the words at hand, capped at a number of repeats of the source, and the excess
goes to the other sources by weight. Laying a source's documents end to end in
hash order, pass after pass, gives every copy of a document a place in its
source's cumulative demand; inverting that demand gives the time in training at
which the copy is due. Sorting by that time mixes the sources.

Everything is DataFrame expressions. Running totals are taken in two steps, over
hash buckets of a source and then within each bucket, so that a source with a
large share of all documents is spread over thousands of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblytics.llm.row_keys import free_name
from weblytics.llm.scratch import stored, stored_place

WORD = r"[^\x20\x09-\x0D]+"
_BUCKET_BITS = 12
MIX_COLUMNS = ["mix_size", "mix_source_size", "mix_target", "mix_positions"]


def word_count(text_col: str = "text") -> Column:
    """Number of words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """(source, start_weight, end_weight): ``weights`` dealt in turn to the sources by code point, null last.

    The lightest weight fades out to half over the training, the heaviest
    grows in, others stay level; the integral of each is its weight.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights)).cast("int"))
    tilt = F.when(weight == min(weights), -0.5).when(weight == max(weights), 1 / 3).otherwise(0.0)
    if min(weights) == max(weights):
        tilt = F.lit(0.0)
    return sources.select("source", weight.alias("w"), tilt.alias("tilt")).select(
        "source", (F.col("w") * (1 - F.col("tilt"))).alias("start_weight"),
        (F.col("w") * (1 + F.col("tilt"))).alias("end_weight"))


def source_targets(sizes: DataFrame, schedule: DataFrame, max_repeats: int) -> DataFrame:
    """Each source's share of all words by its integrated weight, at most ``max_repeats`` times its own.

    ``sizes`` has (source, source_size), ``schedule`` (source, start_weight,
    end_weight). What a source cannot use is shared again by weight until no
    source is above its cap: sources are filled in the order in which a rising
    common level reaches their caps. The windows run over one row per source.
    """
    demand = ((F.col("start_weight") + F.col("end_weight")) / 2).alias("demand")
    named = schedule.select(F.col("source").alias("_source"), "start_weight", "end_weight", demand)
    table = (sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("cap", F.col("source_size").cast("double") * max_repeats))
    fill = Window.orderBy(F.asc_nulls_last(F.try_divide("cap", "demand")), F.asc_nulls_last("source"))
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = F.try_divide(F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                         F.sum("demand").over(onward))
    # While caps lie below the level it rises; from the first one above it, it falls.
    common = F.coalesce(F.max("level").over(everything), F.lit(0.0))
    return table.withColumn("level", level).withColumn("target", F.least("cap", common * F.col("demand"))).select(
        "source", "source_size", "start_weight", "end_weight", "target")


def mix_sources(docs: DataFrame, size: Column, weights: list[float] | None = None, *, source_col: str = "source",
                id_col: str = "doc_id", schedule: DataFrame | None = None, max_repeats: int = 3) -> DataFrame:
    """Every row of ``docs`` with its part in the mix.

    ``size`` counts a document's words. The weights come from ``schedule``
    (see ``source_targets``; sources it does not name are left out) or are
    dealt by ``ranked_weights``. A null source is a source of its own.

    Adds ``mix_size``, ``mix_source_size``, ``mix_target`` and
    ``mix_positions``: the times in training, from 0 to 1, at which a copy of
    the document is due. It is empty for documents the mix does not take and
    has at most ``max_repeats`` entries. The result depends only on the rows.
    Existing columns of the new names are replaced; others may have any name.
    """
    h = F.xxhash64(F.col(id_col))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MIX_COLUMNS]
    sized = docs.select(F.struct(*kept).alias("row"), F.col(source_col).alias("source"), F.col(id_col).alias("id"),
                        size.alias("mix_size"), h.alias("_hash"),
                        F.shiftrightunsigned(h, 64 - _BUCKET_BITS).cast("int").alias("_bucket"))
    buckets = stored(sized.groupBy("source", "_bucket").agg(
        F.sum("mix_size").alias("words")), "mix-buckets")
    totals = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    if schedule is None:
        schedule = ranked_weights(totals.select("source"), weights or [1.0])
    targets = stored(source_targets(totals, schedule, max_repeats), "mix-targets")

    running = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (buckets.withColumn("_start", F.coalesce(F.sum("words").over(running), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named")))
              .select(F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"),
                      F.col("_bucket").alias("_in"), "_start", F.col("source_size").alias("mix_source_size"),
                      F.col("target").alias("mix_target"), "start_weight", "end_weight"))
    within = (Window.partitionBy("_key", "_null", "_bucket").orderBy("_hash", "id", "mix_size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumns({"_key": F.coalesce("source", F.lit("")), "_null": F.col("source").isNull()})
              .withColumn("_before", F.coalesce(F.sum("mix_size").over(within), F.lit(0)))
              .join(starts, (F.col("_key") == F.col("_source")) & (F.col("_null") == F.col("_none"))
                    & (F.col("_bucket") == F.col("_in"))))
    middle = F.col("_start") + F.col("_before") + F.col("mix_size") / 2
    places = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                                  lambda turn: F.try_divide(turn * F.col("mix_source_size") + middle,
                                                            F.col("mix_target"))),
                      lambda place: place < 1)
    a, rise = F.col("start_weight"), F.col("end_weight") - F.col("start_weight")
    due = lambda place: F.when(F.abs(rise) < 1e-12, place).otherwise(
        (F.sqrt(F.greatest(a * a + rise * place * (F.col("end_weight") + a), F.lit(0.0))) - a) / rise)
    # In a step of its own: names made here must not mix with those inside the row.
    return placed.withColumn("mix_positions", F.transform(places, due)).select("row", *MIX_COLUMNS).select("row.*", *MIX_COLUMNS)


def in_training_order(mixed: DataFrame, ties: list[str] | None = None) -> DataFrame:
    """One row per copy that the mix takes, range-sorted by its time in training; equal times by the columns ``ties``."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c not in MIX_COLUMNS]
    return mixed.select(*columns, F.explode("mix_positions").alias("mix_position")).orderBy("mix_position", *(ties or []))


def with_places(mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``mix_sources`` with ``mix_places``: where their copies stand in the training order, from 0.

    Copies due at the same time follow ``id_col``. The sorted copies are stored
    and numbered by their place in the files, so no task sees all of them.
    """
    row = free_name(mixed.columns, "_row")
    named = stored(mixed, "mixed").withColumn(row, stored_place())
    copies = named.select(F.col(row).alias("row"), F.col(id_col).alias("id"), F.col("mix_size").alias("size"), "mix_positions")
    order = stored(in_training_order(copies, ties=["id", "size"]).select("row"), "training-order")
    placed = order.select("row", F.split(stored_place(), " ").alias("at")).select(
        "row", F.col("at")[0].alias("file"), F.col("at")[1].cast("long").alias("line"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = placed.groupBy("file").agg(F.count(F.lit(1)).alias("n")).select(
        "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    places = (placed.join(F.broadcast(starts), "file").groupBy(F.col("row").alias(row))
              .agg(F.sort_array(F.collect_list(F.col("start") + F.col("line"))).alias("mix_places")))
    return (named.drop("mix_places").join(places, row, "left").drop(row)
            .withColumn("mix_places", F.coalesce("mix_places", F.array().cast("array<bigint>"))))
