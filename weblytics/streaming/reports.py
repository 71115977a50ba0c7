"""Incremental reports on Structured Streaming.

Every ``start_*`` function starts a streaming query and returns it; the
matching ``read_*`` function reads the current result table. Queries keep
their progress (source offsets and aggregation state) in ``checkpoint``; a
stopped query restarted with the same checkpoint continues where it left off,
without losing or double counting input. Sinks are changelog tables (see
``changelog``), written once per micro-batch.

Running counts are Spark's stateful streaming aggregations in update mode;
no watermark is set, because late lines must still count in their own hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblytics.operators import ratings as rt
from weblytics.operators import visits
from weblytics.operators import weblog as wl
from weblytics.operators import words as wd
from weblytics.operators.skew import salted_join
from weblytics.sources.text_files import line_order_key
from weblytics.streaming import changelog as cl

USER_BUCKETS = 64
_PLACE = "place struct<event_time: timestamp_ntz, line_order: struct<file: string, block: long, row: long>>"
PAGE_VIEWS = cl.KeyedTable("request string, pv long", lambda log: cl.latest_per_key(log, ["request"]))
HOURLY_PAGE_VIEWS = cl.KeyedTable("hour_bucket string, request string, pv long",
                                  lambda log: cl.latest_per_key(log, ["hour_bucket", "request"]))
VISIT_SLOTS = cl.KeyedTable(f"remote_addr string, slot long, n long, first struct<{_PLACE}, request: string, "
                            f"referer_domain: string>, last struct<{_PLACE}, request: string>", visits.merged_slots)
WORD_COUNTS = cl.KeyedTable("word string, n long", lambda log: cl.latest_per_key(log, ["word"]))
PREFERENCES = cl.KeyedTable(
    "user_id long, movie_id long, pref double, rated_at timestamp_ntz, rating_id long",
    lambda log: cl.latest_per_key(log, ["user_id", "movie_id"], order=[F.col("rated_at"), F.col("rating_id")]))
COOCCURRENCE_CELLS = cl.KeyedTable("item_a long, item_b long, n long",
                                   lambda log: cl.sum_per_key(log, ["item_a", "item_b"], "n"))
EVENT_LOG_SCHEMA = "rating_id long, user_id long, item_id long, user_bucket long, batch_id long"


def _text_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(src).select(F.col("value").alias("line"))


def _start(df: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None,
           name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).queryName(name))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


# Web logs -------------------------------------------------------------------------

def _tracked_hits(spark: SparkSession, src: str, pages: DataFrame | list[str],
                  max_files_per_trigger: int | None) -> DataFrame:
    log = wl.access_log_table(_text_stream(spark, src, max_files_per_trigger), keep=[])
    return wl.allowlisted_requests(wl.valid_requests(log), pages)


def start_page_views(spark: SparkSession, src: str, table: str, checkpoint: str,
                     pages: DataFrame | list[str], trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running hits per tracked page over log files arriving in ``src``."""
    counts = wl.page_views(_tracked_hits(spark, src, pages, max_files_per_trigger))
    return _start(counts, "update", PAGE_VIEWS.sink(table), checkpoint, trigger, "page_views")


def read_page_views(spark: SparkSession, table: str) -> DataFrame:
    return PAGE_VIEWS.read(spark, table)


def start_hourly_page_views(spark: SparkSession, src: str, table: str, checkpoint: str,
                            pages: DataFrame | list[str], trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running hits per (logged hour, tracked page); late lines update past hours."""
    counts = wl.hourly_page_views(_tracked_hits(spark, src, pages, max_files_per_trigger))
    return _start(counts, "update", HOURLY_PAGE_VIEWS.sink(table), checkpoint, trigger, "hourly_page_views")


def read_hourly_page_views(spark: SparkSession, table: str) -> DataFrame:
    return HOURLY_PAGE_VIEWS.read(spark, table)


def start_visits(spark: SparkSession, src: str, table: str, checkpoint: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep every client's visits current over log files arriving in ``src``.

    Each batch stores what it adds to its clients' time slots. Visits are put
    together from the slots when they are read, so a late line, however late,
    extends or joins visits of its own time, and no state is kept for them.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(src).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"),
                                    F.col("_metadata.file_block_start").alias("block"))

    def slots(batch: DataFrame) -> DataFrame:
        placed = batch.select("line", line_order_key("file_path", "block").alias("line_order"))
        log = wl.valid_requests(wl.access_log_table(placed))
        return visits.slot_summaries(wl.with_referer_domain(wl.with_event_time(log)), ["line_order"])

    return _start(lines, "append", VISIT_SLOTS.sink(table, slots), checkpoint, trigger, "visits")


def read_visits(spark: SparkSession, table: str) -> DataFrame:
    """All visits so far (see ``visits.client_visits``)."""
    return visits.visits_of_slots(VISIT_SLOTS.read(spark, table))


# Words ---------------------------------------------------------------------------

def start_word_count(spark: SparkSession, src: str, table: str, checkpoint: str,
                     trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running white-space word counts over text files arriving in ``src``."""
    tokens = wd.whitespace_tokens(_text_stream(spark, src, max_files_per_trigger), keep=[])
    return _start(wd.word_count(tokens), "update", WORD_COUNTS.sink(table), checkpoint, trigger,
                  "word_count")


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    return WORD_COUNTS.read(spark, table)


# Ratings -------------------------------------------------------------------------

def start_preference_upserts(spark: SparkSession, src: str, schema: str, table: str,
                             checkpoint: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge rating events into the latest preference per (user, movie).

    A row is replaced only by one with a greater (rated_at, rating_id), so late
    or repeated events never replace newer ones and merging the same events
    again changes nothing.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(src)

    def winners(batch: DataFrame) -> DataFrame:
        return (rt.latest_preferences(batch)
                .select("user_id", F.col("item_id").alias("movie_id"), "pref", "rated_at", "rating_id"))

    return _start(events, "append", PREFERENCES.sink(table, winners), checkpoint, trigger,
                  "preference_upserts")


def read_preferences(spark: SparkSession, table: str) -> DataFrame:
    return PREFERENCES.read(spark, table)


def _user_bucket() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS))


def cooccurrence_delta(new: DataFrame, prior: DataFrame, **skew) -> DataFrame:
    """Change of the co-occurrence matrix when ``new`` events join ``prior`` ones.

    With P and T the per-user item counts before and after the batch, the
    change of cell (a, b) is Σ_u T(a)T(b) − P(a)P(b). It is zero unless a or b
    is among the user's new items, so only pairs touching a new item are
    formed: work grows with new events times the users' histories.
    """
    new_counts = new.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c_new"))
    old_counts = (prior.join(new_counts.select("user_id").distinct(), "user_id", "left_semi")
                  .groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("c_old")))
    hist = (new_counts.join(old_counts, ["user_id", "item_id"], "full")
            .select("user_id", "item_id",
                    F.coalesce("c_old", F.lit(0)).alias("p"),
                    (F.coalesce("c_old", F.lit(0)) + F.coalesce("c_new", F.lit(0))).alias("t"),
                    F.col("c_new").isNotNull().alias("fresh")))

    # One join per user of every history item x with every fresh item y gives
    # each needed cell once: (y, x) always, and (x, y) when x is not fresh.
    hist_x = hist.select("user_id", F.col("item_id").alias("x"), F.col("p").alias("p_x"),
                         F.col("t").alias("t_x"), F.col("fresh").alias("x_fresh"))
    fresh_y = hist.filter("fresh").select("user_id", F.col("item_id").alias("y"),
                                          F.col("p").alias("p_y"), F.col("t").alias("t_y"))
    joined = salted_join(fresh_y, hist_x, ["user_id"], **skew)
    cells = F.when(F.col("x_fresh"), F.array(F.struct(F.col("y").alias("a"), F.col("x").alias("b"))))\
             .otherwise(F.array(F.struct(F.col("y").alias("a"), F.col("x").alias("b")),
                                F.struct(F.col("x").alias("a"), F.col("y").alias("b"))))
    change = F.col("t_x") * F.col("t_y") - F.col("p_x") * F.col("p_y")
    return (joined.select(F.explode(cells).alias("c"), change.alias("d"))
            .groupBy(F.col("c.a").alias("item_a"), F.col("c.b").alias("item_b"))
            .agg(F.sum("d").alias("n"))
            .filter(F.col("n") != 0))


def start_cooccurrence(spark: SparkSession, src: str, schema: str, table_root: str,
                       checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the item co-occurrence matrix current while rating events arrive.

    Re-delivered events are dropped by a streaming ``dropDuplicates`` on
    rating_id (its state remembers every id, so copies are dropped however
    late). Each batch stores its fresh events (bucketed by user, so the next
    batch reads only its users' buckets) and the matrix change it causes.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = (reader.parquet(src).filter(F.col("pref").isNotNull())
              .select("rating_id", "user_id", F.col("movie_id").alias("item_id"))
              .dropDuplicates(["rating_id"]))
    events_path, cells_path = f"{table_root}/events", f"{table_root}/cells"

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.withColumn("user_bucket", _user_bucket()).persist()
        if batch_id == 0:
            prior = new.limit(0)
        else:
            # Only the buckets of this batch's users, and only earlier batches,
            # so a replayed batch sees exactly what its first attempt saw.
            buckets = [r[0] for r in new.select("user_bucket").distinct().collect()]
            prior = (spark.read.schema(EVENT_LOG_SCHEMA).parquet(events_path)
                     .filter(F.col("user_bucket").isin(buckets) & (F.col(cl.BATCH) < batch_id)))
        COOCCURRENCE_CELLS.merge(cooccurrence_delta(new, prior), cells_path, batch_id)
        # One writer per bucket, so a batch adds at most USER_BUCKETS files.
        (new.withColumn(cl.BATCH, F.lit(int(batch_id)).cast("long")).repartition("user_bucket")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("user_bucket", cl.BATCH).parquet(events_path))
        new.unpersist()

    return _start(events, "append", process, checkpoint, trigger, "item_cooccurrence")


def read_cooccurrence(spark: SparkSession, table_root: str) -> DataFrame:
    return COOCCURRENCE_CELLS.read(spark, f"{table_root}/cells").filter(F.col("n") > 0)
