"""How visitors move between pages: links, page importance and common paths.

A hit is a request for a page of the site: remote_addr, event_time, request.
Two neighbouring hits of a client on different pages are a link between them.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblytics.functions.logfields import wall_clock_seconds
from weblytics.session import scratch_path
from weblytics.sinks.tables import write_and_reload

SLOT_SECONDS = 3600
DAMPING = 0.85
ROUNDS_PER_STEP = 5


def page_links(hits: DataFrame, order: list[str]) -> DataFrame:
    """How often visitors went from one page to another: source, target, n.

    ``order`` names the columns that order hits of the same second. A client's
    hits are put in order hour by hour, so a busy client is spread over many
    tasks; the last page of an hour is then linked to the first of the next.
    """
    slotted = hits.withColumn("slot", F.floor(wall_clock_seconds(F.col("event_time")) / SLOT_SECONDS))
    place = F.struct("event_time", *order)
    in_slot = Window.partitionBy("remote_addr", "slot").orderBy("event_time", *order)
    inside = slotted.select(F.col("request").alias("source"), F.lead("request").over(in_slot).alias("target"))
    ends = slotted.groupBy("remote_addr", "slot").agg(
        F.min(F.struct(place.alias("place"), "request"))["request"].alias("target"),
        F.max(F.struct(place.alias("place"), "request"))["request"].alias("last"))
    by_slot = Window.partitionBy("remote_addr").orderBy("slot")
    across = ends.select(F.lag("last").over(by_slot).alias("source"), "target")
    return (inside.unionByName(across).filter(F.col("source") != F.col("target"))
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def page_importance(pages: DataFrame, links: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Importance of all ``pages`` (one column, path): path, links_in, importance, summing to 1.

    A page passes 0.85 of its importance on along its links, by their number; a
    page without outgoing links passes it to all pages alike, and the rest is
    shared alike too. Rounds repeat until the values change by at most
    ``tolerance`` in total; every few rounds the values are stored, which also
    cuts the lineage.
    """
    spark = pages.sparkSession
    stored = lambda df, name: write_and_reload(spark, df, scratch_path(spark, name))
    out = links.groupBy("source").agg(F.sum("n").alias("links_out"))
    shares = stored(links.join(out, "source").select("source", "target", (F.col("n") / F.col("links_out")).alias("share")),
                    "page_shares")
    paths = pages.select(F.col(pages.columns[0]).alias("path")).distinct()
    received = links.groupBy(F.col("target").alias("path")).agg(F.sum("n").alias("links_in"))
    known = stored(paths.join(received, "path", "left").join(out.withColumnRenamed("source", "path"), "path", "left").select(
        "path", F.coalesce("links_in", F.lit(0)).alias("links_in"), F.col("links_out").isNull().alias("dead_end")), "pages")
    n = known.count()
    if not n:
        return known.select("path", "links_in", F.lit(0.0).alias("importance"))
    values = known.withColumn("importance", F.lit(1.0 / n))
    change = 1.0
    while change > tolerance:
        before = values
        for _ in range(ROUNDS_PER_STEP):
            values = _next_round(known, shares, values, n)
        values = stored(values, "page_importance")
        change = (values.join(before.select("path", F.col("importance").alias("before")), "path")
                  .agg(F.sum(F.abs(F.col("importance") - F.col("before")))).first()[0])
    return values.select("path", "links_in", "importance")


def _next_round(known: DataFrame, shares: DataFrame, values: DataFrame, n: int) -> DataFrame:
    given = (shares.join(values.select(F.col("path").alias("source"), "importance"), "source")
             .groupBy(F.col("target").alias("path")).agg(F.sum(F.col("share") * F.col("importance")).alias("given")))
    stuck = values.filter("dead_end").agg(F.coalesce(F.sum("importance"), F.lit(0.0)).alias("stuck"))  # one row
    return known.join(given, "path", "left").crossJoin(F.broadcast(stuck)).select(
        "path", "links_in", "dead_end",
        ((1 - DAMPING) / n + DAMPING * (F.coalesce("given", F.lit(0.0)) + F.col("stuck") / n)).alias("importance"))


def visit_paths(hits: DataFrame, order: list[str], least_clients: int = 5, least_share: float = 0.05) -> DataFrame:
    """Sequences of two or more pages that at least so many clients follow, and so large a share of all: pages, clients.

    A client follows a sequence if its hits have these pages in this order, with
    or without others between; neighbouring hits on one page count once.
    Patterns are grown from frequent beginnings. Pages that too few clients
    visit are left out of the trails first. A trail is one array, so its
    client's remaining hits must fit into a task.
    """
    spark = hits.sparkSession
    in_order = Window.partitionBy("remote_addr").orderBy("event_time", *order)
    moved = F.coalesce(F.lag("request").over(in_order) != F.col("request"), F.lit(True))
    steps = write_and_reload(
        spark, hits.select("remote_addr", "request", moved.alias("moved"), F.row_number().over(in_order).alias("place"))
        .filter("moved").drop("moved"), scratch_path(spark, "page_steps"))
    clients = steps.select("remote_addr").distinct().count()
    least = max(least_clients, _at_least(least_share, clients))
    frequent = steps.groupBy("request").agg(F.count_distinct("remote_addr").alias("clients")).filter(F.col("clients") >= least)
    trails = (steps.join(frequent, "request", "left_semi").groupBy("remote_addr")
              .agg(F.sort_array(F.collect_list(F.struct("place", "request"))).alias("trail"))
              .select(F.transform("trail", lambda step: F.array(step["request"])).alias("sequence")))
    total = trails.count()
    if total < least:
        return spark.createDataFrame([], "pages array<string>, clients bigint")
    # Half a client less than the limit, so that rounding cannot raise it.
    miner = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=2 ** 31 - 1, sequenceCol="sequence")
    return (miner.findFrequentSequentialPatterns(trails).filter(F.size("sequence") >= 2)
            .select(F.flatten("sequence").alias("pages"), F.col("freq").alias("clients")))


def _at_least(share: float, total: int) -> int:
    """The smallest number that is at least ``share`` (read as a decimal) of ``total``."""
    return -(-round(share * 1_000_000) * total // 1_000_000)
