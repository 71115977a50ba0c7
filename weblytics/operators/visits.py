"""Group each client's requests into visits, split where nothing was asked for too long.

Requests of a client in the same time slot, as long as the permitted gap, always
belong to one visit. So requests are first summed up per client and slot, partly
before the shuffle, whatever their number. Only these summaries, at most 48 a day
and client with gaps of half an hour, are put in order to find where visits end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblytics.functions.logfields import wall_clock_seconds

GAP_MINUTES = 30


def client_visits(requests: DataFrame, order: list[str], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: remote_addr, start_time, end_time, requests, entry_request, exit_request, referer_domain.

    ``requests`` has remote_addr, event_time (zone-free), request and
    referer_domain; rows without a time are left out. A request more than
    ``gap_minutes`` after the client's one before starts a new visit. ``order``
    names the columns that order requests of the same second. Requests may come
    in any order and count as often as they occur.
    """
    return visits_of_slots(slot_summaries(requests, order, gap_minutes), gap_minutes)


def slot_summaries(requests: DataFrame, order: list[str], gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Requests summed up per client and slot: remote_addr, slot, n, first, last.

    Summaries of parts of the requests can be added up with ``merged_slots``.
    """
    slot = F.floor(wall_clock_seconds(F.col("event_time")) / (60 * gap_minutes))
    place = F.struct("event_time", *order).alias("place")
    return (requests.filter(F.col("event_time").isNotNull())
            .groupBy("remote_addr", slot.alias("slot")).agg(
                F.count(F.lit(1)).alias("n"), F.min(F.struct(place, "request", "referer_domain")).alias("first"),
                F.max(F.struct(place, "request")).alias("last")))


def merged_slots(summaries: DataFrame) -> DataFrame:
    """One summary per client and slot from the summaries of several parts."""
    return summaries.groupBy("remote_addr", "slot").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))


def visits_of_slots(slots: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The visits that one summary per client and slot adds up to (see ``client_visits``)."""
    slots = slots.select("remote_addr", "slot", "n", F.col("first.place.event_time").alias("start_time"),
                         F.col("last.place.event_time").alias("end_time"), F.col("first.request").alias("entry_request"),
                         F.col("last.request").alias("exit_request"), "first.referer_domain")
    in_time = Window.partitionBy("remote_addr").orderBy("slot")
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    starts = F.coalesce(F.col("start_time") > F.lag("end_time").over(in_time) + gap, F.lit(True))
    visit = F.sum(F.col("starts").cast("int")).over(in_time)
    return (slots.withColumn("starts", starts).withColumn("visit", visit).groupBy("remote_addr", "visit").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n").alias("requests"),
        F.min_by("entry_request", "slot").alias("entry_request"), F.max_by("exit_request", "slot").alias("exit_request"),
        F.min_by("referer_domain", "slot").alias("referer_domain")).drop("visit"))
