"""Canonical events: normalisation, filters, ranking and the daily stage table.

A canonical event is ``(group_by, event_name, event_time, ds)``: the member key, the
request path, the parsed UTC time and its UTC day.  The member key keeps its exact
text and a null key is one group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfunnel.functions.time import parse_event_time, utc_day

# Column paths of the request record used by the funnel jobs.
MEMBER_PATH = "requestheaders.mmticket2"
NAME_PATH = "requesturi"
TIME_PATH = "requestts"


def normalize_events(df: DataFrame, group_by: str = MEMBER_PATH, event_name: str = NAME_PATH,
                     event_time: str = TIME_PATH, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Reduce records to canonical events, dropping rows without a usable time.

    ``group_by``, ``event_name`` and ``event_time`` are column paths; dotted paths
    reach nested fields.  ``extra`` columns are carried along.  See
    :func:`time_usability` for how many rows the time filter drops.
    """
    t = parse_event_time(F.col(event_time))
    out = df.select(
        F.col(group_by).cast("string").alias("group_by"),
        F.col(event_name).cast("string").alias("event_name"),
        t.alias("event_time"),
        utc_day(F.col(event_time), t).alias("ds"),
        *extra,
    )
    return out.where(F.col("event_time").isNotNull())


def time_usability(df: DataFrame, event_time: str = TIME_PATH) -> DataFrame:
    """One row: ``rows`` read and ``dropped_null_time``, the rows normalisation drops
    for lack of a usable time.  Only the time column is read."""
    t = parse_event_time(F.col(event_time))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(t.isNull()).alias("dropped_null_time"))


def request_events(log: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    """Canonical events of a request-log table (member, path, request time)."""
    return normalize_events(log, extra=extra)


def filter_event_list(df: DataFrame, names: Sequence[str], column: str = "event_name") -> DataFrame:
    """Keep events whose name is one of ``names``; exact, case-sensitive, nulls drop out."""
    return df.where(F.col(column).isin(list(dict.fromkeys(names))))


def filter_known_user(df: DataFrame, column: str = "group_by") -> DataFrame:
    """Drop events with a null member key."""
    return df.where(F.col(column).isNotNull())


def rank_user_events(events: DataFrame) -> DataFrame:
    """Rank each member's events by time across all days; ties share a rank, gaps follow.

    ``rank = 1 + number of the member's events with a strictly earlier time``.
    No window ever spans a member's raw events or whole history (a crawler could hold
    a large share of all rows): events are grouped per member-day-second; a window
    over one member-day's seconds gives the events earlier that day, a window over
    the member's day totals gives the events of earlier days, and the rank inside one
    second comes from a window over that member-second.

    The log is read and shuffled once: all three counts come from the grouped seconds.
    """
    # a text for every member, the null one included, so that joins keep the grouping's partitions
    member = F.coalesce(F.concat(F.lit("m"), "group_by"), F.lit("-"))
    second = F.coalesce(F.floor(F.unix_micros("event_time") / F.lit(1_000_000)).cast("long"), F.lit(0))
    keys = ["_m", "_d", "_s"]
    seconds = events.groupBy(member.alias("_m"), F.coalesce("ds", F.lit("")).alias("_d"), second.alias("_s")).agg(
        F.collect_list(F.struct(*events.columns)).alias("_evs"))
    earlier = Window.unboundedPreceding, -1
    in_day = seconds.select(*keys, F.size("_evs").alias("_n")).withColumn("_day_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("_m", "_d").orderBy("_s").rowsBetween(*earlier)), F.lit(0)))
    # grouped from the window's output, which is already clustered by member and day
    days = in_day.groupBy("_m", "_d").agg(F.sum("_n").alias("_dn")).select("_m", "_d", F.coalesce(F.sum("_dn").over(
        Window.partitionBy("_m").orderBy("_d").rowsBetween(*earlier)), F.lit(0)).alias("_days_before"))
    before = in_day.join(days, ["_m", "_d"]).select(*keys, (F.col("_days_before") + F.col("_day_before")).alias("_before"))
    ranked = seconds.join(before, keys).select(*keys, "_before", F.explode("_evs").alias("_e"))
    within = F.rank().over(Window.partitionBy(*keys).orderBy("_e.event_time"))
    return ranked.select("_e", (F.col("_before") + within).cast("int").alias("rank")).select("_e.*", "rank")


def sort_sequence(info: Column) -> Column:
    """Order an ``info`` array by rank, then event name, keeping the field order."""
    keyed = F.transform(info, lambda e: F.struct(e["rank"].alias("rank"), e["event_name"].alias("event_name"),
                                                 e["event_time"].alias("event_time")))
    return F.transform(F.array_sort(keyed), lambda e: F.struct(e["event_name"].alias("event_name"),
                                                               e["event_time"].alias("event_time"),
                                                               e["rank"].alias("rank")))


def daily_sequences(ranked: DataFrame) -> DataFrame:
    """The stage table: one row per member and day with its ranked events in order."""
    return ranked.groupBy("group_by", "ds").agg(
        sort_sequence(F.collect_list(F.struct("event_name", "event_time", "rank"))).alias("info"))
