"""Frequent request sequences: which paths many member-days visit one after the other.

A member-day contains a sequence of names if it has different events with these names in
that order, whatever lies between.  Sequences are grown name by name.  For each sequence and
member-day only the earliest place where the sequence can end is kept, since a longer one
can follow from there if it can follow from anywhere; where the next name comes after that
place is the end of the longer sequence.  A sequence that too few member-days contain is not
grown, nor is one whose last two names are too rare together.

A crawler's day does not have to fit a task: its events are grouped by second and name, the
next event after a place is a grouped minimum over the rest of that second and the first
events of later seconds, and nothing gathers a day's events in one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfunnel.session import stored

PLACE = ["day", "at", "name", "copy"]


def _following(places: DataFrame, events: DataFrame) -> DataFrame:
    """For every place and name: the first event of that name after the place, as ``next`` and ``next_at, next_copy``.

    Equal events of one instant are copies of one row; a sequence may use them one by one.
    """
    p = places.select(F.col("day"), F.col("second"), *[F.col(c).alias(f"_{c}") for c in PLACE[1:]])
    same = F.struct("at", "name") == F.struct("_at", "_name")
    after = F.struct("at", "name") > F.struct("_at", "_name")
    within = p.join(events, ["day", "second"]).where(after | same & (F.col("copies") > F.col("_copy")))
    firsts = events.groupBy("day", "second", "name").agg(F.min("at").alias("at")).withColumnRenamed("second", "later")
    beyond = p.join(firsts, "day").where("later > second")
    cols = ["day", "_at", "_name", "_copy", "name", "at"]
    # the least time alone decides, so rows are aggregated as they are joined and need no sorting;
    # it is that of the place only if the next event is a further copy of the same row
    return (within.select(cols).unionByName(beyond.select(cols)).groupBy("day", "_at", "_name", "_copy", "name")
            .agg(F.min("at").alias("at"))
            .select("day", *[F.col(f"_{c}").alias(c) for c in PLACE[1:]], F.col("name").alias("next"),
                    F.col("at").alias("next_at"), F.when(same, F.col("_copy") + 1).otherwise(F.lit(1)).alias("next_copy")))


def _second(at: Column) -> Column:
    return F.floor(at / F.lit(1_000_000)).cast("long")


def frequent_sequences(events: DataFrame, min_support: float) -> DataFrame:
    """``uris, member_days, support`` of every sequence of two or more names that enough member-days contain.

    ``events`` are canonical events; those without a name are left out, and the null member is
    one group.  ``support`` is the share of all member-days with a named event.  There is no
    greatest length: sequences grow until none is frequent.
    """
    # a null member has no space after the day, an empty one has
    day = F.concat("ds", F.coalesce(F.concat(F.lit(" "), "group_by"), F.lit("")))
    ev = stored(events.where(F.col("event_name").isNotNull())
                .groupBy(day.alias("day"), F.unix_micros("event_time").alias("at"), F.col("event_name").alias("name"))
                .agg(F.count("*").alias("copies")).withColumn("second", _second(F.col("at"))), "sequence-events")
    days = ev.agg(F.count_distinct("day")).first()[0]
    often = F.col("member_days") / F.lit(max(days, 1)) >= min_support

    # reached: the earliest end of each candidate sequence, which is a known one and a further name
    reached = ev.groupBy("day", "name").agg(F.min("at").alias("at")).select(
        F.lit(None).cast("long").alias("known"), "day", "at", "name", F.lit(1).alias("copy"))
    found: list[DataFrame] = []
    pairs = None
    while True:
        reached = stored(reached, "sequence-ends")
        counts = reached.groupBy("known", "name").agg(F.count("*").alias("member_days")).where(often)
        if found:
            counts = counts.join(found[-1].select(F.col("id").alias("known"), F.col("uris").alias("_before")), "known")
        else:
            counts = counts.withColumn("_before", F.array().cast("array<string>"))
        grown = stored(counts.select("known", "name", "member_days", F.concat("_before", F.array("name")).alias("uris"),
                                     F.monotonically_increasing_id().alias("id")), "sequences")
        if grown.isEmpty():
            break
        found.append(grown)
        if len(found) == 1:
            ev = ev.join(grown.select("name"), "name")  # rarer names are in no frequent sequence
        if len(found) == 2:
            pairs = grown.select(F.get("uris", F.lit(0)).alias("name"), F.col("name").alias("next"))
        ends = reached.join(grown.select(F.col("known").alias("_known"), F.col("name").alias("_name"), "id"),
                            F.col("known").eqNullSafe(F.col("_known")) & (F.col("name") == F.col("_name"))).select("id", *PLACE)
        following = _following(ends.select(PLACE).distinct().withColumn("second", _second(F.col("at"))), ev)
        if pairs is not None:
            following = following.join(pairs, ["name", "next"], "left_semi")
        reached = ends.join(following, PLACE).select(
            F.col("id").alias("known"), "day", F.col("next_at").alias("at"), F.col("next").alias("name"),
            F.col("next_copy").cast("int").alias("copy"))
    longer = found[1:] or [grown]
    return reduce(DataFrame.unionByName, [g.select("uris", "member_days") for g in longer]).withColumn(
        "support", F.col("member_days") / F.lit(max(days, 1)))
