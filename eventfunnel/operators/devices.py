"""Anonymous requests given to the member who uses the device."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _filled(text: str) -> Column:
    return F.when(F.col(text) != "", F.col(text))


def stitch_members(events: DataFrame, device: str = "mmdeviceid", keep: Column | None = None) -> DataFrame:
    """Events with every anonymous one given to the member its device belongs to at that time.

    That is the member of the device's next event with one (at the same time or later, on any day), and
    failing that, of the last one before; at equal times the smallest member.  Empty members
    and devices count as missing.  Events that stay without a member are dropped.

    ``keep`` limits the events returned; all events still tell whose device it is.

    A device may hold a large share of all events, so no window spans its history: owners are
    looked up among one hour's distinct times, and an hour with no answer takes it from the
    device's other hours, one row each.
    """
    ev = events.withColumns({"group_by": _filled("group_by"), device: _filled(device)})
    wanted = F.lit(True) if keep is None else F.coalesce(keep, F.lit(False))
    hour = F.floor(F.unix_micros("event_time") / F.lit(HOUR_MICROS))
    times = (ev.where(F.col(device).isNotNull() & (F.col("group_by").isNotNull() | wanted))
             .groupBy(F.col(device).alias("_v"), hour.alias("_h"), F.col("event_time").alias("_t"))
             .agg(F.min("group_by").alias("_m"), F.max(F.col("group_by").isNull()).alias("_open")))

    onwards, backwards = (0, Window.unboundedFollowing), (Window.unboundedPreceding, 0)
    in_hour = Window.partitionBy("_v", "_h").orderBy("_t")
    near = times.select("_v", "_h", "_t", "_open",
                        F.first("_m", ignorenulls=True).over(in_hour.rowsBetween(*onwards)).alias("_next"),
                        F.last("_m", ignorenulls=True).over(in_hour.rowsBetween(*backwards)).alias("_last"))
    hours = times.groupBy("_v", "_h").agg(F.min_by("_m", F.when(F.col("_m").isNotNull(), F.col("_t"))).alias("_first"),
                                          F.max_by("_m", F.when(F.col("_m").isNotNull(), F.col("_t"))).alias("_final"))
    by_hour = Window.partitionBy("_v").orderBy("_h")
    hours = hours.select("_v", "_h",
                         F.first("_first", ignorenulls=True).over(by_hour.rowsBetween(1, onwards[1])).alias("_later"),
                         F.last("_final", ignorenulls=True).over(by_hour.rowsBetween(backwards[0], -1)).alias("_earlier"))
    owners = near.where("_open").join(hours, ["_v", "_h"]).select(
        "_v", "_t", F.coalesce("_next", "_later", "_last", "_earlier").alias("_owner")).where("_owner is not null")

    ev = ev.where(wanted)
    anonymous = ev.where(F.col("group_by").isNull()).join(
        owners, (F.col(device) == F.col("_v")) & (F.col("event_time") == F.col("_t")))
    return ev.where(F.col("group_by").isNotNull()).unionByName(
        anonymous.withColumn("group_by", F.col("_owner")).drop("_v", "_t", "_owner"))
