"""The keyed event table: each event stored under a time-first and a member-first key.

Layout: Parquet under ``<table>/batch_id=<n>/`` with ``rowkey string, written_at long,
cells map<string, map<string, string>>`` (family -> qualifier -> text).  An event
``(member, ms)`` is written twice, as ``{ms}m{member}`` and ``m{member}{ms}``; family
``info`` holds ``event_time`` (the millisecond digits) and ``event_name``.  Files are
range-partitioned and sorted by ``rowkey``, so key-range and time-range reads skip
files through Parquet min/max statistics.

Readers resolve overwrites per row key: the greatest ``batch_id`` wins, then the
greatest ``info.event_name`` (missing lowest), then the greatest ``written_at``.

Compaction adds a snapshot inside the table: ``_snapshots/data/number=<n>`` holds the
latest write per key, and ``_snapshots/covers/number=<n>``, written last, lists the batches
in it.  :func:`read_keyed` takes the newest snapshot that has such a list, and the batches
outside it, so ingestion goes on in the same table and the covered folders may be deleted.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventfunnel.functions.time import epoch_millis

TIME_FIRST = r"^(\d+)m(.*)$"
TIME_FIRST_13 = r"^(\d{13})m(.*)$"
MEMBER_FIRST_13 = r"^m(.*)(\d{13})$"
CELLS_TYPE = "map<string,map<string,string>>"


# -- writing --------------------------------------------------------------------------

def build_row_keys(member: Column, ms: Column) -> tuple[Column, Column]:
    """The time-first key ``{ms}m{member}`` and the member-first key ``m{member}{ms}``."""
    t = ms.cast("string")
    return F.concat(t, F.lit("m"), member), F.concat(F.lit("m"), member, t)


def keyed_event_rows(events: DataFrame, cf: str = "info", extra: Sequence[str] = ()) -> DataFrame:
    """Two stored rows per event: ``rowkey, cells`` and the ``extra`` columns.

    Expects ``group_by`` (non-null), ``event_name`` and ``event_time``; events whose
    epoch milliseconds lack exactly 13 digits are dropped, because the untagged key
    formats only sort and parse correctly at a fixed width.
    """
    ms = epoch_millis("event_time")
    ok = events.where(F.col("group_by").isNotNull() & F.col("event_name").isNotNull()
                      & ms.between(10 ** 12, 10 ** 13 - 1))
    tkey, mkey = build_row_keys(F.col("group_by"), ms)
    cells = F.create_map(F.lit(cf), F.create_map(F.lit("event_time"), ms.cast("string"),
                                                 F.lit("event_name"), F.col("event_name")))
    return ok.select(F.explode(F.array(tkey, mkey)).alias("rowkey"), cells.alias("cells"), *extra)


def key_ordered(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``rowkey`` so files cover disjoint key ranges."""
    ranged = rows.repartitionByRange(partitions, "rowkey") if partitions else rows.repartitionByRange("rowkey")
    return ranged.sortWithinPartitions("rowkey")


def write_keyed_batch(rows: DataFrame, table: str, batch_id: int, written_at: int | None = None,
                      partitions: int | None = None) -> str:
    """Write one micro-batch to ``<table>/batch_id=<id>``, replacing that folder.

    A batch delivered again overwrites its own folder, so a replay leaves the table
    unchanged.  ``written_at`` defaults to the current clock in milliseconds.
    """
    at = int(time.time() * 1000) if written_at is None else int(written_at)
    path = f"{table.rstrip('/')}/batch_id={int(batch_id)}"
    out = rows.select("rowkey", F.lit(at).cast("long").alias("written_at"), F.col("cells").cast(CELLS_TYPE))
    key_ordered(out, partitions).write.mode("overwrite").parquet(path)
    return path


def write_keyed_batches(rows: DataFrame, table: str, written_at: int | None = None) -> None:
    """Write many batches at once; ``rows`` carries ``batch_id``.  Each batch's folder is
    replaced (dynamic partition overwrite), other batches are left as they are."""
    at = int(time.time() * 1000) if written_at is None else int(written_at)
    out = rows.select("rowkey", F.lit(at).cast("long").alias("written_at"), F.col("cells").cast(CELLS_TYPE),
                      F.col("batch_id").cast("long"))
    (out.repartitionByRange("batch_id", "rowkey").sortWithinPartitions("batch_id", "rowkey")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table))


def store_batches(rows: DataFrame, table: str) -> None:
    """Write rows that already carry ``batch_id`` and ``written_at``, such as those of an
    exported table, as the first batches of a new keyed table."""
    (rows.select("rowkey", "written_at", "cells", "batch_id").repartitionByRange("batch_id", "rowkey")
     .sortWithinPartitions("batch_id", "rowkey").write.mode("errorifexists").partitionBy("batch_id").parquet(table))


def batch_ids(spark: SparkSession, table: str) -> set[int]:
    """Ids of the batches a table holds or has compacted: one small row per batch; none if
    there is no table yet."""
    _, covered = newest_snapshot(spark, table)
    compacted = {i for lo, hi in covered for i in range(lo, hi + 1)}
    try:
        rows = spark.read.schema("rowkey string, batch_id long").parquet(table)
    except AnalysisException:
        return compacted
    return compacted | {int(r.batch_id) for r in rows.select("batch_id").distinct().collect()
                        if r.batch_id is not None}


# -- reading --------------------------------------------------------------------------

def newest_snapshot(spark: SparkSession, table: str) -> tuple[int | None, list[tuple[int, int]]]:
    """The number of the newest complete snapshot, and the first and last id of each run of
    batches in it; ``(None, [])`` if the table was never compacted."""
    try:
        covers = spark.read.schema("first long, last long, number int").parquet(f"{table.rstrip('/')}/_snapshots/covers")
    except AnalysisException:
        return None, []
    number = covers.agg(F.max("number")).first()[0]
    if number is None:
        return None, []
    return number, [tuple(r) for r in covers.where(F.col("number") == number).select("first", "last").collect()]


def read_keyed(spark: SparkSession, table: str) -> DataFrame:
    """The stored rows of a keyed table, ``batch_id`` included: the newest snapshot's and
    those of all batches outside it."""
    schema = f"rowkey string, written_at long, cells {CELLS_TYPE}, batch_id long"
    batches = spark.read.schema(schema).parquet(table)
    number, covered = newest_snapshot(spark, table)
    if number is None:
        return batches
    for first, last in covered:
        batches = batches.where(~F.col("batch_id").between(first, last))
    return spark.read.schema(schema).parquet(_snapshot(table, number)).unionByName(batches)


def _snapshot(table: str, number: int, part: str = "data") -> str:
    return f"{table.rstrip('/')}/_snapshots/{part}/number={number}"


def cell(family: str, qualifier: str, cells: str = "cells") -> Column:
    """One cell's text, null when the family or qualifier is missing."""
    return F.try_element_at(F.try_element_at(F.col(cells), F.lit(family)), F.lit(qualifier))


def _canonical_cells(cells: Column) -> Column:
    return F.to_json(F.array_sort(F.transform(
        F.map_entries(cells), lambda e: F.struct(e["key"], F.array_sort(F.map_entries(e["value"]))))))


def resolve_latest(keyed: DataFrame, last_batch: int | None = None) -> DataFrame:
    """One row per ``rowkey``: the latest write, with ``versions`` = distinct stored
    rows under that key.  Filters on ``rowkey`` placed before this reach the scan.
    ``last_batch`` names a batch that counts as later than all others, whatever its id."""
    name = cell("info", "event_name")
    last = F.lit(False) if last_batch is None else F.col("batch_id").eqNullSafe(last_batch)
    order = F.struct(last, F.col("batch_id"), name.isNotNull(), name, F.col("written_at"))
    chosen = F.struct("batch_id", "written_at", "cells")
    g = keyed.groupBy("rowkey").agg(
        F.max_by(chosen, order).alias("c"),
        F.count_distinct(F.col("batch_id"), F.col("written_at"), _canonical_cells(F.col("cells"))).alias("versions"))
    return g.select("rowkey", "c.batch_id", "c.written_at", "c.cells", F.col("versions").cast("int"))


def row_key_timestamp(rowkey: Column, written_at: Column) -> Column:
    """The leading digits of a time-first key, else the write time."""
    digits = F.regexp_extract(rowkey, TIME_FIRST, 1)
    return F.coalesce(F.when(rowkey.rlike(TIME_FIRST), digits.try_cast("long")), written_at)


def typed_value(value_schema: StructType | str, cells: str = "cells") -> Column:
    """Shape cells into ``struct<family: struct<qualifier: T>>`` by a declared schema.

    Long and int cells must be all digits, other numeric and
    boolean types use a safe cast; missing or malformed cells become null.
    """
    if isinstance(value_schema, str):
        value_schema = StructType.fromJson(json.loads(value_schema)) \
            if value_schema.strip().startswith("{") else StructType.fromDDL(value_schema)
    fams = []
    for fam in value_schema.fields:
        quals = []
        for q in fam.dataType.fields:
            raw = cell(fam.name, q.name, cells)
            t = q.dataType.simpleString()
            if t in ("bigint", "int", "smallint", "tinyint"):
                v = F.when(raw.rlike(r"^\d+$"), raw.try_cast(t))
            elif t == "string":
                v = raw
            else:
                v = raw.try_cast(q.dataType)
            quals.append(v.alias(q.name))
        fams.append(F.struct(*quals).alias(fam.name))
    return F.struct(*fams)


def keyed_scan(keyed: DataFrame, value_schema: StructType | str | None = None) -> DataFrame:
    """``rowkey, timestamp, value`` of the resolved table.  Without a schema the
    value is the raw cell map."""
    r = resolve_latest(keyed)
    value = F.col("cells") if value_schema is None else typed_value(value_schema)
    return r.select("rowkey", row_key_timestamp(F.col("rowkey"), F.col("written_at")).alias("timestamp"),
                    value.alias("value"))


def key_range(keyed: DataFrame, lo: str | None = None, hi: str | None = None,
              lo_inclusive: bool = True, hi_inclusive: bool = False) -> DataFrame:
    """Rows whose key lies between two bounds in byte order; either end may be open."""
    k = F.col("rowkey")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((k >= lo) if lo_inclusive else (k > lo))
    if hi is not None:
        cond = cond & ((k <= hi) if hi_inclusive else (k < hi))
    return keyed.where(cond)


def time_range(keyed: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Time-first rows whose 13-digit time lies in ``[from_ms, to_ms]``, each event
    once.  Key bounds derived from the times reach the scan; the exact numeric test
    follows."""
    lo, hi = str(int(from_ms)), str(int(to_ms) + 1)
    pre = key_range(keyed, lo, hi) if len(lo) == 13 and len(hi) == 13 else keyed
    digits = F.regexp_extract("rowkey", TIME_FIRST_13, 1)
    return pre.where(F.col("rowkey").rlike(TIME_FIRST_13) & digits.cast("long").between(from_ms, to_ms))


def member_history(keyed: DataFrame, member: str) -> DataFrame:
    """Member-first rows of exactly one member: ``m{member}`` then 13 digits.  The key
    prefix bounds reach the scan; the length test drops members that merely share the
    prefix (``4`` vs ``42``)."""
    prefix = f"m{member}"
    upper = prefix[:-1] + chr(ord(prefix[-1]) + 1)
    pat = "^" + re.escape(prefix) + r"\d{13}$"
    return key_range(keyed, prefix, upper).where(F.col("rowkey").rlike(pat))


def member_time_range(keyed: DataFrame, member: str, from_ms: int, to_ms: int) -> DataFrame:
    """Member-first rows of one member whose 13-digit time lies in ``[from_ms, to_ms]``.

    Both bounds become key bounds (``m{member}{from_ms}`` to ``m{member}{to_ms}``), so
    the read touches only the files and row groups of that slice of the member's
    history; the exact-length test then drops members sharing the prefix."""
    lo, hi = f"m{member}{int(from_ms)}", f"m{member}{int(to_ms)}"
    pat = "^" + re.escape(f"m{member}") + r"\d{13}$"
    return key_range(keyed, lo, hi, True, True).where(F.col("rowkey").rlike(pat))


def parse_event_keys(keyed: DataFrame) -> DataFrame:
    """``member, event_ms, form`` from every stored key of either form."""
    k = F.col("rowkey")
    t_first = F.when(k.rlike(TIME_FIRST_13), F.struct(
        F.regexp_extract(k, TIME_FIRST_13, 2).alias("member"),
        F.regexp_extract(k, TIME_FIRST_13, 1).cast("long").alias("event_ms"),
        F.lit("time_first").alias("form")))
    m_first = F.when(k.rlike(MEMBER_FIRST_13), F.struct(
        F.regexp_extract(k, MEMBER_FIRST_13, 1).alias("member"),
        F.regexp_extract(k, MEMBER_FIRST_13, 2).cast("long").alias("event_ms"),
        F.lit("member_first").alias("form")))
    return keyed.select(F.explode(F.filter(F.array(t_first, m_first), lambda x: x.isNotNull())).alias("e")) \
        .select("e.*")


def utc_day_of_millis(ms: Column) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds in UTC, independent of the session zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(ms / F.lit(86_400_000)).cast("int")).cast("string")


def member_daily_counts(keyed: DataFrame) -> DataFrame:
    """``member, ds, events``: distinct ``(member, ms)`` events per member and UTC day."""
    ev = parse_event_keys(keyed).select("member", "event_ms").distinct()
    return ev.groupBy("member", utc_day_of_millis(F.col("event_ms")).alias("ds")).agg(
        F.count(F.lit(1)).alias("events"))


def orphan_rows(keyed: DataFrame) -> DataFrame:
    """Events stored under only one of their two keys: ``member, event_ms, present``."""
    ev = parse_event_keys(keyed).groupBy("member", "event_ms").agg(
        F.min("form").alias("_lo"), F.max("form").alias("_hi"))
    return ev.where(F.col("_lo") == F.col("_hi")).select("member", "event_ms", F.col("_lo").alias("present"))


def raw_cells(resolved: DataFrame) -> DataFrame:
    """One row per stored cell of resolved rows: ``rowkey, timestamp, family, qualifier,
    value`` (text unchanged)."""
    fam = resolved.select("rowkey", row_key_timestamp(F.col("rowkey"), F.col("written_at")).alias("timestamp"),
                          F.explode("cells").alias("family", "q"))
    return fam.select("rowkey", "timestamp", "family", F.explode("q").alias("qualifier", "value"))


def compact(spark: SparkSession, table: str, upto: int | None = None, last_batch: int | None = None,
            partitions: int | None = None) -> str:
    """Rewrite a table's batches as one snapshot holding only the latest write per key.

    Readers switch to the snapshot once it is complete; until then, and if the job fails,
    they read the batches as before.  While a stream writes to the table, name the last batch
    it has finished as ``upto``: later ones stay outside.  Returns the snapshot's folder.
    """
    ids = sorted(i for i in batch_ids(spark, table) if upto is None or i <= upto)
    starts = [i for k, i in enumerate(ids) if k == 0 or ids[k - 1] != i - 1]
    ends = [i for k, i in enumerate(ids) if k == len(ids) - 1 or ids[k + 1] != i + 1]
    number = (newest_snapshot(spark, table)[0] or 0) + 1
    rows = read_keyed(spark, table)
    if upto is not None:
        rows = rows.where(F.coalesce(F.col("batch_id") <= upto, F.lit(True)))
    out = _snapshot(table, number)
    latest = resolve_latest(rows, last_batch).select("rowkey", "written_at", "cells", "batch_id")
    # what a failed run left under this number was never read, so it may be replaced
    key_ordered(latest, partitions).write.mode("overwrite").parquet(out)
    spark.createDataFrame(list(zip(starts, ends)), "first long, last long").coalesce(1).write.mode("overwrite").parquet(
        _snapshot(table, number, "covers"))
    return out


def stored_events_by_batch(keyed: DataFrame) -> DataFrame:
    """``batch_id, rowkey, event_ms, event_name`` per stored batch and key; where one
    batch stored a key more than once, the greater event name."""
    name = cell("info", "event_name")
    g = keyed.groupBy("batch_id", "rowkey").agg(
        F.max_by(F.struct(cell("info", "event_time").alias("t"), name.alias("n")), name).alias("c"))
    return g.select("batch_id", "rowkey", F.col("c.t").cast("long").alias("event_ms"),
                    F.col("c.n").alias("event_name"))
