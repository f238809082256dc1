"""Structured Streaming jobs over the request-message topic.

Every job decodes Avro payloads with the schema text given at run time, runs on a
processing-time trigger (2 minutes by default) and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off.

Outputs are written per micro-batch into ``.../batch_id=<id>/`` folders with
overwrite, so a micro-batch that is delivered again after a failure replaces its own
output instead of adding to it.  Readers take the latest row per key.

Three shapes are used:

* **Keyed ingestion** writes each micro-batch of events to the keyed table.
* **Native streaming aggregates** (hourly counts, watermarked daily lists) use
  Spark's state store.
* **Funnel progress** keeps state for each member-day in two levels, minutes and days, so
  a late event refolds its own minute and then one small function per minute of the day.
* **Incremental recompute** (step counts, daily lists without a late limit) keeps
  the decoded events in a store partitioned by day and, per micro-batch, recomputes
  only the keys the batch touched.  Late events land in their own day however late,
  and the funnel scan for a busy member stays the chunked, skew-safe one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventfunnel.functions.time import day_bucket, parse_event_time, utc_day
from eventfunnel.operators import keyed
from eventfunnel.operators.events import (MEMBER_PATH, NAME_PATH, TIME_PATH, filter_event_list, filter_known_user,
                                          normalize_events)
from eventfunnel.operators.funnel import funnel_depth, reached_steps, steps_column
from eventfunnel.operators.machine import Machine, chunk_function, compose
from eventfunnel.sources.avro import parse_schema, spark_type
from eventfunnel.sources.messages import decode_messages, quarantine_rows

DEFAULT_TRIGGER = "2 minutes"
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "payload_size", "value")


def _start(writer, checkpoint: str, trigger: str | None, available_now: bool) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return w.start()


def claim_output(spark: SparkSession, folder: str, checkpoint: str) -> None:
    """Make a checkpoint the only writer of a folder of micro-batches.

    A new checkpoint numbers its batches from zero again and would replace stored ones, so a
    folder that another checkpoint has claimed is refused.  The claim is a small file that
    readers of the folder do not see.
    """
    claim = f"{folder.rstrip('/')}/_writer"
    try:
        owner = [r.value for r in spark.read.text(claim).collect()]
    except AnalysisException:
        spark.createDataFrame([(checkpoint,)], "value string").coalesce(1).write.text(claim)
        return
    if owner != [checkpoint]:
        raise ValueError(f"{folder} belongs to the stream with checkpoint {owner}; resume that one or name another folder")


def request_events_of(decoded: DataFrame, extra: Sequence = ()) -> DataFrame:
    """Canonical events of the valid records (null-time events dropped)."""
    return normalize_events(decoded.where(F.col("record").isNotNull()).select("record.*"), extra=extra)


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={int(batch_id)}")


def latest_per_key(spark: SparkSession, folder: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all micro-batch folders."""
    df = spark.read.schema(f"{schema}, batch_id long").parquet(folder)
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch_id")
                                  .alias("r")).select(*keys, "r.*").drop("batch_id"))


# -- keyed ingestion ------------------------------------------------------------------

def start_keyed_ingest(stream: DataFrame, schema_json: str, table: str, quarantine: str, checkpoint: str,
                       trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Decode messages, quarantine bad payloads, drop unknown members and store each
    event under both row keys, one table folder per micro-batch."""
    claim_output(stream.sparkSession, table, checkpoint)
    decoded = decode_messages(stream, schema_json)
    return _start(decoded.writeStream.foreachBatch(_keyed_writer(table, quarantine)), checkpoint, trigger, available_now)


def _event_fields(decoded: DataFrame) -> DataFrame:
    """Decoded messages with no more than keyed ingestion reads: of a record its member, path
    and time, and the payloads that did not decode."""
    invalid, headers = F.col("record").isNull(), MEMBER_PATH.split(".")[0]
    record = F.struct(f"record.{NAME_PATH}", f"record.{TIME_PATH}", F.struct(f"record.{MEMBER_PATH}").alias(headers))
    return decoded.select("topic", "partition", "offset", "timestamp", F.when(invalid, F.col("value")).alias("value"),
                          F.when(~invalid, record).alias("record"))


def _keyed_writer(table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    def each(df: DataFrame, batch_id: int) -> None:
        # kept for the quarantine and for the passes that sort the keys into files
        df = _event_fields(df).persist()
        _write_batch(quarantine_rows(df), quarantine, batch_id)
        ev = filter_known_user(request_events_of(df))
        keyed.write_keyed_batch(keyed.keyed_event_rows(ev), table, batch_id)
        df.unpersist()

    return each


# -- archive ----------------------------------------------------------------------------

def start_request_archive(stream: DataFrame, schema_json: str, root: str, checkpoint: str, files_per_day: int = 8,
                          trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Archive the topic as a request log partitioned by day, which batch jobs can read.

    ``root/log`` gets every valid record once, with all its fields; :func:`read_request_archive`
    reads it.  ``ds`` is the UTC day of the request, null without a usable time.
    Messages of equal bytes are one record, however far apart they arrive, so the
    state keeps a hash of every record for good: on large topics let Spark keep it on disk
    (``spark.sql.streaming.stateStore.providerClass`` names the RocksDB provider).  Payloads that
    are no valid record go to ``root/quarantine``, each delivery by itself.

    A micro-batch adds up to ``files_per_day`` files to each day it touches, and one that is
    repeated replaces them.
    """
    base = root.rstrip("/")
    claim_output(stream.sparkSession, base, checkpoint)
    decoded = decode_messages(stream, schema_json)
    bad = F.col("record").isNull()
    place = F.concat_ws("/", "topic", "partition", "offset").cast("binary")
    once = decoded.select("topic", "partition", "offset", "timestamp", "record", F.when(bad, F.col("value")).alias("value"),
                          F.when(bad, place).otherwise(F.unhex(F.sha2("value", 256))).alias("_id")).dropDuplicates(["_id"])

    def each(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        _write_batch(quarantine_rows(df), f"{base}/quarantine", batch_id)
        at = F.col("requestts")
        log = df.where(~bad).select("record.*", F.pmod(F.xxhash64("_id"), F.lit(files_per_day)).alias("_file")).withColumns(
            {"ds": utc_day(at, parse_event_time(at)), "batch_id": F.lit(int(batch_id)).cast("long")})
        (log.repartition("ds", "_file").drop("_file").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("ds", "batch_id").parquet(f"{base}/log"))
        df.unpersist()

    return _start(once.writeStream.foreachBatch(each), checkpoint, trigger, available_now)


def read_request_archive(spark: SparkSession, schema_json: str, root: str) -> DataFrame:
    """The archived request log: the record's fields and ``ds``, by which Spark skips other days."""
    schema = StructType([*spark_type(parse_schema(schema_json)), StructField("ds", StringType()),
                         StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/log").drop("batch_id")


# -- micro-batches by calendar ----------------------------------------------------------

WEEK = timedelta(days=7)
FIRST_MONDAY = datetime(1970, 1, 5)


def run_by_interval(messages: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                    every: timedelta = WEEK, batches: int | None = None, until: datetime | None = None) -> int:
    """Process a stored topic as a stream whose micro-batches are intervals of broker time.

    Spark's own micro-batches follow the arrival of files or offsets.  Here a stream of clock
    ticks decides: tick n stands for the n-th interval (by default weeks from Monday 00:00
    UTC), and ``each(rows, batch_id)`` gets the messages received in it, which is a range read
    of the table.  The checkpoint holds the ticks done, so a stopped job goes on with the next
    interval and one that failed within an interval repeats it under the same ``batch_id``.

    Runs at most ``batches`` intervals, and only those that start before ``until`` (by default
    the last message).  While messages still arrive, name the end of the last complete
    interval.  Returns the number of intervals run.
    """
    spark, micros = messages.sparkSession, int(every.total_seconds() * 1_000_000)
    first, last = messages.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp")) + 1).first()
    if first is None:
        return 0
    origin = int((FIRST_MONDAY - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    start = (first - origin) // micros * micros + origin
    end = last if until is None else int(until.replace(tzinfo=timezone.utc).timestamp() * 1_000_000)

    def interval(tick: DataFrame, batch_id: int) -> None:
        at = start + batch_id * micros
        edge = lambda t: F.timestamp_micros(F.lit(t))
        each(messages.where((F.col("timestamp") >= edge(at)) & (F.col("timestamp") < edge(at + micros))), batch_id)

    done, first_tick = 0, _committed(spark, checkpoint)
    while (batches is None or done < batches) and start + (first_tick + done) * micros < end:
        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
        query = _start(ticks.writeStream.foreachBatch(interval), checkpoint, None, available_now=True)
        query.awaitTermination()  # one tick, as this source gives one at a time; raises if it failed
        done += 1
    return done


def _committed(spark: SparkSession, checkpoint: str) -> int:
    """The number of micro-batches that a checkpoint has completed."""
    try:
        commits = spark.read.text(f"{checkpoint.rstrip('/')}/commits")
    except AnalysisException:
        return 0
    last = commits.select(F.max(F.col("_metadata.file_name").try_cast("int")).alias("n")).first().n
    return 0 if last is None else last + 1


def run_keyed_ingest(messages: DataFrame, schema_json: str, table: str, quarantine: str, checkpoint: str,
                     every: timedelta = WEEK, batches: int | None = None) -> int:
    """Keyed ingestion of a stored topic, one interval of broker time per micro-batch (see :func:`run_by_interval`)."""
    claim_output(messages.sparkSession, table, checkpoint)
    write = _keyed_writer(table, quarantine)
    return run_by_interval(messages, lambda df, i: write(decode_messages(df, schema_json), i), checkpoint, every, batches)


LATE_SHARE_SCHEMA = "batch_start timestamp, ds string, events long, late long, late_share double"


def run_late_share(messages: DataFrame, schema_json: str, out: str, checkpoint: str,
                   delay: timedelta = timedelta(hours=24), trigger: timedelta = timedelta(minutes=2),
                   every: timedelta = WEEK, batches: int | None = None) -> int:
    """How many events a watermark would find late, had the topic been streamed with a trigger interval.

    For every trigger interval with messages and every event day in it, ``out/late`` gets the
    events and those older than the watermark: the greatest event time of all earlier
    intervals less ``delay``.  Event times after their message's own time come from wrong
    clocks and do not move it.

    A micro-batch covers many trigger intervals (see :func:`run_by_interval`).  Within it the
    greatest time so far is a running maximum over one row per trigger interval; from one
    micro-batch to the next it is carried in ``out/greatest``.
    """
    root, width = out.rstrip("/"), int(trigger.total_seconds() * 1_000_000)
    claim_output(messages.sparkSession, root, checkpoint)
    late_by = F.lit(int(delay.total_seconds() * 1_000_000))

    def each(df: DataFrame, batch_id: int) -> None:
        ev = _dated_events(df, schema_json).select(
            "ds", F.unix_micros("event_time").alias("at"), F.unix_micros("received_at").alias("received"))
        ev = ev.withColumn("start", F.floor(F.col("received") / F.lit(width)) * width).persist()
        before = _greatest(df.sparkSession, root, batch_id)
        order = Window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row per trigger interval
        tops = ev.groupBy("start").agg(F.max(F.when(F.col("at") <= F.col("received"), F.col("at"))).alias("top"))
        marks = tops.select("start", F.greatest(F.max("top").over(order), F.lit(before).cast("long")).alias("mark"))
        late = F.count_if(F.col("at") < F.col("mark") - late_by)
        counts = ev.join(marks, "start").groupBy("start", "ds").agg(F.count(F.lit(1)).alias("events"), late.alias("late"))
        _write_batch(counts.select(F.timestamp_micros("start").alias("batch_start"), F.replace("ds", F.lit("-")).alias("ds"),
                                   "events", "late", (F.col("late") / F.col("events")).alias("late_share")),
                     f"{root}/late", batch_id)
        _write_batch(tops.agg(F.greatest(F.max("top"), F.lit(before).cast("long")).alias("top")), f"{root}/greatest", batch_id)
        ev.unpersist()

    return run_by_interval(messages, each, checkpoint, every, batches)


def _greatest(spark: SparkSession, root: str, batch_id: int) -> int | None:
    try:
        kept = spark.read.schema("top long, batch_id long").parquet(f"{root}/greatest")
    except AnalysisException:
        return None
    return kept.where(F.col("batch_id") < batch_id).agg(F.max("top")).first()[0]


# -- incremental recompute ------------------------------------------------------------

def start_incremental(stream: DataFrame, schema_json: str, root: str, checkpoint: str,
                      recompute: Callable[[DataFrame, DataFrame], DataFrame], keys: Sequence[str],
                      trigger: str | None = None, available_now: bool = False,
                      extra: Sequence = (), keep=None) -> StreamingQuery:
    """Run ``recompute(history, touched)`` for the keys each micro-batch touches.

    ``root/events`` holds the decoded events partitioned by ``ds`` and ``batch_id``;
    ``history`` is that store restricted to the days the batch touched (partition
    pruning); ``touched`` has the batch's distinct ``keys``.  The recomputed rows go
    to ``root/out/batch_id=<id>`` and bad payloads to ``root/quarantine``.  ``keep``
    (a condition on the events) limits the store to the events the job can use, so a
    funnel job stores only step events and re-reads only those.
    """
    claim_output(stream.sparkSession, root, checkpoint)
    decoded = decode_messages(stream, schema_json)
    store = f"{root.rstrip('/')}/events"

    def each(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        df = df.persist()
        _write_batch(quarantine_rows(df), f"{root}/quarantine", batch_id)
        ev = request_events_of(df, extra)
        if keep is not None:
            ev = ev.where(keep)
        ev = ev.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).persist()
        (ev.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("ds", "batch_id").parquet(store))
        # the days of one micro-batch: at most one row per calendar day in the batch
        days = [r.ds for r in ev.select("ds").distinct().collect()]
        if days:
            hist = spark.read.schema(ev.schema).parquet(store).where(F.col("ds").isin(days)).drop("batch_id")
            touched = ev.select(*keys).distinct()
            _write_batch(recompute(hist, touched), f"{root}/out", batch_id)
        ev.unpersist()
        df.unpersist()

    return _start(decoded.writeStream.foreachBatch(each), checkpoint, trigger, available_now)


def _restrict(hist: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    t = touched.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_t_{k}"))
        cond = c if cond is None else cond & c
    return hist.join(t, cond, "left_semi")


def daily_lists_recompute(day_pattern: str = "yyyyMMdd"):
    """Recompute member-day event lists ``group_by, ds, info`` (time, then name order)."""
    def run(hist: DataFrame, touched: DataFrame) -> DataFrame:
        h = _restrict(hist, touched, ("group_by", "ds"))
        ev = F.struct(F.col("event_time"), F.col("event_name").isNull().alias("_nl"), F.col("event_name"))
        g = h.groupBy("group_by", "ds").agg(F.array_sort(F.collect_list(ev)).alias("info"))
        return g.select("group_by", F.date_format(F.to_date("ds"), day_pattern).alias("ds"),
                        F.transform("info", lambda e: F.struct(e["event_name"].alias("event_name"),
                                                               e["event_time"].alias("event_time"))).alias("info"))
    return run


def step_counts_recompute(steps: Sequence[str]):
    """Recompute ``ds, step, member_days`` for every day the batch touched."""
    def run(hist: DataFrame, touched: DataFrame) -> DataFrame:
        r = reached_steps(funnel_depth(hist, steps))
        return r.groupBy("ds", F.col("step").cast("int").alias("step")).agg(F.count(F.lit(1)).alias("member_days"))
    return run


# -- funnel progress in state -----------------------------------------------------------

MINUTE_SCHEMA = "group_by string, ds string, k long, P array<int>"


def start_funnel_minutes(stream: DataFrame, schema_json: str, steps: Sequence[str], root: str, checkpoint: str,
                         trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """First half of the live funnel: what each minute of a member-day does to the funnel.

    The state holds the distinct step events of one member and minute.  When some arrive, only
    their minute is folded again, into ``P``: ``P[d]`` is the depth after the minute for a
    member who enters it at depth ``d``.  Changed minutes are added to ``root/minutes``, from
    where :func:`start_live_funnel` takes them.

    Events of equal time and name count once, so resent messages change nothing.  There is no
    late limit, and the state is kept for good.
    """
    claim_output(stream.sparkSession, f"{root.rstrip('/')}/minutes", checkpoint)
    ev = filter_event_list(request_events_of(decode_messages(stream, schema_json)), steps)
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000))
    sets = ev.groupBy("group_by", "ds", minute.alias("k")).agg(
        F.array_sort(F.collect_set(F.struct(F.col("event_time").alias("t"), F.col("event_name").alias("name")))).alias("evs"))
    out = sets.select("group_by", "ds", "k", chunk_function(Machine.positional_funnel(steps)).alias("P"))
    # appended, not replaced: a repeated batch adds rows that the next half already knows
    writer = out.writeStream.outputMode("update").foreachBatch(
        lambda df, _: df.write.mode("append").parquet(f"{root.rstrip('/')}/minutes"))
    return _start(writer, checkpoint, trigger, available_now)


def start_live_funnel(spark: SparkSession, steps: Sequence[str], root: str, checkpoint: str,
                      trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Second half of the live funnel: the progress of each member-day whose minutes changed.

    Reads what :func:`start_funnel_minutes` adds to ``root/minutes`` and writes ``group_by, ds,
    states`` to ``root/out`` (see :func:`latest_per_key`).  The state holds the functions of the
    day's minutes.  More events never take a step away, so a function only grows, and a
    minute has at most ``k * (k + 1) / 2`` further versions for ``k`` steps: the state of a member-day is
    bounded however many events it has.
    """
    base = root.rstrip("/")
    claim_output(spark, f"{base}/out", checkpoint)
    # as a pattern, the name may stand for a folder that does not exist yet
    minutes = spark.readStream.schema(MINUTE_SCHEMA).parquet(f"{base}/minute[s]")
    days = minutes.groupBy("group_by", "ds").agg(F.array_sort(F.collect_set(F.struct("k", "P"))).alias("all"))
    # versions of a minute stand in the order in which they grew
    newest = F.filter("all", lambda e, i: ~F.get("all", i + 1)["k"].eqNullSafe(e["k"]))
    depth = F.get(compose(newest, Machine.positional_funnel(steps)), F.lit(0))
    out = days.select("group_by", "ds", depth.alias("depth")).where(F.col("depth") >= 1).select(
        "group_by", "ds", F.slice(steps_column(steps), 1, F.col("depth")).alias("states"))
    writer = out.writeStream.outputMode("update").foreachBatch(lambda df, i: _write_batch(df, f"{base}/out", i))
    return _start(writer, checkpoint, trigger, available_now)


# -- native streaming aggregates ------------------------------------------------------

def start_hourly_uri_counts(stream: DataFrame, schema_json: str, out: str, checkpoint: str,
                            trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Requests per path and UTC hour, in update mode with no late limit: a late event
    still updates its own hour.  Each micro-batch's updated rows go to their own folder."""
    claim_output(stream.sparkSession, out, checkpoint)
    ev = request_events_of(decode_messages(stream, schema_json)).where(F.col("event_name").isNotNull())
    counts = ev.groupBy(F.window("event_time", "1 hour").start.alias("window_start"),
                        F.col("event_name").alias("requesturi")).agg(F.count(F.lit(1)).alias("requests"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, i: _write_batch(df, out, i))
    return _start(writer, checkpoint, trigger, available_now)


def _dated_events(stream: DataFrame, schema_json: str) -> DataFrame:
    d = decode_messages(stream, schema_json).where(F.col("record").isNotNull())
    return normalize_events(d.select("record.*", F.col("timestamp").alias("received_at")), extra=["received_at"])


def _future_dated(ahead: str) -> Column:
    return F.coalesce(F.col("event_time") > F.col("received_at") + F.expr(f"interval {ahead}"), F.lit(False))


def start_future_dated(stream: DataFrame, schema_json: str, out: str, checkpoint: str, ahead: str = "1 day",
                       trigger: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Keep events dated more than ``ahead`` after the broker received them, to count and inspect."""
    ev = _dated_events(stream, schema_json).where(_future_dated(ahead))
    return _start(ev.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, trigger,
                  available_now)


def future_daily_lists(spark: SparkSession, out: str) -> DataFrame:
    """Member-day lists of the events that :func:`start_future_dated` kept in ``out``."""
    ev = spark.read.schema("group_by string, event_name string, event_time timestamp").parquet(out)
    g = ev.groupBy("group_by", day_bucket(F.col("event_time"), "yyyyMMdd").alias("ds")).agg(
        F.array_sort(F.collect_list(F.struct("event_time", "event_name"))).alias("info"))
    return g.withColumn("info", F.transform("info", lambda e: F.struct(e["event_name"].alias("event_name"),
                                                                       e["event_time"].alias("event_time"))))


def start_watermarked_daily_lists(stream: DataFrame, schema_json: str, out: str, checkpoint: str,
                                  watermark: str = "3 days", trigger: str | None = None,
                                  available_now: bool = False, ahead: str = "1 day") -> StreamingQuery:
    """Member-day event lists emitted once per day after the watermark passes the day's
    end; events later than the watermark are dropped.  Days are UTC windows.

    Events dated more than ``ahead`` after the broker received them come from wrong clocks.
    They are left out, since one of them would move the watermark past all ordinary events;
    :func:`start_future_dated` keeps them."""
    ev = _dated_events(stream, schema_json).where(~_future_dated(ahead)).withWatermark("event_time", watermark)
    g = ev.groupBy(F.window("event_time", "1 day").alias("w"), "group_by").agg(
        F.array_sort(F.collect_list(F.struct("event_time", "event_name"))).alias("info"))
    out_df = g.select("group_by", day_bucket(F.col("w.start"), "yyyyMMdd").alias("ds"),
                      F.transform("info", lambda e: F.struct(e["event_name"].alias("event_name"),
                                                             e["event_time"].alias("event_time"))).alias("info"))
    writer = out_df.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, trigger, available_now)


def start_decoded_preview(stream: DataFrame, schema_json: str, out: str | None, checkpoint: str,
                          trigger: str | None = None, available_now: bool = False,
                          console: bool = True) -> StreamingQuery:
    """Every message decoded in full as JSON text, printed untruncated as it arrives.

    With ``out`` the rows are also kept as Parquet for inspection afterwards.
    Undecodable payloads give a null record and the stream keeps running."""
    if out:
        claim_output(stream.sparkSession, out, checkpoint)
    d = decode_messages(stream, schema_json).select(
        "topic", "partition", "offset", F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))

    def each(df: DataFrame, batch_id: int) -> None:
        df = df.persist()  # decoded once for both outputs
        if out:
            _write_batch(df, out, batch_id)
        if console:
            for row in df.toLocalIterator():  # the driver holds one partition at a time
                print(row.topic, row.partition, row.offset, row.record, flush=True)
        df.unpersist()

    return _start(d.writeStream.foreachBatch(each), checkpoint, trigger, available_now)


# -- merge into a table ---------------------------------------------------------------

LAST_SEEN_SCHEMA = "group_by string, last_time timestamp, last_uri string, events long"
# Micro-batches between snapshots of a merged member table.
SNAPSHOT_EVERY = 16


def _merge_last_seen(parts: DataFrame) -> DataFrame:
    """Merge rows of the member table: the latest request (greatest time, then the
    greatest name) and the summed event counts, per member."""
    order = F.struct(F.col("last_time"), F.col("last_uri").isNotNull(), F.col("last_uri"))
    return parts.groupBy("group_by").agg(
        F.max_by(F.struct("last_time", "last_uri"), order).alias("m"),
        F.sum("events").cast("long").alias("events")).select(
        "group_by", F.col("m.last_time").alias("last_time"), F.col("m.last_uri").alias("last_uri"), "events")


def start_member_last_seen(stream: DataFrame, schema_json: str, table: str, checkpoint: str,
                           trigger: str | None = None, available_now: bool = False,
                           snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Merge each micro-batch into a per-member table of the latest request seen.

    The table is kept the way log-structured stores keep one: micro-batch ``n``
    writes only its own members' merged rows to ``table/deltas/batch_id=n``, and
    every ``snapshot_every`` batches the newest snapshot and the deltas after it are
    merged into ``table/snapshots/upto=n``.  A batch costs work in proportion to its
    own size, a snapshot in proportion to the table.  Every folder is written with
    overwrite and depends only on earlier batches, so a replayed batch rewrites the
    same rows.  :func:`read_last_seen` merges the newest snapshot with later deltas.
    """
    ev = filter_known_user(request_events_of(decode_messages(stream, schema_json)))
    root = table.rstrip("/")
    claim_output(stream.sparkSession, root, checkpoint)

    def each(df: DataFrame, batch_id: int) -> None:
        rows = df.select("group_by", F.col("event_time").alias("last_time"), F.col("event_name").alias("last_uri"),
                         F.lit(1).cast("long").alias("events"))
        _write_batch(_merge_last_seen(rows), f"{root}/deltas", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            merged = read_last_seen(df.sparkSession, root, upto=batch_id)
            merged.write.mode("overwrite").parquet(f"{root}/snapshots/upto={int(batch_id)}")

    return _start(ev.writeStream.foreachBatch(each), checkpoint, trigger, available_now)


def _newest_snapshot(spark: SparkSession, root: str, upto: int) -> int | None:
    try:
        snaps = spark.read.schema(f"{LAST_SEEN_SCHEMA}, upto long").parquet(f"{root}/snapshots")
    except AnalysisException:
        return None
    return snaps.where(F.col("upto") <= upto).agg(F.max("upto")).first()[0]


def read_last_seen(spark: SparkSession, table: str, upto: int = 2 ** 62) -> DataFrame:
    """The merged member table as of micro-batch ``upto``: the newest snapshot at or
    below it, merged with the deltas after that snapshot."""
    root = table.rstrip("/")
    snap = _newest_snapshot(spark, root, upto)
    try:
        deltas = spark.read.schema(f"{LAST_SEEN_SCHEMA}, batch_id long").parquet(f"{root}/deltas")
    except AnalysisException:
        deltas = spark.createDataFrame([], f"{LAST_SEEN_SCHEMA}, batch_id long")
    after = -1 if snap is None else snap
    parts = deltas.where((F.col("batch_id") > after) & (F.col("batch_id") <= upto)).drop("batch_id")
    if snap is not None:
        parts = parts.unionByName(spark.read.schema(LAST_SEEN_SCHEMA).parquet(f"{root}/snapshots/upto={snap}"))
    return _merge_last_seen(parts)
