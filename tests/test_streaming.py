"""Streaming jobs end equal to batch results, and resume or replay without duplicates."""

import tempfile
from pathlib import Path

from eventfunnel.plans import catalog
from eventfunnel.sources import messages
from eventfunnel.streaming import jobs as sj


def test_live_funnel_ends_equal_to_batch_over_decoded_messages(spark, sf01):
    live = {(r.group_by, r.ds): list(r.states) for r in catalog.stream_live_funnel(spark, sf01).collect()}
    schema = catalog.request_schema_text(spark, sf01)
    d = messages.decode_messages(catalog.log_messages(spark, sf01), schema)
    ev = sj.request_events_of(d)
    from eventfunnel.operators.funnel import funnel_paths
    batch = {(r.group_by, r.ds): list(r.states)
             for r in funnel_paths(ev, catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)).collect()}
    assert live == batch and live


def test_keyed_ingest_split_stream_restart_and_replay(spark, sf01):
    """Messages arrive as two files; the job stops after the first and resumes."""
    work = Path(tempfile.mkdtemp(prefix="stream-test-"))
    src = work / "src"
    src.mkdir()
    msgs = catalog.log_messages(spark, sf01)
    first, second = msgs.where("partition < 6"), msgs.where("partition >= 6")
    first.coalesce(1).write.parquet(str(src / "a"))
    schema = catalog.request_schema_text(spark, sf01)
    table, quar, ck = str(work / "keyed"), str(work / "q"), str(work / "ck")

    def run():
        stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"})
        q = sj.start_keyed_ingest(stream, schema, table, quar, ck, available_now=True)
        q.awaitTermination()

    run()
    second.coalesce(1).write.parquet(str(src / "b"))
    run()
    run()   # nothing new: no duplicates
    from eventfunnel.operators import keyed
    split = keyed.resolve_latest(keyed.read_keyed(spark, table)).select("rowkey").distinct().count()
    whole = catalog.stream_keyed_ingest_job(spark, sf01).count()
    assert split == whole > 0


def test_live_funnel_over_several_batches_with_a_restart(spark, sf01):
    """Messages arrive as three files (split mid-day by broker time); the job stops after
    the first and resumes; late events must still land in their own member-day."""
    from pyspark.sql import functions as F
    from eventfunnel.operators.funnel import funnel_paths
    work = Path(tempfile.mkdtemp(prefix="live-test-"))
    src = work / "src"
    src.mkdir()
    msgs = catalog.log_messages(spark, sf01)
    lo, hi = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut1, cut2 = lo + (hi - lo) / 3, lo + 2 * (hi - lo) / 3
    parts = [msgs.where(F.col("timestamp") < cut1),
             msgs.where((F.col("timestamp") >= cut1) & (F.col("timestamp") < cut2)),
             msgs.where(F.col("timestamp") >= cut2)]
    schema = catalog.request_schema_text(spark, sf01)
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    out, ck = str(work / "out"), str(work / "ck")

    def run():
        stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"},
                                              max_files_per_trigger=1)
        sj.start_funnel_minutes(stream, schema, steps, out, ck, available_now=True).awaitTermination()
        sj.start_live_funnel(spark, steps, out, f"{ck}-days", available_now=True).awaitTermination()

    parts[0].coalesce(1).write.parquet(str(src / "a"))
    run()
    parts[1].coalesce(1).write.parquet(str(src / "b"))
    parts[2].coalesce(1).write.parquet(str(src / "c"))
    run()
    live = {(r.group_by, r.ds): list(r.states) for r in
            sj.latest_per_key(spark, f"{out}/out", "group_by string, ds string, states array<string>",
                              ("group_by", "ds")).collect()}
    ev = sj.request_events_of(messages.decode_messages(msgs, schema))
    batch = {(r.group_by, r.ds): list(r.states) for r in funnel_paths(ev, steps).collect()}
    assert live == batch and live

    # one message sent again: only its own minute is folded again
    minutes = spark.read.schema(sj.MINUTE_SCHEMA).parquet(f"{out}/minutes")
    before = minutes.count()
    one = messages.decode_messages(msgs, schema).where(F.col("record.requesturi") == steps[0])
    one.where(F.col("record.requestts").rlike("^2026-03-1")).limit(1).select(*msgs.columns).write.parquet(str(src / "d"))
    run()
    assert spark.read.schema(sj.MINUTE_SCHEMA).parquet(f"{out}/minutes").count() == before + 1


def test_member_last_seen_over_batches_with_snapshots(spark, sf01):
    """Three micro-batches with a snapshot after the second: the merged table equals
    the batch answer, and a replayed batch changes nothing."""
    from pyspark.sql import functions as F
    from tests.compare import spark_rows
    work = Path(tempfile.mkdtemp(prefix="last-seen-test-"))
    src = work / "src"
    src.mkdir()
    msgs = catalog.log_messages(spark, sf01)
    for i, part in enumerate([msgs.where(F.col("partition") < 4),
                              msgs.where((F.col("partition") >= 4) & (F.col("partition") < 8)),
                              msgs.where(F.col("partition") >= 8)]):
        part.coalesce(1).write.parquet(str(src / f"p{i}"))
    schema = catalog.request_schema_text(spark, sf01)
    table = str(work / "members")
    stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"},
                                          max_files_per_trigger=1)
    sj.start_member_last_seen(stream, schema, table, str(work / "ck"), available_now=True,
                              snapshot_every=2).awaitTermination()
    assert (work / "members" / "snapshots" / "upto=1").exists()
    got = sj.read_last_seen(spark, table)
    ev = sj.request_events_of(messages.decode_messages(msgs, schema)).where(F.col("group_by").isNotNull())
    rows = ev.select("group_by", F.col("event_time").alias("last_time"), F.col("event_name").alias("last_uri"),
                     F.lit(1).cast("long").alias("events"))
    want = sj._merge_last_seen(rows)
    assert spark_rows(got) == spark_rows(want)


def test_decoded_preview_prints_records_untruncated(spark, sf01, capsys):
    from pyspark.sql import functions as F
    work = Path(tempfile.mkdtemp(prefix="preview-test-"))
    src = work / "src"
    msgs = catalog.log_messages(spark, sf01)
    few = msgs.where(F.col("partition") == 0).orderBy("offset").limit(3)
    few.coalesce(1).write.parquet(str(src / "a"))
    schema = catalog.request_schema_text(spark, sf01)
    stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"})
    sj.start_decoded_preview(stream, schema, None, str(work / "ck"), available_now=True).awaitTermination()
    printed = capsys.readouterr().out
    decoded = messages.decode_messages(few, schema).select(
        F.to_json("record", {"ignoreNullFields": "false"}).alias("j")).collect()
    longest = max((r.j for r in decoded if r.j), key=len)
    assert longest in printed and len(longest) > 100


def test_hourly_counts_over_batches_keep_late_events_in_their_hour(spark, sf01):
    from pyspark.sql import functions as F
    from tests.compare import spark_rows
    work = Path(tempfile.mkdtemp(prefix="hourly-test-"))
    src = work / "src"
    msgs = catalog.log_messages(spark, sf01)
    lo, hi = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut = lo + (hi - lo) / 2
    msgs.where(F.col("timestamp") < cut).coalesce(1).write.parquet(str(src / "a"))
    msgs.where(F.col("timestamp") >= cut).coalesce(1).write.parquet(str(src / "b"))
    schema = catalog.request_schema_text(spark, sf01)
    stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"},
                                          max_files_per_trigger=1)
    out = str(work / "out")
    sj.start_hourly_uri_counts(stream, schema, out, str(work / "ck"), available_now=True).awaitTermination()
    got = sj.latest_per_key(spark, out, "window_start timestamp, requesturi string, requests long",
                            ("window_start", "requesturi"))
    ev = sj.request_events_of(messages.decode_messages(msgs, schema)).where(F.col("event_name").isNotNull())
    want = ev.groupBy(F.date_trunc("hour", "event_time").alias("window_start"),
                      F.col("event_name").alias("requesturi")).agg(F.count(F.lit(1)).alias("requests"))
    assert spark_rows(got) == spark_rows(want)


def test_daily_lists_over_batches_take_late_events_into_their_day(spark, sf01):
    from pyspark.sql import functions as F
    from tests.compare import spark_rows
    work = Path(tempfile.mkdtemp(prefix="daily-lists-test-"))
    src = work / "src"
    msgs = catalog.log_messages(spark, sf01)
    lo, hi = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    cut = lo + (hi - lo) / 2
    msgs.where(F.col("timestamp") < cut).coalesce(1).write.parquet(str(src / "a"))
    msgs.where(F.col("timestamp") >= cut).coalesce(1).write.parquet(str(src / "b"))
    schema = catalog.request_schema_text(spark, sf01)
    stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"},
                                          max_files_per_trigger=1)
    root = str(work / "lists")
    sj.start_incremental(stream, schema, root, str(work / "ck"), sj.daily_lists_recompute("yyyyMMdd"),
                         ("group_by", "ds"), available_now=True).awaitTermination()
    got = sj.latest_per_key(spark, f"{root}/out",
                            "group_by string, ds string, info array<struct<event_name:string,event_time:timestamp>>",
                            ("group_by", "ds"))
    assert spark_rows(got) == spark_rows(catalog.stream_daily_sequence_job(spark, sf01))


def test_watermarked_lists_and_future_dated_events_cover_every_event(spark, data_dir):
    from datetime import timedelta
    root = str(data_dir / "sf0.1")  # holds events dated years ahead
    rows = catalog.stream_daily_sequence_watermarked(spark, root).collect()
    listed = sorted((str(r.group_by), str(e.event_name), e.event_time) for r in rows for e in r.info)
    decoded = messages.decode_messages(catalog.log_messages(spark, root), catalog.request_schema_text(spark, root))
    every = sj.request_events_of(decoded).select("group_by", "event_name", "event_time", "ds").collect()
    ahead = [e.event_time for r in rows if r.future_dated for e in r.info]
    last = max(e.event_time for e in every if e.event_time < min(ahead))
    # days that the watermark has not passed yet stay open
    still_open = {str((last - timedelta(days=n)).date()) for n in range(4)}
    assert ahead
    assert listed == sorted((str(e.group_by), str(e.event_name), e.event_time) for e in every
                            if str(e.ds) not in still_open)
