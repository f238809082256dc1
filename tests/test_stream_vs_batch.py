"""Each streaming job, run over the message table, ends equal to the same report
computed in batch over the decoded messages."""

import pytest
from pyspark.sql import functions as F

from eventfunnel.operators.funnel import funnel_step_counts
from eventfunnel.plans import catalog
from eventfunnel.sources import messages
from eventfunnel.streaming import jobs as sj
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def decoded(spark, sf01):
    schema = catalog.request_schema_text(spark, sf01)
    return messages.decode_messages(catalog.log_messages(spark, sf01), schema).persist()


def test_hourly_uri_counts(spark, sf01, decoded):
    ev = sj.request_events_of(decoded).where(F.col("event_name").isNotNull())
    want = ev.groupBy(F.date_trunc("hour", "event_time").alias("window_start"),
                      F.col("event_name").alias("requesturi")).agg(F.count(F.lit(1)).alias("requests"))
    got = catalog.stream_hourly_uri_counts(spark, sf01)
    assert spark_rows(got) == spark_rows(want)


def test_member_last_seen(spark, sf01, decoded):
    ev = sj.request_events_of(decoded).where(F.col("group_by").isNotNull())
    top = ev.groupBy("group_by").agg(F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("events"))
    names = (ev.join(top.select("group_by", F.col("last_time").alias("event_time")), ["group_by", "event_time"])
             .groupBy("group_by").agg(F.max("event_name").alias("last_uri")))
    want = top.join(names, "group_by").select("group_by", "last_time", "last_uri", "events")
    got = catalog.stream_member_last_seen_upsert(spark, sf01)
    assert spark_rows(got) == spark_rows(want)


def test_funnel_step_counts(spark, sf01, decoded):
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    want = funnel_step_counts(sj.request_events_of(decoded), steps).drop("step_name")
    got = catalog.stream_funnel_step_counts(spark, sf01)
    assert spark_rows(got) == spark_rows(want)


def test_daily_sequences_without_late_limit(spark, sf01, decoded):
    ev = sj.request_events_of(decoded)
    want = ev.groupBy("group_by", F.date_format("event_time", "yyyyMMdd").alias("ds")).agg(
        F.array_sort(F.collect_list(F.struct("event_time", F.col("event_name").isNull().alias("nl"),
                                             "event_name"))).alias("info"))
    want = want.select("group_by", "ds", F.transform("info", lambda e: F.struct(
        e["event_name"].alias("event_name"), e["event_time"].alias("event_time"))).alias("info"))
    got = catalog.stream_daily_sequence_job(spark, sf01)
    assert spark_rows(got) == spark_rows(want)


def test_quarantine_holds_exactly_the_undecodable(spark, sf01, decoded):
    want = decoded.where(F.col("record").isNull()).select("topic", "partition", "offset")
    got = catalog.stream_corrupt_message_quarantine(spark, sf01)
    assert spark_rows(got.select("topic", "partition", "offset")) == spark_rows(want)
    assert got.where(F.col("value").isNotNull() & (F.col("payload_size") != F.length("value"))).count() == 0


def test_decoded_preview_matches_batch_json(spark, sf01, decoded):
    want = decoded.select("topic", "partition", "offset",
                          F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))
    got = catalog.stream_decoded_preview(spark, sf01)
    assert spark_rows(got) == spark_rows(want)
