"""Jobs over two time axes, when an event happened and when it was received, against plain recomputation."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventfunnel.operators import keyed
from eventfunnel.operators.funnel import funnel_restatement, funnel_step_counts
from eventfunnel.plans import catalog
from eventfunnel.sources import messages
from eventfunnel.streaming import jobs as sj


@pytest.fixture(scope="module")
def received(spark, sf01):
    """Every decoded event with the time its message was received."""
    d = sj._dated_events(catalog.log_messages(spark, sf01), catalog.request_schema_text(spark, sf01))
    return d.select("group_by", "event_name", "ds", F.unix_micros("event_time").alias("at"),
                    F.unix_micros("received_at").alias("got")).toPandas()


def test_restatement_equals_repeated_runs(spark):
    import random
    rng, start = random.Random(5), datetime(2026, 3, 2)
    rows = [(rng.choice(["1", "2", None]), rng.choice("abac"), start + timedelta(days=d, seconds=rng.randrange(9) / 2),
             f"2026-03-0{2 + d}", rng.choice([0, 0, 1, 2, 5])) for d in range(2) for _ in range(40)]
    rows += [(str(i), n, start + timedelta(seconds=k), "2026-03-02", rng.choice([0, 1, 3])) for i in range(9, 40)
             for k, n in enumerate(rng.choices("abac", k=5))]
    ev = spark.createDataFrame(rows, "group_by string, event_name string, event_time timestamp, ds string, run int")
    for steps in (["a", "b", "a"], ["a", "a", "c", "b"]):
        runs = [{(r.ds, r.step): r.member_days for r in funnel_step_counts(ev.where(F.col("run") <= n), steps).collect()}
                for n in range(6)]
        want = {k: (runs[0].get(k, 0), final, next(n for n in range(6) if runs[n].get(k) == final))
                for k, final in runs[-1].items()}
        assert {(r.ds, r.step): tuple(r)[2:] for r in funnel_restatement(ev, steps).collect()} == want
        assert len({s for *_, s in want.values()}) > 1


def test_restatement_ends_with_the_daily_funnel(spark, sf01, received):
    got = {(r.ds, r.step): r.final_member_days for r in catalog.daily_funnel_restatement(spark, sf01).collect()}
    ev = sj.request_events_of(messages.decode_messages(catalog.log_messages(spark, sf01),
                                                       catalog.request_schema_text(spark, sf01)))
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    assert got == {(r.ds, r.step): r.member_days for r in funnel_step_counts(ev, steps).collect()}


def test_late_share_equals_a_plain_pass(spark, sf01, received):
    batches, width, day = defaultdict(list), 120_000_000, 86_400_000_000
    for r in received.itertuples():
        batches[r.got // width * width].append(r)
    want, top = {}, None
    for start in sorted(batches):
        for ds, n in Counter(r.ds for r in batches[start]).items():
            late = sum(top is not None and r.at < top - day for r in batches[start] if r.ds == ds)
            want[start, ds.replace("-", "")] = (n, late, late / n)
        top = max([r.at for r in batches[start] if r.at <= r.got] + [top] * (top is not None), default=None)
    got = catalog.stream_late_event_share(spark, sf01).withColumn("batch_start", F.unix_micros("batch_start"))
    assert {(r.batch_start, r.ds): tuple(r)[2:] for r in got.collect()} == want
    assert sum(late for _, late, _ in want.values()) > 0


def test_weekly_ingestion_resumes_where_it_stopped(spark, sf01, tmp_path):
    topic, schema = catalog.log_messages(spark, sf01), catalog.request_schema_text(spark, sf01)

    def run(name, checkpoint="c", **stop):
        return sj.run_keyed_ingest(topic, schema, str(tmp_path / name), str(tmp_path / "q"), str(tmp_path / name / checkpoint),
                                   **stop)

    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "a").glob("batch_id=*/*.parquet")}
    assert run("a", "_c", batches=2) == 2
    before = files()
    weeks = run("a", "_c")
    assert weeks > 1 and before and before.items() <= files().items()
    assert run("a", "_c") == 0
    with pytest.raises(ValueError, match="belongs to the stream"):
        run("a", "_other")
    assert run("b", "_c") == weeks + 2
    rows = lambda t: {(r.rowkey, r.batch_id): r.cells["info"]["event_name"] for r in keyed.resolve_latest(
        keyed.read_keyed(spark, str(tmp_path / t))).collect()}
    assert rows("a") == rows("b")
    by_week = topic.groupBy(F.date_trunc("week", "timestamp")).count().count()
    assert by_week == weeks + 2


def test_ingestion_keeps_only_the_fields_it_reads(spark):
    """Payloads and records are made up for this test: valid, without headers, without a time, and undecodable."""
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, record struct<"
              "recordid:string,requesturi:string,requestts:string,requestheaders:struct<mmticket2:string,host:string>>")
    at, time = datetime(2026, 3, 2), "2026-03-02 10:00:00.5"
    records = [("r", "/a", time, ("7", "h")), ("r", "/a", time, ("7", "h")), ("r", None, time, (None, "h")),
               ("r", "/a", time, None), ("r", "/a", "n/a", ("7", "h")), (None, None, None, None), None, None]
    rows = [(b"7", b"made up" if i < 7 else None, "t", 0, i, at, r) for i, r in enumerate(records)]
    decoded = spark.createDataFrame(rows, schema)
    kept = sj._event_fields(decoded)
    assert kept.schema["record"].dataType.simpleString() == \
        "struct<requesturi:string,requestts:string,requestheaders:struct<mmticket2:string>>"
    assert {r.offset for r in kept.where("value IS NOT NULL").collect()} == {6}
    for part in (messages.quarantine_rows, sj.request_events_of):
        assert Counter(map(repr, part(kept).collect())) == Counter(map(repr, part(decoded).collect()))
    assert messages.quarantine_rows(kept).count() == 2 and sj.request_events_of(kept).count() == 4


@pytest.mark.parametrize("start", [sj.start_hourly_uri_counts, sj.start_decoded_preview])
def test_outputs_belong_to_one_checkpoint(spark, sf01, tmp_path, start):
    run = lambda c: start(catalog.message_stream(spark, sf01), catalog.request_schema_text(spark, sf01), str(tmp_path / "o"),
                          str(tmp_path / c), available_now=True, **{"console": False} if "preview" in start.__name__ else {})
    run("a").awaitTermination()
    with pytest.raises(ValueError, match="belongs to the stream"):
        run("b")
