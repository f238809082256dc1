"""Approximate reports stay within their stated error of exact counts computed here."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventfunnel.operators import funnel
from eventfunnel.plans import catalog
from eventfunnel.sources import messages


def test_members_per_step_within_two_percent(spark, sf01):
    ev = catalog.events_of(spark, sf01).where(F.col("group_by").isNotNull())
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    r = funnel.reached_steps(funnel.funnel_depth(ev, steps))
    exact = {(x.ds, x.step): x.n for x in
             r.groupBy("ds", "step").agg(F.count_distinct("group_by").alias("n")).collect()}
    approx = {(x.ds, x.step): x.members for x in catalog.approx_members_per_step(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.02 * n, k


def test_latency_quantiles_within_one_percent_rank(spark, sf01):
    ev = catalog.events_of(spark, sf01)
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    m = funnel.step_matches(funnel.filter_event_list(ev, steps), steps)
    w = Window.partitionBy("group_by", "ds").orderBy("step")
    gaps = m.select("step", ((F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w)))
                             / 1e6).alias("s")).where("step >= 2")
    exact = {}
    for r in gaps.collect():
        exact.setdefault(r.step, []).append(r.s)
    got = {r.step: r for r in catalog.funnel_step_latency_quantiles(spark, sf01).collect()}
    assert set(got) == set(exact)
    for step, xs in exact.items():
        xs.sort()
        n = len(xs)
        assert got[step].member_days == n
        for q, v in ((0.5, got[step].p50_seconds), (0.9, got[step].p90_seconds)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            # some rank the value holds lies within 1% of member_days of the exact rank
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (step, q)


def test_json_rendering_round_trips_to_the_record(spark, sf01):
    schema = catalog.request_schema_text(spark, sf01)
    d = messages.decode_messages(catalog.log_messages(spark, sf01), schema)
    rec_type = d.schema["record"].dataType
    js = catalog.records_to_json(spark, sf01)
    back = js.join(d.select("topic", "partition", "offset", "record"), ["topic", "partition", "offset"])
    bad = back.where(~F.from_json("json", rec_type).eqNullSafe(F.col("record")))
    assert bad.count() == 0
    assert back.where(F.col("json").isNull() != F.col("record").isNull()).count() == 0
    assert not math.isnan(back.count())


def test_lateness_profile_matches_a_python_count(spark, sf01):
    import datetime as dt
    import re
    from collections import Counter
    schema = catalog.request_schema_text(spark, sf01)
    d = messages.decode_messages(catalog.log_messages(spark, sf01), schema)
    iso = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$")
    want = Counter()
    for r in d.where("record IS NOT NULL").select("timestamp", "record.requestts").collect():
        text = r.requestts
        if text is None or not iso.match(text):
            continue
        body = text.rstrip("Z").replace("T", " ")
        frac = body[20:] if len(body) > 19 else ""
        try:
            t = dt.datetime.strptime(body[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        t += dt.timedelta(microseconds=int((frac + "000000")[:6]) if frac else 0)
        late = (r.timestamp - t).total_seconds()
        bucket = ("early" if late < 0 else "under_1m" if late < 60 else "under_1h" if late < 3600
                  else "under_1d" if late < 86400 else "later")
        want[(text[:10], bucket)] += 1
    got = {(r.ds, r.bucket): r.messages for r in catalog.message_lateness_profile(spark, sf01).collect()}
    assert got == dict(want)
