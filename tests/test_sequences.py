"""Frequent sequences against a plain depth-first search over whole member-days."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventfunnel.operators.sequences import _following, frequent_sequences


def plain(rows, support):
    days = defaultdict(list)
    for member, name, at, ds in rows:
        if name is not None:
            days[member, ds].append((at, name.encode(), name))
    days = [[n for *_, n in sorted(d)] for d in days.values()]
    out = {}

    def grow(seq, ends):
        after = defaultdict(list)
        for d, start in ends:
            for name in set(d[start:]):
                after[name].append((d, d.index(name, start) + 1))
        for name, further in after.items():
            if len(further) / len(days) >= support:
                out[(*seq, name)] = len(further)
                grow((*seq, name), further)

    grow((), [(d, 0) for d in days])
    return {s: n for s, n in out.items() if len(s) > 1}, len(days)


def log(seed, members, events, names, spread):
    rng = random.Random(seed)
    start = datetime(2026, 3, 2)
    rows = []
    for _ in range(events):
        at = start + timedelta(days=rng.randrange(2), milliseconds=rng.randrange(spread) * 250)
        # a third of all events are one member's
        member = rng.choice(["7", *[None if m == 0 else "" if m == 1 else str(m) for m in rng.sample(range(members), 2)]])
        rows.append((member, rng.choice([*names, None]), at, at.strftime("%Y-%m-%d")))
    return rows


@pytest.mark.parametrize("seed,members,events,names,spread,support", [
    (1, 12, 90, "abc", 12, 0.1), (2, 30, 200, ["/a", "/é", "/A"], 40, 0.1), (3, 3, 60, "ab", 3, 0.5)])
def test_equals_a_plain_search(spark, seed, members, events, names, spread, support):
    rows = log(seed, members, events, names, spread)
    df = spark.createDataFrame(rows, "group_by string, event_name string, event_time timestamp, ds string")
    want, days = plain(rows, support)
    got = {tuple(r.uris): (r.member_days, r.support) for r in frequent_sequences(df, support).collect()}
    assert len(want) > 5 and max(map(len, want)) > 2
    assert got == {s: (n, n / days) for s, n in want.items()}


def test_no_events(spark):
    df = spark.createDataFrame([("1", None, datetime(2026, 3, 2), "2026-03-02")],
                               "group_by string, event_name string, event_time timestamp, ds string")
    assert frequent_sequences(df, 0.01).count() == 0
    assert frequent_sequences(df.withColumn("event_name", F.lit("/a")), 0.01).count() == 0


def test_joined_events_are_not_sorted_to_find_the_next(spark):
    events = spark.createDataFrame([("d", 1, "a", 2, 0), ("d", 1, "b", 1, 0), ("d", 2_000_000, "a", 1, 2)],
                                   "day string, at long, name string, copies long, second long")
    places = spark.createDataFrame([("d", 1, "a", 1, 0), ("d", 1, "a", 2, 0)],
                                   "day string, at long, name string, copy int, second long")
    following = _following(places, events)
    assert {tuple(r) for r in following.collect()} == {
        ("d", 1, "a", 1, "a", 1, 2), ("d", 1, "a", 1, "b", 1, 1), ("d", 1, "a", 2, "a", 2_000_000, 1), ("d", 1, "a", 2, "b", 1, 1)}
    assert "SortAggregate" not in following._jdf.queryExecution().toString()
