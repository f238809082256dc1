"""Sessions cross midnight; session funnels keep their state across days."""

import datetime as dt
import random
from collections import Counter

import pytest

from eventfunnel.operators.funnel import session_funnel_paths, sessions
from eventfunnel.operators.events import rank_user_events

EV = "group_by string, event_name string, event_time timestamp, ds string"
STEPS = ["/a", "/b", "/c"]


def ev(member, name, t):
    return (member, name, t, t.strftime("%Y-%m-%d"))


def test_a_session_runs_through_several_midnights(spark):
    t0 = dt.datetime(2026, 3, 2, 22, 0, 0)
    rows = [ev("m", "/x", t0 + dt.timedelta(minutes=20 * i)) for i in range(3 * 72)]   # every 20 minutes, 3 days
    rows.append(ev("m", "/x", t0 + dt.timedelta(days=5)))                               # a later, separate visit
    rows.append(ev("n", "/x", t0))
    rows.append(ev(None, "/x", t0))                                                     # null member: own group
    got = sessions(spark.createDataFrame(rows, EV), 1800)
    starts = {r.group_by: set() for r in got.collect()}
    for r in got.collect():
        starts[r.group_by].add(r.session_start)
    assert starts["m"] == {t0, t0 + dt.timedelta(days=5)}
    assert starts["n"] == {t0} and starts[None] == {t0}


def test_gap_at_exactly_the_limit_keeps_the_session(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 45, 0)
    rows = [ev("m", "/x", t0), ev("m", "/x", t0 + dt.timedelta(minutes=30)),
            ev("m", "/x", t0 + dt.timedelta(minutes=60, microseconds=1))]
    got = {(r.event_time, r.session_start) for r in sessions(spark.createDataFrame(rows, EV), 1800).collect()}
    assert (t0 + dt.timedelta(minutes=30), t0) in got
    assert (t0 + dt.timedelta(minutes=60, microseconds=1), t0 + dt.timedelta(minutes=60, microseconds=1)) in got


@pytest.mark.parametrize("gap", [0, 1, 90, 1800])
def test_sessions_equal_a_plain_pass(spark, gap):
    """Repeated events, null members and null paths included; times lie on both sides of the gap and of 1970."""
    rng = random.Random(gap)
    rows = []
    for member in ("m", "", "m ", None):
        t = dt.datetime(1969, 12, 31, 22, 0, 0)
        for _ in range(60):
            t += rng.choice([dt.timedelta(0), dt.timedelta(seconds=gap), dt.timedelta(seconds=gap, microseconds=1),
                             dt.timedelta(seconds=gap // 2), dt.timedelta(seconds=1 + 2 * gap), dt.timedelta(seconds=1)])
            rows += [ev(member, rng.choice(["/a", None]), t)] * rng.choice([1, 1, 2])
    want, last, start = Counter(), {}, {}
    for member, name, t, ds in rows:
        # events of one second belong together, whatever the gap
        if member not in last or (t - last[member] > dt.timedelta(seconds=gap)
                                  and t.replace(microsecond=0) != last[member].replace(microsecond=0)):
            start[member] = t
        last[member] = t
        want[member, name, t, ds, start[member]] += 1
    shuffled = rng.sample(rows, len(rows))
    got = sessions(spark.createDataFrame(shuffled, EV), gap)
    assert got.columns == ["group_by", "event_name", "event_time", "ds", "session_start"]
    assert Counter(tuple(r) for r in got.collect()) == want


def test_session_starts_need_one_extra_pass_over_the_events(spark, tmp_path):
    spark.createDataFrame([ev("m", "/a", dt.datetime(2026, 3, 2))], EV).write.parquet(str(tmp_path / "events"))
    plan = sessions(spark.read.parquet(str(tmp_path / "events")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
    assert plan.count("Window [") == 2


def test_session_funnel_keeps_progress_past_midnight(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 50, 0)
    rows = [ev("m", "/a", t0), ev("m", "/b", t0 + dt.timedelta(minutes=5)),
            ev("m", "/c", t0 + dt.timedelta(minutes=20)),                        # next day, same session
            ev("k", "/b", t0), ev("k", "/a", t0 + dt.timedelta(minutes=1)), ev("k", "/a", t0 + dt.timedelta(minutes=1))]
    got = {(r.group_by, r.session_start): list(r.states)
           for r in session_funnel_paths(spark.createDataFrame(rows, EV), STEPS).collect()}
    assert got == {("m", t0): STEPS, ("k", t0): ["/a"]}


def test_ranks_count_earlier_days(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 59, 59)
    rows = [ev("m", "/a", t0), ev("m", "/a", t0), ev("m", "/b", t0 + dt.timedelta(seconds=2)),
            ev("m", "/a", t0 + dt.timedelta(days=2)), ev(None, "/a", t0), ev(None, "/a", t0 + dt.timedelta(days=1))]
    got = sorted((r.group_by or "", r.event_time, r.rank) for r in
                 rank_user_events(spark.createDataFrame(rows, EV)).collect())
    assert [x[2] for x in got if x[0] == "m"] == [1, 1, 3, 4]
    assert [x[2] for x in got if x[0] == ""] == [1, 2]


def test_window_funnel_measures_from_the_first_step(spark):
    from eventfunnel.operators.funnel import funnel_window_paths
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    m = dt.timedelta(minutes=1)
    rows = [
        # each step within 20 minutes of the one before, but 40 minutes from step 1: only two steps fit
        ev("slow", "/a", t0), ev("slow", "/b", t0 + 20 * m), ev("slow", "/c", t0 + 40 * m),
        # an early start that cannot fit and a later one that does: the later start decides
        ev("late", "/a", t0), ev("late", "/a", t0 + 50 * m), ev("late", "/b", t0 + 55 * m),
        ev("late", "/c", t0 + 70 * m),
        # steps out of order never chain; a repeated copy changes nothing
        ev("order", "/b", t0), ev("order", "/a", t0 + m), ev("order", "/a", t0 + m), ev("order", "/c", t0 + 2 * m),
        ev(None, "/a", t0), ev(None, "/b", t0 + 30 * m),
    ]
    got = {r.group_by: list(r.states) for r in
           funnel_window_paths(spark.createDataFrame(rows, EV), STEPS, 1800).collect()}
    assert got == {"slow": ["/a", "/b"], "late": STEPS, "order": ["/a"], None: ["/a", "/b"]}
