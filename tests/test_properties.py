"""Properties of the funnel and machine scans over generated member-days."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventfunnel.operators import funnel, machine as fsm
from eventfunnel.operators.machine import Machine

SCHEMA = "group_by string, ds string, event_time timestamp, event_name string"
BASE = dt.datetime(2024, 1, 1, 0, 0, 0)
STEPS = ["A", "B", "C", "D"]

# a member-day: events as (seconds after midnight, name); names outside the steps are noise
day = st.lists(st.tuples(st.integers(0, 86_399), st.sampled_from(["A", "B", "C", "D", "X", None])),
               min_size=1, max_size=30)
days = st.lists(day, min_size=1, max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def to_rows(member_days, noise=False):
    rows = []
    for g, evs in enumerate(member_days):
        for sec, name in evs:
            rows.append((f"m{g}", "2024-01-01", BASE + dt.timedelta(seconds=sec), name))
            if noise:
                rows.append((f"m{g}", "2024-01-01", BASE + dt.timedelta(seconds=sec), "ZZ-noise"))
    return rows


def depth_of(evs):
    d = 0
    for _, name in sorted(evs, key=lambda e: (e[0], e[1] is None, e[1] or "")):
        if d < len(STEPS) and name == STEPS[d]:
            d += 1
    return d


@SETTINGS
@given(days)
def test_funnel_paths_equal_a_plain_fold_and_ignore_noise(spark, member_days):
    want = {f"m{g}": STEPS[:depth_of(evs)] for g, evs in enumerate(member_days) if depth_of(evs) > 0}
    for noise in (False, True):
        df = spark.createDataFrame(to_rows(member_days, noise), SCHEMA).repartition(3)
        got = {r.group_by: list(r.states) for r in funnel.funnel_paths(df, STEPS).collect()}
        assert got == want


@SETTINGS
@given(days)
def test_positional_and_named_funnels_agree_on_distinct_steps(spark, member_days):
    df = spark.createDataFrame(to_rows(member_days), SCHEMA)
    positional = {r.group_by: list(r.states) for r in funnel.funnel_paths(df, STEPS).collect()}
    named = {r.group_by: list(r.states) for r in
             fsm.state_paths(df, Machine.named_funnel(STEPS, "^")).collect()}
    assert positional == named


@SETTINGS
@given(days)
def test_fired_and_unmatched_account_for_every_event_once(spark, member_days):
    trans = [(0, "s", "A", "t"), (1, "t", "B", "s"), (2, "t", "A", "t"), (3, "s", "C", "u"), (4, "u", "D", "s")]
    ms = [Machine.from_transitions(["s", "t", "u"], "s", trans, machine_id=1),
          Machine.named_funnel(STEPS, "^", machine_id=2)]
    df = spark.createDataFrame(to_rows(member_days), SCHEMA)
    steps = fsm.event_steps_joint(fsm.chunk_events(df), Machine.union(ms)).collect()
    n_events = sum(len(evs) for evs in member_days)
    for mid in (1, 2):
        positions = sorted((r.group_by, r.pos) for r in steps if r.machine_id == mid)
        assert len(positions) == n_events == len(set(positions))
        per_member = {}
        for g, p in positions:
            per_member.setdefault(g, []).append(p)
        assert all(ps == list(range(1, len(ps) + 1)) for ps in per_member.values())
