"""State machines and funnels on small hand-built member-days, against a plain fold."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventfunnel.operators import funnel, machine as fsm
from eventfunnel.operators.machine import Machine

SCHEMA = "group_by string, ds string, event_time timestamp, event_name string"
BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def rows(seq, g="u", spread=1, day="2024-01-01"):
    """One event per letter; ``spread`` seconds apart (0 puts them in one second)."""
    return [(g, day, BASE + dt.timedelta(seconds=i * spread, microseconds=i), None if c == "_" else c)
            for i, c in enumerate(seq)]


def fold(machine: Machine, names):
    s, path, steps = machine.start, [], []
    for n in names:
        t = machine.delta.get(n, [-1] * machine.n)[s] if n is not None else -1
        steps.append((s, t))
        if t >= 0:
            if t != s:
                path.append(machine.states[t])
            s = t
    return s, path, steps


@pytest.mark.parametrize("seq,depth", [
    ("ABC", 3), ("AABBC", 3), ("ABAC", 3), ("ABCABC", 3), ("ACB", 2), ("AXB", 2), ("AC", 1), ("CBA", 1),
    ("BC", 0)])
@pytest.mark.parametrize("spread", [0, 1, 7000])
def test_linear_funnel_depth(spark, seq, depth, spread):
    df = spark.createDataFrame(rows(seq, spread=spread), SCHEMA)
    got = fsm.final_state_index(df, Machine.positional_funnel(["A", "B", "C"])).collect()
    assert [r.state for r in got] == [depth]


@pytest.mark.parametrize("steps,seq,want", [
    (["A", "B", "A", "C"], "AC", ["A"]),
    (["A", "B", "A", "C"], "ABABAC", ["A", "B", "A", "C"]),
    (["A", "A", "B"], "AAB", ["A", "A", "B"]),
    (["A", "A", "B"], "AB", ["A"]),
])
def test_positional_funnel_with_repeated_steps(spark, steps, seq, want):
    df = spark.createDataFrame(rows(seq), SCHEMA)
    got = funnel.funnel_paths(df, steps).collect()
    assert [list(r.states) for r in got] == [want]


@pytest.mark.parametrize("steps,seq,want", [
    (["A", "B", "A", "C"], "AC", ["A", "C"]),
    (["A", "B", "A", "C"], "ABABAC", ["A", "B", "A", "B", "A", "C"]),
    (["A", "A", "B"], "AAB", ["A", "B"]),
])
def test_named_funnel_cycles(spark, steps, seq, want):
    df = spark.createDataFrame(rows(seq), SCHEMA)
    got = fsm.state_paths(df, Machine.named_funnel(steps)).collect()
    assert [list(r.states) for r in got] == [want]


def chain_machine():
    trans = [(0, "start", "A", "e0"), (1, "e0", "B", "e1"), (2, "e1", "C", "e2"), (3, "e2", "D", "e3"),
             (4, "e1", "D", "e3"), (5, "e3", "A", "e0")]
    return Machine.from_transitions(["start", "e0", "e1", "e2", "e3"], "start", trans)


@pytest.mark.parametrize("seq,path,final,fired,unmatched", [
    ("A", ["e0"], "e0", 1, 0), ("AB", ["e0", "e1"], "e1", 2, 0), ("ABDA", ["e0", "e1", "e3", "e0"], "e0", 4, 0),
    ("ABCD", ["e0", "e1", "e2", "e3"], "e3", 4, 0), ("ADB", ["e0", "e1"], "e1", 2, 1), ("B", [], "start", 0, 1)])
def test_chain_with_skip_and_back_edge(spark, seq, path, final, fired, unmatched):
    m = chain_machine()
    df = spark.createDataFrame(rows(seq), SCHEMA)
    got_path = [list(r.states) for r in fsm.state_paths(df, m).collect()]
    assert got_path == ([path] if path else [])
    assert [m.states[r.state] for r in fsm.final_state_index(df, m).collect()] == [final]
    st = fsm.event_steps(df, m).collect()
    assert sum(r.tgt >= 0 for r in st) == fired and sum(r.tgt < 0 for r in st) == unmatched
    assert sorted(r.pos for r in st) == list(range(1, len(seq) + 1))


def test_first_declared_transition_wins_and_undeclared_ends_never_fire(spark):
    df = spark.createDataFrame(rows("A"), SCHEMA)
    m = Machine.from_transitions(["s", "x", "y"], "s", [(0, "s", "A", "x"), (1, "s", "A", "y")])
    assert [m.states[r.state] for r in fsm.final_state_index(df, m).collect()] == ["x"]
    m2 = Machine.from_transitions(["s", "y"], "s", [(0, "s", "A", "x"), (1, "s", "A", "y")])
    assert [m2.states[r.state] for r in fsm.final_state_index(df, m2).collect()] == ["y"]


def test_random_long_days_match_a_plain_fold(spark):
    """Long member-days spread over many seconds exercise every doubling round;
    ties, null names and a null member are included."""
    rnd = random.Random(7)
    m = chain_machine()
    data, expect = [], {}
    for g in ["a", "b", None, "c"]:
        n = rnd.choice([1, 5, 300, 1200])
        t = BASE
        evs = []
        for _ in range(n):
            t += dt.timedelta(microseconds=rnd.choice([0, 1, 250_000, 1_000_000, 40_000_000]))
            evs.append((t, rnd.choice(["A", "B", "C", "D", "X", None])))
        data += [(g, "2024-01-01", t_, n_) for t_, n_ in evs]
        ordered = sorted(evs, key=lambda e: (e[0], e[1] is None, e[1] or ""))
        expect[g] = fold(m, [n_ for _, n_ in ordered])
    df = spark.createDataFrame(data, SCHEMA).repartition(5)
    finals = {r.group_by: r.state for r in fsm.final_state_index(df, m).collect()}
    paths = {r.group_by: list(r.states) for r in fsm.state_paths(df, m).collect()}
    steps = {}
    for r in fsm.event_steps(df, m).collect():
        steps.setdefault(r.group_by, []).append((r.pos, r.src, r.tgt))
    for g, (final, path, st) in expect.items():
        assert finals[g] == final
        assert paths.get(g, []) == path
        assert [(s, t) for _, s, t in sorted(steps[g])] == st


def test_input_order_and_unrelated_events_change_nothing(spark):
    base = rows("AXBYC", spread=1) + rows("BA", g="v")
    noise = [("u", "2024-01-01", BASE + dt.timedelta(seconds=i, microseconds=500), "Z") for i in range(5)]
    a = funnel.funnel_paths(spark.createDataFrame(base, SCHEMA), ["A", "B", "C"])
    b = funnel.funnel_paths(spark.createDataFrame(list(reversed(base + noise)), SCHEMA).repartition(3),
                            ["A", "B", "C"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def brute_time_limited(names_times, steps, limit):
    ordered = sorted(names_times, key=lambda e: (e[0], e[1]))
    best = 0
    reach = [set() for _ in steps]
    for i, (t, n) in enumerate(ordered):
        for k, s in enumerate(steps):
            if n != s:
                continue
            if k == 0 or any(j < i and (t - ordered[j][0]).total_seconds() <= limit for j in reach[k - 1]):
                reach[k].add(i)
                best = max(best, k + 1)
    return best


@pytest.mark.parametrize("steps", [["A", "B", "C"], ["A", "B", "A"], ["A", "A", "B"]])
def test_time_limited_funnel_matches_brute_force(spark, steps):
    rnd = random.Random(3)
    data, want = [], {}
    for g in range(40):
        evs = []
        t = BASE
        for _ in range(rnd.randint(1, 25)):
            t += dt.timedelta(seconds=rnd.choice([0, 5, 600, 1700, 1900, 3600]))
            evs.append((t, rnd.choice(["A", "B", "C", "X"])))
        data += [(str(g), "2024-01-01", t_, n_) for t_, n_ in evs]
        want[str(g)] = brute_time_limited(evs, steps, 1800)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r.group_by: len(r.states) for r in funnel.funnel_time_limited(df, steps, 1800).collect()}
    assert got == {g: k for g, k in want.items() if k > 0}


def test_sessions_split_on_gaps_across_midnight(spark):
    ts = [dt.datetime(2024, 1, 1, 23, 50), dt.datetime(2024, 1, 2, 0, 10), dt.datetime(2024, 1, 2, 0, 41),
          dt.datetime(2024, 1, 2, 0, 41)]
    df = spark.createDataFrame([("u", t.strftime("%Y-%m-%d"), t, "A") for t in ts], SCHEMA)
    starts = sorted({r.session_start for r in funnel.sessions(df, 1800).collect()})
    assert starts == [ts[0], ts[2]]
    assert F is not None


def test_machines_run_side_by_side_as_one(spark):
    """Several machines in one joint scan give each machine's own plain fold."""
    rnd = random.Random(9)
    letters = "ABCDE"
    machines = []
    for mid in range(3):
        states = [f"q{i}" for i in range(rnd.randint(2, 6))]
        trans = [(o, rnd.choice(states), rnd.choice(letters), rnd.choice(states + ["undeclared"]))
                 for o in range(rnd.randint(3, 12))]
        machines.append(Machine.from_transitions(states, states[0], trans, machine_id=mid + 10))
    joint = Machine.union(machines)
    days = {f"u{g}": "".join(rnd.choice(letters + "_") for _ in range(rnd.randint(1, 15))) for g in range(12)}
    data = [r for g, seq in days.items() for r in rows(seq, g=g, spread=rnd.choice([0, 1, 5000]))]
    df = spark.createDataFrame(data, SCHEMA)
    chunks = fsm.chunk_events(df)
    got_steps = {}
    for r in fsm.event_steps_joint(chunks, joint).collect():
        got_steps.setdefault((r.machine_id, r.group_by), []).append((r.pos, r.src, r.tgt))
    finals = {(r.machine_id, r.group_by): r.state for r in fsm.final_states_of_days_joint(df, chunks, joint).collect()}
    for i, m in enumerate(machines):
        off = joint.starts[i] - m.start
        for g, seq in days.items():
            names = [None if c == "_" else c for c in seq]
            final, _, steps = fold(m, names)
            want = [(p + 1, s + off, t + off if t >= 0 else -1) for p, (s, t) in enumerate(steps)]
            assert sorted(got_steps[(m.machine_id, g)]) == want
            assert finals[(m.machine_id, g)] == final + off


def test_a_second_with_many_events_is_replayed_in_order(spark):
    from datetime import datetime, timezone
    at = datetime(2026, 3, 1, 12, tzinfo=timezone.utc)
    n = 5000
    m = Machine.from_transitions(["A", "B"], "A", [(0, "A", "x", "B"), (1, "B", "x", "A")])
    df = spark.range(n).select(F.lit("1").alias("group_by"), F.lit("2026-03-01").alias("ds"), F.lit("x").alias("event_name"),
                               F.lit(at).alias("event_time"))
    rows = sorted((r.pos, r.src, r.tgt) for r in fsm.event_steps(df, m).collect())
    assert rows == [(i + 1, i % 2, 1 - i % 2) for i in range(n)]
