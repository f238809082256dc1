"""Deterministic state machines over each member-day's ordered events.

A machine has a small set of named states, a start state and transitions
``(source, event_name) -> target``.  Each member-day starts in the start state and
consumes its events in order of time, then name (null names last); an event with a
transition from the current state moves the machine, any other event leaves it
where it is.  Funnels are machines too (see :mod:`eventfunnel.operators.funnel`).

How it runs at scale
--------------------
Collecting a member-day into one array and folding over it would put a crawler's
whole day (possibly a large share of all rows) into one task.  Instead the scan is
split the way a parallel prefix computation is:

1. **Chunks.**  Events are grouped by member, day and UTC second.  Each chunk is
   folded into its *transition function*: an array ``fn`` with ``fn[s]`` = the state
   after the chunk when entering it in state ``s``.  Chunks of one hot member-day
   land in different tasks.
2. **Final states.**  Composition is associative, so the state after a member-day
   comes from folding chunk functions level by level with grouped aggregates:
   seconds into hours (at most 3,600 per group), hours into the day (at most 24).
3. **Entry states.**  Outputs that need the state entering every chunk carry it in the
   same two levels: a window over at most 24 hour functions gives the state entering
   each hour, and a fold over the hour's chunk functions the state entering each chunk,
   with the running event offset.
4. **Replay.**  Only outputs that need per-event detail (fired transitions, paths)
   join the entry state back to the chunks and fold each chunk once more, in time
   linear in its events (:func:`running`).
5. **Several machines** are laid end to end in one joint state space
   (:meth:`Machine.union`), so steps 1-4 run once for all of them.

Everything is built from Spark's own higher-order functions and windows; no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEYS = ("group_by", "ds")
# Items whose results `running` appends to one array before it starts the next.
RUN_BLOCK = 128


@dataclass(frozen=True)
class Machine:
    """A machine compiled to integer states.

    ``delta[name][s]`` is the target state index for source state ``s`` on event
    ``name``, or -1 when no transition applies.  ``ords[(s, name)]`` is the declared
    position of the transition that fires.
    """

    states: tuple[str, ...]
    start: int
    delta: dict[str, tuple[int, ...]]
    ords: dict[tuple[int, str], int] = field(default_factory=dict)
    machine_id: int | None = None

    @property
    def n(self) -> int:
        return len(self.states)

    @classmethod
    def from_transitions(cls, states: Sequence[str], start_state: str,
                         transitions: Sequence[tuple[int, str, str, str]],
                         machine_id: int | None = None) -> Machine:
        """Compile declared states and ``(ord, source, event_name, target)`` transitions.

        A transition counts only when both its ends are declared states; for one
        ``(source, event_name)`` pair the lowest ``ord`` among those wins.
        """
        names = list(dict.fromkeys(states))
        if start_state not in names:
            names.insert(0, start_state)
        index = {s: i for i, s in enumerate(names)}
        declared = set(states)  # an undeclared start is a state to begin in, but no transition leaves it
        delta: dict[str, list[int]] = {}
        ords: dict[tuple[int, str], int] = {}
        for o, src, ev, tgt in sorted(transitions, key=lambda t: t[0]):
            if src not in declared or tgt not in declared or ev is None:
                continue
            s = index[src]
            if (s, ev) in ords:
                continue
            ords[(s, ev)] = o
            delta.setdefault(ev, [-1] * len(names))[s] = index[tgt]
        return cls(tuple(names), index[start_state], {k: tuple(v) for k, v in delta.items()}, ords, machine_id)

    @classmethod
    def positional_funnel(cls, steps: Sequence[str]) -> Machine:
        """An ordered funnel: state ``d`` means ``d`` steps reached; the event equal to the
        next unreached step advances one step.  A repeated step is a new position."""
        k = len(steps)
        delta: dict[str, list[int]] = {}
        ords: dict[tuple[int, str], int] = {}
        for d, name in enumerate(steps):
            delta.setdefault(name, [-1] * (k + 1))[d] = d + 1
            ords[(d, name)] = d
        states = ("",) + tuple(steps)
        return cls(states, 0, {n: tuple(v) for n, v in delta.items()}, ords)

    @classmethod
    def named_funnel(cls, steps: Sequence[str], start_state: str = "^", machine_id: int | None = None) -> Machine:
        """A funnel whose states are named after its steps: a repeated step is one state,
        so ``A,B,A,C`` forms a cycle.  Transition ``k`` leads from ``steps[k-1]`` (the
        start for ``k = 1``) to ``steps[k]``; for one state and name the lowest ``k`` wins."""
        if start_state in steps:
            raise ValueError(f"start state {start_state!r} clashes with a step name")
        trans = [(k, steps[k - 1] if k > 0 else start_state, steps[k], steps[k]) for k in range(len(steps))]
        return cls.from_transitions([start_state, *steps], start_state, trans, machine_id)

    @classmethod
    def union(cls, machines: Sequence[Machine]) -> MachineSet:
        """Several machines run side by side as one: their state spaces are laid end
        to end, so one transition function over the joint space moves every machine
        at once, and one scan serves them all."""
        total = sum(m.n for m in machines)
        names: list[str] = []
        delta: dict[str, list[int]] = {}
        ords: dict[tuple[int, str], int] = {}
        starts, offsets = [], []
        for m in machines:
            off = len(names)
            offsets.append(off)
            starts.append(off + m.start)
            names += list(m.states)
            for ev, targets in m.delta.items():
                arr = delta.setdefault(ev, [-1] * total)
                for src, tgt in enumerate(targets):
                    if tgt >= 0:
                        arr[off + src] = off + tgt
            for (src, ev), o in m.ords.items():
                ords[(off + src, ev)] = o
        joint = cls(tuple(names), starts[0] if starts else 0, {k: tuple(v) for k, v in delta.items()}, ords)
        return MachineSet(joint, tuple(starts), tuple(m.machine_id for m in machines))

    # -- Spark expressions ----------------------------------------------------------

    def delta_column(self, stay: bool = False) -> Column:
        """The transition table as a literal ``map<string, array<int>>``.  With ``stay``, a
        state without a transition has itself as target instead of -1."""
        if not self.delta:
            return F.lit(None).cast("map<string,array<int>>")
        parts = []
        for name, targets in sorted(self.delta.items()):
            parts += [F.lit(name), F.array(*[F.lit(s if stay and t < 0 else t) for s, t in enumerate(targets)])]
        return F.create_map(*parts)

    def state_names_column(self) -> Column:
        return F.array(*[F.lit(s) for s in self.states])


@dataclass(frozen=True)
class MachineSet:
    """Machines laid end to end in one joint state space (see :meth:`Machine.union`):
    ``starts[i]`` is machine ``i``'s start state in that space."""

    joint: Machine
    starts: tuple[int, ...]
    machine_ids: tuple[int | None, ...]

    def starts_column(self) -> Column:
        return F.array(*[F.lit(s) for s in self.starts])

    def ids_column(self) -> Column:
        return F.array(*[F.lit(i).cast("long") for i in self.machine_ids])


def chunk_events(events: DataFrame, payload: Sequence[str] = ()) -> DataFrame:
    """Group events into ordered one-second chunks per member-day.

    Output: ``group_by, ds, chunk (epoch second), evs array<struct<t, nl, name, ...>>,
    n``; ``evs`` is sorted by time, then name with nulls last.
    """
    ev = F.struct(F.col("event_time").alias("t"), F.col("event_name").isNull().alias("nl"),
                  F.col("event_name").alias("name"), *[F.col(p) for p in payload])
    # never null, so that no filter on it sets one use of the chunks apart from another
    sec = F.coalesce(F.floor(F.unix_micros("event_time") / F.lit(1_000_000)).cast("long"), F.lit(0))
    return (events.groupBy(*KEYS, sec.alias("chunk"))
            .agg(F.array_sort(F.collect_list(ev)).alias("evs"))
            .withColumn("n", F.size("evs")))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], out_type: str) -> Column:
    """What ``step`` gives for each item of an array while a state goes from item to item.

    ``step(state, item)`` returns ``struct(state, out)``; the result is the array of all
    ``out``.  Appending copies an array, so results are gathered in blocks and joined at
    the end: long arrays cost little more per item than short ones.
    """
    def gather(done: Column, before: Column) -> Column:
        return _let(done, lambda r: F.struct(r["state"].alias("state"),
                                             F.concat(before, F.array(r["out"])).alias("out")))

    def run_block(acc: Column, block: Column) -> Column:
        zero = F.struct(acc["state"].alias("state"), F.array().cast(f"array<{out_type}>").alias("out"))
        return gather(F.aggregate(block, zero, lambda a, e: gather(step(a["state"], e), a["out"])), acc["out"])

    last = F.floor((F.size(items) - 1) / F.lit(RUN_BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * RUN_BLOCK + 1, F.lit(RUN_BLOCK)))
    zero = F.struct(start.alias("state"), F.array().cast(f"array<array<{out_type}>>").alias("out"))
    return F.flatten(F.aggregate(blocks, zero, run_block)["out"])


def _identity(machine: Machine) -> Column:
    return F.array(*[F.lit(i) for i in range(machine.n)])


def _targets(delta: Column, name: Column) -> Column:
    return F.when(name.isNotNull(), F.try_element_at(delta, name))


def chunk_function(machine: Machine, evs: str = "evs") -> Column:
    """The chunk's transition function ``fn[s]`` as an array over all states."""
    moves = machine.delta_column(stay=True)

    def step(acc: Column, e: Column) -> Column:
        return _let(_targets(moves, e["name"]),
                    lambda t: F.when(t.isNull(), acc).otherwise(F.transform(acc, lambda s: F.get(t, s))))

    # most chunks hold one event, whose function is in the table
    only = F.coalesce(_targets(moves, F.get(evs, F.lit(0))["name"]), _identity(machine))
    return F.when(F.size(evs) == 1, only).otherwise(F.aggregate(evs, _identity(machine), step))


def chunk_entries(chunks: DataFrame, machine: Machine, starts: Sequence[int]) -> DataFrame:
    """``group_by, ds, chunk, entry, offset``: for each start state, the state entering the
    chunk, and the number of earlier events of the member-day."""
    f = chunks.select(*KEYS, F.floor(F.col("chunk") / F.lit(3600)).alias("hour"),
                      F.struct(F.col("chunk").alias("k"), F.col("n").cast("long").alias("n"),
                               chunk_function(machine).alias("P")).alias("c"))
    hours = (f.groupBy(*KEYS, "hour").agg(F.array_sort(F.collect_list("c")).alias("a"), F.sum("c.n").alias("n"))
             .withColumn("P", compose(F.col("a"), machine)))
    earlier = Window.partitionBy(*KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*KEYS, "a", F.collect_list(F.struct("P")).over(earlier).alias("before"),
                         F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    at_start = F.array(*[F.lit(x) for x in starts])
    entry = F.aggregate("before", at_start, lambda acc, e: F.transform(acc, lambda x: F.get(e["P"], x)))

    def step(state: Column, c: Column) -> Column:
        after = F.struct(F.transform(state["entry"], lambda x: F.get(c["P"], x)).alias("entry"),
                         (state["offset"] + c["n"]).alias("offset"))
        return F.struct(after.alias("state"), F.struct(c["k"].alias("chunk"), state["entry"].alias("entry"),
                                                       state["offset"].alias("offset")).alias("out"))

    out = running(F.col("a"), F.struct(entry.alias("entry"), F.col("offset").alias("offset")), step,
                  "struct<chunk: bigint, entry: array<int>, offset: bigint>")
    return hours.select(*KEYS, F.explode(out).alias("z")).select(*KEYS, "z.chunk", "z.entry", "z.offset")


def compose(items: Column, machine: Machine) -> Column:
    """The function of running an ordered array of ``struct(k, P)`` functions in turn."""
    return F.aggregate(items, _identity(machine), lambda acc, e: F.transform(acc, lambda x: F.get(e["P"], x)))


def final_state_vector(chunks: DataFrame, machine: Machine, starts: Sequence[int],
                       day_keyed: bool = True) -> DataFrame:
    """``group_by, ds, states``: for each start state, the state after the key's last
    event (indexes in ``machine``'s space); see :func:`final_state_index`."""
    f = chunks.select(*KEYS, F.floor(F.col("chunk") / F.lit(3600)).alias("hour"), "chunk",
                      chunk_function(machine).alias("P"))
    hours = (f.groupBy(*KEYS, "hour").agg(F.array_sort(F.collect_list(F.struct(F.col("chunk").alias("k"), "P")))
                                           .alias("a"))
             .select(*KEYS, "hour", compose(F.col("a"), machine).alias("P")))
    if not day_keyed:
        hours = (hours.withColumn("day", F.floor(F.col("hour") / F.lit(24)))
                 .groupBy(*KEYS, "day").agg(F.array_sort(F.collect_list(F.struct(F.col("hour").alias("k"), "P")))
                                            .alias("a"))
                 .select(*KEYS, F.col("day").alias("hour"), compose(F.col("a"), machine).alias("P")))
    whole = (hours.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct(F.col("hour").alias("k"), "P")))
                                      .alias("a"))
             .select(*KEYS, compose(F.col("a"), machine).alias("P")))
    st = F.array(*[F.lit(x) for x in starts])
    return whole.select(*KEYS, F.transform(st, lambda x: F.get(F.col("P"), x)).alias("states"))


def final_state_index(events: DataFrame, machine: Machine, chunks: DataFrame | None = None,
                      day_keyed: bool = True) -> DataFrame:
    """``group_by, ds, state`` (an index): the state after each key's last event.

    Only the composition of all of a key's chunk functions is needed, and composition
    is associative, so it is folded level by level with grouped aggregates: chunks into
    hours (at most 3,600 per group), hours into the key (at most 24 when keys are
    member-days).  With ``day_keyed=False`` (keys such as sessions that can outlast a
    day) hours fold into UTC days first and days into the key.  No window and no
    array larger than a level's bound is involved.
    """
    chunks = chunk_events(events) if chunks is None else chunks
    v = final_state_vector(chunks, machine, [machine.start], day_keyed)
    return v.select(*KEYS, F.get(F.col("states"), 0).alias("state"))


def _replay(chunks: DataFrame, machine: Machine, starts: Sequence[int], payload: Sequence[str]) -> DataFrame:
    """One row per event: its 1-based position in the member-day, and as arrays with one
    item per start the states before it (``src``) and after it (``tgt``, -1 when no transition fired)."""
    p = chunk_entries(chunks, machine, starts).select(
        F.col("group_by").alias("_g"), F.col("ds").alias("_d"), F.col("chunk").alias("_c"), "entry", "offset")
    joined = chunks.join(p, F.col("group_by").eqNullSafe(F.col("_g")) & (F.col("ds") == F.col("_d"))
                         & (F.col("chunk") == F.col("_c")))
    delta = machine.delta_column()

    def step(src: Column, e: Column) -> Column:
        tgt = _let(_targets(delta, e["name"]),
                   lambda t: F.transform(src, lambda s: F.coalesce(F.get(t, s), F.lit(-1))))
        return _let(tgt, lambda t: F.struct(
            F.zip_with(src, t, lambda s, x: F.when(x >= 0, x).otherwise(s)).alias("state"),
            F.struct(src.alias("src"), t.alias("tgt")).alias("out")))

    moves = running(F.col("evs"), F.col("entry"), step, "struct<src: array<int>, tgt: array<int>>")
    rows = joined.select(*KEYS, "offset", F.posexplode(F.arrays_zip(F.col("evs").alias("e"), moves.alias("m")))
                         .alias("i", "z"))
    return rows.select(
        *KEYS, (F.col("offset") + F.col("i") + 1).cast("int").alias("pos"),
        F.col("z.e.name").alias("event_name"), F.col("z.e.t").alias("event_time"),
        *[F.col(f"z.e.{p}").alias(p) for p in payload], F.col("z.m.src").alias("src"), F.col("z.m.tgt").alias("tgt"))


def event_steps(events: DataFrame, machine: Machine, payload: Sequence[str] = (),
                chunks: DataFrame | None = None) -> DataFrame:
    """One row per event with its 1-based position in the member-day and the state
    before (``src``) and after (``tgt``, -1 when no transition fired), as indexes."""
    chunks = chunk_events(events, payload) if chunks is None else chunks
    rows = _replay(chunks, machine, [machine.start], payload)
    return rows.withColumns({"src": F.get("src", F.lit(0)), "tgt": F.get("tgt", F.lit(0))})


def event_steps_joint(chunks: DataFrame, machines: MachineSet, payload: Sequence[str] = ()) -> DataFrame:
    """Like :func:`event_steps` for several machines in one pass: one row per event and
    machine with ``machine_id``, ``pos``, and ``src``/``tgt`` as indexes in the joint
    space (``tgt`` -1 when no transition fired)."""
    rows = _replay(chunks, machines.joint, machines.starts, payload)
    per = rows.select(*KEYS, "pos", "event_name", "event_time", *payload, F.explode(F.arrays_zip(
        machines.ids_column().alias("id"), F.col("src").alias("s"), F.col("tgt").alias("t"))).alias("v"))
    return per.select(F.col("v.id").alias("machine_id"), *KEYS, "pos", "event_name", "event_time", *payload,
                      F.col("v.s").alias("src"), F.col("v.t").alias("tgt"))


def state_paths(events: DataFrame, machine: Machine, chunks: DataFrame | None = None) -> DataFrame:
    """``group_by, ds, states``: every state entered that differs from the one before,
    for member-days where at least one such change happened."""
    steps = event_steps(events, machine, chunks=chunks)
    changes = steps.where((F.col("tgt") >= 0) & (F.col("tgt") != F.col("src")))
    names = machine.state_names_column()
    return (changes.groupBy(*KEYS)
            .agg(F.array_sort(F.collect_list(F.struct("pos", "tgt"))).alias("p"))
            .select(*KEYS, F.transform("p", lambda x: F.get(names, x["tgt"])).alias("states")))


def moving_names(machines: Sequence[Machine]) -> list[str]:
    """Event names that can move at least one of ``machines``; every other event
    leaves every state where it is."""
    return sorted(set().union(*[m.delta.keys() for m in machines]))


def keep_moving_events(events: DataFrame, machines: Sequence[Machine]) -> DataFrame:
    """Only the events that can move one of ``machines``.  Results that do not report
    event positions (paths, final states, transition counts) are unchanged by this,
    and the filter reaches the Parquet scan."""
    return events.where(F.col("event_name").isin(moving_names(machines)))


def final_states_of_days_joint(events: DataFrame, chunks: DataFrame, machines: MachineSet) -> DataFrame:
    """``machine_id, group_by, ds, state`` (joint-space index) for every member-day of
    ``events`` and every machine; ``chunks`` hold the events that can move some
    machine.  Member-days none of whose events can move a machine keep its start."""
    moved = final_state_vector(chunks, machines.joint, machines.starts).withColumnsRenamed(
        {"group_by": "_g", "ds": "_d"})
    days = events.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    j = days.join(moved, F.col("group_by").eqNullSafe(F.col("_g")) & (F.col("ds") == F.col("_d")), "left")
    states = F.coalesce(F.col("states"), machines.starts_column())
    x = j.select(*KEYS, F.posexplode(F.arrays_zip(machines.ids_column().alias("id"), states.alias("s")))
                 .alias("m", "v"))
    return x.select(F.col("v.id").alias("machine_id"), *KEYS, F.col("v.s").alias("state"))
