"""Ordered funnels over member-days, and the reports built on them.

A funnel is an ordered list of request paths.  Each member-day starts before step 1;
the event equal to the next unreached step advances one step, other events are
ignored, nothing restarts and there is no time limit.  The result of a member-day is
its *depth*: how many steps it reached.

Only events named like a step can move a funnel, so every operator filters to those
first (the filter reaches the Parquet scan) and then runs the chunked scan of
:mod:`eventfunnel.operators.machine`.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfunnel.operators.events import filter_event_list, filter_known_user
from eventfunnel.operators.machine import KEYS, Machine, event_steps, final_state_index


def steps_column(steps: Sequence[str]) -> Column:
    return F.array(*[F.lit(s) for s in steps])


def funnel_depth(events: DataFrame, steps: Sequence[str], day_keyed: bool = True) -> DataFrame:
    """``group_by, ds, depth`` for every member-day with at least one step event.

    With ``day_keyed=False`` the ``ds`` key may span more than a day (a session)."""
    machine = Machine.positional_funnel(steps)
    kept = filter_event_list(events, steps)
    return final_state_index(kept, machine, day_keyed=day_keyed).withColumnRenamed("state", "depth")


def funnel_paths(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """``group_by, ds, states``: the steps each member-day completed, for member-days
    that reached step 1."""
    d = funnel_depth(events, steps).where(F.col("depth") >= 1)
    return d.select(*KEYS, F.slice(steps_column(steps), 1, F.col("depth")).alias("states"))


def funnel_paths_from_sequences(sequences: DataFrame, steps: Sequence[str]) -> DataFrame:
    """The same paths computed from the stage table, whose ``info`` arrays already hold
    each member-day's step events in order.  An integer depth advances when the event
    equals the next step, so the fold is linear in the array length."""
    st = steps_column(steps)
    depth = F.aggregate("info", F.lit(0),
                        lambda d, e: F.when(e["event_name"] == F.get(st, d), d + 1).otherwise(d))
    return (sequences.select(*KEYS, depth.alias("depth")).where(F.col("depth") >= 1)
            .select(*KEYS, F.slice(st, 1, F.col("depth")).alias("states")))


def reached_steps(depths: DataFrame) -> DataFrame:
    """One row per member-day and step it reached: ``group_by, ds, step`` (1-based)."""
    return depths.where(F.col("depth") >= 1).select(
        *KEYS, F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("step"))


def funnel_step_counts(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """``ds, step, step_name, member_days``: member-days reaching each step per day."""
    r = reached_steps(funnel_depth(events, steps))
    return (r.groupBy("ds", "step").agg(F.count(F.lit(1)).alias("member_days"))
            .select("ds", F.col("step").cast("int").alias("step"),
                    F.get(steps_column(steps), F.col("step") - 1).alias("step_name"), "member_days"))


def funnel_conversion_rates(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """``ds, step, reached, previous, rate`` for steps 2..K whose previous step was reached."""
    counts = funnel_step_counts(events, steps).select("ds", "step", "member_days")
    k = len(steps)
    grid = counts.where(F.col("step") < k).select(
        "ds", (F.col("step") + 1).cast("int").alias("step"), F.col("member_days").alias("previous"))
    cur = counts.select("ds", "step", F.col("member_days").alias("reached"))
    out = grid.join(cur, ["ds", "step"], "left").select(
        "ds", "step", F.coalesce("reached", F.lit(0)).cast("long").alias("reached"), "previous")
    return out.withColumn("rate", F.col("reached") / F.col("previous"))


def funnel_segment_conversion(events: DataFrame, steps: Sequence[str], segment: str = "mmappver") -> DataFrame:
    """Completion by segment: a member-day's segment is the ``segment`` value of its first
    step event.  Columns: ``<segment>, member_days, completed, rate``."""
    kept = filter_event_list(events, steps)
    order = F.struct(F.col("event_time"), F.col("event_name").isNull(), F.col("event_name"), F.col(segment))
    first = kept.groupBy(*KEYS).agg(F.min_by(F.col(segment), order).alias(segment))
    d = funnel_depth(events, steps).where(F.col("depth") >= 1)
    j = d.join(first, [d.group_by.eqNullSafe(first.group_by), d.ds == first.ds]).select(d.depth, first[segment])
    return (j.groupBy(segment).agg(F.count(F.lit(1)).alias("member_days"),
                                   F.count_if(F.col("depth") == len(steps)).alias("completed"))
            .withColumn("rate", F.col("completed") / F.col("member_days")))


def member_best_reach(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """``group_by, best_step, first_ds, days_active`` for members that reached step 1."""
    known = events.where(F.col("group_by").isNotNull())
    d = funnel_depth(known, steps).where(F.col("depth") >= 1)
    # the largest depth, then the earliest day with it
    first = d.groupBy("group_by").agg(
        F.max("depth").alias("best_step"),
        F.min_by("ds", F.struct(F.negative("depth"), F.col("ds"))).alias("first_ds"))
    active = known.groupBy("group_by").agg(F.count_distinct("ds").alias("days_active"))
    return (first.join(active, "group_by")
            .select("group_by", F.col("best_step").cast("int").alias("best_step"), "first_ds", "days_active"))


def cohort_conversion(events: DataFrame, steps: Sequence[str], days: int = 7) -> DataFrame:
    """Members by first active day, and the share that completed the funnel on some day
    within ``days`` days of it (the cohort day included)."""
    known = events.where(F.col("group_by").isNotNull())
    cohort = known.groupBy("group_by").agg(F.min("ds").alias("cohort_ds"))
    done = funnel_depth(known, steps).where(F.col("depth") == len(steps)).select("group_by", "ds")
    win = (done.join(cohort, "group_by")
           .where(F.datediff(F.to_date("ds"), F.to_date("cohort_ds")).between(0, days - 1))
           .select("group_by").distinct().withColumn("converted", F.lit(1)))
    j = cohort.join(win, "group_by", "left")
    return (j.groupBy("cohort_ds").agg(F.count(F.lit(1)).alias("members"),
                                       F.count("converted").alias("converted"))
            .withColumn("rate", F.col("converted") / F.col("members")))


def step_matches(events: DataFrame, steps: Sequence[str], payload: Sequence[str] = ()) -> DataFrame:
    """One row per funnel step match: ``group_by, ds, step, pos, event_time`` where
    ``pos`` is the match's position among *all* of the member-day's events."""
    machine = Machine.positional_funnel(steps)
    st = event_steps(events, machine, payload=payload)
    return st.where(F.col("tgt") >= 0).select(*KEYS, F.col("tgt").alias("step"), "pos", "event_time",
                                             *payload)


def experiment_readout(events: DataFrame, steps: Sequence[str], variant: str = "variant") -> DataFrame:
    """An A/B test on the funnel: ``step, members_a, reached_a, members_b, reached_b, z`` for every step.

    ``events`` carry the ``variant`` an event was served, A, B or null.  Members served exactly
    one variant take part, with their events from the first served one on; a step is reached if
    it is on any day.  ``z`` is the two-proportion z score of B against A, null where it is undefined.
    """
    known = filter_known_user(events)
    members = (known.where(F.col(variant).isin("A", "B")).groupBy("group_by")
               .agg(F.min(variant).alias("v"), F.max(variant).alias("_other"), F.min("event_time").alias("since"))
               .where("v = _other").drop("_other"))
    since = filter_event_list(known, steps).join(members, "group_by").where(F.col("event_time") >= F.col("since"))
    best = funnel_depth(since, steps).groupBy("group_by").agg(F.max("depth").alias("depth"))
    both = members.join(best, "group_by", "left")
    count = lambda v, k: F.count_if((F.col("v") == v) & (F.coalesce("depth", F.lit(0)) >= k))
    rows = both.agg(F.array(*[F.struct(F.lit(k).alias("step"), count("A", 0).alias("members_a"), count("A", k).alias("reached_a"),
                                       count("B", 0).alias("members_b"), count("B", k).alias("reached_b"))
                              for k in range(1, len(steps) + 1)]).alias("r")).select(F.inline("r"))
    share = lambda reached, members: F.try_divide(reached, members)
    p = share(F.col("reached_a") + F.col("reached_b"), F.col("members_a") + F.col("members_b"))
    error = F.sqrt(p * (1 - p) * (share(F.lit(1), F.col("members_a")) + share(F.lit(1), F.col("members_b"))))
    return rows.withColumn("z", F.try_divide(
        share(F.col("reached_b"), F.col("members_b")) - share(F.col("reached_a"), F.col("members_a")), error))


def funnel_drop_off_next_uri(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """For member-days that stopped at step k below the last: the request right after
    step k's match.  Columns ``stopped_step, next_uri, member_days``."""
    st = event_steps(events, Machine.positional_funnel(steps))
    # a funnel enters each depth once, so the events met at its last depth are those after the last match
    last = st.groupBy(*KEYS).agg(F.max(F.greatest("src", "tgt")).alias("stopped_step"),
                                 F.max_by(F.struct("src", "event_name"),
                                          F.struct("src", F.negative("pos"))).alias("next"))
    return (last.where((F.col("stopped_step") >= 1) & (F.col("stopped_step") < len(steps)))
            .groupBy(F.col("stopped_step").cast("int").alias("stopped_step"),
                     F.when(F.col("next.src") == F.col("stopped_step"), F.col("next.event_name")).alias("next_uri"))
            .agg(F.count(F.lit(1)).alias("member_days")))


def funnel_step_latency_quantiles(events: DataFrame, steps: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Seconds between consecutive step matches: exact member-day counts and approximate
    median and 90th percentile per step."""
    kept = filter_event_list(events, steps)
    m = step_matches(kept, steps)
    w = Window.partitionBy(*KEYS).orderBy("step")
    gaps = m.select(*KEYS, "step", "event_time",
                    F.lag("event_time").over(w).alias("prev_time"))
    # a member-day has at most len(steps) matches, so this window is bounded
    secs = (F.unix_micros("event_time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0)
    return (gaps.where(F.col("step") >= 2)
            .groupBy(F.col("step").cast("int").alias("step"))
            .agg(F.count(F.lit(1)).alias("member_days"),
                 F.percentile_approx(secs, 0.5, accuracy).cast("double").alias("p50_seconds"),
                 F.percentile_approx(secs, 0.9, accuracy).cast("double").alias("p90_seconds")))


def funnel_failure_impact(events: DataFrame, steps: Sequence[str], error: str = "exceptionmsg") -> DataFrame:
    """Whether member-days go on after a failed request as often as after a good one.

    ``events`` carries the ``error`` column, null for good requests.  A match counts as failed
    if any event of the member-day with its time and name failed.  One row per step below
    the last and ``failed`` (1 or 0): ``member_days``, ``continued`` and ``rate``.
    """
    kept = filter_event_list(events, steps)
    m = step_matches(kept.drop(error), steps)
    # a member-day has at most len(steps) matches, so this window is bounded
    m = m.withColumn("depth", F.max("step").over(Window.partitionBy(*KEYS))).where(F.col("step") < len(steps))
    m = m.withColumn("event_name", F.element_at(steps_column(steps), F.col("step").cast("int")))
    bad = kept.where(F.col(error).isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in (
        *KEYS, "event_time", "event_name")]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*KEYS, "event_time", "event_name")]
    return (m.join(bad, reduce(Column.__and__, same), "left")
            .groupBy(F.col("step").cast("int").alias("step"), F.col("_ds").isNotNull().cast("int").alias("failed"))
            .agg(F.count(F.lit(1)).alias("member_days"), F.count_if(F.col("depth") > F.col("step")).alias("continued"))
            .withColumn("rate", F.col("continued") / F.col("member_days")))


# A run that no event set reaches.
NEVER = 2 ** 31 - 1


def funnel_restatement(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """How a day's funnel changes as late events arrive: ``ds, step, first_member_days, final_member_days, settled_run``.

    ``events`` carry ``run``, the number of the first nightly run of their day that knows them.
    A step counts the member-days that reach it in run 0 and with all events; ``settled_run`` is
    the first run that finds the final number.

    One pass serves all runs.  More events never take a step away, so it is enough to know, per
    member-day and step, the first run that reaches it: over all ways to match the steps in
    order, the least of the latest run among the events used.  Each second of a member-day
    becomes one such number per pair of steps, and the day is a fold over its seconds.
    """
    pairs = _pairs(steps)
    none = F.lit(NEVER)

    def follow(acc: Column, e: Column) -> Column:
        def reached(i: int, j: int) -> Column:
            before = F.get(acc, F.lit(pairs[i, j - 1])) if j > i + 1 else F.lit(0)
            now = F.get(acc, F.lit(pairs[i, j]))
            return F.when(e["name"] == steps[j - 1], F.least(now, F.greatest(before, e["run"]))).otherwise(now)

        return F.array(*[reached(i, j) for i, j in pairs])

    def day(best: Column, c: Column) -> Column:
        via = lambda i, j: F.greatest(F.get(best, F.lit(i)), F.get(c["runs"], F.lit(pairs[i, j])))
        return F.array(F.lit(0), *[F.least(F.get(best, F.lit(j)), *[via(i, j) for i in range(j)])
                                   for j in range(1, len(steps) + 1)])

    ev = F.struct(F.col("event_time").alias("t"), F.col("event_name").alias("name"), F.col("run").cast("int").alias("run"))
    seconds = (filter_event_list(events, steps)
               .groupBy(*KEYS, F.floor(F.unix_micros("event_time") / F.lit(1_000_000)).alias("k"))
               .agg(F.array_sort(F.collect_list(ev)).alias("evs"))
               .select(*KEYS, F.struct("k", F.aggregate("evs", F.array_repeat(none, len(pairs)), follow).alias("runs"))
                       .alias("c")))
    start = F.array(F.lit(0), *[none] * len(steps))
    days = seconds.groupBy(*KEYS).agg(F.array_sort(F.collect_list("c")).alias("c")).select(
        *KEYS, F.aggregate("c", start, day).alias("best"))
    reached = days.select("ds", F.posexplode("best").alias("step", "run")).where((F.col("step") > 0) & (F.col("run") < NEVER))
    return reached.groupBy("ds", "step").agg(
        F.count_if(F.col("run") == 0).alias("first_member_days"), F.count(F.lit(1)).alias("final_member_days"),
        F.max("run").alias("settled_run"))


def step_label(name: Column, steps: Sequence[str]) -> Column:
    """``e<i>`` for the position ``i`` (from 0) of ``name`` in ``steps``; a repeated step
    takes its last position; null when the name is not a step or is null."""
    last = {s: f"e{i}" for i, s in enumerate(steps)}
    m = F.create_map(*[x for s, lab in last.items() for x in (F.lit(s), F.lit(lab))])
    return F.when(name.isNotNull(), F.try_element_at(m, name))


def _pairs(steps: Sequence[str]) -> dict[tuple[int, int], int]:
    """Positions of the pairs ``(i, j)``, ``0 <= i < j <= len(steps)``, in a chunk's summary."""
    k = len(steps)
    return {p: n for n, p in enumerate((i, j) for i in range(k) for j in range(i + 1, k + 1))}


def _chains(steps: Sequence[str], first: bool) -> Column:
    """For each pair ``(i, j)``, the first or last time (in microseconds) at which an event of
    the chunk ends a chain of steps ``i+1`` to ``j`` that lies in the chunk; null without one."""
    pairs = _pairs(steps)

    def step(acc: Column, e: Column) -> Column:
        def ended(i: int, j: int) -> Column:
            now = F.get(acc, F.lit(pairs[i, j]))
            hit = e["name"] == steps[j - 1]
            if j > i + 1:
                hit = hit & F.get(acc, F.lit(pairs[i, j - 1])).isNotNull()
            if first:
                hit = hit & now.isNull()
            return F.when(hit, F.unix_micros(e["t"])).otherwise(now)

        return F.array(*[ended(i, j) for i, j in pairs])

    return F.aggregate("evs", F.array_repeat(F.lit(None).cast("long"), len(pairs)), step)


def _latest_starts(steps: Sequence[str]) -> Column:
    """For each step ``j``, the latest start (in microseconds) of a chain of steps 1 to ``j`` in the chunk."""
    def step(acc: Column, e: Column) -> Column:
        return F.array(*[F.when(e["name"] == name, F.coalesce(F.get(acc, F.lit(j - 1)) if j else F.unix_micros(e["t"]),
                                                              F.get(acc, F.lit(j))))
                         .otherwise(F.get(acc, F.lit(j))) for j, name in enumerate(steps)])

    return F.aggregate("evs", F.array_repeat(F.lit(None).cast("long"), len(steps)), step)


def _step_chunks(events: DataFrame, steps: Sequence[str], limit: int, *summary: Column) -> DataFrame:
    """``group_by, ds, c``: the summaries of each member-day's chunks of step events, in order.

    Chunks are a second long, or shorter if the limit is, so that any two events of a chunk
    are within it.  A summary is a few numbers per pair of steps however many events the chunk
    has, so a member-day's array holds at most 86,400 of them."""
    width = max(1, min(1_000_000, limit + 1))
    ev = F.struct(F.col("event_time").alias("t"), F.col("event_name").alias("name"))
    return (filter_event_list(events, steps)
            .groupBy(*KEYS, F.floor(F.unix_micros("event_time") / F.lit(width)).alias("k"))
            .agg(F.array_sort(F.collect_list(ev)).alias("evs"))
            .select(*KEYS, F.struct("k", *summary).alias("c"))
            .groupBy(*KEYS).agg(F.array_sort(F.collect_list("c")).alias("c")))


def _reached_paths(days: DataFrame, steps: Sequence[str], reached: Column) -> DataFrame:
    """``group_by, ds, states`` from an array that is not null at each step reached."""
    return (days.select(*KEYS, F.size(F.array_compact(reached)).alias("depth")).where(F.col("depth") >= 1)
            .select(*KEYS, F.slice(steps_column(steps), 1, F.col("depth")).alias("states")))


def funnel_time_limited(events: DataFrame, steps: Sequence[str], limit_seconds: int = 1800) -> DataFrame:
    """Funnel paths where each step follows the previous one within ``limit_seconds``.

    A member-day reaches step k when some events e1..ek, in order, are named steps
    1..k and each follows the previous within the limit.  A later predecessor is never
    worse, so the time of the latest event that ends a valid chain through each step is
    all that the rest of the day needs.  A chunk moves step i's time on to step j when its
    first event named step i+1 is within the limit and a chain from there reaches step j.
    """
    lim = int(limit_seconds) * 1_000_000
    pairs = _pairs(steps)
    days = _step_chunks(events, steps, lim, _chains(steps, first=True).alias("first"),
                        _chains(steps, first=False).alias("last"))

    def step(acc: Column, c: Column) -> Column:
        def latest(j: int) -> Column:
            ends = [F.get(acc, F.lit(j - 1)), F.get(c["last"], F.lit(pairs[0, j]))]
            ends += [F.when(F.get(c["first"], F.lit(pairs[i, i + 1])) - F.get(acc, F.lit(i - 1)) <= lim,
                            F.get(c["last"], F.lit(pairs[i, j]))) for i in range(1, j)]
            return F.greatest(*ends)

        return F.array(*[latest(j) for j in range(1, len(steps) + 1)])

    return _reached_paths(days, steps, F.aggregate("c", F.array_repeat(F.lit(None).cast("long"), len(steps)), step))


def funnel_window_paths(events: DataFrame, steps: Sequence[str], window_seconds: int = 1800) -> DataFrame:
    """Funnel paths where the whole funnel must complete within ``window_seconds`` of
    its first step: a member-day reaches step k when some events e1..ek, in order,
    are named steps 1..k and ek is at most the window after e1.

    The latest start of any chain through each step is the one most likely to fit, so it is
    all that the rest of the day needs.  A chunk takes step i's start on to step j when it
    holds a chain from step i+1 to j; step j is reached if the first such chain ends in time.
    """
    lim = int(window_seconds) * 1_000_000
    pairs, k = _pairs(steps), len(steps)
    days = _step_chunks(events, steps, lim, _chains(steps, first=True).alias("first"),
                        _latest_starts(steps).alias("start"))
    none = F.array_repeat(F.lit(None).cast("long"), k)

    def step(acc: Column, c: Column) -> Column:
        def via(i: int, j: int) -> tuple[Column, Column]:
            return F.get(acc["start"], F.lit(i - 1)), F.get(c["first"], F.lit(pairs[i, j]))

        def latest(j: int) -> Column:
            starts = [F.get(acc["start"], F.lit(j - 1)), F.get(c["start"], F.lit(j - 1))]
            return F.greatest(*starts, *[F.when(end.isNotNull(), s) for s, end in (via(i, j) for i in range(1, j))])

        def fits(j: int) -> Column:
            ends = [F.get(acc["fits"], F.lit(j - 1)), F.get(c["start"], F.lit(j - 1))]
            return F.coalesce(*ends, *[F.when(end - s <= lim, end) for s, end in (via(i, j) for i in range(1, j))])

        return F.struct(F.array(*[latest(j) for j in range(1, k + 1)]).alias("start"),
                        F.array(*[fits(j) for j in range(1, k + 1)]).alias("fits"))

    done = F.aggregate("c", F.struct(none.alias("start"), none.alias("fits")), step)
    return _reached_paths(days, steps, done["fits"])


def sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Attach ``session_start`` to each event: a member's session starts at its first
    event and after any gap longer than ``gap_seconds``, regardless of midnight.

    Time is cut into slots as long as the gap.  Two events of one slot are never further
    apart than that, so a session can only start with the first event of a slot, and the
    first and last time of each slot are enough to find the starts.  The window over a
    member's history spans these summaries (48 a day at most for half an hour), never
    raw events.
    """
    gap = int(gap_seconds) * 1_000_000
    # a gap inside one second does not end a session
    slot = F.floor(F.unix_micros("event_time") / F.lit(max(gap, 1_000_000))).cast("long")
    ev = events.withColumn("_slot", slot)
    slots = ev.groupBy("group_by", "_slot").agg(F.min("event_time").alias("_lo"), F.max("event_time").alias("_hi"))
    history = Window.partitionBy("group_by").orderBy("_slot")
    prev_hi = F.lag("_hi").over(history)
    start = F.when(prev_hi.isNull() | (F.unix_micros("_lo") - F.unix_micros(prev_hi) > gap), F.col("_lo"))
    starts = slots.withColumn("_start", start).select(
        F.col("group_by").alias("_g"), F.col("_slot").alias("_s"),
        F.last("_start", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start"))
    same_slot = F.col("group_by").eqNullSafe(F.col("_g")) & (F.col("_slot") == F.col("_s"))
    return ev.join(starts, same_slot).drop("_g", "_s", "_slot")


def session_funnel_paths(events: DataFrame, steps: Sequence[str], gap_seconds: int = 1800) -> DataFrame:
    """``group_by, session_start, states``: funnel steps completed per session."""
    s = sessions(events, gap_seconds)
    kept = filter_event_list(s, steps).withColumn("ds", F.col("session_start"))
    # a session can outlast a day
    d = funnel_depth(kept, steps, day_keyed=False).where(F.col("depth") >= 1)
    return d.select("group_by", F.col("ds").alias("session_start"),
                    F.slice(steps_column(steps), 1, F.col("depth")).alias("states"))
