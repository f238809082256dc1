"""Ready-made reports over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding ``<table>.parquet``
files and returns a DataFrame; nothing runs until an action is called, except the
reading of small configuration tables (funnels and state machines).  Job-style
functions that write tables (see :mod:`eventfunnel.plans.jobs`) write under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.operators import analytics, devices, funnel, keyed, markov, models, quality, sequences, machine as fsm
from eventfunnel.plans import jobs
from eventfunnel.session import scratch_path
from eventfunnel.functions.time import utc_date
from eventfunnel.operators.events import (daily_sequences as build_daily_sequences, filter_event_list, normalize_events,
                                          rank_user_events as rank_events, request_events)
from eventfunnel.operators.machine import Machine
from eventfunnel.operators.sorted_table import SortedTable, backlog
from eventfunnel.sources import messages
from eventfunnel.streaming import jobs as sj
from eventfunnel.sources.tables import read_funnel, read_funnels, read_machines, scan_parquet, table_path

# Default parameters of the reports.
BROWSE_TO_PAY = 1          # the main funnel
SPACED_FUNNEL = 7          # a funnel whose step text carries stray spaces
REPEATED_STEP_FUNNEL = 3   # a funnel whose list repeats a step
PAY_PATH = "/api/pay/confirm"


def request_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw request-log table of a folder."""
    return scan_parquet(spark, table_path(root, "request_log"))


def events_of(spark: SparkSession, root: str, extra=()) -> DataFrame:
    """Canonical events of the request log (rows without a usable time dropped)."""
    return request_events(request_log(spark, root), extra=extra)


def funnel_steps(spark: SparkSession, root: str, funnel_id: int) -> tuple[str, ...]:
    """The trimmed step list of one configured funnel."""
    return read_funnel(scan_parquet(spark, table_path(root, "funnels")), funnel_id).steps


def machines_of(spark: SparkSession, root: str) -> list[Machine]:
    """Every configured state machine, compiled."""
    cfgs = read_machines(scan_parquet(spark, table_path(root, "state_machines")),
                         scan_parquet(spark, table_path(root, "machine_transitions")))
    return [Machine.from_transitions(c.states, c.start_state, c.transitions, c.machine_id) for c in cfgs]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- events and the stage table -------------------------------------------------------

def normalize_request_events(spark: SparkSession, root: str) -> DataFrame:
    """Canonical events ``group_by, event_name, event_time, ds`` of every usable row."""
    return events_of(spark, root).select("group_by", "event_name", "event_time", "ds")


def rank_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Funnel-step events with their rank over each member's whole history."""
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    kept = filter_event_list(events_of(spark, root), steps)
    return rank_events(kept).select("group_by", "event_name", "event_time", "ds", "rank")


def daily_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The stage table: each member-day's ranked funnel-step events in one array."""
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    kept = filter_event_list(events_of(spark, root), steps)
    return build_daily_sequences(rank_events(kept))


# -- funnels ------------------------------------------------------------------------

def funnel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Steps of the spaced funnel completed per member-day."""
    return funnel.funnel_paths(events_of(spark, root), funnel_steps(spark, root, SPACED_FUNNEL))


def browse_to_pay_paths(spark: SparkSession, root: str) -> DataFrame:
    """Steps of the main funnel completed per member-day."""
    return funnel.funnel_paths(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY))


def stitched_funnel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths through the main funnel that include what members did before they logged in."""
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    ev = events_of(spark, root, extra=["requestheaders.mmdeviceid"])
    return funnel.funnel_paths(devices.stitch_members(ev, keep=F.col("event_name").isin(list(steps))), steps)


def funnel_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and step of the main funnel: the member-days that reached it."""
    return funnel.funnel_step_counts(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY))


def funnel_conversion_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per day, step-to-step conversion of the main funnel (reached / previous)."""
    return funnel.funnel_conversion_rates(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY))


def funnel_segment_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Completion of the main funnel by app version of each member-day's first step event."""
    ev = events_of(spark, root, extra=[F.col("requestheaders.mmappver").alias("mmappver")])
    return funnel.funnel_segment_conversion(ev, funnel_steps(spark, root, BROWSE_TO_PAY), "mmappver")


def member_best_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per known member: the furthest step reached on any day, its first day, and active days."""
    return funnel.member_best_reach(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY))


def cohort_conversion_7d(spark: SparkSession, root: str) -> DataFrame:
    """Members by first active day, and the share completing the funnel within seven days."""
    return funnel.cohort_conversion(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY), 7)


def funnel_drop_off_next_uri(spark: SparkSession, root: str) -> DataFrame:
    """Where member-days that stopped short of the last step went next."""
    return funnel.funnel_drop_off_next_uri(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY))


def funnel_step_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile seconds between consecutive step matches."""
    return funnel.funnel_step_latency_quantiles(events_of(spark, root),
                                                funnel_steps(spark, root, BROWSE_TO_PAY))


def funnel_failure_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per funnel step, how many member-days went on after a failed request and after a good one."""
    return funnel.funnel_failure_impact(events_of(spark, root, ["exceptionmsg"]),
                                        funnel_steps(spark, root, BROWSE_TO_PAY))


def experiment_funnel_readout(spark: SparkSession, root: str) -> DataFrame:
    """Per step of the main funnel, how many members of each experiment group got there, and the z score."""
    served = quality.parse_json_records(F.col("requestattribute"), "abGroup string")["abGroup"]
    return funnel.experiment_readout(events_of(spark, root, [served.alias("variant")]),
                                     funnel_steps(spark, root, BROWSE_TO_PAY))


def approx_members_per_step(spark: SparkSession, root: str) -> DataFrame:
    """Distinct known members reaching each step per day.

    A member has one member-day per day, so the member-days reaching a step on a day
    are already distinct members: a plain count is exact and costs no more than a
    sketch (no distinct aggregation, no per-group sketch buffers)."""
    ev = events_of(spark, root).where(F.col("group_by").isNotNull())
    r = funnel.reached_steps(funnel.funnel_depth(ev, funnel_steps(spark, root, BROWSE_TO_PAY)))
    return (r.groupBy("ds", F.col("step").cast("int").alias("step"))
            .agg(F.count(F.lit(1)).cast("double").alias("members")))


def _fresh_start(steps) -> str:
    start = "^"
    while start in steps:
        start += "^"
    return start


def _all_funnel_steps(spark: SparkSession, root: str) -> tuple[DataFrame, Machine, dict]:
    """Every configured funnel as a machine with states named after its steps, all run
    in one joint scan over the events named like some step.  Returns the fired
    transitions (``machine_id`` is the funnel id; ``src``, ``tgt`` joint indexes), the
    joint machine and each funnel's steps."""
    fs = read_funnels(scan_parquet(spark, table_path(root, "funnels")))
    ms = [Machine.named_funnel(f.steps, _fresh_start(f.steps), f.funnel_id) for f in fs]
    joint = Machine.union(ms)
    ev = fsm.keep_moving_events(events_of(spark, root), ms)
    fired = fsm.event_steps_joint(fsm.chunk_events(ev), joint).where(F.col("tgt") >= 0)
    return fired, joint.joint, {f.funnel_id: f.steps for f in fs}


def all_funnels_paths(spark: SparkSession, root: str) -> DataFrame:
    """Paths of every configured funnel, states named after steps (repeats form cycles)."""
    fired, joint, _ = _all_funnel_steps(spark, root)
    names = joint.state_names_column()
    moved = fired.where(F.col("tgt") != F.col("src"))
    return (moved.groupBy("machine_id", "group_by", "ds")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "tgt"))).alias("p"))
            .select(F.col("machine_id").alias("funnel_id"), "group_by", "ds",
                    F.transform("p", lambda x: F.get(names, x["tgt"])).alias("states")))


def all_funnels_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Member-days that ever took transition k of each funnel, over the whole period."""
    fired, joint, steps = _all_funnel_steps(spark, root)
    # transition k (1-based) is the one declared at position k-1, found by joint source and name
    k_map = F.create_map(*[x for (src, name), o in sorted(joint.ords.items())
                           for x in (F.lit(f"{src}\u0000{name}"), F.lit(o + 1))])
    k = F.element_at(k_map, F.concat(F.col("src").cast("string"), F.lit("\u0000"), F.col("event_name")))
    taken = fired.select("machine_id", "group_by", "ds", k.alias("step")).distinct()
    step_names = F.create_map(*[x for fid, st in sorted(steps.items())
                                for x in (F.lit(fid).cast("long"), F.array(*[F.lit(n) for n in st]))])
    return (taken.groupBy("machine_id", "step").agg(F.count(F.lit(1)).alias("member_days"))
            .select(F.col("machine_id").alias("funnel_id"), F.col("step").cast("int").alias("step"),
                    F.get(F.element_at(step_names, F.col("machine_id")), F.col("step") - 1).alias("step_name"),
                    "member_days"))


def step_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each request labelled ``e<i>`` by its position in a funnel that repeats a step."""
    steps = funnel_steps(spark, root, REPEATED_STEP_FUNNEL)
    return request_log(spark, root).select("recordid", "requesturi",
                                            funnel.step_label(F.col("requesturi"), steps).alias("label"))


def funnel_time_limited(spark: SparkSession, root: str) -> DataFrame:
    """Funnel paths where each step follows the previous one within 30 minutes."""
    return funnel.funnel_time_limited(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY),
                                      limit_seconds=30 * 60)


def funnel_window_paths(spark: SparkSession, root: str) -> DataFrame:
    """Funnel paths where the whole main funnel completes within 30 minutes of step 1."""
    return funnel.funnel_window_paths(events_of(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY),
                                      window_seconds=30 * 60)


def session_funnel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Funnel paths per 30-minute-gap session instead of per day."""
    ev = events_of(spark, root).where(F.col("group_by").isNotNull())
    return funnel.session_funnel_paths(ev, funnel_steps(spark, root, BROWSE_TO_PAY), gap_seconds=30 * 60)


# -- general state machines -----------------------------------------------------------

def _joint_steps(spark: SparkSession, root: str, moving_only: bool = False) -> tuple[DataFrame, Machine]:
    """Every configured machine run over the member-days in one pass (their state
    spaces laid end to end): one row per event and machine with ``source`` and
    ``target`` names (``target`` null when no transition fired) and the joint-space
    ``src`` index.  With ``moving_only`` only events that can move some machine are
    scanned, for results that report no event positions."""
    ev = events_of(spark, root)
    ms = machines_of(spark, root)
    if moving_only:
        ev = fsm.keep_moving_events(ev, ms)
    joint = Machine.union(ms)
    steps = fsm.event_steps_joint(fsm.chunk_events(ev), joint)
    names = joint.joint.state_names_column()
    return steps.select("machine_id", "group_by", "ds", "pos", "event_name", "event_time", "src",
                        F.get(names, F.col("src")).alias("source"),
                        F.when(F.col("tgt") >= 0, F.get(names, F.col("tgt"))).alias("target"),
                        ((F.col("tgt") >= 0) & (F.col("tgt") != F.col("src"))).alias("_moved")), joint.joint


def _final_states(spark: SparkSession, root: str) -> DataFrame:
    """``machine_id, group_by, ds, state`` for every member-day with an event."""
    ev = events_of(spark, root)
    ms = machines_of(spark, root)
    joint = Machine.union(ms)
    chunks = fsm.chunk_events(fsm.keep_moving_events(ev, ms))
    f = fsm.final_states_of_days_joint(ev, chunks, joint)
    return f.select("machine_id", "group_by", "ds", F.get(joint.joint.state_names_column(), F.col("state"))
                    .alias("state"))


def state_paths(spark: SparkSession, root: str) -> DataFrame:
    """States each member-day entered, per configured machine (self-loops leave no trace)."""
    steps, _ = _joint_steps(spark, root, moving_only=True)
    changed = steps.where(F.col("_moved"))
    return (changed.groupBy("machine_id", "group_by", "ds")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "target"))).alias("p"))
            .select("machine_id", "group_by", "ds", F.transform("p", lambda x: x["target"]).alias("states")))


def final_states(spark: SparkSession, root: str) -> DataFrame:
    """The state each member-day ends in, per configured machine."""
    return _final_states(spark, root)


def fired_transitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per event that takes a transition, per machine, self-loops included."""
    steps, _ = _joint_steps(spark, root)
    return steps.where(F.col("target").isNotNull()).select(
        "machine_id", "group_by", "ds", "pos", "event_name", "event_time", "source", "target")


def unmatched_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event that finds no transition from the current state, per machine."""
    steps, _ = _joint_steps(spark, root)
    return steps.where(F.col("target").isNull()).select(
        "machine_id", "group_by", "ds", "pos", "event_name", "event_time", "source")


def transition_fire_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each declared transition fires per machine and day."""
    steps, joint = _joint_steps(spark, root, moving_only=True)
    fired = steps.where(F.col("target").isNotNull())
    counts = fired.groupBy("machine_id", "ds", "src", "source", "event_name", "target").agg(
        F.count(F.lit(1)).alias("fires"))
    # the declared position of the transition that fired, by joint source index and name
    ord_map = F.create_map(*[x for (src, name), o in sorted(joint.ords.items())
                             for x in (F.lit(f"{src}\u0000{name}"), F.lit(o))])
    o = F.element_at(ord_map, F.concat(F.col("src").cast("string"), F.lit("\u0000"), F.col("event_name")))
    return counts.select("machine_id", "ds", o.cast("int").alias("ord"), "source", "event_name", "target", "fires")


def unmatched_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events that found no transition, per machine, state and event name."""
    steps, _ = _joint_steps(spark, root)
    return (steps.where(F.col("target").isNull()).groupBy("machine_id", "source", "event_name")
            .agg(F.count(F.lit(1)).alias("events")))


def final_state_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Member-days ending in each state, per machine and day."""
    return (_final_states(spark, root).groupBy("machine_id", "ds", "state")
            .agg(F.count(F.lit(1)).alias("member_days")))


def state_path_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct state paths per machine and how many member-days followed each."""
    return (state_paths(spark, root).groupBy("machine_id", F.array_join("states", ",").alias("path"))
            .agg(F.count(F.lit(1)).alias("member_days")))


def machine_state_reachability(spark: SparkSession, root: str) -> DataFrame:
    """Declared states reachable from each machine's start, with the fewest hops."""
    return analytics.machine_state_reachability(
        scan_parquet(spark, table_path(root, "state_machines")),
        scan_parquet(spark, table_path(root, "machine_transitions")))


def machine_unvisited_states(spark: SparkSession, root: str) -> DataFrame:
    """Declared states that transitions can reach from the start but no member-day entered, per machine."""
    steps, _ = _joint_steps(spark, root, moving_only=True)
    visited = steps.where(F.col("_moved")).select("machine_id", F.col("target").alias("state")).distinct()
    return (machine_state_reachability(spark, root).where("hops > 0").select("machine_id", "state")
            .join(visited, ["machine_id", "state"], "left_anti"))


# -- traffic reports ------------------------------------------------------------------

def daily_active_members(spark: SparkSession, root: str) -> DataFrame:
    """Distinct members and all requests per day."""
    return analytics.daily_active_members(events_of(spark, root))


def request_health_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests, failures and typical and slow response times per day and request path."""
    return analytics.request_health(request_log(spark, root))


def approx_daily_active_members(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per day."""
    return analytics.approx_daily_active_members(events_of(spark, root))


def top_uris_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested paths of each day."""
    return analytics.top_uris_per_day(events_of(spark, root), 10)


def approx_top_uris(spark: SparkSession, root: str) -> DataFrame:
    """Paths with at least 1% of the day's requests, found in one aggregation pass."""
    return analytics.heavy_uris_per_day(events_of(spark, root), 0.01)


def frequent_request_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of two or more paths that at least 1% of all member-days follow, as candidates for funnels."""
    return sequences.frequent_sequences(events_of(spark, root), 0.01)


def crawler_members(spark: SparkSession, root: str) -> DataFrame:
    """Members with bursts of more than 20 requests inside one second."""
    return analytics.crawler_members(events_of(spark, root), 20)


def member_day_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per day: member-days, events, and the largest member-day with its member."""
    return analytics.member_day_size_profile(events_of(spark, root))


def uri_transition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive request pairs within member-days."""
    return analytics.uri_transition_counts(events_of(spark, root))


def next_uri_model(spark: SparkSession, root: str) -> DataFrame:
    """Most likely next path after each path, with its probability."""
    return analytics.next_uri_model(events_of(spark, root))


def uri_absorption_probability(spark: SparkSession, root: str) -> DataFrame:
    """Chance that a member-day passing through each path goes on to pay."""
    return markov.absorption_probability(events_of(spark, root), PAY_PATH)


def sessionize_requests(spark: SparkSession, root: str) -> DataFrame:
    """Each known member's sessions, split by 30 minutes of inactivity across midnight."""
    ev = events_of(spark, root).where(F.col("group_by").isNotNull())
    return analytics.sessionize(funnel.sessions(ev, 30 * 60)).select(
        "group_by", "session_start", "session_end", "events", "first_uri", "last_uri")


def rejected_events_report(spark: SparkSession, root: str) -> DataFrame:
    """Request rows the funnel jobs cannot use, counted by reason."""
    return quality.rejected_events_report(request_log(spark, root))


def dedupe_request_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated log (full record schema) and report it per record id."""
    out = jobs.dedupe_request_log(request_log(spark, root), scratch_path(spark, "request-log-deduped"))
    return spark.read.parquet(out).select("recordid", "copies", "requesturi", "requestts",
                                          F.col("requestheaders.mmticket2").alias("member"))


def parse_request_body(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of the JSON request bodies; invalid JSON gives nulls."""
    return quality.parse_request_body(request_log(spark, root))


# -- learned scores -------------------------------------------------------------------

def _has_wifi() -> F.Column:
    w = F.col("requestheaders.wifiinfo")
    return (w.isNotNull() & (F.size(w) > 0)).alias("has_wifi")


def conversion_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a completion model of the main funnel on early requests and device
    attributes, and score every member-day (``p_complete``)."""
    h = "requestheaders"
    ev = events_of(spark, root, extra=[F.col(f"{h}.mmappid").alias("mmappid"),
                                       F.col(f"{h}.phonebrand").alias("phonebrand"),
                                       F.col(f"{h}.mmchannel").alias("mmchannel"), _has_wifi()])
    fitted = models.conversion_propensity(spark, ev, funnel_steps(spark, root, BROWSE_TO_PAY))
    return fitted.scores.select("group_by", "ds", "split", "completed", "p_complete")


def crawler_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Fit a crawler-vs-person model on request rhythm, path mix and headers, and label
    every known member (``p_crawler``, ``is_crawler``)."""
    h = "requestheaders"
    ev = events_of(spark, root, extra=[F.col(f"{h}.useragent").alias("useragent"),
                                       F.col(f"{h}.mmdeviceid").alias("mmdeviceid"), _has_wifi()])
    fitted = models.crawler_classifier(spark, ev)
    return fitted.scores.select("group_by", "split", "crawler_hint", "p_crawler", "is_crawler", "requests")


# -- keyed event table ----------------------------------------------------------------

# Bounds and member used by the keyed look-up reports.
KEY_RANGE = ("1772600000000", "1772700000000")
TIME_RANGE_MS = (1772600000000, 1773000000000)
LOOKUP_MEMBER = "42"


def keyed_events(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows of the keyed event table."""
    return keyed.read_keyed(spark, table_path(root, "keyed_events"))


def keyed_full_scan(spark: SparkSession, root: str) -> DataFrame:
    """The resolved table read with value schema ``info.event_name string``."""
    s = keyed.keyed_scan(keyed_events(spark, root), "info struct<event_name: string>")
    return s.select("rowkey", "timestamp", F.col("value.info.event_name").alias("event_name"))


def keyed_key_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Resolved keyed rows whose row key lies in a byte-order range."""
    lo, hi = KEY_RANGE
    s = keyed.keyed_scan(keyed.key_range(keyed_events(spark, root), lo, hi, True, False),
                         "info struct<event_name: string>")
    return s.select("rowkey", "timestamp", F.col("value.info.event_name").alias("event_name"))


def keyed_time_scan(spark: SparkSession, root: str) -> DataFrame:
    """Stored events in a millisecond range, each once, through the time-first keys."""
    lo, hi = TIME_RANGE_MS
    r = keyed.resolve_latest(keyed.time_range(keyed_events(spark, root), lo, hi))
    return r.select("rowkey", F.regexp_extract("rowkey", keyed.TIME_FIRST_13, 1).cast("long").alias("timestamp"),
                    F.regexp_extract("rowkey", keyed.TIME_FIRST_13, 2).alias("member"),
                    keyed.cell("info", "event_name").alias("event_name"))


def keyed_user_history(spark: SparkSession, root: str) -> DataFrame:
    """One member's stored events through the member-first keys, exact member only."""
    r = keyed.resolve_latest(keyed.member_history(keyed_events(spark, root), LOOKUP_MEMBER))
    return r.select("rowkey", F.substring("rowkey", len(LOOKUP_MEMBER) + 2, 13).cast("long").alias("event_ms"),
                    keyed.cell("info", "event_name").alias("event_name"),
                    keyed.cell("info", "event_time").alias("event_time_text"))


def keyed_member_time_range(spark: SparkSession, root: str) -> DataFrame:
    """One member's stored events in a millisecond range, read through the member-first
    keys only: ``rowkey, event_ms, event_name``."""
    lo, hi = TIME_RANGE_MS
    r = keyed.resolve_latest(keyed.member_time_range(keyed_events(spark, root), LOOKUP_MEMBER, lo, hi))
    return r.select("rowkey", F.substring("rowkey", len(LOOKUP_MEMBER) + 2, 13).cast("long").alias("event_ms"),
                    keyed.cell("info", "event_name").alias("event_name"))


def keyed_raw_cells(spark: SparkSession, root: str) -> DataFrame:
    """Every stored cell of the resolved keyed table, as text."""
    return keyed.raw_cells(keyed.resolve_latest(keyed_events(spark, root)))


def keyed_latest_write(spark: SparkSession, root: str) -> DataFrame:
    """The latest write per row key, with the number of distinct stored versions."""
    r = keyed.resolve_latest(keyed_events(spark, root))
    return r.select("rowkey", "batch_id", "written_at", keyed.cell("info", "event_time").alias("event_time_text"),
                    keyed.cell("info", "event_name").alias("event_name"), "versions")


def keyed_typed_cells(spark: SparkSession, root: str) -> DataFrame:
    """Keyed cells decoded by a declared value schema; missing or malformed cells are null."""
    s = keyed.keyed_scan(keyed_events(spark, root),
                         "info struct<event_time: bigint, event_name: string>, meta struct<src: string>")
    return s.select("rowkey", F.col("value.info.event_time").alias("event_time"),
                    F.col("value.info.event_name").alias("event_name"), F.col("value.meta.src").alias("src"))


def keyed_row_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each stored row's timestamp: event time for time-first keys, write time otherwise."""
    k = keyed_events(spark, root)
    return k.select("rowkey", "batch_id",
                    keyed.row_key_timestamp(F.col("rowkey"), F.col("written_at")).alias("timestamp"))


def keyed_member_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each member's stored events per UTC day, each event once."""
    return keyed.member_daily_counts(keyed_events(spark, root))


def keyed_orphan_rows(spark: SparkSession, root: str) -> DataFrame:
    """Events stored under only one of their two row keys."""
    return keyed.orphan_rows(keyed_events(spark, root))


def _live_keyed_table(spark: SparkSession, root: str) -> str:
    """The stored keyed events as a table of their own, batch by batch, that jobs may write to."""
    table = scratch_path(spark, "keyed-live")
    keyed.store_batches(keyed_events(spark, root), table)
    return table


def keyed_table_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compact the keyed table and read it back: the latest write per row key."""
    table = _live_keyed_table(spark, root)
    keyed.compact(spark, table)
    return keyed.read_keyed(spark, table).select("rowkey", "batch_id", "written_at", "cells")


def keyed_backfill_live_table(spark: SparkSession, root: str) -> DataFrame:
    """Load the request log into a keyed table that a stream has filled and that was compacted
    since; the loaded events count as the later write."""
    table = _live_keyed_table(spark, root)
    keyed.compact(spark, table)
    jobs.backfill_keyed_table(spark, request_log(spark, root), table, replaces=True)
    r = keyed.resolve_latest(keyed.read_keyed(spark, table))
    return r.select("rowkey", keyed.cell("info", "event_time").alias("event_time_text"),
                    keyed.cell("info", "event_name").alias("event_name"))


def keyed_backfill_from_logs(spark: SparkSession, root: str) -> DataFrame:
    """Load the request log into a fresh keyed table and read it back resolved."""
    table = scratch_path(spark, "keyed-backfill")
    jobs.backfill_keyed_table(spark, request_log(spark, root), table)
    r = keyed.resolve_latest(keyed.read_keyed(spark, table))
    return r.select("rowkey", keyed.cell("info", "event_time").cast("long").alias("event_ms"),
                    keyed.cell("info", "event_name").alias("event_name"))


# Members whose events are erased from the keyed table.
ERASED_MEMBERS = ("42", "7")


def keyed_erase_members(spark: SparkSession, root: str) -> DataFrame:
    """Erase two members from the stored events and read back every stored row that is left."""
    table = SortedTable(spark, scratch_path(spark, "keyed-erase"))
    table.load(keyed_events(spark, root))
    table.erase(ERASED_MEMBERS)
    table.remove_replaced()
    return table.read().select("rowkey", "batch_id", "written_at", "cells")


def keyed_rolling_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored batches in their order to a table that is compacted as it grows, and report
    what each batch changed for readers."""
    table = SortedTable(spark, scratch_path(spark, "keyed-rolling"), level_runs=2)
    rows = keyed_events(spark, root)
    for first, last in backlog(rows):
        table.append(rows.where(F.col("batch_id").between(first, last)), last, log_changes=True, first_id=first)
        table.compact()
    table.remove_replaced()
    return table.change_log()


def keyed_repair_partial_writes(spark: SparkSession, root: str) -> DataFrame:
    """Repair events stored under one key only, or differently under their two keys, and read the table back."""
    table = SortedTable(spark, scratch_path(spark, "keyed-repair"))
    table.load(keyed_events(spark, root))
    repairs = table.repair()
    now = keyed.resolve_latest(table.read()).select("rowkey", keyed.cell("info", "event_name").alias("event_name"))
    return now.join(repairs, "rowkey")


# -- batch jobs -----------------------------------------------------------------------

def daily_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily funnel job into a fresh folder and read the funnel table back."""
    out = scratch_path(spark, "daily-funnel")
    res = jobs.daily_funnel_job(spark, request_log(spark, root), funnel_steps(spark, root, BROWSE_TO_PAY), out)
    return jobs.read_funnel_table(spark, res.funnel_path)


def daily_funnel_day_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Run the daily funnel twice with per-day overwrite; the tables hold each day once."""
    out = scratch_path(spark, "daily-funnel-overwrite")
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    for _ in range(2):
        res = jobs.daily_funnel_job(spark, request_log(spark, root), steps, out, mode="overwrite")
    return jobs.read_funnel_table(spark, res.funnel_path)


# -- message topic --------------------------------------------------------------------

def log_messages(spark: SparkSession, root: str) -> DataFrame:
    """The message-topic table with the broker source's columns."""
    return spark.read.schema(messages.MESSAGE_SCHEMA).parquet(table_path(root, "log_messages"))


def request_schema_text(spark: SparkSession, root: str) -> str:
    """The request record's Avro schema text."""
    return messages.avro_schema_text(scan_parquet(spark, table_path(root, "avro_schemas")))


def message_key_text(spark: SparkSession, root: str) -> DataFrame:
    """Each message's binary key read as UTF-8 text."""
    return log_messages(spark, root).select("topic", "partition", "offset",
                                            messages.message_key_text().alias("key_text"))


def decode_request_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decode every message once into a fresh folder (undecodable ones also go to a
    quarantine table) and report the key fields of each message."""
    out, _ = jobs.decode_message_table(spark, log_messages(spark, root), request_schema_text(spark, root),
                                       scratch_path(spark, "messages-decoded"),
                                       scratch_path(spark, "messages-quarantine"))
    d = spark.read.parquet(out)
    return d.select("topic", "partition", "offset", messages.message_key_text().alias("key_text"),
                    F.col("record").isNotNull().cast("int").alias("decoded"),
                    F.col("record.requesturi").alias("requesturi"), F.col("record.requestts").alias("requestts"),
                    F.col("record.requestheaders.mmticket2").alias("member"),
                    F.when(F.col("record.requestheaders.wifiinfo").isNotNull(),
                           F.size("record.requestheaders.wifiinfo")).alias("wifi_count"))


def records_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Each decoded payload rendered as JSON text, nulls included."""
    d = messages.decode_messages(log_messages(spark, root), request_schema_text(spark, root))
    return d.select("topic", "partition", "offset",
                    F.to_json("record", {"ignoreNullFields": "false"}).alias("json"))


def message_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """How late events reach the topic, by event day and lateness bucket."""
    d = messages.decode_messages(log_messages(spark, root), request_schema_text(spark, root))
    return analytics.lateness_profile(d.where(F.col("record").isNotNull()))


def daily_funnel_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How late messages change each day's main funnel after its first nightly run, and which run settles it."""
    d = messages.decode_messages(log_messages(spark, root), request_schema_text(spark, root)).where("record is not null")
    ev = normalize_events(d.select("record.*", F.col("timestamp").alias("received_at")), extra=["received_at"])
    # run n of a day knows what was received up to the end of the n-th day after it
    run = F.greatest(F.lit(0), F.datediff(utc_date("received_at"), F.to_date("ds")))
    return funnel.funnel_restatement(ev.withColumn("run", run), funnel_steps(spark, root, BROWSE_TO_PAY))


# -- streaming jobs, run over the message table as a file stream ------------------------

def message_stream(spark: SparkSession, root: str) -> DataFrame:
    """The message table, one file or a folder of part files, read as a stream (the stand-in for the topic)."""
    # a stream reads a folder of files; as a pattern, the name stands for either
    return messages.read_message_stream(spark, f"{root.rstrip('/')}/log_messages.parque[t]")


def _run_stream(spark: SparkSession, start) -> str:
    base = scratch_path(spark, "stream")
    q = start(base, f"{base}/_checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return base


def stream_keyed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream messages into a fresh keyed table and read it back resolved."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_keyed_ingest(
        message_stream(spark, root), schema, f"{b}/keyed", f"{b}/quarantine", ck, available_now=True))
    r = keyed.resolve_latest(keyed.read_keyed(spark, f"{base}/keyed"))
    return r.select("rowkey", keyed.cell("info", "event_time").cast("long").alias("event_ms"),
                    keyed.cell("info", "event_name").alias("event_name"), "written_at")


def stream_keyed_ingest_restart(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the message table week by week, stop after two weeks, resume, and read the keyed table back."""
    base = scratch_path(spark, "stream")
    ingest = lambda weeks=None: sj.run_keyed_ingest(
        log_messages(spark, root), request_schema_text(spark, root), f"{base}/keyed", f"{base}/quarantine",
        f"{base}/_checkpoint", batches=weeks)
    ingest(2)
    ingest()
    r = keyed.resolve_latest(keyed.read_keyed(spark, f"{base}/keyed"))
    return r.select("rowkey", keyed.cell("info", "event_time").cast("long").alias("event_ms"),
                    keyed.cell("info", "event_name").alias("event_name"))


def stream_late_event_share(spark: SparkSession, root: str) -> DataFrame:
    """Per 2-minute trigger and event day, the share of events older than a watermark of 24 hours."""
    base = scratch_path(spark, "stream")
    sj.run_late_share(log_messages(spark, root), request_schema_text(spark, root), f"{base}/out", f"{base}/_checkpoint")
    return spark.read.schema(f"{sj.LATE_SHARE_SCHEMA}, batch_id long").parquet(f"{base}/out/late").drop("batch_id")


def stream_request_log_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive the message stream as a request log by day and read the main fields back."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_request_archive(
        message_stream(spark, root), schema, b, ck, available_now=True))
    return sj.read_request_archive(spark, schema, base).select(
        "ds", "recordid", "requesturi", "requestts", "requestbody", F.col("requestheaders.mmticket2").alias("member"),
        F.col("requestheaders.wifiinfo").alias("wifiinfo"))


def stream_daily_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream messages into member-day event lists (no late limit) and read the latest."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_incremental(
        message_stream(spark, root), schema, b, ck, sj.daily_lists_recompute("yyyyMMdd"), ("group_by", "ds"),
        available_now=True))
    return sj.latest_per_key(spark, f"{base}/out",
                             "group_by string, ds string, info array<struct<event_name:string,event_time:timestamp>>",
                             ("group_by", "ds"))


def stream_daily_sequence_watermarked(spark: SparkSession, root: str) -> DataFrame:
    """Stream member-day event lists emitted once a day closes under a watermark.

    Events dated over a day after they were received have lists of their own, marked ``future_dated``.
    """
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_watermarked_daily_lists(
        message_stream(spark, root), schema, f"{b}/out", ck, available_now=True))
    ahead = _run_stream(spark, lambda b, ck: sj.start_future_dated(
        message_stream(spark, root), schema, f"{b}/out", ck, available_now=True))
    lists = spark.read.schema(
        "group_by string, ds string, info array<struct<event_name:string,event_time:timestamp>>").parquet(f"{base}/out")
    return lists.withColumn("future_dated", F.lit(False)).unionByName(
        sj.future_daily_lists(spark, f"{ahead}/out").withColumn("future_dated", F.lit(True)))


def stream_live_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Stream the main funnel's member-day progress and read the latest state per key."""
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    base = _run_stream(spark, lambda b, ck: sj.start_funnel_minutes(
        message_stream(spark, root), request_schema_text(spark, root), steps, b, ck, available_now=True))
    sj.start_live_funnel(spark, steps, base, f"{base}/_checkpoint_days", available_now=True).awaitTermination()
    return sj.latest_per_key(spark, f"{base}/out", "group_by string, ds string, states array<string>",
                             ("group_by", "ds"))


def stream_funnel_step_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream running per-day step counts of the main funnel and read the latest."""
    schema = request_schema_text(spark, root)
    steps = funnel_steps(spark, root, BROWSE_TO_PAY)
    base = _run_stream(spark, lambda b, ck: sj.start_incremental(
        message_stream(spark, root), schema, b, ck, sj.step_counts_recompute(steps), ("ds",), available_now=True,
        keep=F.col("event_name").isin(list(steps))))
    return sj.latest_per_key(spark, f"{base}/out", "ds string, step int, member_days long", ("ds", "step"))


def stream_hourly_uri_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream requests per path and UTC hour, late events counted in their own hour."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_hourly_uri_counts(
        message_stream(spark, root), schema, f"{b}/out", ck, available_now=True))
    return sj.latest_per_key(spark, f"{base}/out", "window_start timestamp, requesturi string, requests long",
                             ("window_start", "requesturi"))


def stream_member_last_seen_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream a per-member latest-request table merged batch by batch."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_member_last_seen(
        message_stream(spark, root), schema, f"{b}/members", ck, available_now=True))
    return sj.read_last_seen(spark, f"{base}/members")


def stream_decoded_preview(spark: SparkSession, root: str) -> DataFrame:
    """Stream every message decoded to JSON (console and Parquet) and read it back."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_decoded_preview(
        message_stream(spark, root), schema, f"{b}/out", ck, available_now=True, console=False))
    return spark.read.schema("topic string, partition int, offset long, record string, batch_id long") \
        .parquet(f"{base}/out").drop("batch_id")


def stream_corrupt_message_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream the keyed ingestion and read back its quarantine of bad payloads."""
    schema = request_schema_text(spark, root)
    base = _run_stream(spark, lambda b, ck: sj.start_keyed_ingest(
        message_stream(spark, root), schema, f"{b}/keyed", f"{b}/quarantine", ck, available_now=True))
    return spark.read.schema("topic string, partition int, offset long, timestamp timestamp, payload_size int, "
                             "value binary, batch_id long").parquet(f"{base}/quarantine").drop("batch_id")
