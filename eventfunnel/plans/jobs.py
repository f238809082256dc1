"""End-to-end batch jobs that write tables.

* :func:`daily_funnel_job` reads request logs once and writes the stage table and the
  funnel table, both partitioned by day.
* :func:`write_daily_events` writes canonical events, partitioned by day.
* :func:`backfill_keyed_table` loads request logs into the keyed event table.
* :func:`dedupe_request_log` writes the request log with redelivered copies removed.
* :func:`decode_message_table` decodes a table of message payloads once and writes the
  decoded table and a quarantine of undecodable messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.operators import keyed
from eventfunnel.operators.events import (daily_sequences, filter_event_list, normalize_events,
                                          rank_user_events, time_usability)
from eventfunnel.operators.funnel import funnel_paths_from_sequences
from eventfunnel.operators.quality import deduplicate, rejected_events_report
from eventfunnel.sources.messages import decode_messages, quarantine_rows

STAGE_SCHEMA = ("group_by string, info array<struct<event_name:string,event_time:timestamp,rank:int>>, "
                "ds string")
FUNNEL_SCHEMA = "group_by string, states array<string>, ds string"


@dataclass
class FunnelJobResult:
    stage_path: str
    funnel_path: str
    rows_read: int
    dropped_null_time: int


def daily_funnel_job(spark: SparkSession, log: DataFrame, steps, output: str,
                     tables: tuple[str, str] = ("stage_user_events", "model_funnel_by_member"),
                     group_by: str = "requestheaders.mmticket2", event_name: str = "requesturi",
                     event_time: str = "requestts", mode: str = "append",
                     files_per_day: int | None = None) -> FunnelJobResult:
    """Build member-day step sequences and funnel paths and write both tables.

    ``mode="append"`` adds to the tables; ``mode="overwrite"`` replaces, for every day
    this run produces, that day's partitions and leaves other days alone.  The stage
    data is computed once and persisted for both writes; the funnel is folded from
    the stage arrays.  Rows without a usable time are dropped and counted.
    """
    stage_name, funnel_name = tables
    if stage_name == funnel_name:
        raise ValueError("the stage and funnel tables need distinct names")
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    events = normalize_events(log, group_by, event_name, event_time)
    stage = daily_sequences(rank_user_events(filter_event_list(events, steps)))
    stage = stage.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        stage_path = f"{output.rstrip('/')}/{stage_name}"
        funnel_path = f"{output.rstrip('/')}/{funnel_name}"
        _write_daily(stage, stage_path, mode, files_per_day)
        _write_daily(funnel_paths_from_sequences(stage, steps), funnel_path, mode, files_per_day)
    finally:
        stage.unpersist()
    # a one-column pass over the input; reported after the tables are committed
    m = time_usability(log, event_time).first()
    return FunnelJobResult(stage_path, funnel_path, int(m["rows"]), int(m["dropped_null_time"]))


def write_daily_events(log: DataFrame, path: str, mode: str = "append", files_per_day: int | None = None) -> int:
    """Write the canonical events of a request log, partitioned by ``ds``, and return how many
    rows were left out for lack of a usable time.  ``mode`` is as in :func:`daily_funnel_job`."""
    _write_daily(normalize_events(log), path, mode, files_per_day)
    return int(time_usability(log).first()["dropped_null_time"])


def _write_daily(df: DataFrame, path: str, mode: str, files_per_day: int | None) -> None:
    # rebalance by day so no single task writes everything; AQE splits skewed days
    out = (df.repartition("ds", F.pmod(F.xxhash64("group_by"), F.lit(files_per_day))) if files_per_day
           else df.hint("rebalance", "ds"))
    w = out.write.mode(mode).partitionBy("ds")
    if mode == "overwrite":
        w = w.option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def read_stage_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGE_SCHEMA).parquet(path)


def read_funnel_table(spark: SparkSession, path: str) -> DataFrame:
    """The funnel table with ``ds`` kept as text (no partition type inference)."""
    return spark.read.schema(FUNNEL_SCHEMA).parquet(path).select("group_by", "ds", "states")


def backfill_keyed_table(spark: SparkSession, log: DataFrame, table: str, batch_id: int | None = None,
                         written_at: int | None = None, replaces: bool = False) -> tuple[str, dict]:
    """Load request logs into the keyed table as one batch, two rows per event,
    exactly as the stream ingestion stores them.

    The batch gets an id below every stored one, and below zero, where streams never write:
    stored rows stay, and count as later writes.  An explicit ``batch_id`` already in use is
    refused.  With ``replaces`` the backfilled events count as later than everything stored so
    far: the table is compacted in that order, and what a stream writes afterwards is later
    still.  Returns the batch folder and the count of rejected rows by reason."""
    events = normalize_events(log).where(F.col("group_by").isNotNull())
    used = keyed.batch_ids(spark, table)
    if batch_id is None:
        batch_id = min([0, *used]) - 1
    elif batch_id in used:
        raise ValueError(f"{table} already holds a batch {batch_id}")
    path = keyed.write_keyed_batch(keyed.keyed_event_rows(events), table, batch_id, written_at)
    if replaces:
        keyed.compact(spark, table, last_batch=batch_id)
    rejected = {r.reason: int(r.rows) for r in rejected_events_report(log).collect()}
    return path, rejected


def replay_batches(spark: SparkSession, events: DataFrame, table: str, replays=(),
                   written_at: int | None = None) -> None:
    """Write events as micro-batches (their ``batch_id`` column names the batch), then
    deliver the batches in ``replays`` again; each delivery replaces its own folder."""
    rows = keyed.keyed_event_rows(events, extra=["batch_id"])
    keyed.write_keyed_batches(rows, table, written_at)
    if replays:
        again = rows.where(F.col("batch_id").isin(list(replays)))
        keyed.write_keyed_batches(again, table, written_at)


def dedupe_request_log(log: DataFrame, out: str) -> str:
    """Write the request log once per record id, full record schema plus ``copies``.

    Only rows whose record id may repeat are shuffled; ``out`` must not exist yet."""
    deduplicate(log).write.mode("errorifexists").parquet(out)
    return out


def decode_message_table(spark: SparkSession, messages: DataFrame, schema_json: str, out: str,
                         quarantine: str, mode: str = "PERMISSIVE") -> tuple[str, str]:
    """Decode every payload once (Avro schema text given at run time), write the
    messages with their decoded ``record`` to ``out`` and the messages that are not
    valid request records to ``quarantine``.  ``mode="FAILFAST"`` stops at the first
    bad payload instead.  Both paths must not exist yet."""
    decode_messages(messages, schema_json, mode).write.mode("errorifexists").parquet(out)
    quarantine_rows(spark.read.parquet(out)).write.mode("errorifexists").parquet(quarantine)
    return out, quarantine
