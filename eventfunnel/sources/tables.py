"""Parquet scans of request logs and of the small configuration tables.

Configuration tables (funnel step lists, state machines and their transitions) are
job parameters: they are read once on the driver, within ``spark.driver.maxResultSize``, and turned
into literal expressions.  Log tables are never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a table with the schema stored in its Parquet footers."""
    return spark.read.parquet(path)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def split_steps(steps_text: str) -> list[str]:
    """A funnel's step list: comma-separated request paths, each trimmed of spaces."""
    return [s.strip(" ") for s in steps_text.split(",")]


@dataclass(frozen=True)
class Funnel:
    funnel_id: int
    name: str
    steps: tuple[str, ...]


def read_funnels(funnels: DataFrame) -> list[Funnel]:
    """All configured funnels, ordered by id."""
    rows = funnels.select("funnel_id", "name", "steps").collect()
    return sorted((Funnel(int(r.funnel_id), r.name, tuple(split_steps(r.steps))) for r in rows),
                  key=lambda f: f.funnel_id)


def read_funnel(funnels: DataFrame, funnel_id: int) -> Funnel:
    """One configured funnel by id."""
    found = [f for f in read_funnels(funnels.where(F.col("funnel_id") == funnel_id))]
    if not found:
        raise KeyError(f"no funnel with id {funnel_id}")
    return found[0]


@dataclass(frozen=True)
class MachineConfig:
    machine_id: int
    name: str
    start_state: str
    states: tuple[str, ...]
    # (ord, source, event_name, target) in declaration order
    transitions: tuple[tuple[int, str, str, str], ...]


def read_machines(machines: DataFrame, transitions: DataFrame) -> list[MachineConfig]:
    """All configured state machines with their transitions in declaration order."""
    mrows = machines.select("machine_id", "name", "start_state", "states").collect()
    trows = transitions.select("machine_id", "ord", "source", "event_name", "target").distinct().collect()
    out = []
    for m in sorted(mrows, key=lambda r: r.machine_id):
        ts = sorted((int(t.ord), t.source, t.event_name, t.target) for t in trows if t.machine_id == m.machine_id)
        out.append(MachineConfig(int(m.machine_id), m.name, m.start_state, tuple(m.states), tuple(ts)))
    return out
