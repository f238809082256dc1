"""DuckDB SQL that states what some reports return, used to check them.

Each ``sql/<report>.sql`` file reads the same tables, registered as views under
their names, and returns the report's columns.  ``{events}`` in a file expands to
the shared definition of canonical events, ``{machine_steps}`` to a step-by-step
run of every configured state machine, ``{funnel1}`` to the depth ``fd`` each
member-day reaches in the main funnel, ``{named_funnels}`` to a run of every
configured funnel with states named after its steps, ``{keyed_resolved}`` to the
keyed table with overwrites resolved (``kr``), ``{log_keyed_events}`` to the
request log's events as keyed rows (``lk``).
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    parts = {"{events}": (_DIR / "_events.sql").read_text().strip(),
             "{machine_steps}": (_DIR / "_machine_steps.sql").read_text().strip(),
             "{funnel1}": (_DIR / "_funnel1.sql").read_text().strip(),
             "{named_funnels}": (_DIR / "_named_funnels.sql").read_text().strip(),
             "{keyed_resolved}": (_DIR / "_keyed_resolved.sql").read_text().strip(),
             "{log_keyed_events}": (_DIR / "_log_keyed_events.sql").read_text().strip()}
    out = {}
    for p in sorted(_DIR.glob("*.sql")):
        if p.name.startswith("_"):
            continue
        text = p.read_text()
        for k, v in parts.items():
            text = text.replace(k, v)
        out[p.stem] = text
    return out
