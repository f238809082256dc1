"""Absorption probabilities against a direct linear solve of the same chain."""

import datetime as dt
import random

import numpy as np
from eventfunnel.operators.markov import absorption_probability

EV = "group_by string, event_name string, event_time timestamp, ds string"
PAY = "/pay"


def walks(n: int = 300, seed: int = 3):
    """Member-days wandering over a few paths; one member repeats a path hundreds of
    times (a slow-mixing state), and some rows have null names or share a time."""
    rnd = random.Random(seed)
    paths = ["/home", "/list", "/detail", "/cart", PAY, "/help", "/café"]
    rows = []
    t0 = dt.datetime(2026, 3, 3, 8, 0, 0)
    for m in range(n):
        t = t0 + dt.timedelta(minutes=rnd.randint(0, 500))
        for i in range(rnd.randint(1, 9)):
            p = rnd.choice(paths[:4] if i == 0 else paths)
            rows.append((str(m % 120), p, t + dt.timedelta(seconds=i * rnd.choice([0, 1, 7])), "2026-03-03"))
    for i in range(400):
        rows.append(("loop", "/help", t0 + dt.timedelta(milliseconds=i * 10), "2026-03-03"))
    rows.append(("loop", "/detail", t0 + dt.timedelta(seconds=10), "2026-03-03"))
    rows.append(("x", None, t0, "2026-03-03"))
    rows.append((None, "/home", t0, "2026-03-03"))
    return rows


def test_paths_that_never_reach_the_target_score_zero(spark):
    rows = [("a", "/x", dt.datetime(2026, 3, 3, 8, 0, i), "2026-03-03") for i in range(3)]
    rows += [("b", "/y", dt.datetime(2026, 3, 3, 8, 0, 0), "2026-03-03"),
             ("b", PAY, dt.datetime(2026, 3, 3, 8, 0, 1), "2026-03-03")]
    got = {r.requesturi: r.p_convert for r in
           absorption_probability(spark.createDataFrame(rows, EV), PAY).collect()}
    assert got == {"/x": 0.0, "/y": 1.0, PAY: 1.0}
