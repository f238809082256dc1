"""Anonymous events go to the member of the device's next event, else of its last one."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventfunnel.operators.devices import stitch_members

START = datetime(2026, 3, 2, 23, 50)
SCHEMA = "group_by string, mmdeviceid string, event_name string, event_time timestamp, ds string"


def owner(rows, device, at):
    known = [(t, m) for m, d, _, t, _ in rows if m and d == device]
    later = [x for x in known if x[0] >= at]
    if later:
        return min(later)[1]
    last = max((t for t, _ in known), default=None)
    return min((m for t, m in known if t == last), default=None)


def test_owners_equal_a_plain_search(spark):
    # invented events: few devices, equal times, gaps of several hours, missing and empty ids
    rng = random.Random(3)
    rows = []
    for i in range(400):
        t = START + timedelta(minutes=rng.choice([0, 1, 2, 59, 60, 61, 600, 1500, 3000]), seconds=rng.randrange(4))
        rows.append((rng.choice([None, None, "", "4", "42", "é"]), rng.choice([None, "", "a", "b", "c", "d"]),
                     rng.choice(["/x", "/y", None]), t, str(t.date())))
    rows += [(None, "alone", "/x", START, "2026-03-02")]
    rows += rows[:20]
    got = stitch_members(spark.createDataFrame(rows, SCHEMA))
    want = [(m or owner(rows, d, t), n, t) for m, d, n, t, _ in rows if m or (d and owner(rows, d, t))]
    key = lambda r: (r[0], r[1] or "", r[2])
    assert sorted(((r.group_by, r.event_name, r.event_time) for r in got.collect()), key=key) == sorted(want, key=key)
    some = stitch_members(spark.createDataFrame(rows, SCHEMA), keep=F.col("event_name") == "/x")
    assert some.count() == sum(n == "/x" for _, n, _ in want)


def test_no_events(spark):
    assert stitch_members(spark.createDataFrame([], SCHEMA)).count() == 0
