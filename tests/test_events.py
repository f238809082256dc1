"""Event-time parsing, normalisation, ranks and the stage table."""

import datetime as dt

from pyspark.sql import functions as F

from eventfunnel.functions.time import parse_event_time, utc_day
from eventfunnel.operators.events import (daily_sequences, filter_event_list, normalize_events, rank_user_events,
                                          time_usability)


def test_only_iso_date_time_text_is_a_time(spark):
    texts = ["2026-03-02 14:20:14.127", "2026-03-08T10:22:47.726Z", "2026-03-02 14:20:14", "1772420839003",
             "-", "", "null", "n/a", "2026-13-45 99:00:00", "2026-03-02", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", parse_event_time(F.col("s")).alias("t"),
                    utc_day(F.col("s"), parse_event_time(F.col("s"))).alias("ds")).collect()
    parsed = {r.s: (r.t, r.ds) for r in got}
    assert parsed["2026-03-02 14:20:14.127"] == (dt.datetime(2026, 3, 2, 14, 20, 14, 127000), "2026-03-02")
    assert parsed["2026-03-08T10:22:47.726Z"][1] == "2026-03-08"
    assert parsed["2026-03-02 14:20:14"][0] == dt.datetime(2026, 3, 2, 14, 20, 14)
    for bad in ["1772420839003", "-", "", "null", "n/a", "2026-13-45 99:00:00", "2026-03-02", None]:
        assert parsed[bad] == (None, None)


def test_parsing_ignores_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame([("2026-03-02 23:30:00",)], "s string")
        r = df.select(F.unix_micros(parse_event_time(F.col("s"))).alias("u"),
                      utc_day(F.col("s"), parse_event_time(F.col("s"))).alias("ds")).first()
        assert r.u == int(dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert r.ds == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


LOG = "recordid string, requesturi string, requestts string, requestheaders struct<mmticket2: string>"


def log_rows():
    return [
        ("1", "A", "2024-01-01 10:00:00", ("u1",)), ("2", "X", "2024-01-01 10:01:00", ("u1",)),
        ("3", "B", "2024-01-01 10:02:00", ("u1",)),
        ("4", "A", "2024-01-01 23:59:00", ("u2",)), ("5", "B", "2024-01-02 00:01:00", ("u2",)),
        ("6", "B", "2024-01-01 10:00:00", ("u3",)), ("7", "A", "2024-01-01 10:00:00", ("u3",)),
        ("8", "C", "2024-01-01 10:01:00", ("u3",)),
        ("9", "A", "2024-01-01 10:00:00", (None,)),
        ("10", "A", "not-a-time", ("u4",)), ("11", "B", "2024-01-01 10:00:00", ("u4",)),
        ("12", None, "2024-01-01 10:00:00", ("u5",)), ("13", "a", "2024-01-01 10:01:00", ("u5",)),
    ]


def test_ranks_span_days_and_ties_share(spark):
    ev = filter_event_list(normalize_events(spark.createDataFrame(log_rows(), LOG)), ["A", "B", "C"])
    ranks = sorted((r.group_by or "", r.event_name, r.rank) for r in rank_user_events(ev).collect())
    assert ("u1", "A", 1) in ranks and ("u1", "B", 2) in ranks
    assert ("u2", "B", 2) in ranks
    assert ("u3", "A", 1) in ranks and ("u3", "B", 1) in ranks and ("u3", "C", 3) in ranks
    assert ("", "A", 1) in ranks and ("u4", "B", 1) in ranks
    assert not any(r[0] == "u5" for r in ranks)


def test_stage_table_sorted_by_rank_then_name(spark):
    ev = filter_event_list(normalize_events(spark.createDataFrame(log_rows(), LOG)), ["A", "B", "C"])
    seq = {(r.group_by, r.ds): [(e.event_name, e.rank) for e in r.info]
           for r in daily_sequences(rank_user_events(ev)).collect()}
    assert seq[("u3", "2024-01-01")] == [("A", 1), ("B", 1), ("C", 3)]
    assert seq[("u2", "2024-01-02")] == [("B", 2)]


def test_dropped_rows_are_reported(spark):
    log = spark.createDataFrame(log_rows(), LOG)
    n = normalize_events(log).count()
    m = time_usability(log).first()
    assert n == 12 and m["dropped_null_time"] == 1 and m["rows"] == 13
