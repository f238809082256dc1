"""The keyed event table: writing, replays, overwrites and key/time/member reads."""

import datetime as dt

from pyspark.sql import functions as F

from eventfunnel.operators import keyed

EV = "group_by string, event_name string, event_time timestamp"
T0 = dt.datetime(2018, 8, 17, 3, 34, 40)   # 1534476880000 ms


def write(spark, table, rows, batch, at):
    keyed.write_keyed_batch(keyed.keyed_event_rows(spark.createDataFrame(rows, EV)), table, batch, at)


def test_two_rows_per_event_and_demo_range(spark, tmp_path):
    table = str(tmp_path / "k")
    write(spark, table, [("42", "/a", T0)], 0, 111)
    k = keyed.read_keyed(spark, table)
    scan = {r.rowkey: r for r in keyed.keyed_scan(k, "info struct<event_name: string, event_time: bigint>")
            .collect()}
    assert set(scan) == {"1534476880000m42", "m421534476880000"}
    assert scan["1534476880000m42"].timestamp == 1534476880000
    assert scan["m421534476880000"].timestamp == 111
    assert scan["m421534476880000"].value.info.event_time == 1534476880000
    demo = keyed.key_range(k, "1534476880000", "1534476880001", lo_inclusive=False, hi_inclusive=False)
    assert [r.rowkey for r in demo.collect()] == ["1534476880000m42"]


def test_inclusive_bounds_and_prefix_members(spark, tmp_path):
    table = str(tmp_path / "k")
    rows = [(m, "/a", T0 + dt.timedelta(milliseconds=i)) for i, m in enumerate(["4", "42", "421", "4210", "42"])]
    write(spark, table, rows, 0, 1)
    k = keyed.read_keyed(spark, table)
    hi = "1534476880001m42"
    inc = keyed.key_range(k, "1534476880000", hi, True, True).collect()
    assert hi in {r.rowkey for r in inc}
    assert len(keyed.key_range(k, lo="m4", lo_inclusive=True).collect()) == 5
    hist = sorted(r.rowkey for r in keyed.member_history(k, "42").collect())
    assert hist == ["m421534476880001", "m421534476880004"]
    times = keyed.time_range(k, 1534476880001, 1534476880003).collect()
    assert sorted(r.rowkey for r in times) == ["1534476880001m42", "1534476880002m421", "1534476880003m4210"]


def test_replay_overwrites_and_latest_write_wins(spark, tmp_path):
    table = str(tmp_path / "k")
    write(spark, table, [("7", "/b", T0), ("7", "/a", T0)], 0, 10)
    write(spark, table, [("7", "/a", T0)], 1, 20)
    write(spark, table, [("7", "/a", T0)], 1, 20)          # the same batch delivered again
    k = keyed.read_keyed(spark, table)
    assert k.where("batch_id = 1").count() == 2
    r = {x.rowkey: x for x in keyed.resolve_latest(k).collect()}
    assert r["1534476880000m7"].batch_id == 1 and r["1534476880000m7"].versions == 3
    assert keyed.cell("info", "event_name") is not None


def test_orphans_and_member_day_counts(spark):
    rows = [("1534476880000m7", ), ("m71534476880000", ), ("1534476890000m8", ), ("junk", )]
    k = spark.createDataFrame(rows, "rowkey string")
    assert [(r.member, r.event_ms, r.present) for r in keyed.orphan_rows(k).collect()] == \
        [("8", 1534476890000, "time_first")]
    counts = {(r.member, r.ds): r.events for r in keyed.member_daily_counts(k).collect()}
    assert counts == {("7", "2018-08-17"): 1, ("8", "2018-08-17"): 1}


def test_missing_and_malformed_cells_are_null(spark):
    df = spark.createDataFrame([({"info": {"event_time": "12x"}, "meta": {"src": "s"}},)],
                               "cells map<string,map<string,string>>")
    r = df.select(keyed.typed_value("info struct<event_time: bigint, event_name: string>, "
                                    "meta struct<src: string>").alias("v")).first().v
    assert r.info.event_time is None and r.info.event_name is None and r.meta.src == "s"
    assert F is not None


def test_reads_of_a_compacted_table_with_later_batches_give_the_same_answers(spark, sf01, tmp_path):
    from eventfunnel.plans import catalog
    from tests.compare import spark_rows
    plain, compacted = str(tmp_path / "plain"), str(tmp_path / "compacted")
    stored = catalog.keyed_events(spark, sf01)
    late = stored.where("batch_id % 3 = 0").select("rowkey", F.create_map(
        F.lit("info"), F.create_map(F.lit("event_name"), F.lit("/later"))).alias("cells"))
    for table in (plain, compacted):
        keyed.store_batches(stored, table)
        if table == compacted:
            keyed.compact(spark, table, upto=20)
            keyed.compact(spark, table)
        keyed.write_keyed_batch(late, table, max(keyed.batch_ids(spark, table)) + 1, written_at=9)
    # what a compaction that never finished leaves behind
    late.selectExpr("rowkey", "9L AS written_at", "cells", "99L AS batch_id").write.parquet(
        f"{compacted}/_snapshots/data/number=3")
    a, b = keyed.read_keyed(spark, plain), keyed.read_keyed(spark, compacted)
    assert b.count() < a.count() and keyed.batch_ids(spark, plain) == keyed.batch_ids(spark, compacted)
    lo, hi = catalog.TIME_RANGE_MS
    schema = "info struct<event_time: bigint, event_name: string>, meta struct<src: string>"
    latest = lambda k: keyed.resolve_latest(k).drop("versions")
    for read in (lambda k: keyed.keyed_scan(k, schema), latest, keyed.member_daily_counts, keyed.orphan_rows,
                 lambda k: latest(keyed.time_range(k, lo, hi)), lambda k: latest(keyed.member_history(k, "42"))):
        assert spark_rows(read(a)) == spark_rows(read(b))


def test_replacing_backfill_wins_over_stored_rows_but_not_over_later_batches(spark, tmp_path):
    from eventfunnel.plans import jobs
    table = str(tmp_path / "k")
    log = spark.createDataFrame([("2018-08-17 03:34:40", "/log", ("7",)), ("2018-08-17 03:34:41", "/log", ("7",))],
                                "requestts string, requesturi string, requestheaders struct<mmticket2: string>")
    write(spark, table, [("7", "/stored", T0)], 5, 1)
    names = lambda: {r.rowkey: r.cells["info"]["event_name"] for r in keyed.resolve_latest(
        keyed.read_keyed(spark, table)).where("rowkey like 'm%'").collect()}
    for _ in range(2):
        jobs.backfill_keyed_table(spark, log, table, replaces=True)
        assert names() == {"m71534476880000": "/log", "m71534476881000": "/log"}
    write(spark, table, [("7", "/later", T0)], 6, 1)
    assert names() == {"m71534476880000": "/later", "m71534476881000": "/log"}
    jobs.backfill_keyed_table(spark, log, table)
    assert names()["m71534476880000"] == "/later"
