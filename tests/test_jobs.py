"""The daily funnel job's written tables, per-day overwrite and append, and its checks."""

import tempfile

import pytest
from pyspark.sql import functions as F

from eventfunnel.plans import catalog, jobs
from tests.compare import spark_rows


def test_overwrite_twice_holds_each_member_day_once(spark, sf01):
    out = tempfile.mkdtemp(prefix="funnel-job-")
    log = catalog.request_log(spark, sf01)
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    for _ in range(2):
        res = jobs.daily_funnel_job(spark, log, steps, out, mode="overwrite")
    stage = jobs.read_stage_table(spark, res.stage_path).select("group_by", "ds", "info")
    assert spark_rows(stage) == spark_rows(catalog.daily_sequences(spark, sf01))
    funnel = jobs.read_funnel_table(spark, res.funnel_path)
    assert spark_rows(funnel) == spark_rows(catalog.browse_to_pay_paths(spark, sf01))
    # every row without a usable time is counted
    usable = catalog.events_of(spark, sf01).count()
    assert res.rows_read == log.count() and res.dropped_null_time == res.rows_read - usable


def test_append_adds_a_second_copy(spark, sf01):
    out = tempfile.mkdtemp(prefix="funnel-job-")
    log = catalog.request_log(spark, sf01).where(F.col("requestts").startswith("2026-03-0"))
    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    res = jobs.daily_funnel_job(spark, log, steps, out)
    once = jobs.read_funnel_table(spark, res.funnel_path).count()
    jobs.daily_funnel_job(spark, log, steps, out)
    assert jobs.read_funnel_table(spark, res.funnel_path).count() == 2 * once > 0


def test_one_name_for_both_tables_is_refused(spark, sf01):
    with pytest.raises(ValueError):
        jobs.daily_funnel_job(spark, catalog.request_log(spark, sf01), ["/m/home"], tempfile.mkdtemp(),
                              tables=("same", "same"))


def test_daily_events_hold_every_usable_row(spark, sf01):
    out = tempfile.mkdtemp(prefix="daily-events-")
    log = catalog.request_log(spark, sf01)
    for _ in range(2):
        dropped = jobs.write_daily_events(log, out, mode="overwrite", files_per_day=2)
    stored = spark.read.schema("group_by string, event_name string, event_time timestamp, ds string").parquet(out)
    want = catalog.normalize_request_events(spark, sf01)
    assert spark_rows(stored.select(want.columns)) == spark_rows(want)
    assert dropped == log.count() - want.count()
