"""The archive of a topic: each record once over restarts, and a log that batch jobs can read."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from eventfunnel.functions.time import day_bucket, parse_event_time
from eventfunnel.operators.events import request_events
from eventfunnel.operators.funnel import funnel_paths
from eventfunnel.plans import catalog, jobs
from eventfunnel.sources import messages
from eventfunnel.streaming import jobs as sj
from tests.compare import spark_rows


def test_archive_over_a_restart_holds_each_record_once_and_feeds_the_daily_job(spark, sf01):
    work = Path(tempfile.mkdtemp(prefix="archive-test-"))
    src, root = work / "src", str(work / "archive")
    msgs = catalog.log_messages(spark, sf01)
    schema = catalog.request_schema_text(spark, sf01)

    def run():
        stream = messages.read_message_stream(spark, str(src), options={"recursiveFileLookup": "true"},
                                              max_files_per_trigger=1)
        sj.start_request_archive(stream, schema, root, str(work / "ck"), available_now=True).awaitTermination()

    msgs.where("partition < 6").coalesce(1).write.parquet(str(src / "a"))
    run()
    msgs.where("partition >= 6").coalesce(1).write.parquet(str(src / "b"))
    # the first records once more, under offsets of their own
    msgs.where("partition = 0").withColumn("offset", F.col("offset") + 10**9).coalesce(1).write.parquet(str(src / "c"))
    run()

    log = sj.read_request_archive(spark, schema, root)
    decoded = messages.decode_messages(msgs, schema).persist()
    want = decoded.where("record is not null").dropDuplicates(["value"]).select("record.*")
    assert spark_rows(log.drop("ds")) == spark_rows(want)
    day = day_bucket(parse_event_time("requestts"))
    assert log.where(~F.col("ds").eqNullSafe(day)).count() == 0 < log.where("ds is null").count()
    bad = spark.read.parquet(f"{root}/quarantine")
    lost = decoded.where("record is null")
    assert bad.count() == lost.count() + lost.where("partition = 0").count() > 0

    steps = catalog.funnel_steps(spark, sf01, catalog.BROWSE_TO_PAY)
    res = jobs.daily_funnel_job(spark, log, steps, str(work / "daily"))
    assert spark_rows(jobs.read_funnel_table(spark, res.funnel_path).select("group_by", "ds", "states")) == \
        spark_rows(funnel_paths(request_events(want), steps))
    decoded.unpersist()
