"""Inputs that once went missing or gave wrong results without an error."""

import shutil

import pytest

from eventfunnel.operators.machine import Machine
from eventfunnel.plans import catalog, jobs
from eventfunnel.operators import keyed
from eventfunnel.streaming import jobs as sj
from tests.compare import spark_rows


def test_streams_read_a_table_of_part_files(spark, data_dir, tmp_path):
    small = data_dir / "sf0.001"
    shutil.copy(small / "avro_schemas.parquet", tmp_path)
    spark.read.parquet(str(small / "log_messages.parquet")).repartition(3).write.parquet(
        str(tmp_path / "log_messages.parquet"))
    want = spark_rows(catalog.stream_hourly_uri_counts(spark, str(small)))
    assert want and spark_rows(catalog.stream_hourly_uri_counts(spark, str(tmp_path))) == want


def test_no_transition_leaves_an_undeclared_start():
    m = Machine.from_transitions(["b", "c"], "a", [(0, "a", "x", "b"), (1, "b", "x", "c")])
    assert list(m.ords) == [(m.states.index("b"), "x")]


def test_an_output_has_one_checkpoint(spark, tmp_path):
    table = str(tmp_path / "table")
    sj.claim_output(spark, table, "first")
    sj.claim_output(spark, table, "first")
    with pytest.raises(ValueError, match="belongs to"):
        sj.claim_output(spark, table, "second")


def test_backfill_leaves_stored_batches(spark, data_dir, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.createDataFrame([("1700000000000m1", {"info": {"event_name": "/x"}})],
                                 f"rowkey string, cells {keyed.CELLS_TYPE}")
    keyed.write_keyed_batch(rows, table, 0)
    log = catalog.request_log(spark, str(data_dir / "sf0.001"))
    jobs.backfill_keyed_table(spark, log, table)
    jobs.backfill_keyed_table(spark, log, table)
    assert keyed.batch_ids(spark, table) == {0, -1, -2}
    with pytest.raises(ValueError, match="already holds"):
        jobs.backfill_keyed_table(spark, log, table, batch_id=0)
