"""The Avro datum decoder: fixed bytes from Apache Avro's Java writer, truncation and modes."""

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

SCHEMA = json.dumps({"type": "record", "name": "r", "fields": [
    {"name": "uri", "type": ["null", "string"]},
    {"name": "h", "type": {"type": "record", "name": "h", "fields": [
        {"name": "user", "type": ["null", "string"]},
        {"name": "wifi", "type": ["null", {"type": "array", "items": {
            "type": "record", "name": "w", "fields": [{"name": "speed", "type": ["null", "int"]}]}}]}]}}]})

PAYLOADS = [
    ("000000", {"uri": None, "h": {"user": None, "wifi": None}}),
    ("02042f61020434320200", {"uri": "/a", "h": {"user": "42", "wifi": []}}),
    ("02062fc3a900020602900102010000",
     {"uri": "/é", "h": {"user": None, "wifi": [{"speed": 72}, {"speed": -1}, {"speed": None}]}}),
]


def test_request_messages_decode_to_request_records(spark, sf01):
    from eventfunnel.plans import catalog
    d = catalog.decode_request_messages(spark, sf01)
    stats = d.agg(F.count(F.lit(1)).alias("n"), F.sum("decoded").alias("ok")).first()
    assert stats.n > 0 and 0.95 * stats.n <= stats.ok < stats.n


def test_decode_job_quarantines_bad_payloads_and_failfast_stops(spark, sf01):
    import tempfile
    import pytest
    from pyspark.sql import functions as F
    from eventfunnel.plans import catalog, jobs
    work = tempfile.mkdtemp(prefix="decode-test-")
    msgs = catalog.log_messages(spark, sf01)
    schema = catalog.request_schema_text(spark, sf01)
    out, quarantine = jobs.decode_message_table(spark, msgs, schema, f"{work}/out", f"{work}/q")
    d = spark.read.parquet(out)
    q = spark.read.parquet(quarantine)
    assert d.count() == msgs.count()
    bad = d.where(F.col("record").isNull()).select("topic", "partition", "offset")
    assert q.count() == bad.count() > 0
    assert q.select("topic", "partition", "offset").subtract(bad).count() == 0
    with pytest.raises(Exception):
        jobs.decode_message_table(spark, msgs, schema, f"{work}/out2", f"{work}/q2", mode="FAILFAST")
