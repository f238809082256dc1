"""Message-topic tables and streams: envelopes, keys and decoded request records.

A message has the columns of Spark's Kafka source (``key, value, topic, partition,
offset, timestamp, timestampType``); ``value`` is one bare Avro datum of the request
record.  The same functions serve a batch table of messages and a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.sources.avro import decode_avro

MESSAGE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")
REQUEST_SCHEMA_NAME = "request_record"


def avro_schema_text(schemas: DataFrame, name: str = REQUEST_SCHEMA_NAME) -> str:
    """The Avro schema text registered under ``name``."""
    rows = schemas.where(F.col("schema_name") == name).select("schema_json").collect()
    if not rows:
        raise KeyError(f"no Avro schema named {name!r}")
    return rows[0].schema_json


def message_key_text(key: str = "key") -> Column:
    """The binary message key read as UTF-8 text (null stays null)."""
    return F.col(key).cast("string")


def decode_messages(messages: DataFrame, schema_json: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Messages with ``record`` (the decoded request, null when the payload is invalid)."""
    return decode_avro(messages, schema_json, "value", "record", mode)


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Messages whose payload is not a valid request record, with the payload size."""
    return decoded.where(F.col("record").isNull()).select(
        "topic", "partition", "offset", "timestamp",
        F.when(F.col("value").isNotNull(), F.length("value")).cast("int").alias("payload_size"), "value")


def read_message_stream(spark: SparkSession, source: str, options: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message source as a stream.

    ``source`` is ``"kafka"`` (options are passed through, e.g. brokers and topics) or a
    folder of Parquet files (or a pattern for one) with the message columns, which stands in for a topic
    where no broker is available.
    """
    if source == "kafka":
        return spark.readStream.format("kafka").options(**(options or {})).load()
    r = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load(source)
