"""A training corpus from raw documents, in stages that each write their result.

Every stage takes the session, the documents the stage before kept, and the folder of
tables.  All but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.llm import bpe, decontaminate, quality, secrets, simhash
from eventfunnel.session import scratch_path
from eventfunnel.sources.tables import scan_parquet, table_path


# Rows are told apart by a hash of id and text, so rows without an id, or with the same one,
# are judged each by their own text.
KEY = "_row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Keyed rows that are not among ``dropped``, whose ``doc_id`` holds keys."""
    return docs.join(dropped.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti")


def reject_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    docs = _keyed(docs)
    return _without(docs, quality.quality_verdicts(docs, id_col=KEY).where("not kept")).drop(KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    docs = _keyed(docs)
    groups = simhash.near_duplicate_groups(docs, shingle_words=4, distance=4, id_col=KEY)
    return _without(docs, groups.where("doc_id <> component_id")).dropDuplicates([KEY]).drop(KEY)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    docs = _keyed(docs)
    leaks = decontaminate.find_leaks(docs, scan_parquet(spark, table_path(root, "benchmark")), id_col=KEY)
    return _without(docs, leaks).drop(KEY)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, decoded again to show that they stand for it.

    Returns ``doc_id, n_tokens, ids`` (little-endian unsigned 32-bit integers) and ``decoded_sha256``,
    the hash of the decoded bytes.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written and read back."""
    docs = scan_parquet(spark, table_path(root, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
