"""The text operators applied to a folder of tables.

Each function takes a session and the folder of ``<table>.parquet`` files (``documents``,
``pages``, ``labels``, ``benchmark``), runs one operator over the whole table and returns
its results as short columns: counts, hashes and ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.llm import bpe, decontaminate, licenses, passages, quality, secrets, simhash, surrogates, token_store, toxicity, warc
from eventfunnel.session import scratch_path
from eventfunnel.sources.tables import scan_parquet, table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document, whether it fails the fixed limits, and whether all rules keep it."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = quality.quality_verdicts(_table(spark, root, "documents"), measures=names)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return out.select("doc_id", *names, failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"),
                      "rejected_by")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a model that never saw the fifth of labels marked held out."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of those in plain text, a digest of their places, and all spans."""
    found = secrets.scan_secrets(_table(spark, root, "documents"))
    plain = F.filter("secrets", lambda s: s.depth == 0)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *[F.size(F.filter(plain, lambda s: s.kind == k)).cast("long").alias(f"n_{k}")
                                    for k in secrets.KINDS],
                        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def private_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, under the key in SURROGATE_KEY or else one drawn for this run."""
    key = os.environ.get("SURROGATE_KEY", "").encode() or os.urandom(32)
    return surrogates.replace_personal_data(_table(spark, root, "documents"), key)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to web archives and report the records read back from them."""
    path = scratch_path(spark, "web-archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    page = lambda c: F.regexp_extract(c, warc.PAGE_ID + r"(-?\d+)", 1).try_cast("long")
    digest = F.when(F.col("record_type") == "response", warc.payload_digest(F.col("payload"))).otherwise(
        F.substring_index("payload_digest", ":", -1))
    return warc.read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with a byte-level BPE vocabulary and decode it again."""
    ranks = bpe.read_ranks(_tokenizer("byte_bpe_multi_50k.tiktoken"))
    out = bpe.decode_ids(bpe.encode_texts(_table(spark, root, "documents"), ranks), ranks)
    return out.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as one array of token ids and report each document's place in it, read back."""
    path = scratch_path(spark, "token-store")
    with open(_tokenizer("word_bpe_49k.json"), encoding="utf-8") as f:
        token_store.write_store(_table(spark, root, "documents"), path, f.read(), end_id=1)
    return token_store.read_store(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document all bytes of passages that stand more than once in the corpus.

    ``text`` is what remains; a character that a cut divides shows as a replacement mark there.
    ``n_shared_words`` counts the words in passages of over 50 words that another document has
    too, also where these are too short in bytes to be removed.
    """
    out = passages.remove_repeats(_table(spark, root, "documents"), keep_first=False, words=51)
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return out.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"),
                      F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
                      F.col("shared_words").alias("n_shared_words"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document by SimHash."""
    out = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes: places of the fixed phrases, all labels and the best coverage."""
    found = licenses.find_licenses(_table(spark, root, "documents"))
    starts = F.transform("phrases", lambda p: p.start)
    label = lambda c: F.transform(c, lambda p: p.label)
    listed = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    covered = F.concat(F.transform("phrases", lambda p: F.lit(1.0)), F.transform("notices", lambda p: p.coverage))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        listed(label("phrases")).alias("base_labels"),
                        listed(F.concat(label("phrases"), label("notices"))).alias("labels"),
                        F.coalesce(F.array_max(covered), F.lit(0.0)).alias("score"))
