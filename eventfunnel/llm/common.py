"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from eventfunnel.session import scratch_path

# Entries a task keeps in one look-up cache before it starts afresh.
CACHE_ENTRIES = 1_000_000


class Memo(dict):
    """A dict that computes missing values and forgets everything once it is full."""

    def __init__(self, compute: Callable, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.entries = compute, entries

    def __missing__(self, key):
        if len(self) >= self.entries:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def sliced(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds the results of few texts at a time."""
    for b in batches:
        for at in range(0, b.num_rows, rows):
            yield b.slice(at, rows)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text of each row, as ``doc_id`` and ``text``; a null text becomes empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def map_texts(docs: DataFrame, start: Callable[[], Callable[[bytes], tuple]], schema: str) -> DataFrame:
    """One output row per document: ``doc_id`` and what the function made by ``start()`` returns for its UTF-8 text.

    ``start`` runs once per task, so caches it creates live as long as the task.
    """
    full = f"doc_id long, {schema}"
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], full).schema)
    types = [f.type for f in arrow][1:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = start()
        for b in batches:
            rows = [fn(t) for t in b.column(1).cast(pa.binary()).to_pylist()]
            cols = list(zip(*rows)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, cols, types)], schema=arrow)

    return docs.mapInArrow(run, full)
