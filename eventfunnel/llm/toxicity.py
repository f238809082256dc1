"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import Memo, map_texts, texts

# Labelled texts a model is fitted on at most, taken by a hash of their ids.
TRAIN_ROWS = 20_000
BITS = 22
PUNCTUATION = "\"'`.,;:!?()[]{}<>|*#$%&@_-=+~/\\^«»„“”‘’…¡¿"
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _word_code(word: bytes) -> int:
    """A hash of the word without its case and the punctuation around it."""
    import xxhash
    return xxhash.xxh64_intdigest(word.decode("utf-8", "replace").lower().strip(PUNCTUATION))


def featurizer(bits: int = BITS):
    """A function from a UTF-8 text to the hashed features in it, repeats included.

    Features are words, pairs of neighbours, and pairs with one word between them.
    Feature 0 is in every text.
    """
    codes, shift = Memo(_word_code), np.uint64(64 - bits)

    def features(text: bytes) -> np.ndarray:
        words = text.split()
        word = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
        grams = [word * _MIX[0]]
        for gap, mix in ((1, _MIX[1]), (2, _MIX[2])):
            if len(word) > gap:
                grams.append((word[:-gap] * mix + word[gap:]) * _MIX[0])
        return np.concatenate([np.zeros(1, np.int64), *[(g >> shift).astype(np.int64) for g in grams]])

    return features


@dataclass(frozen=True)
class Model:
    """The non-zero weights; everything else about a text does not count."""

    index: np.ndarray
    weight: np.ndarray
    bits: int = BITS


def _train(rows: list[tuple[np.ndarray, int]], bits: int, epochs: int, alpha: float, beta: float,
           l1: float, l2: float, toxic_weight: float) -> tuple[np.ndarray, np.ndarray]:
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)

    def weights(i):
        zi = z[i]
        return np.where(np.abs(zi) <= l1, 0.0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[i])) / alpha + l2))

    for _ in range(epochs):
        for i, label in rows:
            w = weights(i)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (toxic_weight if label else 1)
            step = np.sqrt(n[i] + g * g) - np.sqrt(n[i])
            z[i] += g - step / alpha * w
            n[i] += g * g
    index = np.flatnonzero(np.abs(z) > l1)
    return index, weights(index)


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", train_rows: int = TRAIN_ROWS, bits: int = BITS,
        epochs: int = 5, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.1,
        toxic_weight: float = 3.0) -> Model:
    """Fit a model on at most ``train_rows`` labelled texts.

    ``labels`` has ``doc_id`` and a 0/1 column; null labels and ids are ignored, and so are
    labels without a text.  The chosen ids are few by construction, so they are broadcast and
    no text is shuffled but theirs.  Updates are sequential: one task makes them, on the
    hashed features of those texts.  What returns to the driver are the weights that L1 left,
    at most one per bucket.  Toxic texts are rare, so each counts ``toxic_weight`` times.  Without any labelled text every score is one half.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows))
    sample = texts(docs).join(F.broadcast(chosen), "doc_id")

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = featurizer(bits)
        for b in batches:
            out = [np.unique(features(t)).astype(np.int32) for t in b.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array(out, pa.list_(pa.int32()))],
                                             names=["doc_id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(f.values.to_numpy(), y) for b in batches for f, y in zip(b.column(2), b.column(1).to_pylist())]
        index, weight = _train(rows, bits, epochs, alpha, beta, l1, l2, toxic_weight)
        yield pa.RecordBatch.from_arrays([pa.array(index), pa.array(weight)], names=["index", "weight"])

    rows = (sample.mapInArrow(features_of, "doc_id long, label int, features array<int>")
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"))
            .mapInArrow(train, "index long, weight double").toPandas())
    return Model(rows["index"].to_numpy(np.int64), rows["weight"].to_numpy(np.float64), bits)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the model's chance from 0 to 1 that a text is toxic, for every row.

    A null or empty text gets the score of a text without words.  Other columns are not read.
    """
    def start():
        features = featurizer(model.bits)
        weight = np.zeros(1 << model.bits, np.float32)
        weight[model.index] = model.weight

        def scored(text: bytes) -> tuple[float]:
            found = features(text)
            found = np.unique(found[weight[found] != 0])
            return (float(1 / (1 + np.exp(-np.clip(weight[found].sum(dtype=np.float64), -35, 35)))),)

        return scored

    return map_texts(texts(docs, id_col, text_col), start, "score double")
