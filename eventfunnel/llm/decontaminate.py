"""Benchmark items leaked into training texts, found by BM25 and verified word by word."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import Memo, texts, written

PUNCTUATION = "\"'`.,;:!?()[]{}<>|*#$%&@_-=+~/\\^«»„“”‘’…¡¿"
K1, B = 1.2, 0.75
SHINGLE = 5
OVERLAP = 0.8        # share of an item's shingles that a leak must hold
PART_OVERLAP = 0.5   # and of those of its question and of its answer alone
# Share of an item's own BM25 score that a passage must reach.  A text that holds four fifths
# of an item's shingles keeps most of its words, and with them about three quarters of its score.
MIN_SCORE = 0.65
BLOCK = 32           # postings under one maximum
# Bytes of benchmark text that one index holds; a larger benchmark is searched index by index.
INDEX_BYTES = 2 << 20


def _word(word: bytes) -> str:
    return word.decode("utf-8", "replace").lower().strip(PUNCTUATION)


def _shingles(words: list) -> set[tuple]:
    k = min(SHINGLE, len(words))
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()


def _question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's last sentence, and of all before it."""
    words = [(w, x) for x in text.encode().split() if (w := _word(x))]
    ends = [i + 1 for i, (_, x) in enumerate(words[:-1]) if x.rstrip(b"\"')]")[-1:] in (b".", b"?", b"!", b":")]
    cut = ends[-1] if ends else len(words)
    plain = [w for w, _ in words]
    return plain[:cut], plain[cut:]


class Index:
    """An inverted index of benchmark items.

    A posting holds the share of its item's own BM25 score that the term gives, so one
    threshold fits short and long items alike.  ``df`` (items by term), ``total`` (items),
    ``mean`` and ``longest`` (words an item) come from all items of the benchmark where the index
    holds only some of them, so that results are the same however the items are divided.
    """

    def __init__(self, items: list[tuple[int, str]], df: dict[str, int] | None = None, total: int | None = None,
                 mean: float | None = None, longest: int = 0):
        parts = [(i, *_question_and_answer(t)) for i, t in items]
        parts = [p for p in parts if p[1] or p[2]]
        self.ids = [p[0] for p in parts]
        terms = [Counter(q + a) for _, q, a in parts]
        lengths = [sum(c.values()) for c in terms]
        df = Counter(df if df is not None else (t for c in terms for t in c))
        total = len(terms) if total is None else total
        mean = sum(lengths) / max(1, len(lengths)) if mean is None else mean
        self.vocabulary = {t: i for i, t in enumerate(df)}
        weight = []
        for c, n in zip(terms, lengths):
            w = {t: math.log(1 + (total - df[t] + 0.5) / (df[t] + 0.5)) * f * (K1 + 1)
                 / (f + K1 * (1 - B + B * n / mean)) for t, f in c.items()}
            whole = sum(w.values())
            weight.append({self.vocabulary[t]: x / whole for t, x in w.items()})
        postings = defaultdict(list)
        for i, w in enumerate(weight):
            for t, x in w.items():
                postings[t].append((i, x))
        self.items = {t: [i for i, _ in p] for t, p in postings.items()}
        self.shares = {t: [x for _, x in p] for t, p in postings.items()}
        self.block_max = {t: [max(x[k:k + BLOCK]) for k in range(0, len(x), BLOCK)] for t, x in self.shares.items()}
        self.term_max = {t: max(x) for t, x in self.block_max.items()}
        self.shingles = [tuple(_shingles([self.vocabulary[w] for w in ws]) for ws in (q + a, q, a))
                         for _, q, a in parts]
        self.longest = max([longest, *lengths])
        self._choose_telling_terms(df)

    def _choose_telling_terms(self, df: Counter) -> None:
        """Split off common terms that give, in every item, at most half of the threshold together.

        An item can then reach the threshold only where the other, telling terms give it the
        other half.  Their postings are kept flat, so a whole text is looked up at once.
        """
        spent, telling = np.zeros(len(self.ids)), []
        for term, _ in df.most_common():
            t = self.vocabulary[term]
            if all(spent[i] + x <= MIN_SCORE / 2 for i, x in zip(self.items[t], self.shares[t])):
                spent[self.items[t]] += self.shares[t]
            else:
                telling.append(t)
        self.count = np.zeros(len(self.vocabulary) + 1, np.int64)
        self.count[telling] = [len(self.items[t]) for t in telling]
        self.first = np.zeros(len(self.vocabulary) + 1, np.int64)
        self.first[telling] = np.cumsum([0, *self.count[telling]])[:-1]
        self.flat_items = np.array([i for t in telling for i in self.items[t]], np.int64)
        self.flat_shares = np.array([x for t in telling for x in self.shares[t]])

    def promising(self, number: np.ndarray, step: int) -> np.ndarray:
        """Of the passages that start every ``step`` words and are twice as long, those that may hold an item."""
        at = np.flatnonzero(self.count[number])
        count = self.count[number[at]]
        hit = np.repeat(self.first[number[at]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        items, shares = self.flat_items[hit], self.flat_shares[hit]
        cell = np.repeat(at // step, count)
        key = np.concatenate([cell * len(self.ids) + items, (cell - 1) * len(self.ids) + items])
        key, which = np.unique(key, return_inverse=True)
        enough = np.bincount(which, np.concatenate([shares, shares]), len(key)) >= MIN_SCORE / 2 - 1e-9
        return np.unique(np.maximum(key[enough], 0) // max(1, len(self.ids)))

    def search(self, terms: set[int]) -> list[tuple[int, float]]:
        """Every item whose score for the passage's terms reaches the threshold, by block-max WAND."""
        lists = [[0, t, self.items[t], self.shares[t], self.block_max[t], self.term_max[t]] for t in terms]
        found, end = [], len(self.ids)
        at = lambda x: x[2][x[0]] if x[0] < len(x[2]) else end
        while True:
            lists = sorted((x for x in lists if x[0] < len(x[2])), key=at)
            total, pivot = 0.0, None
            for k, x in enumerate(lists):
                total += x[5]
                if total >= MIN_SCORE:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = at(lists[pivot])
            while pivot + 1 < len(lists) and at(lists[pivot + 1]) == item:
                pivot += 1
            ahead = lists[:pivot + 1]
            # the blocks that could hold the item: their maxima bound its score more tightly
            bound, skip_to = 0.0, at(lists[pivot + 1]) if pivot + 1 < len(lists) else end
            for x in ahead:
                k = bisect_left(x[2], item, x[0]) // BLOCK
                if k < len(x[4]):
                    bound += x[4][k]
                    last = x[2][min(len(x[2]), (k + 1) * BLOCK) - 1]
                    skip_to = min(skip_to, last + 1)
            if bound >= MIN_SCORE:
                score = 0.0
                for x in ahead:
                    x[0] = bisect_left(x[2], item, x[0])
                    if at(x) == item:
                        score += x[3][x[0]]
                        x[0] += 1
                if score >= MIN_SCORE:
                    found.append((item, score))
            else:
                skip_to = max(skip_to, item + 1)
                for x in ahead:
                    x[0] = bisect_left(x[2], skip_to, x[0])

    def overlap(self, item: int, words: list[int]) -> float | None:
        """The share of the item's shingles among the words, or None if the item is not leaked there."""
        shares = []
        for part in self.shingles[item]:
            sizes = {len(s) for s in part}
            there = {tuple(words[i:i + k]) for k in sizes for i in range(len(words) - k + 1)}
            shares.append(len(part & there) / len(part) if part else 1.0)
        return shares[0] if shares[0] >= OVERLAP and min(shares[1:]) >= PART_OVERLAP else None


def _leaks_in(index: Index, passage_words: int):
    vocabulary, other = index.vocabulary, len(index.vocabulary)
    numbers = Memo(lambda w: vocabulary.get(x, other) if (x := _word(w)) else -1)
    step = max(passage_words // 2, index.longest)

    def leaks(text: bytes) -> list[tuple[int, float, float]]:
        words = text.split()
        number = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        number = number[number >= 0]
        best: dict[int, tuple[float, float]] = {}
        for k in index.promising(number, step).tolist():
            passage = number[k * step:(k + 2) * step].tolist()
            for item, score in index.search(set(passage) - {other}):
                share = index.overlap(item, passage)
                if share is not None:
                    best[item] = max(best.get(item, (0.0, 0.0)), (share, score))
        return [(index.ids[i], score, share) for i, (share, score) in sorted(best.items())]

    return leaks


def _searched(index: Index, passage_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaks = _leaks_in(index, passage_words)
        for b in batches:
            rows = [(d, *leak) for d, t in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist())
                    for leak in leaks(t)]
            cols = list(zip(*rows)) or [()] * 4
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, types)],
                                             names=["doc_id", "item_id", "score", "overlap"])

    return run


def _terms(items: DataFrame) -> DataFrame:
    """A row for each term of each item, and one without a term that holds the item's number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for shard, text in zip(*[c.to_pylist() for c in b.columns]):
                words = [w for x in text.encode().split() if (w := _word(x))]
                rows += [(shard, t, None) for t in set(words)] + [(shard, None, len(words))] * bool(words)
            cols = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.string(), pa.int64()))],
                                             names=["shard", "term", "words"])

    return items.select("shard", "text").mapInArrow(run, "shard long, term string, words long")


def find_leaks(docs: DataFrame, benchmark: DataFrame, passage_words: int = 128, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items that training texts hold: ``doc_id, item_id, score, overlap``.

    Every text is cut into passages that overlap by half and are at least twice as long as
    the longest item, so an item lies whole in one of them.  Each passage is a query against
    a BM25 index of the items; all items above the threshold come back and are verified:
    four fifths of an item's five-word shingles, and half of those of its question and of
    its answer (the last sentence), must stand in the passage.  Case and punctuation around
    words do not matter.

    One row per text row and item.  Null or empty texts and items match nothing; equal items
    are all reported.  Items are searched in indexes of bounded size, one after the other, each
    shipped to the tasks; all share the statistics of the whole benchmark.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"),
                             F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-size // INDEX_BYTES) or 1
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    terms = written(_terms(items), "benchmark-terms")
    total, mean, longest = terms.where("term is null").agg(
        F.count("*"), F.coalesce(F.avg("words"), F.lit(0.0)), F.coalesce(F.max("words"), F.lit(0))).first()
    df = written(terms.where("term is not null").groupBy("term").count(), "benchmark-frequencies")
    data, out = texts(docs, id_col, text_col), None
    for k in range(shards):
        own = terms.where(F.col("shard") == k).select("term").distinct()
        index = Index([tuple(r) for r in items.where(F.col("shard") == k).select("item_id", "text")
                      .orderBy("item_id", "text").toLocalIterator()],
                      {r.term: r["count"] for r in df.join(own, "term").toLocalIterator()}, total, mean, longest)
        found = written(data.mapInArrow(_searched(index, passage_words),
                                        "doc_id long, item_id long, score double, overlap double"), "benchmark-leaks")
        out = found if out is None else out.union(found)
    return out
