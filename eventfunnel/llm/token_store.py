"""Token ids of a corpus as one long array in files, with Elias-Fano document boundaries."""

from __future__ import annotations

import re
import struct
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfunnel.llm.common import Memo, texts

# Ids kept in one row of the files; a longer document has a row of its own.
CHUNK_IDS = 1 << 20
SELECT_STEP = 256


class EliasFano:
    """A non-decreasing sequence of integers in about two bits more than its low bits per entry.

    Low bits are stored as they are.  High bits are stored in unary: entry ``i`` sets bit
    ``high + i``, so the ``i``-th set bit gives them back.
    """

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        self._samples: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        v, n = np.asarray(values, np.int64), len(values)
        if not n:
            return cls(0, 0, b"", b"")
        width = max(0, (int(v[-1]) // n).bit_length() - 1)
        low = (v[:, None] >> np.arange(width)) & 1
        at = (v >> width) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1, np.uint8)
        high[at] = 1
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        out = (ones - np.arange(self.count)) << self.low_bits
        if self.low_bits:
            bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.low_bits,
                                 bitorder="little").reshape(self.count, self.low_bits)
            out += bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return out

    def select(self, i: int) -> int:
        """Entry ``i`` alone: a sampled count of set bits leads to the few bytes that hold it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        high = np.frombuffer(self.high, np.uint8)
        if self._samples is None:
            ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
            self._samples = np.concatenate([[0], ones[SELECT_STEP - 1::SELECT_STEP]])
        block = int(np.searchsorted(self._samples, i, "right")) - 1
        bits = np.unpackbits(high[block * SELECT_STEP:(block + 1) * SELECT_STEP], bitorder="little")
        at = block * SELECT_STEP * 8 + int(np.flatnonzero(bits)[i - int(self._samples[block])])
        bit = i * self.low_bits
        near = int.from_bytes(self.low[bit >> 3:(bit + self.low_bits + 7) >> 3], "little")
        return (at - i) << self.low_bits | near >> (bit & 7) & (1 << self.low_bits) - 1


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


def word_encoder(tokenizer_json: str, dtype: str):
    """A function from a UTF-8 text to its ids, equal to the tokenizer's own but encoding each word once.

    For tokenizers that compose characters, lower-case, drop white space, and split letters
    from symbols before they merge.  Words of letters with symbols around them go to the
    merge model part by part; anything else goes through the whole tokenizer.
    """
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenize, letters = tokenizer.model.tokenize, _byte_letters()
    code = {"<u2": "H", "<u4": "I"}[dtype]
    pack = lambda ids: struct.pack(f"<{len(ids)}{code}", *ids)
    through = lambda text: pack(tokenizer.encode(text, add_special_tokens=False).ids)
    symbols = r"[!-&(-/:-@\[-`{-~]*"  # of ASCII, without the apostrophe, which starts endings of its own
    simple = re.compile(rf"({symbols})([^\W\d_]*)({symbols})").fullmatch
    marks = re.compile("[̀-ͯ]").search

    def part(text: str) -> bytes:
        if not text:
            return b""
        lower = "".join([c.lower() for c in text])
        if not text.isascii() and not (text.isalpha() and lower.isalpha() and unicodedata.is_normalized("NFC", text)):
            return through(text)
        return pack([t.id for t in tokenize("".join([letters[b] for b in lower.encode()]))])

    parts = Memo(part)

    def word(data: bytes) -> bytes:
        text = data.decode()
        if text.isalpha():
            return parts[text.lower() if text.isascii() else text]
        m = simple(text)
        if not m:
            return through(text)
        a, b, c = m.groups()
        return parts[a] + parts[b.lower() if b.isascii() else b] + parts[c]

    words = Memo(word)

    def encode(text: bytes) -> bytes:
        if not text.isascii() and marks(text.decode()):
            return through(text.decode())
        return b"".join(map(words.__getitem__, text.split()))

    return encode


def write_store(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                text_col: str = "text") -> None:
    """Encode every text, end each with ``end_id``, and write the ids in ascending order of document id.

    Texts are dealt out by ranges of ids before they are encoded, so each task writes one
    stretch of the corpus.  A row of the Parquet files holds up to ``CHUNK_IDS`` ids of whole
    documents: ``part`` and ``seq`` (its place in the order), ``before`` (the part's ids before it), ``ids`` (16 bits each where the
    vocabulary allows, else 32), and the document ids and the ends of the documents as
    Elias-Fano sequences.  Null and empty texts are documents of one id, the end.  Rows
    without a document id come first, marked by ``nulls``.
    """
    from tokenizers import Tokenizer
    top = max(end_id, Tokenizer.from_str(tokenizer_json).get_vocab_size(True) - 1)
    dtype = "<u2" if top < 1 << 16 else "<u4"
    end, width = np.array([end_id], dtype).tobytes(), int(dtype[-1])
    seq = pa.struct([("low_bits", pa.int32()), ("low", pa.binary()), ("high", pa.binary())])
    arrow = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("n_docs", pa.int32()), ("nulls", pa.int32()),
                       ("first_id", pa.int64()), ("before", pa.int64()), ("n_ids", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()),
                       ("doc_ids", seq), ("ends", seq)])
    fields = lambda e: {"low_bits": e.low_bits, "low": e.low, "high": e.high}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, count = word_encoder(tokenizer_json, dtype), TaskContext.get().partitionId(), 0
        before = 0

        def chunk(ids: list, data: list) -> pa.RecordBatch:
            known = np.array([i for i in ids if i is not None], np.int64)
            first = int(known[0]) if len(known) else 0
            ends = np.cumsum([len(d) // width for d in data])
            row = {"part": part, "seq": count, "n_docs": len(ids), "nulls": len(ids) - len(known), "first_id": first,
                   "before": before, "n_ids": int(ends[-1]), "width": width, "ids": b"".join(data),
                   "doc_ids": fields(EliasFano.of(known - first)), "ends": fields(EliasFano.of(ends))}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        ids, data, held = [], [], 0
        for b in batches:
            for i, t in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()):
                new = encode(t) + end
                if ids and held + len(new) > CHUNK_IDS * width:
                    yield chunk(ids, data)
                    before += held // width
                    ids, data, held, count = [], [], 0, count + 1
                ids.append(i)
                data.append(new)
                held += len(new)
        if ids:
            yield chunk(ids, data)

    ef = "struct<low_bits:int,low:binary,high:binary>"
    (texts(docs, id_col, text_col).repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first())
     .mapInArrow(run, "part int, seq int, n_docs int, nulls int, first_id long, before long, n_ids long, width int, ids binary, "
                      f"doc_ids {ef}, ends {ef}").write.parquet(path))


def read_store(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start`` (the ids before it), and ``ids`` as 32-bit integers.

    With ``doc_ids`` only those documents, found by binary search in each row of the files.  Offsets
    are selected one by one from their compressed form, so a look-up unpacks no table of boundaries.

    Only one total for each written part, of which there are as many as tasks wrote, is added up on the driver.
    """
    rows = spark.read.parquet(path)
    part = {r.part: r.n for r in rows.groupBy("part").agg(F.sum("n_ids").alias("n")).collect()}
    base, before = {}, 0
    for p in sorted(part):
        base[p], before = before, before + part[p]
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    if wanted is not None:
        rows = rows.where(F.col("first_id") <= (wanted[-1] if wanted else None))

    def places(known: EliasFano, first: int) -> Iterator[int]:
        """Where the wanted documents stand among those of a row that have an id."""
        if not known.count:
            return
        last = first + known.select(known.count - 1)
        for i in wanted[bisect_left(wanted, first):bisect_right(wanted, last)]:
            at = bisect_left(range(known.count), i - first, key=known.select)
            while at < known.count and known.select(at) == i - first:
                yield at
                at += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                ends, nulls, first = EliasFano(r["n_docs"], **r["ends"]), r["nulls"], r["first_id"]
                known = EliasFano(r["n_docs"] - nulls, **r["doc_ids"])
                if wanted is None:
                    at, names = range(r["n_docs"]), [None] * nulls + (known.values() + first).tolist()
                else:
                    found = list(places(known, first))
                    at, names = [nulls + i for i in found], [first + known.select(i) for i in found]
                ids, offset = np.frombuffer(r["ids"], f"<u{r['width']}"), base[r["part"]] + r["before"]
                spans, end = [], 0
                for i in at:
                    start = end if wanted is None else ends.select(i - 1) if i else 0
                    end = ends.select(i)
                    spans.append((start, end))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([offset + s for s, _ in spans], pa.int64()),
                     pa.array([ids[s:e].astype("<u4").tobytes() for s, e in spans], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return rows.mapInArrow(run, "doc_id long, start long, ids binary")
