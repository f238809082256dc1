"""Byte-level BPE: texts to token ids and back."""

from __future__ import annotations

import base64
import heapq
import json
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventfunnel.llm.common import Memo, sliced, texts

# White space as Unicode defines it; Python's own \s holds four more control characters.
_WS = r"\t-\r \x85\xa0  -     　"
# Where a text is split before merging; no merge crosses these borders.
PIECES = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WS}\p{{L}}\p{{N}}]+"
          rf"|[{_WS}]+(?![^{_WS}])|[{_WS}]+")
# Words encoded ahead of the texts, the most frequent ones.
VOCABULARY_WORDS = 20_000
# ASCII symbols, without the apostrophe, which starts pieces of its own.
SYMBOLS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
NO_RANK = (1 << 31) - 1
BUCKETS = 4096
LONG_PIECE = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base64 and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def _rank_of(ranks: dict[bytes, int]):
    """A column function from a token in hexadecimal to its rank.

    The rank map is one literal.  Spark looks a key up in a map from front to back, so the map
    is cut into buckets of a dozen entries by the key's CRC.
    """
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        key = token.hex()
        buckets[zlib.crc32(key.encode()) % BUCKETS][key] = rank
    table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")
    return lambda key: F.coalesce(F.get(table, (F.crc32(key) % BUCKETS).cast("int"))[key], F.lit(NO_RANK))


def merged(word: Column, ranks: dict[bytes, int]) -> Column:
    """The token ids of a column of pieces, by folding ranked merges over each piece's bytes.

    Every step joins the neighbours whose union has the lowest rank, the first ones on a tie,
    until no union is a token.
    """
    rank = _rank_of(ranks)
    code = F.lower(F.hex(F.encode(word, "utf-8")))
    size = F.octet_length(word)
    parts = F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(code, 2 * i - 1, F.lit(2)))

    def step(p: Column, _: Column) -> Column:
        best = F.array_min(F.transform(F.sequence(F.lit(1), F.size(p) - 1), lambda i: F.struct(
            rank(F.concat(F.get(p, i - 1), F.get(p, i))).alias("rank"), i.alias("i"))))
        joined = F.transform(F.array(best), lambda b: F.when(b.rank == NO_RANK, p).otherwise(F.concat(
            F.slice(p, F.lit(1), b.i - 1), F.array(F.concat(F.get(p, b.i - 1), F.get(p, b.i))),
            F.slice(p, b.i + 2, F.size(p)))))
        return F.when(F.size(p) < 2, p).otherwise(F.get(joined, F.lit(0)))

    folded = F.aggregate(F.sequence(F.lit(1), size), parts, step)
    return F.transform(folded, rank)


def vocabulary(docs: DataFrame, ranks: dict[bytes, int], words: int = VOCABULARY_WORDS) -> dict[str, list[int]]:
    """The most frequent words of all texts that are letters after a space, with their token ids."""
    counted = (docs.select(F.explode(F.split("text", " ")).alias("word"))
               .where("octet_length(word) between 1 and 64").groupBy("word").count()
               .where(F.col("word").rlike(r"^\p{L}+$")).orderBy(F.desc("count"), "word").limit(words))
    spaced = counted.select(F.concat(F.lit(" "), "word").alias("word")).repartition("word")
    return {r.word: r.ids for r in spaced.select("word", merged(F.col("word"), ranks).alias("ids")).collect()}


def _merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece by ranked merges."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    rank = ranks.get
    cut = list(range(len(piece) + 1))  # where parts start, and the end
    joins = [rank(piece[i:i + 2], NO_RANK) for i in range(len(piece) - 1)]  # of each part with the next
    while joins and (least := min(joins)) != NO_RANK:
        i = joins.index(least)
        del cut[i + 1], joins[i]
        if i < len(joins):
            joins[i] = rank(piece[cut[i]:cut[i + 2]], NO_RANK)
        if i:
            joins[i - 1] = rank(piece[cut[i - 1]:cut[i + 1]], NO_RANK)
    return [ranks[piece[a:b]] for a, b in zip(cut, cut[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges with a heap of candidate pairs, so that time stays near linear in the length."""
    n = len(piece)
    end = list(range(1, n + 1))       # where the part that starts here ends; 0 once it is merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        if not end[i] or end[i] >= n or end[end[i]] != stop:
            continue  # one of the two parts has changed since
        j = end[i]
        end[i], end[j] = stop, 0
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if i and (r := ranks.get(piece[before[i]:stop])) is not None:
            heapq.heappush(heap, (r, before[i], stop))
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i:end[i]]])
        i = end[i]
    return out


def encoder(ranks: dict[bytes, int], known: dict[str, list[int]]):
    """A function from a text to its token ids as little-endian 32-bit integers."""
    import regex
    split = regex.compile(PIECES).findall
    runs = re.compile(r"\s\s").search
    pack = lambda ids: struct.pack(f"<{len(ids)}I", *ids)
    ready = {w: pack(ids) for w, ids in known.items()}
    piece = Memo(lambda p: ready.get(p) or pack(_merge(p.encode(), ranks)))
    whole = lambda text: b"".join([piece[p] for p in split(text)])

    def spaced(word: str) -> bytes:
        letters = word.rstrip(SYMBOLS)
        if letters.isalpha():  # two pieces at most
            return piece[" " + letters] + (piece[word[len(letters):]] if len(letters) < len(word) else b"")
        return whole(" " + word)

    after_space = Memo(spaced)
    newline = piece["\n"]

    def encode(text: str) -> bytes:
        if runs(text):
            return whole(text)
        # White space that stands alone always starts a piece: a space opens the next word and
        # a line break is a piece of its own, so words between them are encoded once and looked up.
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out.append(whole(first) + b"".join(map(after_space.__getitem__, rest)))
        return newline.join(out)

    return encode


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], vocabulary_words: int = VOCABULARY_WORDS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its token ids as little-endian unsigned 32-bit integers.

    Spark counts the words of all texts and encodes the most frequent ones by a fold over
    their bytes; tasks start from that vocabulary and merge the words outside it when they
    meet them, so every text is encoded in full.  A null or empty text has no ids.  Strings
    that name special tokens are ordinary text.  Other columns are not read.
    """
    data = texts(docs, id_col, text_col)
    known = vocabulary(data, ranks, vocabulary_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks, known)
        for b in sliced(batches):
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([encode(t) for t in b.column(1).to_pylist()], pa.binary())],
                names=["doc_id", "ids"])

    return data.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded`` added: the bytes its ``ids`` stand for, joined token by token; null for null."""
    names = [c for c in encoded.columns if c != "decoded"]
    at = names.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: t for t, rank in ranks.items()}
        for b in sliced(batches):
            out = [None if ids is None else b"".join(map(token.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                   for ids in b.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(out, pa.binary())], names=[*names, "decoded"])

    data = encoded.select(*names)
    return data.mapInArrow(run, T.StructType([*data.schema.fields, T.StructField("decoded", T.BinaryType())]))
