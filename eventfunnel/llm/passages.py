"""Passages that texts share byte for byte, found through suffix order, and their removal; passages they share word for word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import texts, written

# Bytes of the strings by which windows are dealt out.
GRAM = 64
# The same for windows of words.
WORD_GRAM = 16
# Texts are cut at this size for hashing; windows over a cut are seen from the piece before it.
PIECE = 1 << 19
# Bytes of segments that are put in suffix order together; a single gram's segments always are.
SORTED_BYTES = 1 << 18
# Differing segments with one gram that are compared in one task.  Where there are more, segments are
# divided so that each holds windows with the gram at nearly, and then at exactly, the same place.
# Suffix order takes some 70 bytes of memory for each byte compared.
GROUP_SEGMENTS = 2_000
NEARLY, EXACTLY = 16, 1
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _gram_hashes(data: np.ndarray, gram: int = GRAM) -> np.ndarray:
    """A hash of the ``gram`` values (a power of two) from each position on, built by doubling."""
    h = (data.astype(np.uint64) + np.uint64(1)) * _A
    size = 1
    while size < gram:
        h = (h[:-size] ^ (h[:-size] >> np.uint64(29))) * _B + h[size:]
        size *= 2
    h ^= h >> np.uint64(32)
    return h * _A


def _segments(data: bytes | np.ndarray, length: int,
              gram: int = GRAM) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``length`` bytes, or hashed words, in a text, in runs that share their smallest gram.

    Returns where each run starts, how many windows it has, the gram's hash and its place.
    Equal windows have equal smallest grams, wherever they stand.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = _gram_hashes(np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data, gram)
    low = np.uint64((1 << 20) - 1)
    key = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if span < width:
        key = np.minimum(key[:span - width], key[width - span:])
    place = (key & low).astype(np.int64)
    start = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
    return start, np.diff(np.concatenate([start, [len(place)]])), grams[place[start]], place[start]


def _nearest_smaller(order: np.ndarray) -> np.ndarray:
    """For each entry, where the nearest smaller one before it stands; -1 if there is none."""
    at = np.arange(-1, len(order) - 1)
    todo = np.arange(len(order))
    while len(todo := todo[(at[todo] >= 0) & (order[at[todo]] > order[todo])]):
        at[todo] = at[at[todo]]
    return at


def matched_windows(data: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of the windows at ``starts`` equal one at an earlier start, and which one at a later.

    Suffixes are ranked by their first ``length`` bytes through prefix doubling.  In suffix
    order, the nearest suffixes on either side that start earlier in the text are the ones
    with the longest previous factor; it reaches ``length`` if one of them has the same rank.
    Later copies follow in the same way from the nearest suffixes that start later.
    """
    b = np.frombuffer(data, np.uint8).astype(np.uint64)
    b = np.concatenate([b, np.zeros(length, np.uint64)])
    packed = b[:-7] << np.uint64(56)
    for k in range(1, 8):
        packed |= b[k:len(b) - 7 + k] << np.uint64(56 - 8 * k)
    rank, size = packed, min(8, length)
    while size < length:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        step = min(size, length - size)
        rank = rank[:-step] << np.uint64(32) | rank[step:]
        size += step
    rank = rank[starts]
    order = np.argsort(rank, kind="stable")
    sorted_rank = rank[order]

    def has_equal(keys: np.ndarray) -> np.ndarray:
        before = _nearest_smaller(keys)
        after = len(keys) - 1 - _nearest_smaller(keys[::-1])[::-1]
        hit = (before >= 0) & (sorted_rank[before] == sorted_rank)
        after = np.where(after < len(keys), after, 0)
        hit |= (keys[after] < keys) & (sorted_rank[after] == sorted_rank)
        out = np.empty(len(keys), bool)
        out[order] = hit
        return out

    return has_equal(order), has_equal(-order)


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _word_hashes(data: bytes) -> np.ndarray:
    import xxhash
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _cut(docs: DataFrame, length: int, of_words: bool = False) -> DataFrame:
    """Runs of windows of every text: which text, first window, number of windows, gram, and a hash of the content."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        digest = xxhash.xxh3_64_intdigest
        for b in batches:
            out = []
            for i, (key, data) in enumerate(zip(b.column(1).to_pylist(), b.column(2).to_pylist())):
                if of_words:
                    data = _word_hashes(data)
                for cut in range(0, max(1, len(data) - length + 1), PIECE):
                    piece = data[cut:cut + PIECE + length - 1]
                    start, count, gram, _ = _segments(piece, length, WORD_GRAM if of_words else GRAM)
                    seg = np.fromiter((digest(piece[s:e]) for s, e in zip(
                        start.tolist(), (start + count + length - 1).tolist())), np.uint64, len(start))
                    out.append((np.full(len(start), i), np.full(len(start), key), start + cut, count,
                                gram.view(np.int64), seg.view(np.int64)))
            row, key, start, count, gram, seg = map(np.concatenate, zip(*out)) if out else [np.zeros(0, np.int64)] * 6
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(row)), *[pa.array(c, pa.int64()) for c in (key, start, count, gram, seg)]],
                names=["doc_id", "text_key", "start", "windows", "gram", "segment"])

    return docs.mapInArrow(run, "doc_id long, text_key long, start long, windows long, gram long, segment long")


def _slices(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` rows (text, start, windows, gram) with the bytes their windows cover."""
    per_text = wanted.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", "gram")).alias("s"))
    both = docs.join(per_text, docs.text_key.eqNullSafe(per_text.text_key) & docs.doc_id.eqNullSafe(per_text.doc_id))
    return both.select(docs.doc_id, docs.text_key, "data", F.explode("s").alias("s")).select(
        "doc_id", "text_key", "s.start", "s.windows", "s.gram",
        F.substring("data", (F.col("s.start") + 1).cast("int"), (F.col("s.windows") + length - 1).cast("int"))
        .alias("data")).distinct()


def _matches(slices: DataFrame, length: int) -> DataFrame:
    """Spans of the segments that hold windows found in other segments of their gram."""
    names = ["doc_id", "text_key", "start", "end", "later"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compare(rows: list[tuple]) -> pa.RecordBatch:
            # in the order of the documents, so that earlier bytes are earlier copies
            rows.sort(key=lambda r: (r[0] is not None, r[0], r[1], r[2]) if r[0] is not None else (False, 0, *r[1:3]))
            ends = np.cumsum([len(r[5]) for r in rows])
            begins = np.concatenate([[0], ends[:-1]])
            starts = np.concatenate([np.arange(a, a + r[3]) for a, r in zip(begins.tolist(), rows)])
            earlier, later = matched_windows(b"".join([r[5] for r in rows]), starts, length)
            out, at = [], 0
            for r in rows:
                e, o = earlier[at:at + r[3]], later[at:at + r[3]]
                at += r[3]
                for flags, is_later in ((e, True), (o & ~e, False)):
                    for a, z in zip(*map(np.ndarray.tolist, _runs(flags))):
                        out.append((r[0], r[1], r[2] + a, r[2] + z + length - 1, is_later))
            cols = list(zip(*out)) or [()] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, [pa.int64()] * 4 + [pa.bool_()])], names=names)

        held, size, gram = [], 0, None
        for b in batches:
            for r in zip(*[c.to_pylist() for c in b.columns]):
                if r[4] != gram and size >= SORTED_BYTES:
                    yield compare(held)
                    held, size = [], 0
                gram = r[4]
                held.append(r)
                size += len(r[5])
        if held:
            yield compare(held)

    return (slices.select("doc_id", "text_key", "start", "windows", "gram", "data").repartition("gram")
            .sortWithinPartitions("gram").mapInArrow(run, "doc_id long, text_key long, start long, end long, later boolean"))


def _divided(slices: DataFrame, length: int, span: int) -> DataFrame:
    """The segments cut into shorter ones, whose windows hold the gram at ``span`` neighbouring places.

    All windows of such a segment share ``length - span + 1`` bytes around the gram, and a
    hash of those takes the place of the gram's.  Equal windows still get equal hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        digest = xxhash.xxh3_64_intdigest
        for b in batches:
            out = []
            for doc, key, start, windows, data in zip(*[b.column(i).to_pylist() for i in range(5)]):
                place = int(_segments(data, length)[3][0])
                for block in range((place - windows + 1) // span, place // span + 1):
                    last = place - block * span
                    first = last - span + 1
                    shared = digest(data[last:first + length], block)
                    first, last = max(first, 0), min(last, windows - 1)
                    out.append((doc, key, start + first, last - first + 1, shared,
                                digest(data[first:last + length])))
            cols = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays(
                [*[pa.array(c, pa.int64()) for c in cols[:4]],
                 *[pa.array(np.array(c, np.uint64).view(np.int64)) for c in cols[4:]]],
                names=["doc_id", "text_key", "start", "windows", "gram", "segment"])

    return slices.select("doc_id", "text_key", "start", "windows", "data").mapInArrow(
        run, "doc_id long, text_key long, start long, windows long, gram long, segment long")


def _settled(cut: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the segments that equal another one, and all kinds of segments: ``gram, segment, n, first``."""
    cut = written(cut, "passage-windows")
    shared = written(cut.groupBy("gram").count().where("count > 1").select("gram"), "passage-grams")
    runs = written(cut.join(shared, "gram"), "passage-runs")
    kinds = written(runs.groupBy("gram", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("first")),
        "passage-kinds")
    return runs.join(kinds.where("n > 1"), ["gram", "segment"]).select(
        "doc_id", "text_key", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"),
        (~F.struct("doc_id", "text_key", "start", "windows").eqNullSafe(F.col("first"))).alias("later")), kinds


def repeated_passages(docs: DataFrame, length: int = 400, group_segments: int = GROUP_SEGMENTS) -> DataFrame:
    """Spans of bytes covered by a string of ``length`` bytes that also starts elsewhere.

    ``docs`` has ``doc_id``, ``text_key`` and ``data`` (binary).  Returns those two keys,
    ``start``, ``end`` (exclusive) and ``later``: whether an equal string starts earlier, in
    the order of ids and places.  Spans may touch and overlap.

    Windows travel in runs that share their smallest gram, one row for about 170 of them.
    Runs whose gram stands nowhere else are dropped, and equal runs are settled by their
    hashes.  Only runs that differ but share a gram, mostly at the ends of copied passages,
    are fetched as bytes and compared in suffix order, at most ``group_segments`` of one gram
    together.  A more frequent gram has its runs divided and settled anew, in the end window
    by window, so no task ever holds all runs of a passage that very many texts share.
    """
    cut, out = _cut(docs, length), None
    for span in (NEARLY, EXACTLY, None):
        copies, kinds = _settled(cut, length)
        out = copies if out is None else out.unionByName(copies)
        if span is None:  # single windows: equal or not, nothing is left to compare
            return out
        mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
        wanted = lambda grams: _slices(docs, kinds.join(grams.select("gram"), "gram").select("first.*", "gram"), length)
        out = out.unionByName(_matches(wanted(mixed.where(F.col("kinds") <= group_segments)), length))
        crowded = mixed.where(F.col("kinds") > group_segments)
        if crowded.isEmpty():
            return out
        cut = _divided(wanted(crowded), length, span)


def _word_windows(docs: DataFrame, runs: DataFrame, words: int) -> DataFrame:
    """A hash of every single window in ``runs`` (text, start, windows, many)."""
    per_text = runs.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "windows", "many")).alias("runs"))
    both = docs.join(per_text, docs.text_key.eqNullSafe(per_text.text_key) & docs.doc_id.eqNullSafe(per_text.doc_id))
    half = 1 << words.bit_length() - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, (data, found) in enumerate(zip(b.column(2), b.column(3))):
                grams, found = _gram_hashes(_word_hashes(data.as_py()), half), found.as_py()
                n = [r["windows"] for r in found]
                start = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in found])
                left, right = grams[start], grams[start + words - half]
                row = pa.array(np.full(len(start), i))
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(row), b.column(1).take(row), pa.array(start, pa.int64()),
                     pa.array(((left ^ (left >> np.uint64(29))) * _B + right).view(np.int64)),
                     pa.array(np.repeat([r["many"] for r in found], n))],
                    names=["doc_id", "text_key", "start", "window", "many"])

    return both.select(docs.doc_id, docs.text_key, "data", "runs").mapInArrow(
        run, "doc_id long, text_key long, start long, window long, many boolean")


def shared_words(docs: DataFrame, words: int) -> DataFrame:
    """How many words of a text stand in passages of ``words`` or more words that another text has too.

    ``docs`` is as for :func:`repeated_passages`; texts without such a passage are left out.
    Words are split at ASCII white space and compared as they are, by 64-bit hashes.  Again
    windows travel in runs that share their smallest gram: runs that another text has whole are
    settled at once, and only the others whose gram stands in another text are compared window
    by window.
    """
    text = F.xxhash64("doc_id", "text_key")
    several = F.min(text) != F.max(text)
    cut = written(_cut(docs, words, of_words=True), "word-windows")
    # keys are written before they are joined, so that the rows of a very frequent one can be split among tasks
    shared = written(cut.groupBy("gram").agg(several.alias("several")).where("several").select("gram"), "word-grams")
    runs = written(cut.join(shared, "gram"), "word-runs")
    kinds = written(runs.groupBy("gram", "segment").agg(
        several.alias("many"), F.min(F.struct("doc_id", "text_key", "start", "windows")).alias("first")), "word-kinds")
    copies = runs.join(kinds.where("many"), ["gram", "segment"])
    mixed = written(kinds.where("not many").select("gram").distinct(), "word-mixed-grams")
    single = runs.join(kinds.where("not many"), ["gram", "segment"]).select("doc_id", "text_key", "start", "windows", "many")
    of_many = kinds.where("many").join(mixed, "gram").select("first.*", "many")
    windows = written(_word_windows(docs, single.unionByName(of_many), words), "word-single-windows")
    again = written(windows.groupBy("window").agg((several | F.max("many")).alias("again")).where("again").select("window"),
                    "word-shared-windows")
    spans = copies.select("doc_id", "text_key", "start", (F.col("start") + F.col("windows") + words - 1).alias("end"))
    spans = spans.unionByName(windows.where("not many").join(again, "window").select(
        "doc_id", "text_key", "start", (F.col("start") + words).alias("end")))
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("at"))
    covered = F.aggregate(F.sort_array("spans"), nothing, lambda a, s: F.struct(
        (a.n + F.greatest(s.end - F.greatest(s.start, a["at"]), F.lit(0))).alias("n"),
        F.greatest(s.end, a["at"]).alias("at")), lambda a: a.n)
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")).select(
        "doc_id", "text_key", covered.alias("shared_words"))


def remove_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True, id_col: str = "doc_id",
                   text_col: str = "text", group_segments: int = GROUP_SEGMENTS, words: int | None = None) -> DataFrame:
    """Cut repeated passages out of every text, treated as UTF-8 bytes.

    With ``keep_first`` the first copy of a passage stays, in the order of ids and places;
    otherwise every copy goes.  What counts as repeated is judged on the input.  Returns one
    row per input row: ``doc_id, n_bytes``, ``removed`` (an array of maximal spans, ``start``
    and ``end``) and ``kept``, the bytes left, which may end within a character.  A null text
    is empty.  Rows that repeat an id are texts of their own.  Other columns are not read.

    Passages of many short words can be shorter than ``length``, and stay.  With ``words``, a
    column ``shared_words`` counts the words of each text in passages of at least so many words
    that another text has too, removed or not.
    """
    data = texts(docs, id_col, text_col).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.encode("text", "utf-8").alias("data"))
    spans = repeated_passages(data, length, group_segments)
    if keep_first:
        spans = spans.where("later")
    spans = written(spans.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "passage-spans")
    if words:
        spans = spans.unionByName(shared_words(data, words), allowMissingColumns=True).groupBy("doc_id", "text_key").agg(
            F.first("spans", ignorenulls=True).alias("spans"), F.max("shared_words").alias("shared_words"))
    else:
        spans = spans.withColumn("shared_words", F.lit(None).cast("long"))
    both = data.join(spans, data.text_key.eqNullSafe(spans.text_key) & data.doc_id.eqNullSafe(spans.doc_id), "left")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            removed, kept = [], []
            for text, found in zip(b.column(1).to_pylist(), b.column(2).to_pylist()):
                merged, rest, at = [], [], 0
                for s in found or ():
                    if merged and s["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                    else:
                        merged.append(dict(s))
                for s in merged:
                    rest.append(text[at:s["start"]])
                    at = s["end"]
                removed.append(merged)
                kept.append(b"".join([*rest, text[at:]]))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(t.as_buffer()) for t in b.column(1)], pa.int64()),
                 pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary()), b.column(3)],
                names=["doc_id", "n_bytes", "removed", "kept", "shared_words"])

    out = both.select(data.doc_id, "data", "spans", F.coalesce("shared_words", F.lit(0)).alias("shared_words")).mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary, shared_words long")
    return out if words else out.drop("shared_words")
