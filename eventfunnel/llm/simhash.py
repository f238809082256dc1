"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.llm.common import map_texts, texts, written
from eventfunnel.llm.components import components

SEED = 42
# Distinct fingerprints that may share a bucket by chance before wider bucket keys are used.
CHANCE_PER_BUCKET = 4
# Distinct fingerprints of one bucket that are compared with each other in one task.
BUCKET_MEMBERS = 1 << 18


def _fingerprinter(shingle_words: int):
    import xxhash
    digest, k = xxhash.xxh64_intdigest, shingle_words

    def fingerprint(text: bytes) -> tuple[int]:
        words = text.lower().split()
        n = len(words) - k + 1
        if not words:
            return (0,)
        line = b" ".join(words)
        if n < 2:
            hashes = np.array([digest(line, SEED)], np.uint64)
        else:
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate([[0], ends[:n - 1]]).tolist()
            hashes = np.fromiter((digest(line[s:e], SEED) for s, e in zip(starts, (ends[k - 1:] - 1).tolist())),
                                 np.uint64, n)
        counts = np.zeros(64, np.int64)
        for i in range(0, len(hashes), 1 << 16):
            part = hashes[i:i + (1 << 16)]
            counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
        return (int(bits.view(np.int64)[0]),)

    return fingerprint


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit integer) of every document.

    A-Z are lower-cased, words are separated by ASCII white space, and every shingle of
    ``shingle_words`` words, repeats included, votes with its XXH64 value.  A shorter text
    is one shingle; a text without words has fingerprint zero.
    """
    return map_texts(docs, lambda: _fingerprinter(shingle_words), "fingerprint long")


def _block_masks(distance: int, blocks: int) -> tuple[list[int], int]:
    """Masks of every choice of blocks that two fingerprints within ``distance`` can share, and the least bits of one."""
    edge = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << edge[i + 1]) - 1) ^ ((1 << edge[i]) - 1) for i in range(blocks)]
    masks = [sum(c) for c in combinations(block, blocks - distance)]
    return masks, min(m.bit_count() for m in masks)


def _forest(members: np.ndarray, distance: int) -> list[tuple[int, np.ndarray]]:
    """Links that connect the members of one bucket wherever a chain of close members does.

    Each member is compared only with those not reached yet, so a dense group costs about
    one comparison per member and yields one link per member, never all of its pairs.
    """
    out, rest = [], members
    while len(rest):
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            at = todo.pop()
            near = np.bitwise_count(rest ^ at) <= distance
            if near.any():
                found = rest[near]
                out.append((at, found))
                todo.extend(found)
                rest = rest[~near]
    return out


def _between(distance: int) -> np.ndarray:
    """Bit changes that lead from a fingerprint to all those half of ``distance`` away, or nearer."""
    return np.array([sum(1 << b for b in bits) for n in range((distance + 1) // 2 + 1)
                     for bits in combinations(range(64), n)], np.uint64).view(np.int64)


def _thinned(keyed: DataFrame, distance: int, bucket_members: int) -> DataFrame:
    """``keyed`` with the members of crowded buckets dealt out to many small ones.

    Two close fingerprints have one in between that is half as far from both.  So each member
    goes to a bucket for every value that near to it, and no such bucket can hold more
    members than there are such values, however dense the group is.
    """
    crowded = written(keyed.groupBy("choice", "bits").count().where(F.col("count") > bucket_members)
                      .select("choice", "bits"), "simhash-crowded")
    if crowded.isEmpty():
        return keyed
    dense = keyed.join(crowded, ["choice", "bits"]).select("fingerprint").distinct()
    return keyed.join(crowded, ["choice", "bits"], "left_anti").unionByName(dense.select(
        F.lit(-1).alias("choice"), F.explode(F.transform(
            F.lit(_between(distance)), lambda change: F.col("fingerprint").bitwiseXOR(change))).alias("bits"),
        "fingerprint"))


def close_fingerprints(distinct: DataFrame, distance: int = 4, bucket_members: int = BUCKET_MEMBERS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints at most ``distance`` bits apart.

    The 64 bits are cut into more blocks than ``distance``, so a close pair agrees on some
    choice of blocks; fingerprints are bucketed by every such choice and compared within
    their buckets.  The links connect exactly the fingerprints that all close pairs would
    connect, with at most one link per bucket member.  More fingerprints get more blocks
    and so wider keys, which keeps chance neighbours in a bucket few at any size.  Buckets of
    more than ``bucket_members`` fingerprints, as a huge group of near copies fills them, are
    broken up without losing a close pair.
    """
    n = distinct.count()
    blocks = distance + 2
    while blocks < distance + 5 and n > CHANCE_PER_BUCKET << _block_masks(distance, blocks)[1]:
        blocks += 1
    masks, _ = _block_masks(distance, blocks)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(signed)])).alias("k")).select("k.choice", "k.bits", "fingerprint")
    if n > bucket_members:
        keyed = _thinned(keyed, distance, bucket_members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(choice, bits, fp):
            edge = np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1
            start = np.concatenate([[0], edge])
            size = np.diff(np.concatenate([start, [len(fp)]]))
            two = start[size == 2]
            two = two[np.bitwise_count(fp[two] ^ fp[two + 1]) <= distance]
            a, b = [fp[two]], [fp[two + 1]]
            for s, m in zip(start[size > 2].tolist(), size[size > 2].tolist()):
                for at, found in _forest(fp[s:s + m], distance):
                    a.append(np.full(len(found), at))
                    b.append(found)
            a, b = (np.concatenate(x).view(np.int64) for x in (a, b))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        # whole buckets are handled as they end; the last one of a batch waits for more members
        held = None
        for batch in batches:
            now = [batch.column(i).to_numpy() for i in range(3)]
            if held is not None:
                now = [np.concatenate(x) for x in zip(held, now)]
            if not len(now[0]):
                continue
            last = np.flatnonzero((now[0] != now[0][-1]) | (now[1] != now[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            held = [x[cut:] for x in now]
            if cut:
                yield links(now[0][:cut], now[1][:cut], now[2][:cut].view(np.uint64))
        if held is not None:
            yield links(held[0], held[1], held[2].view(np.uint64))

    return (keyed.repartition("choice", "bits").sortWithinPartitions("choice", "bits")
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, distance: int = 4,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: ``doc_id, fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id in the group (null only if all its ids are null).
    Null and empty texts, and texts of white space, share fingerprint zero and are linked
    like any other.  Other columns of ``docs`` are not read, whatever their names.
    """
    fp = written(fingerprints(texts(docs, id_col, text_col), shingle_words), "simhash-fingerprints")
    # equal fingerprints are one node, however many documents carry them
    nodes = written(fp.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-nodes")
    linked = components(close_fingerprints(nodes.select("fingerprint"), distance))
    grouped = nodes.join(linked, nodes.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(first, "component").select("fingerprint", "component_id")
    return fp.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
