"""The manifest against a plain recursive Merkle tree, over small made-up tables."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventfunnel.llm import manifest


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root over nodes and, for each, the digests beside its path in one text."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            beside[i] += nodes[k ^ 1] if k ^ 1 < len(nodes) else ""
        nodes, at = [h(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], beside


def expected(rows: list[tuple]) -> list[tuple]:
    """``id, leaf, subroot, root, siblings`` of every row ``(id, lang, text)``."""
    first = lambda v: (v is not None, v)
    rows = sorted(((r[1], r[0], leaf(*r)) for r in rows), key=lambda r: (first(r[0]), first(r[1]), r[2]))
    parts = [list(g) for _, g in groupby(rows, key=lambda r: r[0])]
    low = [tree([r[2] for r in p]) for p in parts]
    root, high = tree([r for r, _ in low])
    return [(r[1], r[2], sub, root, b + high[k]) for k, (p, (sub, beside)) in enumerate(zip(parts, low))
            for r, b in zip(p, beside)]


def built(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    df = df.select("*", F.lit("x").alias("part"), F.lit(1).alias("pos"), F.lit(2).alias("root"), F.lit(3).alias("digest"))
    out = manifest.build_manifest(df, ("doc_id", "lang", "text"))
    assert out.where(manifest.folded(F.col("leaf"), F.col("witness")) != F.col("root")).count() == 0
    return [tuple(r) for r in out.select("id", "leaf", "subroot", "root", manifest.siblings(F.col("witness"))).collect()]


@pytest.mark.parametrize("levels", [12, 2, 1])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(7 * i % size, f"é{size}", f"text {i}" * (i % 4)) for size in (1, 2, 3, 4, 5, 8, 37) for i in range(size)]
    assert sorted(built(spark, rows)) == sorted(expected(rows))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", 2)
    rows = [(None, None, None), (None, "", ""), (1, None, "x" * 300_000), (1, None, "x"), (2, "de", "a"), (2, "de", "a"),
            (2, "de", "a"), (-3, "de", None), (4, "", "日本"), *[(i, "en", "same") for i in range(20)]]
    assert sorted(built(spark, rows), key=str) == sorted(expected(rows), key=str)
    assert manifest.build_manifest(spark.createDataFrame([], "doc_id long, lang string"), ("doc_id",)).count() == 0


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = spark.createDataFrame([(i, "en", str(i)) for i in range(9)], "doc_id long, lang string, text string")
    changed = F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))
    out = manifest.build_manifest(df, ("doc_id", "text"), keep={"now": manifest.digest_of(F.col("doc_id"), changed)})
    bad = out.where(manifest.folded(F.col("now"), F.col("witness")) != F.col("root"))
    assert [r.id for r in bad.collect()] == [4]
