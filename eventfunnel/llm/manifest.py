"""A Merkle manifest of a corpus: one root that fixes every row, and for each row a witness that proves it."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfunnel.llm.common import written

# A block holds 2 ** BLOCK_LEVELS neighbouring nodes; one task appends them one after the other.
BLOCK_LEVELS = 12
WITNESS = "array<struct<before: string, after: string>>"


def digest_of(*columns: Column) -> Column:
    """The hash of a row: each column as ``-`` if null, else as its length in bytes, a colon and its text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text]), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that a row's digest and its witness lead to."""
    return F.aggregate(witness, digest, lambda d, w: F.sha2(F.concat(w.before, d, w.after), 256))


def siblings(witness: Column) -> Column:
    """All sibling digests of a witness in one text, from the row up to the root."""
    return F.array_join(F.transform(witness, lambda w: F.concat(w.before, w.after)), "")


class Tree:
    """A Merkle tree that grows by appending nodes and keeps the witness of each.

    ``open`` has at most one finished subtree a level, like the digits of a binary counter.  A
    new node that completes a pair joins it, which extends the partial witnesses of both halves.
    """

    def __init__(self):
        self.open: dict[int, tuple[str, int, int]] = {}  # level -> digest, first node and end
        self.witnesses: list[list[dict]] = []

    def _join(self, left: tuple[str, int, int] | None, right: tuple[str, int, int]) -> tuple[str, int, int]:
        from hashlib import sha256
        before, start = (left[0], left[1]) if left else ("", right[1])
        for w in self.witnesses[right[1]:right[2]]:
            w.append({"before": before, "after": ""})
        if left:
            for w in self.witnesses[left[1]:left[2]]:
                w.append({"before": "", "after": right[0]})
        return sha256((before + right[0]).encode()).hexdigest(), start, right[2]

    def append(self, digest: str) -> None:
        at, level = len(self.witnesses), 0
        self.witnesses.append([])
        node = (digest, at, at + 1)
        while level in self.open:
            node = self._join(self.open.pop(level), node)
            level += 1
        self.open[level] = node

    def close(self, levels: int) -> str:
        """Finish the open subtrees up to a height; a last node without a partner is hashed alone."""
        node = None
        for level in range(levels):
            left = self.open.pop(level, None)
            if node or left:
                node = self._join(left, node) if node else self._join(None, left)
        return (node or self.open[levels])[0]


def _blocks(nodes: DataFrame) -> DataFrame:
    """Add to every node its witness within its block, and the block's root."""
    def run(table: pa.Table) -> pa.Table:
        table, tree = table.sort_by("pos"), Tree()
        for digest in table["digest"].to_pylist():
            tree.append(digest)
        size = table["size"][0].as_py()
        root = tree.close(min(BLOCK_LEVELS, (size - 1).bit_length()))
        step = pa.struct([("before", pa.string()), ("after", pa.string())])
        return (table.append_column("root", pa.array([root] * len(table), pa.string()))
                .append_column("witness", pa.array(tree.witnesses, pa.list_(step))))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("part", F.shiftright("pos", BLOCK_LEVELS)).applyInArrow(
        run, f"{schema}, root string, witness {WITNESS}")


def _witnessed(nodes: DataFrame, largest: int) -> DataFrame:
    """Nodes ``part, pos, size, digest, ...`` with the root of their part and the witness up to it.

    Roots of full blocks are appended to a tree of their own in turn, and what that adds to a
    block's witness is added to those of all its nodes.
    """
    done = written(_blocks(nodes), "manifest-blocks")
    if largest <= 1 << BLOCK_LEVELS:
        return done
    up = lambda c: F.shiftright(c, BLOCK_LEVELS)
    heads = done.where(F.col("pos") == F.shiftleft(up("pos"), BLOCK_LEVELS)).select(
        "part", up("pos").alias("pos"), (up(F.col("size") - 1) + 1).alias("size"), F.col("root").alias("digest"))
    above = _witnessed(heads, (largest - 1 >> BLOCK_LEVELS) + 1).select(
        F.col("part").alias("_part"), F.col("pos").alias("_block"), F.col("root").alias("_root"),
        F.col("witness").alias("_more"))
    return done.join(above, F.col("part").eqNullSafe(F.col("_part")) & (up("pos") == F.col("_block"))).select(
        *[c for c in done.columns if c not in ("root", "witness")], F.col("_root").alias("root"),
        F.concat("witness", "_more").alias("witness"))


def _tree(leaves: DataFrame) -> DataFrame:
    """Leaves ``part, key, digest, ...`` with the root of their part, in which they ascend by key, and their witness."""
    order = [F.asc_nulls_first("part"), F.asc_nulls_first("key"), F.asc("digest")]
    stored = written(leaves.repartitionByRange(*order).sortWithinPartitions(*order), "manifest-leaves")
    # a file holds neighbouring leaves, so a leaf's place is its place in the file after those of earlier files
    stored = stored.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = stored.groupBy("part", "file").agg(F.min(F.struct("key", "digest")).alias("first"),
                                               F.min("row").alias("from"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    earlier = part.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = written(files.select(F.col("part").alias("_part"), F.col("file").alias("_file"),
                                 (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("from")).alias("shift"),
                                 F.sum("n").over(part).alias("size")), "manifest-files")
    placed = stored.join(files, F.col("part").eqNullSafe(F.col("_part")) & (F.col("file") == F.col("_file")))
    nodes = placed.select(*leaves.columns, (F.col("row") + F.col("shift")).alias("pos"), "size")
    return _witnessed(nodes, files.agg(F.max("size")).first()[0] or 0).drop("pos", "size")


def build_manifest(rows: DataFrame, columns: Sequence[str], id_col: str = "doc_id", part_col: str = "lang",
                   keep: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of a corpus: ``id, leaf, subroot, root, witness`` and the ``keep`` columns.

    A row's leaf is the :func:`digest_of` its ``columns``.  The rows of each value of
    ``part_col`` form a tree in ascending order of id; pairs of neighbours are hashed together
    until one node, the subroot, remains, and the subroots in order of the part's name lead to
    the root in the same way.  :func:`folded` recomputes the root from a leaf and its witness.

    Null ids and a null part come first.  Rows that repeat an id stand in order of their
    leaves, and rows equal in all columns are leaves of their own.  An empty table has no rows
    and no root.

    Tasks sort the leaves, each task appends the nodes of a block to its own tree, and the
    blocks' roots are appended to the next tree, so no task holds more than one block.
    """
    names = list(keep or {})
    leaves = rows.select(F.col(part_col).cast("string").alias("part"), F.col(id_col).alias("key"),
                         digest_of(*[F.col(c) for c in columns]).alias("digest"),
                         F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in (keep or {}).items()]).alias("kept"))
    low = _tree(leaves).select("part", "key", "digest", "kept", F.col("root").alias("subroot"), "witness")
    parts = low.groupBy("part").agg(F.first("subroot").alias("subroot"))
    top = _tree(parts.select(F.lit("").alias("part"), F.col("part").alias("key"), F.col("subroot").alias("digest")))
    top = top.select(F.col("key").alias("_part"), "root", F.col("witness").alias("_more"))
    return low.join(top, F.col("part").eqNullSafe(F.col("_part"))).select(
        F.col("key").alias("id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.concat("witness", "_more").alias("witness"), *[F.col(f"kept.{n}").alias(n) for n in names])
