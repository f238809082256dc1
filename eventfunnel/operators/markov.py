"""Absorption probabilities of the path-to-path Markov chain.

Each member-day is a walk over request paths that ends in an absorbing END state.
For a target path T, ``p(T) = 1``, ``p(END) = 0`` and every other path satisfies
``p(a) = sum_b c(a, b) / n(a) * p(b)``.  Writing ``p = Q p + r`` (``Q`` over the
transient paths, ``r[a]`` the one-step chance of reaching T), the solution is the
limit of ``x_(k+1) = Q x_k + r`` from ``x_0 = 0``.

The iteration is run by doubling: ``(M, y) = (Q^m, x_m)`` becomes
``(M M, M y + y) = (Q^(2m), x_(2m))``, each step a product of Spark's distributed
block matrices.  Since every ``p`` lies in [0, 1], the error of ``x_m`` is at most the
largest row sum of ``Q^m``; doubling stops once that falls below the tolerance, so
even a path that repeats itself thousands of times converges in a few dozen
products.  The matrices have at most one entry per pair of distinct paths, so their
size does not grow with the number of events.  Lineage is cut with ``checkpoint()``
after each doubling.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.mllib.linalg.distributed import BlockMatrix, CoordinateMatrix, MatrixEntry
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfunnel.operators.analytics import consecutive_pairs
from eventfunnel.session import checkpoint_root

# Entries smaller than this are dropped from Q^m; their total effect stays far below
# the tolerance.
_PRUNE = 1e-15


# Side of the square blocks the chain's matrices are cut into; each block product
# runs as one dense BLAS call in one task.
BLOCK = 1024
# Doublings between lineage cuts; in between, products are kept persisted.
CUT_EVERY = 4


def absorption_probability(events: DataFrame, target: str, tolerance: float = 1e-9,
                           max_doublings: int = 64, block: int = BLOCK) -> DataFrame:
    """``requesturi, p_convert``: for every path, the chance of reaching ``target``.

    Pair counting runs over all events on the cluster.  The chain has one state per
    distinct path, so its matrices grow with the number of paths, not of events; they
    are held as a distributed ``BlockMatrix`` and every doubling is a block product.
    Lineage is cut with ``checkpoint()`` after each doubling.
    """
    spark = events.sparkSession
    checkpoint_root(spark)
    named = events.where(F.col("event_name").isNotNull())
    # c(a, b) and c(a, END) in one pass; the counts have one row per pair of paths
    counts = (consecutive_pairs(named, with_end=True).groupBy("from_uri", "to_uri", "is_end")
              .agg(F.count(F.lit(1)).alias("c"))).checkpoint()
    # dense state numbers, assigned in a distributed pass
    names = counts.select(F.col("from_uri").alias("name")).distinct()
    index = spark.createDataFrame(names.rdd.map(lambda r: r[0]).zipWithIndex(), "name string, idx long")
    index = index.checkpoint()
    k = index.count()
    out_n = counts.groupBy("from_uri").agg(F.sum("c").alias("n"))
    probs = (counts.where(~F.col("is_end")).join(out_n, "from_uri")
             .join(index.withColumnsRenamed({"name": "from_uri", "idx": "i"}), "from_uri")
             .join(index.withColumnsRenamed({"name": "to_uri", "idx": "j"}), "to_uri")
             .where(F.col("from_uri") != target)
             .select("i", "j", "to_uri", (F.col("c") / F.col("n")).alias("v"))).checkpoint()
    q = _blocks(probs.where(F.col("to_uri") != target), k, k, block)
    y = _blocks(probs.where(F.col("to_uri") == target).withColumn("j", F.lit(0)), k, 1, block)
    ones = _blocks(index.select(F.col("idx").alias("i"), F.lit(0).alias("j"), F.lit(1.0).alias("v")), k, 1, block)
    m, y = q.persist(StorageLevel.MEMORY_AND_DISK), y.persist(StorageLevel.MEMORY_AND_DISK)
    unchecked = 0
    for d in range(max_doublings):
        if unchecked == 0:
            # every p lies in [0, 1], so the error left is at most the largest row sum of Q^m
            bound = m.multiply(ones).toCoordinateMatrix().entries.map(lambda e: e.value).fold(0.0, max)
            if bound < tolerance:
                break
            if bound <= 0.5:
                # row sums are a submultiplicative norm, so r more squarings leave at most
                # bound ** (2 ** r): the doublings still needed are known without checking
                unchecked = max(1, math.ceil(math.log2(math.log(tolerance) / math.log(bound))))
        y, m = m.multiply(y).add(y), m.multiply(m)
        if unchecked:
            unchecked -= 1
            if unchecked == 0:
                break
        if (d + 1) % CUT_EVERY == 0:
            y, m = _cut(y), _cut(m)
        else:
            y, m = y.persist(StorageLevel.MEMORY_AND_DISK), m.persist(StorageLevel.MEMORY_AND_DISK)
    else:
        raise RuntimeError(f"absorption did not converge to {tolerance} in {max_doublings} doublings")
    yv = spark.createDataFrame(y.toCoordinateMatrix().entries.map(lambda e: (int(e.i), float(e.value))),
                               "idx long, y double")
    return (index.join(yv, "idx", "left")
            .select(F.col("name").alias("requesturi"),
                    F.when(F.col("name") == target, F.lit(1.0))
                    .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce("y", F.lit(0.0)))))
                    .alias("p_convert")))


def _blocks(entries: DataFrame, rows: int, cols: int, block: int) -> BlockMatrix:
    """A ``BlockMatrix`` from ``i, j, v`` entries."""
    rdd = entries.select("i", "j", "v").rdd.map(lambda r: MatrixEntry(r[0], r[1], r[2]))
    return CoordinateMatrix(rdd, rows, cols).toBlockMatrix(block, 1 if cols == 1 else block)


def _cut(m: BlockMatrix) -> BlockMatrix:
    """The same matrix with its lineage cut by a reliable checkpoint."""
    blocks = m.blocks
    blocks.checkpoint()
    blocks.count()
    return BlockMatrix(blocks, m.rowsPerBlock, m.colsPerBlock, m.numRows(), m.numCols())
