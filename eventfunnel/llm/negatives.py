"""Hard negatives for embedding training: rows of another label that score almost as high as a positive."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of either side that meet in one task, and the sides of the tiles it multiplies.
CELL_ROWS = 65_536
TILE_ANCHORS, TILE_ROWS = 512, 4096
# A product whose shortest side is below this is left to the processor's own multiplication.
LEAF = 64
# Scores below this stay exact in 64 bits through everything done with them here.
SMALL = 1 << 44


def _even(x: np.ndarray) -> np.ndarray:
    """The matrix with a row and a column of zeros added where it has an odd number of them."""
    m, n = x.shape
    if m % 2 == n % 2 == 0:
        return x
    out = np.zeros((m + m % 2, n + n % 2), x.dtype)
    out[:m, :n] = x
    return out


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices by Strassen's seven half-size products.

    Sides of odd length are padded with zeros.  Small blocks are multiplied as doubles where
    every sum fits their 53 bits, so the result is exact at every level.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) < LEAF:
        if a.dtype == object or b.dtype == object:
            return a.astype(object) @ b.astype(object) if k else np.zeros((m, n), object)
        bound = k * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if bound < 1 << 53 else a @ b
    a, b = _even(a), _even(b)
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Best:
    """The ``size`` best scores and ids for each of a number of keys; two of them merge into one."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray, there: np.ndarray):
        self.scores, self.ids, self.there = scores, ids, there

    @classmethod
    def of(cls, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, size: int) -> Best:
        """Of each row of ``scores``, the greatest allowed ones; ``ids`` ascend, and of equal scores the first wins."""
        n = len(ids)
        # one number that orders by score and then by place; the rows not allowed stay below all
        key = scores * n + np.arange(n - 1, -1, -1)
        key = np.where(allowed, key, key.min(initial=0) - 1)
        top = np.argpartition(key, n - size, axis=1)[:, n - size:] if size < n else np.tile(np.arange(n), (len(key), 1))
        take = lambda x: np.take_along_axis(x, top, 1)
        return cls(take(scores), ids[top], take(allowed))

    def merged(self, other: Best, size: int) -> Best:
        scores, ids, there = (np.concatenate([getattr(self, x), getattr(other, x)], axis=1)
                              for x in ("scores", "ids", "there"))
        order = np.lexsort((ids, -scores, ~there), axis=1)[:, :size]
        return Best(*(np.take_along_axis(x, order, 1) for x in (scores, ids, there)))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The key number, id and score of everything held."""
        at = np.nonzero(self.there)
        return at[0], self.ids[at], self.scores[at]


def _matrix(vectors: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, each ``floor(scale * x)``, padded with zeros to one width."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    whole = values.astype(np.int64) if np.abs(values).max(initial=0) < SMALL else np.array([int(v) for v in values], object)
    out = np.zeros((len(sizes), width), whole.dtype)
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = whole
    return out


def _sides(anchors: pa.Table, rows: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    width = int(max(max(c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0)
                    for c in (anchors["vector"], rows["vector"])), 1))
    a, b = _matrix(anchors["vector"], scale, width), _matrix(rows["vector"], scale, width)
    if width * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) >= SMALL:
        a, b = a.astype(object), b.astype(object)  # whole numbers of any size
    return a, b


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    tile = multiply(a, b.T)
    return np.clip(tile, -1 << 63, (1 << 63) - 1) if tile.dtype == object else tile


def _positives(scale: float, size: int):
    def run(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        a, b = _sides(anchors, rows, scale)
        label, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
        own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        found = []
        by_label = np.argsort(other, kind="stable")
        for name in np.unique(label):
            asked = np.flatnonzero(label == name)
            same = by_label[slice(*(np.searchsorted(other[by_label], name, side) for side in ("left", "right")))]
            for i in range(0, len(asked), TILE_ANCHORS):
                q, best = asked[i:i + TILE_ANCHORS], None
                for j in range(0, len(same), TILE_ROWS):
                    c = same[j:j + TILE_ROWS]
                    new = Best.of(_scores(a[q], b[c]), ids[c], own[q][:, None] != ids[c], size)
                    best = new if best is None else best.merged(new, size)
                if best is not None:
                    k, i_, s = best.rows()
                    found.append((own[q][k], i_, s))
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table({"anchor_id": cols[0], "positive_id": cols[1], "positive_score": pa.array(cols[2], pa.int64())})

    return run


def _negatives(scale: float, size: int, low: int, high: int):
    def run(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        a, b = _sides(anchors, rows, scale)
        label, other = anchors["label"].to_numpy(), rows["label"].to_numpy()
        own, ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
        listed = anchors["positive_scores"].to_pylist()
        most = max(map(len, listed), default=0)
        found = []
        for i in range(0, len(own), TILE_ANCHORS):
            q = slice(i, i + TILE_ANCHORS)
            scores = np.array([p + [0] * (most - len(p)) for p in listed[q]], a.dtype).reshape(-1, most)
            known = np.array([[k < len(p) for k in range(most)] for p in listed[q]]).reshape(-1, most)
            best: list[Best | None] = [None] * most
            for j in range(0, len(ids), TILE_ROWS):
                c = slice(j, j + TILE_ROWS)
                tile = _scores(a[q], b[c])
                negative, hundred = label[q][:, None] != other[c], 100 * tile
                for k in range(most):
                    p = scores[:, k, None]
                    window = negative & known[:, k, None] & (low * p <= hundred) & (hundred <= high * p)
                    new = Best.of(tile, ids[c], window.astype(bool), size)
                    best[k] = new if best[k] is None else best[k].merged(new, size)
            for k, b_ in enumerate(best):
                if b_ is not None:
                    r, i_, s = b_.rows()
                    found.append((own[q][r], np.full(len(r), k), i_, s))
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table({"anchor_id": cols[0], "place": pa.array(cols[1], pa.int32()), "negative_id": cols[2],
                         "negative_score": pa.array(cols[3], pa.int64())})

    return run


def _usable(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                       F.col(vector_col).alias("vector")).where(F.col("id").isNotNull() & F.col("label").isNotNull()
                                                                & F.coalesce(finite, F.lit(False)))


def _spread(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
    """Give every row a part of its own side and a copy for each part of the other side."""
    return rows.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(parts))).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256.0) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives just below the positive.

    Components become ``floor(scale * x)`` and a score is the whole-number inner product with
    the anchor; higher scores come first, equal ones by smaller id.  An anchor's positives are
    its ``positives`` best rows of the same label.  The negatives of a positive are the
    ``negatives`` best rows of other labels whose score lies between ``low`` and ``high``
    percent of the positive's.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; a positive without such rows is absent.

    Rows without an id, a label or a vector, or with a null or infinite component, take no
    part.  Shorter vectors count as padded with zeros.  A row never is its own positive; rows
    that repeat an id each count, except that an id is one anchor.  A score beyond 64 bits counts
    as the nearest 64-bit number.

    Anchors are the stated queries and meet all rows in cells of up to ``CELL_ROWS`` on each
    side, so every row travels once per anchor part.  A cell keeps only the best few of each
    anchor, and these are merged by key.
    """
    spark = rows.sparkSession
    data = _usable(rows, id_col, vector_col, label_col)
    asked = (_usable(anchors, id_col, vector_col, label_col).groupBy("id")
             .agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*"))
    n_rows, n_asked = data.count(), asked.count()
    row_parts = max(-(-n_rows // CELL_ROWS), min(spark.sparkContext.defaultParallelism, n_rows // TILE_ROWS), 1)
    anchor_parts = max(-(-n_asked // CELL_ROWS), 1)
    cells = _spread(data, "row_part", row_parts, "anchor_part", anchor_parts).groupBy("anchor_part", "row_part")

    def meet(side: DataFrame, run, schema: str) -> DataFrame:
        side = _spread(side, "anchor_part", anchor_parts, "row_part", row_parts)
        return side.groupBy("anchor_part", "row_part").cogroup(cells).applyInArrow(run, schema)

    def first(found: DataFrame, keys: list[str], order: list[Column], size: int, name: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return found.withColumn(name, place).where(F.col(name) <= size)

    near = first(meet(asked, _positives(scale, positives), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives, "place")
    listed = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "place", "positive_id", "positive_score"))).alias("p"))
    asked = asked.join(listed.withColumnRenamed("anchor_id", "id"), "id")
    hard = first(meet(asked.select("id", "label", "vector", F.col("p.positive_score").alias("positive_scores")),
                      _negatives(scale, negatives, low, high),
                      "anchor_id long, place int, negative_id long, negative_score long"),
                 ["anchor_id", "place"], [F.desc("negative_score"), F.asc("negative_id")], negatives, "rank")
    return hard.join(asked.select(F.col("id").alias("anchor_id"), "p"), "anchor_id").withColumn(
        "p", F.get("p", F.col("place"))).select("anchor_id", "p.positive_id", "rank", "negative_id", "p.positive_score",
                                                "negative_score")
