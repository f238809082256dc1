"""Hard negatives of small made-up vectors against a plain search through all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventfunnel.llm import negatives


@pytest.mark.parametrize("shape", [(1, 1, 1), (64, 64, 64), (65, 70, 131), (200, 64, 3), (130, 129, 257)])
@pytest.mark.parametrize("top", [300, 1 << 40])
def test_products_are_exact(shape, top):
    m, k, n = shape
    rng = np.random.default_rng(1)
    a, b = rng.integers(-top, top, (m, k)), rng.integers(-top, top, (k, n))
    if top > 1000:
        a, b = a.astype(object), b.astype(object)
    assert (negatives.multiply(a, b) == a @ b).all()


def plain(rows: list[tuple], is_anchor, positives=5, size=3) -> list[tuple]:
    ok = [(i, [math.floor(256 * x) for x in v], c) for i, v, c in rows
          if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    limit = lambda s: max(-1 << 63, min(s, (1 << 63) - 1))
    score = lambda a, b: limit(sum(x * y for x, y in zip(a, b)))
    out = []
    for i, v, c in ok:
        if is_anchor(i):
            ranked = sorted((-score(v, w), j, d) for j, w, d in ok if j != i)
            for p, j, _ in [r for r in ranked if r[2] == c][:positives]:
                fit = [r for r in ranked if r[2] != c and 50 * -p <= 100 * -r[0] <= 95 * -p][:size]
                out += [(i, j, k + 1, r[1], -p, -r[0]) for k, r in enumerate(fit)]
    return sorted(out)


def mined(spark, rows, is_anchor) -> list[tuple]:
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    df = df.select("*", F.lit(1).alias("id"), F.lit(2).alias("vector"), F.lit(3).alias("place"))
    return sorted(tuple(r) for r in negatives.hard_negatives(df, df.where(is_anchor)).collect())


def vectors(n: int, width: int, step: float, seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    # coarse components give many equal scores
    return [(i, [round(rng.gauss(0.3, 1) / step) * step for _ in range(width)], i % 3 if i % 4 else 0) for i in range(n)]


@pytest.mark.parametrize("sides", [(65_536, 512, 4096), (50, 7, 20)])
@pytest.mark.parametrize("step", [0.01, 0.5])
def test_equals_a_plain_search(spark, monkeypatch, sides, step):
    for name, value in zip(("CELL_ROWS", "TILE_ANCHORS", "TILE_ROWS"), sides):
        monkeypatch.setattr(negatives, name, value)
    rows = vectors(400, 6, step)
    assert mined(spark, rows, "vec_id % 3 = 0") == plain(rows, lambda i: i % 3 == 0)


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ROWS", 10)
    nan, inf = float("nan"), float("inf")
    rows = vectors(40, 4, 0.1) + [(None, [1.0], 1), (101, None, 1), (102, [1.0], None), (103, [nan, 1.0], 1),
                                  (104, [None, 1.0], 1), (105, [1.0, -inf], 0), (106, [], 0), (107, [2.0] * 9, 0),
                                  (108, [3.0], 2)]
    want = plain(rows, lambda i: i % 2 == 0)
    assert mined(spark, rows, "vec_id % 2 = 0") == want and want
    huge = rows + [(110, [1e15, 2.0], 1), (111, [1e15, -5e3], 1), (112, [9e14, 1.0], 2), (113, [1e300, 1.0], 2)]
    assert mined(spark, huge, "vec_id % 2 = 0") == plain(huge, lambda i: i % 2 == 0)
    assert mined(spark, rows[:0], "true") == []
    assert mined(spark, rows, "false") == []
