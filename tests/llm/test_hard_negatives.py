"""Hard negatives against a comparison of all rows, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cabsight.llm import hard_negatives as hn

ROWS = "vec_id long, label string, embedding array<double>, anchor string"


def brute_force(rows: dict[int, tuple], anchors: set[int]) -> list[tuple]:
    out = []
    score = {(a, b): sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(rows[a][1], rows[b][1]))
             for a in anchors for b in rows}
    for a in anchors:
        ranked = sorted(rows, key=lambda b: (-score[a, b], b))
        for p in [b for b in ranked if b != a and rows[b][0] == rows[a][0]][:5]:
            fits = [b for b in ranked if rows[b][0] != rows[a][0]
                    and 50 * score[a, p] <= 100 * score[a, b] <= 95 * score[a, p]]
            out += [(a, p, k, b, score[a, p], score[a, b]) for k, b in enumerate(fits[:3], 1)]
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    pick = random.Random(3)
    rows = {k: (pick.choice("aaab") + str(k % 2), [pick.choice((0.5, 1.0, -0.25, 3.3)) for _ in range(6)])
            for k in range(300)}
    rows[300] = ("b0", [1e5, -1e5, 1.0])
    rows[301] = ("b1", [])
    odd = [(400, None, [1.0]), (401, "a0", None), (402, "a0", [None]), (403, "a0", [float("nan")]),
           (404, "a0", [float("-inf")]), (405, "a0", [1e200]), (None, "a0", [1.0]), (7, *rows[7])]
    data = [(k, *row, "x") for k, row in rows.items()] + [(*r, "x") for r in odd]
    frame = spark.createDataFrame(data, ROWS)
    want = sorted(brute_force(rows, {k for k in rows if k % 20 == 0}))
    for block, group in ((4096, 256), (32, 4)):
        monkeypatch.setattr(hn, "BLOCK_ROWS", block)
        monkeypatch.setattr(hn, "GROUP_ANCHORS", group)
        got = hn.hard_negatives(spark, frame, F.col("vec_id") % 20 == 0).collect()
        assert sorted(map(tuple, got)) == want and want
    assert hn.hard_negatives(spark, frame.limit(0), F.lit(True)).count() == 0
    assert hn.hard_negatives(spark, frame, F.lit(None).cast("boolean")).count() == 0


def test_packed_products_are_exact():
    draw = np.random.default_rng(1)
    for largest, dims in ((0, 2), (1, 1), (150, 64), (2 ** 28, 64), (2 ** 30, 3)):
        rows = draw.integers(-largest, largest + 1, (50, dims))
        rows[0], rows[1] = largest, -largest
        packed = hn.PackedRows(rows, largest)
        assert all((packed.scores(a) == rows @ a).all() for a in rows[:10])
