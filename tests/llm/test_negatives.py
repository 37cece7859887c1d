"""Hard negatives against a search over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from attrition.llm import negatives as N


def plain_search(rows, every):
    """Negatives of every anchor and positive by comparing all rows."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [[math.floor(256 * float(x)) for x in v] for _, v, _ in rows]
    dot = lambda i, j: sum(a * b for a, b in zip(whole[i], whole[j]))
    out = []
    for i, (name, _, label) in enumerate(rows):
        if name % every:
            continue
        ranked = sorted((-dot(i, j), rows[j][0], rows[j][2]) for j in range(len(rows)) if j != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p]
            out += [(name, positive, k, n, -p, -s) for k, (s, n, _) in enumerate(fit[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("block, group", [(8192, 1024), (40, 7)])
def test_equals_search_over_all_pairs(spark, monkeypatch, block, group):
    monkeypatch.setattr(N, "BLOCK_ROWS", block)
    monkeypatch.setattr(N, "GROUP_ANCHORS", group)
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.1, (4, 24))
    made = [(i, np.float32(centres[i % 4] + rng.normal(0, 0.1, 24)).tolist(), int(i % 4)) for i in range(300)]
    same = [(300 + i, made[10][1], i % 3) for i in range(60)]  # one vector many times, under several labels
    odd = [
        (360, None, 1), (365, made[3][1], None), (370, [None] * 24, 1), (375, [float("nan")] * 24, 1),
        (380, [float("inf")] + [0.0] * 23, 2), (385, [0.0] * 24, 2), (390, [0.5] * 5, 3), (395, made[5][1], 77),
    ]
    rows = made + same + odd
    frame = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, row int")
    got = N.mine_hard_negatives(frame, F.col("vec_id") % 5 == 0).collect()
    assert sorted(map(tuple, got)) == plain_search(rows, 5)


def test_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<double>, label int")
    assert N.mine_hard_negatives(frame, "vec_id = 9").count() == 0
    assert N.mine_hard_negatives(frame.limit(0), "true").count() == 0
