"""Calibration fits against brute-force versions computed in the test."""

from __future__ import annotations

import math

import numpy as np

from attrition.plans import evaluation as ev


def _oof(spark, data_dir):
    return ev._oof_rows(spark, data_dir).select("fold", "prob_uncal", "y_true").toPandas()


def _platt_reference(x, y):
    P, N = (y == 1).sum(), (y == 0).sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
    a, b = 0.0, math.log((N + 1) / (P + 1))
    for _ in range(200):
        f = a * x + b
        q = 1 / (1 + np.exp(f))
        g = np.array([np.sum((t - q) * x), np.sum(t - q)])
        w = q * (1 - q)
        H = np.array([[np.sum(w * x * x), np.sum(w * x)], [np.sum(w * x), np.sum(w)]])
        step = np.linalg.solve(H, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-13:
            break
    return a, b


def test_platt_matches_newton_reference(spark, sf001):
    got = {r["fold"]: r for r in ev.calibrate_sigmoid(spark, sf001).collect()}
    df = _oof(spark, sf001)
    for f in range(5):
        tr = df[df.fold != f]
        a, b = _platt_reference(tr.prob_uncal.to_numpy(float), tr.y_true.to_numpy(int))
        assert math.isclose(got[f]["a"], a, rel_tol=1e-7, abs_tol=1e-8)
        assert math.isclose(got[f]["b"], b, rel_tol=1e-7, abs_tol=1e-8)
        assert got[f]["rows"] == len(tr)


def _pav(x, y):
    """Pool adjacent violators over distinct x (weights = counts)."""
    xs = np.unique(x)
    means = [y[x == v].mean() for v in xs]
    weights = [float((x == v).sum()) for v in xs]
    blocks = [[m, w, 1] for m, w in zip(means, weights)]
    out = []
    for blk in blocks:
        out.append(blk)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            m2, w2, c2 = out.pop()
            m1, w1, c1 = out.pop()
            out.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, c1 + c2])
    fitted = []
    for m, _, c in out:
        fitted += [m] * c
    return dict(zip(xs, fitted))


def test_isotonic_matches_pav(spark, sf001):
    got = ev.calibrate_isotonic(spark, sf001).toPandas()
    df = _oof(spark, sf001)
    for f in range(5):
        tr = df[df.fold != f]
        ref = _pav(tr.prob_uncal.to_numpy(float), tr.y_true.to_numpy(float))
        g = got[got.fold == f]
        assert len(g) == len(ref)
        for x, v in zip(g.x, g.fitted):
            assert math.isclose(v, ref[x], abs_tol=1e-9)
        assert np.all(np.diff(g.sort_values("x").fitted.to_numpy()) >= -1e-12)
