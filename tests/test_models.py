"""Model fits on small customer-like rows built here (made up for the test):
the logistic optimum against its gradient, the baseline rule, the design
matrix's imputation and unseen levels, and fold isolation of out-of-fold scores."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from attrition.functions.ordered import value_bucket
from attrition.operators import models as MD
from attrition.plans import training as T

NUMERIC = ["tenure", "MonthlyCharges"]
CATEGORICAL = ["Contract"]
SCHEMA = "customerID string, tenure int, MonthlyCharges double, Contract string, Churn int, fold int"


def _rows(spark, n=400, seed=7):
    rng = np.random.default_rng(seed)
    contracts = ["Month-to-month", "One year", "Two year"]
    rows = []
    for i in range(n):
        tenure = int(rng.integers(0, 73))
        charge = float(np.round(rng.uniform(18, 120), 2))
        contract = contracts[int(rng.integers(0, 3))]
        margin = -0.04 * tenure + 0.02 * charge + (1.0 if contract == "Month-to-month" else -1.0) - 0.5
        churn = int(rng.uniform() < 1 / (1 + np.exp(-margin)))
        rows.append((f"C{i:04d}", tenure, charge, contract, churn, i % 5))
    # Odd rows: missing values on each feature.
    rows += [("X0001", None, 50.0, "One year", 0, 0), ("X0002", 10, None, None, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def _design_numpy(fitted, df, label="Churn"):
    neg, pos = MD.label_counts(df, label)
    frame = MD.training_frame(df, fitted.pp, MD.balanced_weight(F.col(label), neg, pos), label)
    pdf = frame.select("label", "weight", vector_to_array("features").alias("x")).toPandas()
    return np.vstack(pdf.x.values), pdf.label.to_numpy(), pdf.weight.to_numpy()


def test_logistic_reaches_the_penalised_optimum(spark):
    df = _rows(spark)
    fitted = MD.fit_logistic(df, NUMERIC, CATEGORICAL)
    X, y, w = _design_numpy(fitted, df)
    assert np.isclose(w.sum(), len(y))
    b, c = fitted.model.coefficients.toArray(), fitted.model.intercept
    p = 1 / (1 + np.exp(-(X @ b + c)))
    grad = X.T @ (w * (p - y)) + b
    assert np.abs(grad).max() < 1e-4
    assert abs(np.sum(w * (p - y))) < 1e-4
    terms = [t for t, _, _, _ in MD.coefficients(fitted)]
    assert terms == ["intercept", "tenure", "MonthlyCharges", "Contract_Month-to-month", "Contract_One year", "Contract_Two year"]


def test_large_logistic_fits_take_few_passes_to_the_same_optimum(spark, monkeypatch):
    df, whole, sizes = _rows(spark, 4000), MD._loss_and_slopes, []
    plain = MD.fit_logistic(df, NUMERIC, CATEGORICAL).model

    def counted(rows, b):
        sizes.append(rows.count())
        return whole(rows, b)

    monkeypatch.setattr(MD, "_loss_and_slopes", counted)
    monkeypatch.setattr(MD, "START_ROWS", 1000)
    found = MD.fit_logistic(df, NUMERIC, CATEGORICAL).model
    assert np.allclose(found.coefficients, plain.coefficients, atol=1e-5) and abs(found.intercept - plain.intercept) < 1e-5
    assert sum(n == 4002 for n in sizes) <= 4 and min(sizes) < 1500


def test_design_imputes_and_zeroes_unseen_levels(spark):
    df = _rows(spark)
    pp = MD.fit_preprocess(df, NUMERIC, CATEGORICAL)
    probe = spark.createDataFrame([("P1", None, None, "Weekly", 0, 0), ("P2", None, None, None, 0, 0)], SCHEMA)
    x = {r.customerID: r.x for r in pp.design(probe, ["customerID"]).select(
        "customerID", vector_to_array("features").alias("x")).collect()}
    tenure_z = (pp.medians["tenure"] - pp.means["tenure"]) / pp.stds["tenure"]
    assert np.isclose(x["P1"][0], tenure_z)
    assert x["P1"][2:] == [0.0, 0.0, 0.0]
    mode_idx = pp.levels["Contract"].index(pp.modes["Contract"])
    assert x["P2"][2 + mode_idx] == 1.0 and sum(x["P2"][2:]) == 1.0


def test_baseline_rate_and_tie(spark):
    tie = spark.createDataFrame([("A", 1, 1.0, "One year", 1, 0), ("B", 1, 1.0, "One year", 0, 0)], SCHEMA)
    fitted = MD.fit_baseline(tie)
    assert fitted.rate == 0.5 and fitted.majority == 0


def test_fold_scores_use_only_other_folds(spark):
    df = _rows(spark).cache()
    scores = {r.customerID: (r.fold, r.score) for r in T.fold_scores(df, "logistic", (NUMERIC, CATEGORICAL)).collect()}
    assert len(scores) == df.count()
    for f in (0, 3):
        alone = MD.fit_logistic(df.filter(F.col("fold") != f), NUMERIC, CATEGORICAL)
        for r in alone.score(df.filter(F.col("fold") == f), ["customerID"]).collect():
            assert scores[r.customerID][0] == f
            assert abs(scores[r.customerID][1] - r.score) < 1e-9


def test_constant_baseline_has_no_ranking_skill(spark):
    df = _rows(spark)
    scores = T.fold_scores(df, "baseline", (NUMERIC, CATEGORICAL))
    m = T.fold_metrics(scores, []).first()
    assert abs(m.pooled_roc_auc - 0.5) < 1e-12
    rate = df.agg(F.avg("Churn")).first()[0]
    assert abs(m.pooled_ap - rate) < 1e-12


def _platt(x, y):
    P, N = (y == 1).sum(), (y == 0).sum()
    t = np.where(y == 1, (P + 1) / (P + 2), 1 / (N + 2))
    a, b = 0.0, np.log((N + 1) / (P + 1))
    for _ in range(100):
        q = 1 / (1 + np.exp(a * x + b))
        g = np.array([np.sum((t - q) * x), np.sum(t - q)])
        w = q * (1 - q)
        H = np.array([[np.sum(w * x * x), np.sum(w * x)], [np.sum(w * x), np.sum(w)]])
        step = np.linalg.solve(H, g)
        a, b = a - step[0], b - step[1]
        if np.abs(step).max() < 1e-13:
            break
    return a, b


def test_ensemble_calibrates_each_member_on_its_own_fold(spark):
    df = _rows(spark).cache()
    members = T.ensemble_members(df, "logistic", (NUMERIC, CATEGORICAL), "sigmoid", 5)
    for i in (1, 4):
        fitted, cal = members[i]
        alone = MD.fit_logistic(df.filter(F.col("fold") != i), NUMERIC, CATEGORICAL)
        held = alone.calibration_input(df.filter(F.col("fold") == i), ["customerID", "Churn"]).toPandas()
        a, b = _platt(held.score.to_numpy(float), held.Churn.to_numpy(int))
        assert np.isclose(cal.a, a, rtol=1e-6, atol=1e-8) and np.isclose(cal.b, b, rtol=1e-6, atol=1e-8)
    out = T.ensemble_scores(members, df.filter(F.col("fold") == 0)).collect()
    assert len(out) == df.filter(F.col("fold") == 0).count()
    for r in out:
        assert len(r.member_scores) == 5 and all(0.0 <= p <= 1.0 for p in r.member_scores)
        assert abs(r.score - sum(r.member_scores) / 5) < 1e-12


def test_written_champion_terms_score_like_the_ensemble(spark, scratch):
    import os

    from attrition.operators import scoring as S
    from attrition.sources.tables import SCHEMAS

    df = _rows(spark).cache()
    members = T.ensemble_members(df, "logistic", (NUMERIC, CATEGORICAL), "sigmoid", 5)
    terms = spark.createDataFrame(T.member_terms("t1", members), SCHEMAS["model_terms"])
    terms.write.parquet(os.path.join(scratch, "model_terms.parquet"))
    versions = spark.createDataFrame(
        [("t1", "champion", None, 0.3, 0.15, "sigmoid", 5, NUMERIC, CATEGORICAL, 50.0, 0.3, 12)],
        SCHEMAS["model_versions"],
    )
    versions.write.parquet(os.path.join(scratch, "model_versions.parquet"))
    model = S.load_model(spark, scratch)
    probe = df.filter(F.col("fold") == 2)
    got = {r.customerID: r.churn_probability for r in S.score(probe, model, rounded=False).collect()}
    want = {r.customerID: r.score for r in T.ensemble_scores(members, probe).collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def test_boosters_of_small_folds_are_fitted_by_one_task(spark, monkeypatch):
    def distributed(*_, **__):
        raise AssertionError("the distributed trainer needs hundreds of passes")

    rows = _rows(spark)
    monkeypatch.setattr(MD, "fit_booster", distributed)
    settings = {"rounds": 20, "depth": 3, "rate": 0.2}
    scores = T.fold_scores(rows, "booster", (NUMERIC, CATEGORICAL), settings=settings).toPandas()
    assert len(scores) == rows.count() and scores.customerID.is_unique and scores.score.between(0, 1).all()
    assert scores[scores.label == 1].score.mean() > scores[scores.label == 0].score.mean() + 0.1


def test_packed_rows_hold_all_design_columns(spark):
    df = spark.createDataFrame([(1.5, "a"), (None, "b"), (4.0, None), (2.0, "a")], "x double, l string")
    pp = MD.fit_preprocess(df.where("x > 1.7 or l = 'a'"), ["x"], ["l"])
    rows = df.select(F.array(*pp.columns()).alias("design"), pp.packed().alias("p")).select("design", pp.unpacked(F.col("p")).alias("unpacked"))
    assert all(r.design == r.unpacked for r in rows.collect())


def test_folds_share_the_passes_of_a_logistic_fit(spark, monkeypatch):
    df, whole, passes = _rows(spark), MD._loss_and_slopes, []
    monkeypatch.setattr(MD, "_loss_and_slopes", lambda rows, b: passes.append(len(b)) or whole(rows, b))
    assert len(T.ensemble_members(df, "logistic", (NUMERIC, CATEGORICAL), "sigmoid", 5)) == 5
    assert passes[0] == 5 and len(passes) < 12


def test_large_training_tables_are_spread_evenly(spark):
    few = spark.range(0, 1000, 1, 2)
    assert MD.spread(few, 1000).rdd.getNumPartitions() == 2
    assert MD.spread(few, 20 * MD.PART_ROWS).rdd.getNumPartitions() == 20


def test_state_without_a_fold_equals_a_fit_on_the_other_folds(spark, monkeypatch):
    df = _rows(spark)
    asked = []
    monkeypatch.setattr(MD, "value_bucket", lambda c: asked.append(c) or value_bucket(c))
    for f, pp in zip((1, 4), MD.fit_preprocess_by_fold(df, NUMERIC, CATEGORICAL, [1, 4])):
        alone = MD.fit_preprocess(df.filter(F.col("fold") != f), NUMERIC, CATEGORICAL)
        assert (pp.medians, pp.modes, pp.levels) == (alone.medians, alone.modes, alone.levels)
        assert all(np.isclose(pp.means[c], alone.means[c]) and np.isclose(pp.stds[c], alone.stds[c]) for c in NUMERIC)
    assert asked  # medians are looked for in coarse buckets
