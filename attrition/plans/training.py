"""Model training jobs: baseline, logistic, forest and booster fits, out-of-fold
scores, the model leaderboard and the champion-versus-challenger decision.

Every job starts from the same split of cleaned customers (exact, seeded,
stratified 70/15/15 with five folds over train and val) with the engineered
features, materialised once in the shared checkpoint folder. Per-fold fits are
independent Spark jobs and run concurrently from a small thread pool, so a large
cluster fits the folds side by side instead of one after the other. Preprocessing
is refitted inside each fold on the other folds' rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition import preset
from attrition.operators import boosting as BO
from attrition.operators import features as FE
from attrition.operators import metrics as M
from attrition.operators import models as MD
from attrition.operators import oversampling as OS
from attrition.operators import profit as P
from attrition.operators.bundles import load_boosters, save_boosters
from attrition.operators.neighbours import nearest_outside_fold
from attrition.operators import sampling as SP
from attrition.operators import scoring as S
from attrition.plans.customers import accepted_customers, split_customers
from attrition.plans.evaluation import metric_bundle
from attrition.session import cut_lineage
from attrition.sources import tables
from attrition.sources.sinks import append_runs, output_dir, run_entries, run_log_path, write_report

ID, LABEL = preset.ID, preset.LABEL

RAW_NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
ALL_NUMERIC = list(preset.NUMERIC_FEATURES)
RAW_CATEGORICAL = preset.PROTECTED + preset.BASE_CATEGORICAL
ALL_CATEGORICAL = preset.PROTECTED + preset.CATEGORICAL_FEATURES
CHAMPION_CATEGORICAL = list(preset.CATEGORICAL_FEATURES)

# Feature sets by name: (numeric, categorical).
FEATURE_SETS = {
    "all": (ALL_NUMERIC, ALL_CATEGORICAL),
    "raw": (RAW_NUMERIC, RAW_CATEGORICAL),
    "champion": (ALL_NUMERIC, CHAMPION_CATEGORICAL),
}


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split customers with engineered features, checkpointed for repeated fits."""
    return cut_lineage(FE.engineer(split_customers(spark, data_dir)))


def in_parallel(fn: Callable, items: Sequence, workers: int = 5) -> list:
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def _held_out(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split").isin("val", "test"))


def churner_neighbours(spark: SparkSession, data_dir: str, k: int = OS.NEIGHBOURS) -> DataFrame:
    """Each training churner's nearest fellow churners, once for every fold left out.

    Folds and labels are those of the stored scores; distances come from the cleaned
    customers' unscaled features, two for each level that differs.
    """
    folds = tables.read_table(spark, data_dir, "scored_customers").where("split = 'train' and y_true = 1 and fold is not null")
    churners = FE.engineer(accepted_customers(spark, data_dir)).join(folds.select(ID, "fold"), ID)
    near = nearest_outside_fold(churners, k, ID, "fold", *OS.feature_distance_columns())
    return near.withColumnRenamed("neighbour", "neighbourID")


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic churners that balance the classes of every set of training folds.

    One row per held-out fold and synthetic churner: the two churners it lies between,
    how far along (``step``), and its encoded features by name. Levels and imputation
    values are fitted without the held-out fold.
    """
    rows = prepared(spark, data_dir).filter(F.col("split") == "train")
    pairs = cut_lineage(OS.draw_pairs(rows))

    def one(f: int) -> DataFrame:
        train = rows.filter(F.col("fold") != f)
        pp = MD.fit_preprocess(train, *FEATURE_SETS["all"], scale=False)
        names = F.array(*[F.lit(term) for term, _, _ in pp.terms()])
        made = OS.synthetic_rows(pairs.where(F.col("held_out_fold") == f), train, pp)
        return made.select(*pairs.columns, F.map_from_arrays(names, "encoded").alias("features"))

    parts = in_parallel(one, list(range(preset.FOLDS)))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("neighbour", "neighbourID")


def baseline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-skill scores of val and test customers: the training churn rate."""
    rows = prepared(spark, data_dir)
    fitted = MD.fit_baseline(rows.filter(F.col("split") == "train"))
    return fitted.score(_held_out(rows), [ID]).select(ID, "score", F.col("predicted").cast("int"))


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the champion's balanced L2 logistic regression (no protected columns)."""
    rows = prepared(spark, data_dir)
    numeric, categorical = FEATURE_SETS["champion"]
    fitted = MD.fit_logistic(rows.filter(F.col("split") == "train"), numeric, categorical)
    return spark.createDataFrame(
        MD.coefficients(fitted), "term string, feature string, level string, coefficient double"
    )


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest fitted on train customers, scoring val and test customers."""
    rows = prepared(spark, data_dir)
    fitted = MD.fit_forest(rows.filter(F.col("split") == "train"), *FEATURE_SETS["all"])
    return fitted.score(_held_out(rows), [ID])


def boosted_model(spark: SparkSession, data_dir: str, settings: str | dict = "default") -> DataFrame:
    """Boosted trees fitted on train customers, scoring val and test customers."""
    rows = prepared(spark, data_dir)
    fitted = MD.fit_booster(rows.filter(F.col("split") == "train"), *FEATURE_SETS["all"], settings=settings)
    return fitted.score(_held_out(rows), [ID])


def fit(kind: str, train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], **kw) -> MD.Fitted | BO.Booster:
    """A model of any ``kind`` of :func:`models.fit_model`, or "trees": boosted trees that one task fits."""
    if kind != "trees":
        return MD.fit_model(kind, train, numeric, categorical, **kw)
    return BO.fit_booster(train, numeric, categorical, booster_settings(kw.get("settings", "default")))


def booster_settings(settings: str | dict) -> dict:
    """Settings themselves, or those of a preset's name."""
    return MD.BOOSTER_PRESETS[settings] if isinstance(settings, str) else settings


def fold_scores(
    rows: DataFrame, kind: str, features: str | tuple = "champion", folds: Sequence[int] = range(preset.FOLDS),
    oversample: bool = False, **kw,
) -> DataFrame:
    """One out-of-fold score per row of ``rows`` (which carry ``fold``): for each
    fold, preprocessing and model are fitted on the other folds only. ``features``
    names a feature set or gives (numeric, categorical) lists. With ``oversample``,
    synthetic churners balance the training folds of a booster. A booster is fitted on all
    training rows: by one task per fold while they are few, else by the distributed trainer."""
    numeric, categorical = FEATURE_SETS[features] if isinstance(features, str) else features
    if kind == "baseline":
        # A no-skill score carries no fitted signal: one training rate for every row,
        # so pooled metrics are those of a constant score.
        const = MD.fit_baseline(rows)
        return const.score(rows.filter(F.col("fold").isin(list(folds))).withColumn("label", F.col(LABEL).cast("int")),
                           [ID, "fold", "label"]).select(ID, "fold", "label", "score")

    pairs = cut_lineage(OS.draw_pairs(rows)) if oversample else None
    # Balancing at most doubles the rows.
    logistic = dict(zip(folds, MD.fit_logistic_by_fold(rows, numeric, categorical, folds, **kw))) if kind == "logistic" else {}
    few = kind == "booster" and rows.count() * (2 if oversample else 1) <= BO.WHOLE_ROWS

    def one(f: int) -> DataFrame:
        train = rows.filter(F.col("fold") != f)
        made = lambda pp: OS.synthetic_rows(pairs.where(F.col("held_out_fold") == f), train, pp)
        if few:
            MD.label_counts(train)  # fails unless there are both classes
            more = (lambda pp: made(pp).withColumn("label", F.lit(1))) if oversample else None
            fitted = BO.fit_whole(train, numeric, categorical, booster_settings(kw.get("settings", "default")), more)
        elif kind == "logistic":
            fitted = logistic[f]
        else:
            more = {"more_rows": lambda pp: OS.training_rows(made(pp))} if oversample else {}
            fitted = fit(kind, train, numeric, categorical, **more, **kw)
        held = rows.filter(F.col("fold") == f).withColumn("label", F.col(LABEL).cast("int"))
        return fitted.score(held, [ID, "fold", "label"]).select(ID, "fold", "label", "score")

    parts = in_parallel(one, list(folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensemble_members(
    rows: DataFrame, kind: str, features: str | tuple, calibration: str, k: int, seed: int = preset.SEED, **kw
) -> list[tuple[MD.Fitted, MD.Calibrator]]:
    """k (model, calibrator) pairs over the train and val ``rows``: member i's model
    is fitted on the folds other than i and its calibrator on fold i only. Logistic
    members are calibrated on their margin, other models on their probability.

    The stored five folds are used when k is five; other k draw seeded,
    label-balanced folds the same way.
    """
    numeric, categorical = FEATURE_SETS[features] if isinstance(features, str) else features
    if k != preset.FOLDS:
        rows = SP.stratified_folds(rows.drop("fold"), LABEL, k, seed)

    if kind == "logistic" and calibration == "sigmoid":
        # Fits and calibrators of all members share their passes over the rows.
        models = MD.fit_logistic_by_fold(rows, numeric, categorical, range(k), **kw)
        held = rows.withColumn("label", F.col(LABEL).cast("double"))
        scored = [m.calibration_input(held.filter(F.col("fold") == i), ["fold", "label"]) for i, m in enumerate(models)]
        return list(zip(models, MD.fit_sigmoids(reduce(DataFrame.unionByName, scored), range(k))))

    def one(i: int):
        fitted = fit(kind, rows.filter(F.col("fold") != i), numeric, categorical, **kw)
        held = rows.filter(F.col("fold") == i).withColumn("label", F.col(LABEL).cast("double"))
        cal = MD.fit_calibrator(fitted.calibration_input(held, [ID, "label"]), calibration)
        return fitted, cal

    return in_parallel(one, list(range(k)))


def ensemble_scores(members: list[tuple[MD.Fitted, MD.Calibrator]], customers: DataFrame) -> DataFrame:
    """Per customer: the calibrated member probabilities in member order and their mean."""
    parts = []
    for i, (fitted, cal) in enumerate(members):
        scored = cal.apply(fitted.calibration_input(customers, [ID]))
        parts.append(scored.select(ID, F.lit(i).alias("member"), F.col("score").alias("p")))
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    return long.groupBy(ID).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("member", "p"))), lambda s: s["p"]).alias("member_scores"),
        F.avg("p").alias("score"),
    )


def calibrated_ensemble(
    spark: SparkSession, data_dir: str, model: str = "logistic", calibration: str = "sigmoid", k: int = preset.FOLDS
) -> DataFrame:
    """Test customers scored by the mean of k calibrated members fitted on train and val."""
    rows = prepared(spark, data_dir)
    features = "champion" if model == "logistic" else "all"
    members = ensemble_members(rows.filter(F.col("split").isin("train", "val")), model, features, calibration, k)
    return ensemble_scores(members, rows.filter(F.col("split") == "test"))


def oof_predict(spark: SparkSession, data_dir: str, model: str = "logistic", features: str = "champion") -> DataFrame:
    """Out-of-fold scores of every train and val customer for one model choice."""
    rows = prepared(spark, data_dir).filter(F.col("split").isin("train", "val"))
    return fold_scores(rows, model, features)


# Leaderboard variants: (model kind, feature set, extra fit settings).
VARIANTS = {
    "baseline": ("baseline", "all", {}),
    "logistic_raw": ("logistic", "raw", {}),
    "logistic_engineered": ("logistic", "all", {}),
    "forest": ("forest", "all", {}),
    "booster": ("booster", "all", {"settings": "default"}),
    "booster_smote": (
        "booster", "all", {"settings": MD.BOOSTER_PRESETS["default"] | {"positive_weight": 1.0}, "oversample": True}
    ),
}


def fold_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per-fold average precision and ROC-AUC, their means and population spread, and
    the pooled values over all out-of-fold scores, per group of ``by``."""
    st_fold = M.score_table(scores, [*by, "fold"], value=None)
    per_fold = M.ranking_only(st_fold, [*by, "fold"])
    spread = per_fold.groupBy(*by).agg(
        F.avg("average_precision").alias("mean_ap"), F.stddev_pop("average_precision").alias("std_ap"),
        F.avg("roc_auc").alias("mean_roc_auc"), F.stddev_pop("roc_auc").alias("std_roc_auc"),
    )
    pooled = M.ranking_only(M.score_table(scores, list(by), value=None), list(by)).select(
        *by, F.col("average_precision").alias("pooled_ap"), F.col("roc_auc").alias("pooled_roc_auc")
    )
    # Both sides have one row per group; without groups they are single rows.
    return spread.join(pooled, list(by)) if by else spread.crossJoin(pooled)


TRIALS = 60


def draw_settings(trials: int = TRIALS, seed: int = preset.SEED) -> list[dict]:
    """Booster settings of each trial: even draws from fixed ranges, the rate on a log scale."""

    def draw(trial: int) -> dict:
        rng = np.random.default_rng([seed, trial])
        return {
            "rounds": int(25 * rng.integers(4, 21)), "depth": int(rng.integers(3, 9)),
            "rate": float(np.exp(rng.uniform(np.log(0.01), np.log(0.15)))), "min_rows": int(rng.integers(15, 81)),
            "subsample": float(rng.uniform(0.6, 1.0)), "colsample": float(rng.uniform(0.6, 1.0)),
            "positive_weight": float(rng.uniform(1.5, 3.2)),
        }

    return [draw(t) for t in range(trials)]


def tune_booster(
    spark: SparkSession, data_dir: str, trials: int = TRIALS, seed: int = preset.SEED, out_dir: str | None = None
) -> DataFrame:
    """Search booster settings for the highest mean average precision over the held-out train folds.

    Every trial and fold is a task of its own over a shared sample of at most
    ``boosting.FIT_ROWS`` customers. Writes the best settings as a report.
    """
    rows = prepared(spark, data_dir).filter(F.col("split") == "train")
    settings = draw_settings(trials, seed)
    sample = BO.draw_sample(rows, *FEATURE_SETS["all"], seed=seed)
    fits = [(fold, s) for s in settings for fold in range(preset.FOLDS)]
    scores = cut_lineage(BO.held_out_scores(rows, sample, fits).withColumn("trial", F.floor(F.col("fit") / preset.FOLDS).cast("int")))
    per_fold = M.ranking_only(M.score_table(scores, ["trial", "fold"], value=None), ["trial", "fold"])
    found = per_fold.groupBy("trial").agg(F.avg("average_precision").alias("mean_ap"))
    drawn = spark.createDataFrame(
        [(t, *s.values()) for t, s in enumerate(settings)],
        "trial int, rounds int, depth int, learning_rate double, min_rows_per_leaf int, row_sampling double, "
        "column_sampling double, positive_weight double",
    )
    # One row per trial.
    table = cut_lineage(drawn.join(found, "trial", "left"))
    best = table.orderBy(F.desc_nulls_last("mean_ap"), "trial").limit(1)
    write_report(best, f"{output_dir(table, out_dir, 'tune_booster')}/best_settings")
    return table.join(F.broadcast(best.select("trial", F.lit(True).alias("best"))), "trial", "left").fillna(False, ["best"])


def tree_contributions(spark: SparkSession, data_dir: str, settings: str | dict = "default") -> DataFrame:
    """What each feature adds to every customer's churn log odds in a booster fitted on train customers.

    One row per customer and feature. A customer's contributions and ``base_value``, the
    mean over training rows, add up to the model's log odds.
    """
    rows = prepared(spark, data_dir)
    model = BO.fit_booster(rows.filter(F.col("split") == "train"), *FEATURE_SETS["all"], booster_settings(settings))
    names = F.array(*[F.lit(f) for f in model.features])
    return model.explain(rows).select(
        ID, "base_value", F.explode(F.arrays_zip(names.alias("feature"), F.col("contributions").alias("contribution"))).alias("part")
    ).select(ID, "part.feature", "part.contribution", "base_value")


def feature_ablation(spark: SparkSession, data_dir: str, settings: str | dict = "tuned") -> DataFrame:
    """Cross-validate the booster on train folds with all features and without the
    protected columns (gender, senior status), and report each set's ranking
    metrics with its change against the full set."""
    rows = prepared(spark, data_dir).filter(F.col("split") == "train")
    sets = {"all": FEATURE_SETS["all"], "without_protected": FEATURE_SETS["champion"]}
    scores = None
    for name, feats in sets.items():
        part = fold_scores(rows, "trees", feats, settings=settings).withColumn("feature_set", F.lit(name))
        scores = part if scores is None else scores.unionByName(part)
    # Materialised once so both sides of the comparison read the same numbers.
    table = cut_lineage(fold_metrics(cut_lineage(scores), ["feature_set"]))
    full = table.filter(F.col("feature_set") == "all").select(
        F.col("mean_ap").alias("_ap"), F.col("mean_roc_auc").alias("_auc")
    )
    # One row per feature set on each side.
    return table.crossJoin(full).select(
        "feature_set", "mean_ap", "std_ap", "mean_roc_auc", "std_roc_auc", "pooled_ap", "pooled_roc_auc",
        (F.col("mean_ap") - F.col("_ap")).alias("ap_change"),
        (F.col("mean_roc_auc") - F.col("_auc")).alias("roc_auc_change"),
    ).orderBy("feature_set")


def model_comparison(
    spark: SparkSession, data_dir: str, variants: Sequence[str] = tuple(VARIANTS), run_log: str | None = None
) -> DataFrame:
    """Cross-validate each variant on the same train folds and rank by mean fold AP.

    Every variant is logged as a run (parameters, metrics, tags) to the run log.
    """
    rows = prepared(spark, data_dir).filter(F.col("split") == "train")

    def one(variant: str) -> DataFrame:
        kind, feats, kw = VARIANTS[variant]
        return fold_scores(rows, kind, feats, **kw).withColumn("variant", F.lit(variant))

    scores = cut_lineage(reduce(DataFrame.unionByName, in_parallel(one, variants)))
    table = fold_metrics(scores, ["variant"])
    ranked = table.withColumn(
        "rank", F.row_number().over(_rank_window()).cast("int")
    ).select("variant", "mean_ap", "std_ap", "mean_roc_auc", "std_roc_auc", "pooled_ap", "pooled_roc_auc", "rank")
    ranked = cut_lineage(ranked)
    log = run_log_path(spark, run_log)
    append_runs(run_entries(
        ranked, "model_comparison", "variant",
        ["mean_ap", "std_ap", "mean_roc_auc", "std_roc_auc", "pooled_ap", "pooled_roc_auc", "rank"],
        params={"folds": preset.FOLDS, "seed": preset.SEED}, tags={"scope": "train folds"},
    ), log)
    return ranked


def _rank_window():
    # The leaderboard has one row per variant: a global order over a handful of rows.
    return Window.orderBy(F.desc("mean_ap"), F.asc("variant"))


def champion_decision(
    spark: SparkSession,
    data_dir: str,
    challenger_settings: str | dict = "tuned",
    min_gain: float = 0.01,
    out_dir: str | None = None,
) -> DataFrame:
    """Logistic champion against a booster challenger on identical folds.

    The challenger wins when the mean per-fold AP gain is at least its population
    standard deviation and at least ``min_gain``. Writes the decision report and
    logs both runs.
    """
    rows = prepared(spark, data_dir).filter(F.col("split").isin("train", "val"))
    champ = fold_scores(rows, "logistic", "all").withColumn("side", F.lit("champion"))
    chall = fold_scores(rows, "trees", "all", settings=challenger_settings).withColumn("side", F.lit("challenger"))
    scores = cut_lineage(champ.unionByName(chall))
    ap = M.ranking_only(M.score_table(scores, ["side", "fold"], value=None), ["side", "fold"])
    wide = ap.groupBy("fold").pivot("side", ["champion", "challenger"]).agg(F.first("average_precision"))
    per_fold = wide.select(
        F.col("fold").cast("int").alias("fold"),
        F.col("champion").alias("ap_champion"),
        F.col("challenger").alias("ap_challenger"),
        (F.col("challenger") - F.col("champion")).alias("diff"),
    )
    stats = per_fold.agg(F.avg("diff").alias("_mean"), F.stddev_pop("diff").alias("_std"))
    decided = per_fold.crossJoin(stats).select(
        "fold", "ap_champion", "ap_challenger", "diff",
        ((F.col("_mean") >= F.col("_std")) & (F.col("_mean") >= F.lit(min_gain))).alias("challenger_wins"),
    )
    decided = cut_lineage(decided)
    out = output_dir(decided, out_dir, "champion_decision")
    write_report(decided, f"{out}/report")
    summary = fold_metrics(scores, ["side"])
    append_runs(run_entries(
        summary, "champion_decision", "side",
        ["mean_ap", "std_ap", "mean_roc_auc", "std_roc_auc", "pooled_ap", "pooled_roc_auc"],
        params={"min_gain": min_gain, "challenger": str(challenger_settings)},
        artifacts={"report": f"{out}/report"},
    ), run_log_path(spark))
    return decided.orderBy("fold")


def run_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Log a dataset run and one evaluation run per (scope, calibration method) of the
    stored scores to the append-only run log, and return the whole log.

    The dataset run records accepted customers and their churn rate; each evaluation
    run records the standard metric bundle at the champion threshold.
    """
    log = run_log_path(spark, log_dir)
    data = accepted_customers(spark, data_dir).agg(
        F.count("*").cast("double").alias("customers"), F.avg(F.col(LABEL).cast("double")).alias("churn_rate")
    ).withColumn("run", F.lit("dataset"))
    append_runs(run_entries(
        data, "data_preparation", "run", ["customers", "churn_rate"],
        params={"seed": preset.SEED, "split": "70/15/15", "folds": preset.FOLDS}, tags={"table": "telco_customers"},
    ), log)
    bundle = metric_bundle(spark, data_dir, preset.CHAMPION_THRESHOLD).withColumn(
        "run", F.concat_ws("/", "scope", "method")
    )
    metrics = [c for c, t in bundle.dtypes if t in ("double", "bigint", "int") and c not in ("scope", "method")]
    append_runs(run_entries(
        bundle, "evaluation", "run", metrics,
        params={"threshold": preset.CHAMPION_THRESHOLD}, tags={"table": "scored_customers"},
    ), log)
    return spark.read.parquet(log)


def member_terms(version: str, members: list[tuple[MD.Fitted, MD.Calibrator]]) -> list[tuple]:
    """Deployable terms of a sigmoid-calibrated logistic ensemble, one row per
    (member, kind, feature, level): intercept, coefficients, imputation and scaling
    state, modes, and the member's Platt parameters."""
    rows = []
    for i, (fitted, cal) in enumerate(members):
        if fitted.kind != "logistic" or cal.method != "sigmoid":
            raise MD.ModelError("only sigmoid-calibrated logistic members have a term form")
        pp, coefs = fitted.pp, dict(((t[1], t[2]), t[3]) for t in MD.coefficients(fitted))
        rows.append((version, i, "intercept", None, None, coefs[(None, None)]))
        for f in pp.numeric:
            rows += [(version, i, "coef", f, None, coefs[(f, None)]), (version, i, "median", f, None, pp.medians.get(f)),
                     (version, i, "mean", f, None, pp.means[f]), (version, i, "std", f, None, pp.stds[f])]
        for f in pp.categorical:
            rows.append((version, i, "mode", f, pp.modes.get(f), None))
            rows += [(version, i, "coef", f, lv, coefs[(f, lv)]) for lv in pp.levels.get(f, [])]
        rows += [(version, i, "platt_a", None, None, cal.a), (version, i, "platt_b", None, None, cal.b)]
    return rows


def own_threshold(members: list[tuple], rows: DataFrame) -> float:
    """The grid cut-off with the highest campaign profit on each member's held-out fold."""
    held = []
    for i, (model, calibrator) in enumerate(members):
        fold = rows.filter(F.col("fold") == i).select(
            "*", F.col(LABEL).cast("int").alias("label"), (F.lit(float(preset.VALUE_MONTHS)) * F.col("MonthlyCharges")).alias("value")
        )
        held.append(calibrator.apply(model.calibration_input(fold, ["label", "value"])).select("label", "value", "score"))
    points = P.grid()
    table = cut_lineage(M.score_table(reduce(DataFrame.unionByName, held), []))
    curve = P.with_grid_index(P.with_economics(P.profit_table(table, [], points), preset.OFFER_COST, preset.SUCCESS_RATE), points)
    return float(P.best_grid_point(curve, []).first()["threshold"])


def _version_table(
    spark: SparkSession, version: str, role: str, threshold: float, calibration: str, numeric: list[str], categorical: list[str]
) -> DataFrame:
    row = (version, role, datetime.now(timezone.utc), threshold, threshold / 2.0, calibration, preset.FOLDS, numeric, categorical,
           preset.OFFER_COST, preset.SUCCESS_RATE, preset.VALUE_MONTHS)
    return spark.createDataFrame([row], tables.SCHEMAS["model_versions"])


def save_champion(spark: SparkSession, members: list[tuple], version: str, threshold: float, out: str) -> None:
    """Write a logistic ensemble as the ``model_terms`` and ``model_versions`` tables that scoring jobs load."""
    terms = spark.createDataFrame(member_terms(version, members), tables.SCHEMAS["model_terms"])
    terms.write.parquet(tables.table_path(out, "model_terms"))
    versions = _version_table(spark, version, "champion", threshold, "sigmoid", *FEATURE_SETS["champion"])
    versions.write.parquet(tables.table_path(out, "model_versions"))


def _fit_and_save(spark: SparkSession, rows: DataFrame, out: str, version: str, runner_up_settings: str | dict) -> tuple[dict, DataFrame]:
    """Fit champion and runner-up on ``rows``, write both below ``out``; returns their members by version, and the version table."""
    fitted = {
        version: ensemble_members(rows, "logistic", "champion", "sigmoid", preset.FOLDS),
        f"{version}-runner-up": ensemble_members(rows, "trees", "all", "isotonic", preset.FOLDS, settings=runner_up_settings),
    }
    save_boosters(spark, fitted[f"{version}-runner-up"], f"{out}/runner_up")
    save_champion(spark, fitted[version], version, own_threshold(fitted[version], rows), out)
    runner_up = f"{version}-runner-up"
    described = (runner_up, "runner_up", own_threshold(fitted[runner_up], rows), "isotonic", *FEATURE_SETS["all"])
    _version_table(spark, *described).write.mode("append").parquet(tables.table_path(out, "model_versions"))
    return fitted, spark.read.parquet(tables.table_path(out, "model_versions"))


def fit_final_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str = "2.0.0",
    runner_up_settings: str | dict = "tuned",
) -> DataFrame:
    """Fit the deployable models on train and val customers and write them.

    Champion: five sigmoid-calibrated balanced logistic members without the protected
    columns, written as ``model_terms`` and ``model_versions`` tables that the scoring jobs
    load. Runner-up: five isotonic-calibrated boosters on all features, written as a bundle
    that :func:`bundles.load_boosters` loads. Each gets the cut-off that earns most on its
    own held-out scores. Returns the version table with each model's path.
    """
    rows = prepared(spark, data_dir).filter(F.col("split").isin("train", "val"))
    out = output_dir(rows, out_dir, "final_model")
    _, versions = _fit_and_save(spark, rows, out, version, runner_up_settings)
    path = F.when(F.col("role") == "champion", F.lit(tables.table_path(out, "model_terms"))).otherwise(F.lit(f"{out}/runner_up"))
    return versions.withColumn("path", path)


def model_bundle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, version: str = "2.0.0", runner_up_settings: str | dict = "default"
) -> DataFrame:
    """Fit champion and runner-up, save them, load them again, and score all customers with both copies.

    One row per model: rows scored, the largest difference of a probability, and whether
    the loaded model reproduces the fitted one.
    """
    customers = prepared(spark, data_dir)
    rows = customers.filter(F.col("split").isin("train", "val"))
    out = output_dir(rows, out_dir, "model_bundle")
    fitted, versions = _fit_and_save(spark, rows, out, version, runner_up_settings)
    compared = []
    for r in versions.select("model_version", "role").collect():
        name, role = r
        if role == "champion":
            loaded = S.score(customers, S.load_model(spark, out, name), rounded=False).select(ID, F.col("churn_probability").alias("loaded"))
        else:
            loaded = ensemble_scores(load_boosters(spark, f"{out}/runner_up"), customers).select(ID, F.col("score").alias("loaded"))
        both = ensemble_scores(fitted[name], customers).join(loaded, ID, "full")
        gap = F.max(F.abs(F.col("score") - F.col("loaded")))
        missing = F.count_if(F.col("score").isNull() | F.col("loaded").isNull())
        compared.append(both.agg(F.count("*").alias("rows"), gap.alias("max_abs_diff"), missing.alias("missing")).select(
            F.lit(name).alias("model_version"), F.lit(role).alias("role"), "rows", "max_abs_diff",
            ((F.col("missing") == 0) & (F.coalesce("max_abs_diff", F.lit(0.0)) < 1e-9)).alias("reproduced"),
        ))
    return reduce(DataFrame.unionByName, compared)
