"""Evaluation jobs over the stored scored table (out-of-fold and test scores).

Each job reads ``scored_customers`` from a data folder and returns a DataFrame.
The SQL constants beside them state the same results in plain SQL (DuckDB
dialect, tables registered as views under their names); the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition import preset
from attrition.operators import metrics as M
from attrition.sources.tables import read_table, table_path

GROUP = ["scope", "method"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.long_scores(read_table(spark, data_dir, "scored_customers"))


def metric_bundle(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Ranking, probability, threshold and profit metrics per scope and method."""
    st = M.score_table(_scores(spark, data_dir), GROUP)
    return M.metric_summary(st, GROUP, threshold=threshold)


def tie_aware_top_k(spark: SparkSession, data_dir: str, ks: Sequence[float] = (0.05, 0.10, 0.20, 0.30)) -> DataFrame:
    """Lift and recall in the top k share with tied scores split fractionally."""
    st = M.score_table(_scores(spark, data_dir), GROUP)
    return M.top_k_table(st, GROUP, ks).select(*GROUP, "k", "top_n", "expected_positives", "lift", "recall")


def confusion_at_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = (0.5, preset.CHAMPION_THRESHOLD)
) -> DataFrame:
    """TP, FP, FN, TN per scope, method and threshold (positive when score >= t)."""
    st = M.score_table(_scores(spark, data_dir), GROUP, value=None)
    return M.confusion_counts(st, GROUP, thresholds).select(*GROUP, "threshold", "tp", "fp", "fn", "tn")


def reliability_curve(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Mean score and observed churn rate per right-closed score bin."""
    st = M.score_table(_scores(spark, data_dir), GROUP, value=None)
    return M.reliability(st, GROUP, bins).select(*GROUP, "bin", "rows", "mean_score", "positive_rate")


def calibration_error(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Expected calibration error per scope and method over left-closed bins."""
    st = M.score_table(_scores(spark, data_dir), GROUP, value=None)
    return M.calibration_error(st, GROUP, bins).select(*GROUP, "ece")


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Density histogram of scores per scope and method, every bin present."""
    st = M.score_table(_scores(spark, data_dir), GROUP, value=None)
    return M.histogram(st, GROUP, bins).select(*GROUP, "bin", "rows", "density")


def approx_score_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Score deciles per scope and method from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches, so
    it never sorts or shuffles the rows; its rank error is at most n / accuracy.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = _scores(spark, data_dir).groupBy(*GROUP).agg(
        F.percentile_approx("score", qs, accuracy).alias("_v"), F.count("*").alias("rows")
    )
    z = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*GROUP, F.inline(z), "rows").select(*GROUP, "q", "value", "rows")


def oof_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer and calibration method with label, score and value."""
    scored = read_table(spark, data_dir, "scored_customers")
    methods = preset.METHOD_COLUMNS
    base = scored.select(
        preset.ID, "split", "fold", F.col("y_true").alias("label"),
        (F.lit(float(preset.VALUE_MONTHS)) * F.col("MonthlyCharges")).alias("value"),
        *[F.col(c).alias(m) for m, c in methods.items()],
    )
    long = base.unpivot([preset.ID, "split", "fold", "label", "value"], list(methods), "method", "score")
    return long.select(preset.ID, "method", "split", "fold", "label", "score", "value")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold and pooled ROC-AUC and average precision of the out-of-fold scores."""
    long = _scores(spark, data_dir).filter(F.col("scope") == "oof")
    st = M.score_table(long, ["method", "fold"], value=None)
    per_fold = M.ranking_only(st, ["method", "fold"]).select("method", "fold", "roc_auc", "average_precision")
    pooled = M.ranking_only(M.score_table(long, ["method"], value=None), ["method"])
    spread = per_fold.groupBy("method").agg(
        F.avg("average_precision").alias("mean_ap"), F.stddev_pop("average_precision").alias("std_ap")
    )
    summary = pooled.join(spread, "method").select(
        "method", F.lit(None).cast("int").alias("fold"), "roc_auc", "average_precision", "mean_ap", "std_ap"
    )
    folds = per_fold.select(
        "method", "fold", "roc_auc", "average_precision",
        F.lit(None).cast("double").alias("mean_ap"), F.lit(None).cast("double").alias("std_ap"),
    )
    return folds.unionByName(summary)


def paired_comparison(
    spark: SparkSession,
    data_dir: str,
    champion: str = "prob_selected",
    challenger: str = "prob_uncal",
    min_gain: float = 0.01,
) -> DataFrame:
    """Fold-by-fold average precision of two score columns and the replacement rule."""
    scored = read_table(spark, data_dir, "scored_customers").filter(F.col("split").isin("train", "val"))
    long = scored.select(
        "fold", F.col("y_true").alias("label"),
        F.col(champion).alias("champion"), F.col(challenger).alias("challenger"),
    ).unpivot(["fold", "label"], ["champion", "challenger"], "side", "score")
    ap = M.ranking_only(M.score_table(long, ["side", "fold"], value=None), ["side", "fold"])
    wide = ap.groupBy("fold").pivot("side", ["champion", "challenger"]).agg(F.first("average_precision"))
    per_fold = wide.select(
        "fold",
        F.col("champion").alias("ap_champion"),
        F.col("challenger").alias("ap_challenger"),
        (F.col("challenger") - F.col("champion")).alias("diff"),
    )
    stats = per_fold.agg(F.avg("diff").alias("mean_diff"), F.stddev_pop("diff").alias("std_diff"))
    return per_fold.crossJoin(stats).withColumn(
        "challenger_wins",
        (F.col("mean_diff") >= F.col("std_diff")) & (F.col("mean_diff") >= F.lit(min_gain)),
    )


def select_calibration(
    spark: SparkSession, data_dir: str, max_ap_loss: float = 0.005, min_unique: int = 200
) -> DataFrame:
    """Pick the calibration method with the lowest Brier score among eligible ones."""
    methods = {m: preset.METHOD_COLUMNS[m] for m in ("uncal", "sigmoid", "isotonic")}
    long = M.long_scores(read_table(spark, data_dir, "scored_customers"), methods=methods)
    long = long.filter(F.col("scope") == "oof")
    stats = M.ranking_only(M.score_table(long, ["method"], value=None), ["method"])
    return choose_calibration(stats, max_ap_loss, min_unique)


def choose_calibration(stats: DataFrame, max_ap_loss: float = 0.005, min_unique: int = 200) -> DataFrame:
    """Apply the selection rule to per-method (brier, average_precision, n_unique)."""
    base = stats.filter(F.col("method") == "uncal").select(
        F.col("average_precision").alias("_ap0"), F.col("brier").alias("_b0")
    )
    t = stats.crossJoin(base).withColumn("ap_loss", F.col("_ap0") - F.col("average_precision"))
    t = t.withColumn(
        "eligible",
        (F.col("method") != "uncal") & (F.col("ap_loss") <= F.lit(max_ap_loss)) & (F.col("n_unique") >= F.lit(min_unique)),
    )
    best = (
        t.filter("eligible")
        .agg(F.min_by("method", F.struct(F.col("brier"), F.when(F.col("method") == "isotonic", 0).otherwise(1))).alias("_m"))
    )
    t = t.crossJoin(best).withColumn("_pick", F.coalesce(F.col("_m"), F.lit("uncal")))
    picked_brier = F.max(F.when(F.col("method") == F.col("_pick"), F.col("brier"))).over(Window.partitionBy(F.lit(0)))
    t = t.withColumn("_bp", picked_brier)
    return t.select(
        "method", "brier", "average_precision", "n_unique", "ap_loss", "eligible",
        (F.col("method") == F.col("_pick")).alias("selected"),
        (F.col("_b0") - F.col("_bp")).alias("brier_gain"),
    )


_LONG_SQL = """
long AS (
  SELECT customerID,
         CASE WHEN split IN ('train', 'val') THEN 'oof' WHEN split = 'test' THEN 'test' END AS scope,
         m.method, y_true AS y, fold, 12.0 * MonthlyCharges AS value,
         CASE m.method WHEN 'uncal' THEN prob_uncal WHEN 'sigmoid' THEN prob_sigmoid
                       WHEN 'isotonic' THEN prob_isotonic ELSE prob_selected END AS p
  FROM scored_customers
  CROSS JOIN (VALUES ('uncal'), ('sigmoid'), ('isotonic'), ('selected')) AS m(method)
  WHERE split IN ('train', 'val', 'test')
)"""

# Ranking metrics by the rank-sum (Mann-Whitney) form of ROC-AUC and the step sum
# of average precision, with tie-aware top-k positives.
METRIC_BUNDLE_SQL = f"""
WITH {_LONG_SQL},
tot AS (
  SELECT scope, method, count(*) AS n, sum(y) AS npos, count(*) - sum(y) AS nneg, count(DISTINCT p) AS n_unique,
         avg((p - y) * (p - y)) AS brier,
         avg(-(y * ln(least(greatest(p, pow(2, -52)), 1 - pow(2, -52)))
             + (1 - y) * ln(1 - least(greatest(p, pow(2, -52)), 1 - pow(2, -52))))) AS log_loss,
         sum(CASE WHEN p >= 0.5 AND y = 1 THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN p >= 0.5 THEN 1 ELSE 0 END) AS pp
  FROM long GROUP BY scope, method
),
ds AS (SELECT scope, method, p, count(*) AS r, sum(y) AS pos FROM long GROUP BY scope, method, p),
c AS (
  SELECT ds.*, t.n, t.npos, t.nneg,
         sum(r) OVER (PARTITION BY ds.scope, ds.method ORDER BY p DESC) AS cr,
         sum(pos) OVER (PARTITION BY ds.scope, ds.method ORDER BY p DESC) AS cp,
         sum(r) OVER (PARTITION BY ds.scope, ds.method ORDER BY p ASC) - r AS below,
         greatest(1, ceil(0.10 * t.n)) AS top10, greatest(1, ceil(0.20 * t.n)) AS top20
  FROM ds JOIN tot t USING (scope, method)
),
agg AS (
  SELECT scope, method,
         sum(pos * (below + (r + 1) / 2.0)) AS rank_sum,
         sum(pos * cp / cr) AS ap_num,
         sum(pos * least(1.0, greatest(0.0, (top10 - (cr - r)) / r))) AS ep10,
         any_value(top10) AS top10,
         sum(pos * least(1.0, greatest(0.0, (top20 - (cr - r)) / r))) AS ep20
  FROM c GROUP BY scope, method
)
SELECT t.scope, t.method, t.n::BIGINT AS rows, t.npos::BIGINT AS positives,
       CASE WHEN t.npos > 0 AND t.nneg > 0 THEN (a.rank_sum - t.npos * (t.npos + 1) / 2.0) / (t.npos * t.nneg) END AS roc_auc,
       CASE WHEN t.npos > 0 THEN a.ap_num / t.npos END AS average_precision,
       t.brier, t.log_loss,
       CASE WHEN t.n > 0 AND t.npos > 0 THEN (a.ep10 / a.top10) / (t.npos / t.n) ELSE 0.0 END AS lift_at_10,
       CASE WHEN t.npos > 0 THEN a.ep20 / t.npos ELSE 0.0 END AS recall_at_20,
       CASE WHEN t.pp > 0 THEN t.tp / t.pp ELSE 0.0 END AS precision,
       CASE WHEN t.npos > 0 THEN t.tp / t.npos ELSE 0.0 END AS recall,
       CASE WHEN t.pp + t.npos > 0 THEN 2.0 * t.tp / (t.pp + t.npos) ELSE 0.0 END AS f1,
       0.30 * 780 * t.tp - 50 * t.pp AS expected_profit,
       t.n_unique::BIGINT AS n_unique
FROM tot t JOIN agg a USING (scope, method)
ORDER BY scope, method
"""

TIE_AWARE_TOP_K_SQL = f"""
WITH {_LONG_SQL},
ds AS (SELECT scope, method, p, count(*) AS r, sum(y) AS pos FROM long GROUP BY scope, method, p),
tot AS (SELECT scope, method, sum(r) AS n, sum(pos) AS P FROM ds GROUP BY scope, method),
c AS (
  SELECT ds.*, sum(r) OVER (PARTITION BY scope, method ORDER BY p DESC) - r AS before FROM ds
),
k AS (SELECT unnest([0.05, 0.10, 0.20, 0.30]) AS k),
e AS (
  SELECT c.scope, c.method, k.k, greatest(1, ceil(k.k * t.n))::BIGINT AS top_n, t.n, t.P,
         sum(c.pos * least(1.0, greatest(0.0, (greatest(1, ceil(k.k * t.n)) - c.before) / c.r))) AS expected_positives
  FROM c JOIN tot t USING (scope, method) CROSS JOIN k
  GROUP BY c.scope, c.method, k.k, t.n, t.P
)
SELECT scope, method, k::DOUBLE AS k, top_n, expected_positives,
       CASE WHEN n > 0 AND P > 0 THEN (expected_positives / top_n) / (P / n) ELSE 0.0 END AS lift,
       CASE WHEN P > 0 THEN expected_positives / P ELSE 0.0 END AS recall
FROM e ORDER BY scope, method, k
"""

CONFUSION_AT_THRESHOLD_SQL = f"""
WITH {_LONG_SQL},
t AS (SELECT unnest([0.5, 0.1882]) AS threshold)
SELECT scope, method, threshold::DOUBLE AS threshold,
       count(*) FILTER (WHERE p >= threshold AND y = 1) AS tp,
       count(*) FILTER (WHERE p >= threshold AND y = 0) AS fp,
       count(*) FILTER (WHERE p < threshold AND y = 1) AS fn,
       count(*) FILTER (WHERE p < threshold AND y = 0) AS tn
FROM long CROSS JOIN t GROUP BY scope, method, threshold ORDER BY ALL
"""

RELIABILITY_CURVE_SQL = f"""
WITH {_LONG_SQL},
b AS (
  SELECT *, (CASE WHEN p > 0.1 THEN 1 ELSE 0 END + CASE WHEN p > 0.2 THEN 1 ELSE 0 END
           + CASE WHEN p > 0.3 THEN 1 ELSE 0 END + CASE WHEN p > 0.4 THEN 1 ELSE 0 END
           + CASE WHEN p > 0.5 THEN 1 ELSE 0 END + CASE WHEN p > 0.6 THEN 1 ELSE 0 END
           + CASE WHEN p > 0.7 THEN 1 ELSE 0 END + CASE WHEN p > 0.8 THEN 1 ELSE 0 END
           + CASE WHEN p > 0.9 THEN 1 ELSE 0 END)::INTEGER AS bin
  FROM long
)
SELECT scope, method, bin, count(*) AS rows, avg(p) AS mean_score, avg(y) AS positive_rate
FROM b GROUP BY scope, method, bin ORDER BY ALL
"""

_LEFT_BIN = """(CASE WHEN p >= 0.1 THEN 1 ELSE 0 END + CASE WHEN p >= 0.2 THEN 1 ELSE 0 END
           + CASE WHEN p >= 0.3 THEN 1 ELSE 0 END + CASE WHEN p >= 0.4 THEN 1 ELSE 0 END
           + CASE WHEN p >= 0.5 THEN 1 ELSE 0 END + CASE WHEN p >= 0.6 THEN 1 ELSE 0 END
           + CASE WHEN p >= 0.7 THEN 1 ELSE 0 END + CASE WHEN p >= 0.8 THEN 1 ELSE 0 END
           + CASE WHEN p >= 0.9 THEN 1 ELSE 0 END)::INTEGER"""

CALIBRATION_ERROR_SQL = f"""
WITH {_LONG_SQL},
b AS (SELECT scope, method, {_LEFT_BIN} AS bin, count(*) AS r, avg(y) AS my, avg(p) AS mp
      FROM long GROUP BY scope, method, bin)
SELECT scope, method, sum(r * abs(my - mp)) / sum(r) AS ece FROM b GROUP BY scope, method ORDER BY ALL
"""

SCORE_HISTOGRAM_SQL = f"""
WITH {_LONG_SQL},
g AS (SELECT scope, method, count(*) AS n FROM long GROUP BY scope, method),
b AS (SELECT scope, method, {_LEFT_BIN} AS bin, count(*) AS r FROM long GROUP BY scope, method, bin),
allb AS (SELECT g.*, i::INTEGER AS bin FROM g CROSS JOIN range(10) AS t(i))
SELECT a.scope, a.method, a.bin, coalesce(b.r, 0)::BIGINT AS rows, coalesce(b.r, 0) / (a.n * 0.1) AS density
FROM allb a LEFT JOIN b USING (scope, method, bin) ORDER BY ALL
"""

OOF_LONG_TABLE_SQL = """
SELECT customerID, m.method, split, fold, y_true AS label,
       CASE m.method WHEN 'uncal' THEN prob_uncal WHEN 'sigmoid' THEN prob_sigmoid
                     WHEN 'isotonic' THEN prob_isotonic ELSE prob_selected END AS score,
       12.0 * MonthlyCharges AS value
FROM scored_customers CROSS JOIN (VALUES ('uncal'), ('sigmoid'), ('isotonic'), ('selected')) AS m(method)
ORDER BY customerID, method
"""

_FOLD_METRICS_SQL = """
ds AS (SELECT method, fold, p, count(*) AS r, sum(y) AS pos FROM long GROUP BY method, fold, p),
tot AS (SELECT method, fold, sum(r) AS n, sum(pos) AS P FROM ds GROUP BY method, fold),
c AS (SELECT ds.*, sum(r) OVER (PARTITION BY method, fold ORDER BY p DESC) AS cr,
             sum(pos) OVER (PARTITION BY method, fold ORDER BY p DESC) AS cp,
             sum(r) OVER (PARTITION BY method, fold ORDER BY p ASC) - r AS below FROM ds),
m AS (
  SELECT c.method, c.fold,
         CASE WHEN t.P > 0 AND t.n - t.P > 0
              THEN (sum(c.pos * (c.below + (c.r + 1) / 2.0)) - t.P * (t.P + 1) / 2.0) / (t.P * (t.n - t.P)) END AS roc_auc,
         CASE WHEN t.P > 0 THEN sum(c.pos * c.cp / c.cr) / t.P END AS average_precision
  FROM c JOIN tot t ON c.method = t.method AND c.fold IS NOT DISTINCT FROM t.fold
  GROUP BY c.method, c.fold, t.P, t.n
)"""

CV_SUMMARY_SQL = f"""
WITH {_LONG_SQL},
base AS (SELECT method, fold, y, p FROM long WHERE scope = 'oof'),
perfold AS (
  WITH long AS (SELECT * FROM base), {_FOLD_METRICS_SQL} SELECT * FROM m
),
pooled AS (
  WITH long AS (SELECT method, NULL::INTEGER AS fold, y, p FROM base), {_FOLD_METRICS_SQL} SELECT * FROM m
),
spread AS (SELECT method, avg(average_precision) AS mean_ap, stddev_pop(average_precision) AS std_ap
           FROM perfold GROUP BY method)
SELECT method, fold, roc_auc, average_precision, NULL::DOUBLE AS mean_ap, NULL::DOUBLE AS std_ap FROM perfold
UNION ALL
SELECT p.method, NULL::INTEGER, p.roc_auc, p.average_precision, s.mean_ap, s.std_ap
FROM pooled p JOIN spread s USING (method)
ORDER BY method, fold NULLS LAST
"""

PAIRED_COMPARISON_SQL = f"""
WITH long AS (
  SELECT CASE s.side WHEN 'champion' THEN 'champion' ELSE 'challenger' END AS method, fold, y_true AS y,
         CASE s.side WHEN 'champion' THEN prob_selected ELSE prob_uncal END AS p
  FROM scored_customers CROSS JOIN (VALUES ('champion'), ('challenger')) AS s(side)
  WHERE split IN ('train', 'val')
), {_FOLD_METRICS_SQL},
w AS (
  SELECT fold,
         max(CASE WHEN method = 'champion' THEN average_precision END) AS ap_champion,
         max(CASE WHEN method = 'challenger' THEN average_precision END) AS ap_challenger
  FROM m GROUP BY fold
),
d AS (SELECT *, ap_challenger - ap_champion AS diff FROM w),
s AS (SELECT avg(diff) AS mean_diff, stddev_pop(diff) AS std_diff FROM d)
SELECT d.fold, d.ap_champion, d.ap_challenger, d.diff, s.mean_diff, s.std_diff,
       (s.mean_diff >= s.std_diff AND s.mean_diff >= 0.01) AS challenger_wins
FROM d CROSS JOIN s ORDER BY fold
"""

SELECT_CALIBRATION_SQL = f"""
WITH {_LONG_SQL},
base AS (SELECT method, NULL::INTEGER AS fold, y, p FROM long WHERE scope = 'oof' AND method <> 'selected'),
mm AS (WITH long AS (SELECT * FROM base), {_FOLD_METRICS_SQL} SELECT * FROM m),
st AS (SELECT method, avg((p - y) * (p - y)) AS brier, count(DISTINCT p) AS n_unique FROM base GROUP BY method),
t AS (
  SELECT st.method, st.brier, mm.average_precision, st.n_unique
  FROM st JOIN mm USING (method)
),
u AS (SELECT average_precision AS ap0, brier AS b0 FROM t WHERE method = 'uncal'),
e AS (
  SELECT t.*, u.ap0 - t.average_precision AS ap_loss,
         (t.method <> 'uncal' AND u.ap0 - t.average_precision <= 0.005 AND t.n_unique >= 200) AS eligible, u.b0
  FROM t CROSS JOIN u
),
pick AS (
  SELECT coalesce((SELECT method FROM e WHERE eligible
                   ORDER BY brier, CASE WHEN method = 'isotonic' THEN 0 ELSE 1 END LIMIT 1), 'uncal') AS m
)
SELECT e.method, e.brier, e.average_precision, e.n_unique::BIGINT AS n_unique, e.ap_loss, e.eligible,
       e.method = pick.m AS selected,
       e.b0 - (SELECT brier FROM e e2 WHERE e2.method = pick.m) AS brier_gain
FROM e CROSS JOIN pick ORDER BY method
"""


def _test_rows(spark: SparkSession, data_dir: str, score: str = "prob_selected") -> DataFrame:
    scored = read_table(spark, data_dir, "scored_customers").filter(F.col("split") == "test")
    return scored.select(
        preset.ID, F.col(score).alias("score"), F.col("y_true").alias("label"),
        (F.lit(float(preset.VALUE_MONTHS)) * F.col("MonthlyCharges")).alias("value"),
    )


def bootstrap_ci(spark: SparkSession, data_dir: str, replicates: int = 1000, seed: int = preset.SEED) -> DataFrame:
    """Bootstrap 95% intervals of the test metrics and profit per 1,000 customers."""
    return M.bootstrap_intervals(_test_rows(spark, data_dir), replicates, seed)


GATES = [
    ("roc_auc", 0.84), ("average_precision", 0.62), ("lift_at_10", 2.5), ("recall_at_20", 0.50),
]


def objective_gates(spark: SparkSession, data_dir: str, max_gap: float = preset.MAX_RECALL_GAP) -> DataFrame:
    """Test results against the success criteria, one row per gate."""
    from attrition.operators import fairness as FA
    from attrition.operators import profit as P

    champion = read_table(spark, data_dir, "model_versions").filter(F.col("role") == "champion").limit(1)
    t = champion.select("threshold", "offer_cost", "success_rate").first()
    rows = _test_rows(spark, data_dir)
    st = M.score_table(rows, [])
    ms = M.metric_summary(st, [], threshold=t["threshold"])
    pt = P.with_economics(P.profit_table(st, [], [0.0, t["threshold"]]), t["offer_cost"], t["success_rate"])
    prof = pt.groupBy().agg(
        F.max(F.when(F.col("threshold") == F.lit(float(t["threshold"])), F.col("profit_per_1000"))).alias("_pt"),
        F.max(F.when(F.col("threshold") == F.lit(0.0), F.col("profit_per_1000"))).alias("_p0"),
    )
    scored = read_table(spark, data_dir, "scored_customers").filter(F.col("split") == "test")
    sub = FA.subgroup_metrics(scored.withColumn("score", F.col("prob_selected")).withColumn("label", F.col("y_true")),
                              preset.PROTECTED, t["threshold"])
    gap = FA.recall_gaps(sub, preset.PROTECTED, max_gap).agg(F.max("gap").alias("_gap"))
    both = ms.crossJoin(prof).crossJoin(gap)
    rows_ = [F.struct(F.lit(g).alias("gate"), F.col(g).cast("double").alias("value"), F.lit(v).alias("target"),
                      (F.col(g) >= F.lit(v)).alias("passed")) for g, v in GATES]
    rows_ += [
        F.struct(F.lit("profit_vs_all").alias("gate"), F.col("_pt").alias("value"), F.col("_p0").alias("target"),
                 (F.col("_pt") > F.col("_p0")).alias("passed")),
        F.struct(F.lit("profit_positive").alias("gate"), F.col("_pt").alias("value"), F.lit(0.0).alias("target"),
                 (F.col("_pt") > F.lit(0.0)).alias("passed")),
        F.struct(F.lit("recall_gap").alias("gate"), F.col("_gap").alias("value"), F.lit(max_gap).alias("target"),
                 (F.col("_gap") <= F.lit(max_gap)).alias("passed")),
    ]
    return both.select(F.inline(F.array(*rows_)))


def _oof_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_customers").filter(F.col("split").isin("train", "val"))


def calibrate_sigmoid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters of the raw scores per fold, fitted on the other folds."""
    from attrition.operators.calibration import platt_by_fold

    return platt_by_fold(_oof_rows(spark, data_dir), list(range(preset.FOLDS)), "fold", "prob_uncal", "y_true")


def calibrate_isotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing calibration map of the raw scores per fold, as knots."""
    from attrition.operators.calibration import isotonic_by_fold

    return isotonic_by_fold(_oof_rows(spark, data_dir), list(range(preset.FOLDS)), "fold", "prob_uncal", "y_true")


OBJECTIVE_GATES_SQL = f"""
WITH {_LONG_SQL},
v AS (SELECT threshold AS t FROM model_versions WHERE role = 'champion' LIMIT 1),
s AS (SELECT p, y, value FROM long WHERE scope = 'test' AND method = 'selected'),
mb AS ({METRIC_BUNDLE_SQL.replace('ORDER BY scope, method', '')}),
m AS (SELECT * FROM mb WHERE scope = 'test' AND method = 'selected'),
pr AS (
  SELECT (sum(CASE WHEN p >= (SELECT t FROM v) THEN 0.3 * y * value - 50 ELSE 0 END)) * 1000.0 / count(*) AS pt,
         (sum(0.3 * y * value - 50)) * 1000.0 / count(*) AS p0 FROM s
),
g AS (
  SELECT attr, max(tpr) - min(tpr) AS gap FROM (
    SELECT 'gender' AS attr, gender AS lv,
           count(*) FILTER (WHERE y_true = 1 AND prob_selected >= (SELECT t FROM v)) / nullif(count(*) FILTER (WHERE y_true = 1), 0) AS tpr
    FROM scored_customers WHERE split = 'test' GROUP BY gender
    UNION ALL
    SELECT 'SeniorCitizen', SeniorCitizen::VARCHAR,
           count(*) FILTER (WHERE y_true = 1 AND prob_selected >= (SELECT t FROM v)) / nullif(count(*) FILTER (WHERE y_true = 1), 0)
    FROM scored_customers WHERE split = 'test' GROUP BY SeniorCitizen
  ) GROUP BY attr
)
SELECT 'roc_auc' AS gate, roc_auc AS value, 0.84 AS target, roc_auc >= 0.84 AS passed FROM m
UNION ALL SELECT 'average_precision', average_precision, 0.62, average_precision >= 0.62 FROM m
UNION ALL SELECT 'lift_at_10', lift_at_10, 2.5, lift_at_10 >= 2.5 FROM m
UNION ALL SELECT 'recall_at_20', recall_at_20, 0.5, recall_at_20 >= 0.5 FROM m
UNION ALL SELECT 'profit_vs_all', pt, p0, pt > p0 FROM pr
UNION ALL SELECT 'profit_positive', pt, 0.0, pt > 0 FROM pr
UNION ALL SELECT 'recall_gap', max(gap), 0.05, max(gap) <= 0.05 FROM g
"""


LEADERBOARD_METRICS = ("mean_ap", "std_ap", "mean_roc_auc", "std_roc_auc", "pooled_ap", "pooled_roc_auc")


def leaderboard_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged model comparisons as one row per run and variant, with the rank before it.

    A metric logged again replaces the earlier value; missing and NaN values don't count.
    """
    log = spark.read.parquet(table_path(data_dir, "run_entries"))
    log = log.where((F.col("job") == "model_comparison") & F.col("variant").isNotNull()).dropDuplicates(["entry_id"])
    valid = (F.col("kind") == "metric") & F.col("number").isNotNull() & ~F.isnan("number")
    latest = lambda name: F.max(F.when(valid & (F.col("name") == name), F.struct("logged_at", "entry_id", "number")))["number"]
    runs = log.groupBy("run_at", "variant").agg(*[latest(m).alias(m) for m in LEADERBOARD_METRICS])
    best = Window.partitionBy("run_at").orderBy(F.col("mean_ap").desc_nulls_last(), "variant")
    earlier = Window.partitionBy("variant").orderBy("run_at").rowsBetween(Window.unboundedPreceding, -1)
    return runs.withColumn("rank", F.when(F.col("mean_ap").isNotNull(), F.row_number().over(best))).withColumn(
        "previous_rank", F.last("rank", ignorenulls=True).over(earlier)
    )
