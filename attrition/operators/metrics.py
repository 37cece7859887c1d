"""Tie-aware evaluation metrics over scored tables.

Every metric is computed from one *score table*: the rows of each group collapsed
to one row per distinct score with its row count, positive count and positive
value. The collapse is a single aggregation with map-side partial aggregation;
ranking metrics then need one distributed running sum (see
``attrition.functions.ordered``). Row order never changes a result, and ties are
handled exactly: they share one score-table row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.keyed import fast_uniform, poisson_from_uniform
from attrition.functions.numeric import round_half_even, safe_div
from attrition.functions.ordered import running_sums
from attrition.session import cut_lineage

EPS = 2.0**-52


def scope_column(split: str | Column = "split", scopes: Mapping[str, Sequence[str]] | None = None) -> Column:
    """Map a split name to its scope (``oof`` for train/val, ``test``)."""
    scopes = scopes or preset.SCOPES
    s = F.col(split) if isinstance(split, str) else split
    expr = None
    for name, splits in scopes.items():
        cond = s.isin(list(splits))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def long_scores(
    scored: DataFrame,
    methods: Mapping[str, str] | None = None,
    scopes: Mapping[str, Sequence[str]] | None = None,
    value_months: int = preset.VALUE_MONTHS,
    id_col: str = preset.ID,
    label: str = "y_true",
    charge: str = "MonthlyCharges",
    extra: Sequence[str] = (),
) -> DataFrame:
    """One row per (customer, method): id, scope, split, fold, label, score, value."""
    methods = methods or preset.METHOD_COLUMNS
    keep = [
        F.col(id_col),
        scope_column("split", scopes).alias("scope"),
        F.col("split"),
        F.col("fold"),
        F.col(label).cast("int").alias("label"),
        (F.lit(float(value_months)) * F.col(charge)).alias("value"),
        *[F.col(c) for c in extra],
        *[F.col(c).cast("double").alias(m) for m, c in methods.items()],
    ]
    ids = [id_col, "scope", "split", "fold", "label", "value", *extra]
    base = scored.select(*keep).filter(F.col("scope").isNotNull())
    return base.unpivot(ids, list(methods), "method", "score")


def score_table(
    rows: DataFrame,
    by: Sequence[str],
    score: str = "score",
    label: str = "label",
    value: str | None = "value",
    weight: str | None = None,
) -> DataFrame:
    """Collapse rows to one row per (by..., score): rows, pos, pos_value."""
    w = F.col(weight) if weight else F.lit(1)
    y = F.col(label).cast("long")
    aggs = [
        F.sum(w).cast("long").alias("rows"),
        F.sum(w * y).cast("long").alias("pos"),
    ]
    if value:
        aggs.append(F.sum(w * y * F.col(value)).alias("pos_value"))
    return (
        rows.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).alias("score"))
        .agg(*aggs)
    )


def group_totals(st: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: n rows, P positives, N negatives, distinct scores."""
    return st.groupBy(*by).agg(
        F.sum("rows").alias("n"),
        F.sum("pos").alias("n_pos"),
        (F.sum("rows") - F.sum("pos")).alias("n_neg"),
        F.count("*").alias("n_unique"),
    )


def _join_totals(st: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    if not by:
        return st.crossJoin(totals)
    t = totals.select(*[F.col(c).alias(f"_g_{c}") for c in by], "n", "n_pos", "n_neg", "n_unique")
    cond = [st[c].eqNullSafe(t[f"_g_{c}"]) for c in by]
    return st.join(t, cond, "inner").drop(*[f"_g_{c}" for c in by])


def ranked_table(st: DataFrame, by: Sequence[str]) -> DataFrame:
    """Score table with running counts from the highest score down and group totals."""
    cum = running_sums(st, by, [("score", True)], ["rows", "pos"])
    return _join_totals(cum, group_totals(st, by), by)


def expected_positives_expr(top_n: Column) -> Column:
    """Tie-aware positives in the first ``top_n`` rows: the tied group at the cut-off
    contributes its positives in proportion to the slots left for it."""
    before = F.col("cum_rows") - F.col("rows")
    frac = F.least(F.greatest((top_n - before) / F.col("rows"), F.lit(0.0)), F.lit(1.0))
    return F.col("pos") * frac


def top_n_expr(k: Column, n: Column) -> Column:
    return F.greatest(F.lit(1), F.ceil(k * n)).cast("long")


def metric_summary(
    st: DataFrame,
    by: Sequence[str],
    threshold: float = 0.5,
    lift_k: float = 0.10,
    recall_k: float = 0.20,
    flat_value: float = preset.FLAT_VALUE,
    success_rate: float = preset.SUCCESS_RATE,
    offer_cost: float = preset.OFFER_COST,
) -> DataFrame:
    """The standard bundle per group from a score table."""
    rt = ranked_table(st, by)
    s, rows, pos = F.col("score"), F.col("rows"), F.col("pos")
    neg = rows - pos
    q = F.least(F.greatest(s, F.lit(EPS)), F.lit(1.0 - EPS))
    at = s >= F.lit(float(threshold))
    lift_top = top_n_expr(F.lit(lift_k), F.col("n"))
    recall_top = top_n_expr(F.lit(recall_k), F.col("n"))
    agg = rt.groupBy(*by).agg(
        F.first("n").alias("rows"),
        F.first("n_pos").alias("positives"),
        F.first("n_neg").alias("negatives"),
        F.first("n_unique").alias("n_unique"),
        F.sum(neg * (F.col("cum_pos") - pos + pos / F.lit(2.0))).alias("_auc_num"),
        F.sum(pos * F.col("cum_pos") / F.col("cum_rows")).alias("_ap_num"),
        F.sum(rows * s * s - F.lit(2.0) * s * pos + pos).alias("_sq"),
        F.sum(-(pos * F.log(q)) - neg * F.log(F.lit(1.0) - q)).alias("_ll"),
        F.sum(expected_positives_expr(lift_top)).alias("_ep_lift"),
        F.first(lift_top).alias("_top_lift"),
        F.sum(expected_positives_expr(recall_top)).alias("_ep_recall"),
        F.sum(F.when(at, pos).otherwise(0)).alias("_tp"),
        F.sum(F.when(at, rows).otherwise(0)).alias("_pp"),
    )
    n, P, N = F.col("rows"), F.col("positives"), F.col("negatives")
    tp, pp = F.col("_tp"), F.col("_pp")
    base_rate = safe_div(P, n)
    return agg.select(
        *by,
        "rows",
        "positives",
        F.when((P > 0) & (N > 0), F.col("_auc_num") / (P * N).cast("double")).alias("roc_auc"),
        F.when(P > 0, F.col("_ap_num") / P).alias("average_precision"),
        (F.col("_sq") / n).alias("brier"),
        (F.col("_ll") / n).alias("log_loss"),
        F.when((n > 0) & (P > 0), F.col("_ep_lift") / F.col("_top_lift") / base_rate)
        .otherwise(F.lit(0.0))
        .alias("lift_at_10"),
        safe_div(F.col("_ep_recall"), P).alias("recall_at_20"),
        safe_div(tp, pp).alias("precision"),
        safe_div(tp, P).alias("recall"),
        safe_div(F.lit(2.0) * tp, pp + P).alias("f1"),
        (F.lit(success_rate * flat_value) * tp - F.lit(offer_cost) * pp).alias("expected_profit"),
        "n_unique",
    )


def ranking_only(st: DataFrame, by: Sequence[str]) -> DataFrame:
    """ROC-AUC and average precision per group (no threshold metrics)."""
    rt = ranked_table(st, by)
    pos, rows = F.col("pos"), F.col("rows")
    agg = rt.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("n_pos").alias("positives"),
        F.first("n_neg").alias("negatives"),
        F.first("n_unique").alias("n_unique"),
        F.sum((rows - pos) * (F.col("cum_pos") - pos + pos / F.lit(2.0))).alias("_auc_num"),
        F.sum(pos * F.col("cum_pos") / F.col("cum_rows")).alias("_ap_num"),
        F.sum(rows * F.col("score") * F.col("score") - F.lit(2.0) * F.col("score") * pos + pos).alias("_sq"),
    )
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(
        *by,
        "n",
        "positives",
        "negatives",
        "n_unique",
        F.when((P > 0) & (N > 0), F.col("_auc_num") / (P * N).cast("double")).alias("roc_auc"),
        F.when(P > 0, F.col("_ap_num") / P).alias("average_precision"),
        (F.col("_sq") / F.col("n")).alias("brier"),
    )


def top_k_table(st: DataFrame, by: Sequence[str], ks: Sequence[float]) -> DataFrame:
    """Tie-aware expected positives, lift and recall in the top k share, per k."""
    rt = ranked_table(st, by)
    kt = rt.withColumn("k", F.explode(F.array(*[F.lit(float(k)) for k in ks])))
    top = top_n_expr(F.col("k"), F.col("n"))
    agg = kt.groupBy(*by, "k").agg(
        F.first(top).alias("top_n"),
        F.first("n").alias("_n"),
        F.first("n_pos").alias("_npos"),
        F.sum(expected_positives_expr(top)).alias("expected_positives"),
    )
    n, P = F.col("_n"), F.col("_npos")
    return agg.select(
        *by,
        "k",
        "top_n",
        "expected_positives",
        F.when((n > 0) & (P > 0), F.col("expected_positives") / F.col("top_n") / (P / n))
        .otherwise(F.lit(0.0))
        .alias("lift"),
        safe_div(F.col("expected_positives"), P).alias("recall"),
    )


def confusion_counts(st: DataFrame, by: Sequence[str], thresholds: Sequence[float]) -> DataFrame:
    """TP, FP, FN, TN per group and threshold, predicting positive at score >= t."""
    ts = sorted(set(float(t) for t in thresholds))
    tt = st.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in ts])))
    at = F.col("score") >= F.col("threshold")
    neg = F.col("rows") - F.col("pos")
    agg = tt.groupBy(*by, "threshold").agg(
        F.sum(F.when(at, F.col("pos")).otherwise(0)).cast("long").alias("tp"),
        F.sum(F.when(at, neg).otherwise(0)).cast("long").alias("fp"),
        F.sum(F.when(~at, F.col("pos")).otherwise(0)).cast("long").alias("fn"),
        F.sum(F.when(~at, neg).otherwise(0)).cast("long").alias("tn"),
    )
    return agg


def decile_bin(score: Column, right_closed: bool, bins: int = 10) -> Column:
    """Equal-width bin of a [0, 1] score against literal decimal edges i / bins.

    Left-closed bins put a score equal to an edge in the upper bin (the last bin
    also holds 1.0); right-closed bins put it in the lower bin (bin 0 holds 0).
    """
    edges = [float(f"{i / bins:.10g}") for i in range(1, bins)]
    if right_closed:
        idx = sum((score > F.lit(e)).cast("int") for e in edges)
    else:
        idx = sum((score >= F.lit(e)).cast("int") for e in edges)
    return idx.cast("int")


def reliability(st: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Rows, mean score and positive rate per right-closed bin; empty bins absent."""
    b = st.withColumn("bin", decile_bin(F.col("score"), True, bins))
    agg = b.groupBy(*by, "bin").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("score")).alias("_ss"),
        F.sum("pos").alias("_pos"),
    )
    return agg.select(
        *by, "bin", "rows",
        (F.col("_ss") / F.col("rows")).alias("mean_score"),
        (F.col("_pos") / F.col("rows")).alias("positive_rate"),
    )


def calibration_error(st: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Expected calibration error over left-closed bins (the last holds 1.0)."""
    b = st.withColumn("bin", decile_bin(F.col("score"), False, bins))
    per_bin = b.groupBy(*by, "bin").agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") * F.col("score")).alias("_ss"),
        F.sum("pos").alias("_pos"),
    )
    return per_bin.groupBy(*by).agg(
        (
            F.sum(F.abs(F.col("_pos") - F.col("_ss"))) / F.sum("rows")
        ).alias("ece")
    )


def histogram(st: DataFrame, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Rows and density per left-closed bin, all bins present (empty ones with 0)."""
    spark = st.sparkSession
    b = st.withColumn("bin", decile_bin(F.col("score"), False, bins))
    counts = b.groupBy(*by, "bin").agg(F.sum("rows").alias("rows"))
    groups = st.select(*by).distinct()
    allbins = groups.crossJoin(spark.range(bins).select(F.col("id").cast("int").alias("bin")))
    totals = st.groupBy(*by).agg(F.sum("rows").alias("_n"))
    full = allbins.join(counts, [*by, "bin"], "left").join(totals, list(by), "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return full.select(
        *by, "bin", rows.alias("rows"),
        safe_div(rows, F.col("_n") * F.lit(1.0 / bins)).alias("density"),
    )


def average_precision_by(rows: DataFrame, by: Sequence[str], score: str, label: str) -> DataFrame:
    """Average precision (and ROC-AUC) per group straight from row-level data."""
    st = score_table(rows, by, score=score, label=label, value=None)
    return ranking_only(st, by)


def exact_quantiles(st: DataFrame, by: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    Position q x (n - 1) (0-based) is read from ascending running counts of the
    score table, so no group is ever sorted in one task.
    """
    asc = running_sums(st, by, [("score", False)], ["rows"], prefix="asc_")
    totals = st.groupBy(*by).agg(F.sum("rows").alias("_n"))
    t = asc.join(totals, list(by), "inner") if by else asc.crossJoin(totals)
    t = t.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in qs])))
    pos = F.col("q") * (F.col("_n") - F.lit(1))
    lo = F.floor(pos)
    hi = F.least(lo + F.lit(1), F.col("_n") - F.lit(1))
    agg = t.groupBy(*by, "q").agg(
        F.min(F.when(F.col("asc_rows") > lo, F.col("score"))).alias("_lo"),
        F.min(F.when(F.col("asc_rows") > hi, F.col("score"))).alias("_hi"),
        F.first(pos - lo).alias("_frac"),
    )
    return agg.select(*by, "q", (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("value"))


BOOTSTRAP_METRICS = ["roc_auc", "average_precision", "brier", "lift_at_10", "recall_at_20", "precision", "recall", "f1",
                     "profit_per_1000"]


def with_profit(st: DataFrame, by: Sequence[str], metrics: DataFrame, threshold: float, offer_cost: float, success_rate: float) -> DataFrame:
    """Add profit_per_1000 at ``threshold`` (value-weighted revenue) to per-group metrics."""
    at = F.col("score") >= F.lit(float(threshold))
    prof = st.groupBy(*by).agg(
        (F.sum(F.when(at, F.lit(success_rate) * F.col("pos_value") - F.lit(offer_cost) * F.col("rows")).otherwise(0.0))
         * F.lit(1000.0) / F.sum("rows")).alias("profit_per_1000")
    )
    return metrics.join(prof, list(by)) if by else metrics.crossJoin(prof)


def _metrics_long(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """(by..., metric, v): the bootstrap metrics of each group as rows."""
    return table.select(*by, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in BOOTSTRAP_METRICS
    ])))


def replicate_metrics(
    rows: DataFrame, by: Sequence[str], replicates: int, seed: int, threshold: float, offer_cost: float, success_rate: float, id_col: str
) -> DataFrame:
    """(by..., replicate, metric, v): the metrics of every resample with both classes.

    Each replicate weights every row by a Poisson(1) count drawn from a hash of
    (seed, replicate, id), the distributed form of resampling with replacement
    (equal size in expectation). A customer has the same weight in every group, so groups
    can be compared replicate by replicate. Weighted rows are collapsed to a score table per
    replicate with map-side partial aggregation, so the shuffle carries at most
    replicates x distinct scores rows.
    """
    reps = rows.sparkSession.range(replicates).select(F.col("id").cast("int").alias("replicate"))
    weighted = (
        rows.crossJoin(F.broadcast(reps))
        .withColumn("_u", fast_uniform(seed, "bootstrap", F.col("replicate"), F.col(id_col)))
        .withColumn("_w", poisson_from_uniform(F.col("_u")))
        .filter(F.col("_w") > 0)
    )
    keys = [*by, "replicate"]
    st = cut_lineage(score_table(weighted, keys, weight="_w"))
    per = with_profit(st, keys, metric_summary(st, keys, threshold=threshold), threshold, offer_cost, success_rate)
    return _metrics_long(per.filter((F.col("positives") > 0) & (F.col("positives") < F.col("rows"))), keys)


def _with_intervals(point: DataFrame, drawn: DataFrame, by: Sequence[str], alpha: float) -> DataFrame:
    """(by..., metric, point, lower, upper, replicates)."""
    keys = [*by, "metric"]
    ci = drawn.groupBy(*keys).agg(F.percentile("v", [alpha / 2, 1 - alpha / 2]).alias("_p"), F.count("*").cast("int").alias("replicates"))
    return point.join(ci, keys, "left").select(
        *keys, F.col("v").alias("point"), round_half_even(F.col("_p")[0], 4).alias("lower"),
        round_half_even(F.col("_p")[1], 4).alias("upper"), F.coalesce("replicates", F.lit(0)).alias("replicates"),
    )


def bootstrap_intervals(
    rows: DataFrame,
    replicates: int = 1000,
    seed: int = preset.SEED,
    threshold: float = preset.CHAMPION_THRESHOLD,
    offer_cost: float = preset.OFFER_COST,
    success_rate: float = preset.SUCCESS_RATE,
    id_col: str = preset.ID,
    alpha: float = 0.05,
) -> DataFrame:
    """Point estimates and percentile intervals of the test metrics; see :func:`replicate_metrics`."""
    st = score_table(rows, [])
    point = with_profit(st, [], metric_summary(st, [], threshold=threshold), threshold, offer_cost, success_rate)
    drawn = replicate_metrics(rows, [], replicates, seed, threshold, offer_cost, success_rate, id_col)
    return _with_intervals(_metrics_long(point, []), drawn, [], alpha)


def paired_intervals(
    rows: DataFrame, model: str, first: str, second: str, replicates: int = 1000, seed: int = preset.SEED,
    threshold: float = preset.CHAMPION_THRESHOLD, offer_cost: float = preset.OFFER_COST, success_rate: float = preset.SUCCESS_RATE,
    id_col: str = preset.ID, alpha: float = 0.05,
) -> DataFrame:
    """Intervals of two models' metrics and, as ``difference``, of ``first`` minus ``second``.

    ``rows`` have a row per customer and model, named in column ``model``. Both models are
    judged on the same resamples.
    """
    st = cut_lineage(score_table(rows, [model]))
    point = _metrics_long(with_profit(st, [model], metric_summary(st, [model], threshold=threshold), threshold, offer_cost, success_rate), [model])
    drawn = replicate_metrics(rows, [model], replicates, seed, threshold, offer_cost, success_rate, id_col)

    def with_difference(table: DataFrame, keys: Sequence[str]) -> DataFrame:
        table = cut_lineage(table)
        side = lambda name: F.max(F.when(F.col(model) == name, F.col("v")))
        gap = table.groupBy(*keys).agg((side(first) - side(second)).alias("v")).withColumn(model, F.lit("difference"))
        return table.unionByName(gap.where("v is not null"))

    return _with_intervals(with_difference(point, ["metric"]), with_difference(drawn, ["replicate", "metric"]), [model], alpha)
