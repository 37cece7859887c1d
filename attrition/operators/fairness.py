"""Fairness and error analysis: metrics per sensitive or business slice, recall
gaps, error types and the most confident mistakes.

Slices are computed in one pass: rows are first collapsed to distinct
(slice columns, score, label) combinations, then each combination is exploded to
its (slice, subgroup) memberships, so the explode touches aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.functions.numeric import safe_div
from attrition.operators import metrics as M

OVERALL = ("Overall", "all")


def slice_table(rows: DataFrame, slices: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Score table keyed by (slice, subgroup, score) with an Overall row set."""
    combos = rows.groupBy(*[F.col(s).cast("string").alias(s) for s in slices], F.col(score).alias("score"),
                          F.col(label).alias("label")).agg(F.count("*").alias("_w"))
    members = [F.struct(F.lit(OVERALL[0]).alias("slice"), F.lit(OVERALL[1]).alias("subgroup"))]
    members += [F.struct(F.lit(s).alias("slice"), F.col(s).alias("subgroup")) for s in slices]
    ex = combos.select(F.inline(F.array(*members)), "score", "label", "_w").filter(F.col("subgroup").isNotNull())
    return M.score_table(ex, ["slice", "subgroup"], value=None, weight="_w")


def subgroup_metrics(rows: DataFrame, slices: Sequence[str], threshold: float, score: str = "score", label: str = "label") -> DataFrame:
    st = slice_table(rows, slices, score, label)
    by = ["slice", "subgroup"]
    rank = M.ranking_only(st, by)
    at = F.col("score") >= F.lit(float(threshold))
    th = st.groupBy(*by).agg(
        F.sum(F.when(at, F.col("pos")).otherwise(0)).alias("_tp"),
        F.sum(F.when(at, F.col("rows")).otherwise(0)).alias("_pp"),
    )
    t = rank.join(th, by)
    n, P, N, tp, pp = F.col("n"), F.col("positives"), F.col("negatives"), F.col("_tp"), F.col("_pp")
    two = (P > 0) & (N > 0)
    return t.select(
        "slice", "subgroup", n.cast("long").alias("n"), P.cast("long").alias("positives"),
        safe_div(P, n).alias("base_rate"),
        safe_div(pp, n).alias("selection_rate"),
        safe_div(tp, P).alias("tpr"),
        safe_div(pp - tp, N).alias("fpr"),
        safe_div(tp, pp).alias("precision"),
        safe_div(F.lit(2.0) * tp, pp + P).alias("f1"),
        F.when(two, F.col("roc_auc")).alias("roc_auc"),
        F.when(two, F.col("average_precision")).alias("average_precision"),
    )


def recall_gaps(sub: DataFrame, attributes: Sequence[str], limit: float) -> DataFrame:
    """Largest recall difference between groups of each attribute, against ``limit``."""
    per = sub.filter(F.col("slice").isin(list(attributes))).groupBy(F.col("slice").alias("attribute")).agg(
        F.max("tpr").alias("max_recall"), F.min("tpr").alias("min_recall")
    )
    per = per.withColumn("gap", F.col("max_recall") - F.col("min_recall")).withColumn("passed", F.col("gap") <= F.lit(limit))
    allp = per.agg(F.bool_and("passed").alias("all_passed"))
    return per.crossJoin(allp)


def error_types(rows: DataFrame, threshold: float, id_col: str, score: str = "score", label: str = "y_true") -> DataFrame:
    pred = (F.col(score) >= F.lit(float(threshold))).cast("int")
    t = rows.select(id_col, F.col(label).cast("int").alias("y_true"), F.col(score).alias("score"), pred.alias("prediction"))
    kind = (
        F.when(F.col("prediction") == F.col("y_true"), "Correct")
        .when(F.col("prediction") == 1, "False Positive")
        .otherwise("False Negative")
    )
    return t.withColumn("error_type", kind)


def most_confident_errors(errors: DataFrame, n: int, id_col: str) -> DataFrame:
    """The n highest-scored false positives and n lowest-scored false negatives."""
    fp = errors.filter(F.col("error_type") == "False Positive").orderBy(F.col("score").desc(), F.col(id_col)).limit(n)
    fn = errors.filter(F.col("error_type") == "False Negative").orderBy(F.col("score").asc(), F.col(id_col)).limit(n)
    both = fp.unionByName(fn)
    order = F.when(F.col("error_type") == "False Positive", -F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("error_type").orderBy(order, F.col(id_col))
    return both.select("error_type", F.row_number().over(w).cast("int").alias("position"), id_col, "score")
