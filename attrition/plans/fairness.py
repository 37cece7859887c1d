"""Fairness and error-analysis jobs over the stored scored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import preset
from attrition.operators import fairness as FA
from attrition.operators.metrics import scope_column
from attrition.sources.tables import read_table

ID = preset.ID
SLICES = ["gender", "SeniorCitizen", "Contract", "InternetService", "PaymentMethod"]


def _scope_rows(spark: SparkSession, data_dir: str, scope: str, score: str) -> DataFrame:
    scored = read_table(spark, data_dir, "scored_customers")
    t = scored.withColumn("_scope", scope_column("split")).filter(F.col("_scope") == scope)
    return t.withColumn("score", F.col(score)).withColumn("label", F.col("y_true"))


def subgroup_metrics(
    spark: SparkSession, data_dir: str, scope: str = "test", score: str = "prob_selected",
    threshold: float = preset.FAIRNESS_THRESHOLD,
) -> DataFrame:
    """Classification and ranking metrics overall and per level of each slice."""
    return FA.subgroup_metrics(_scope_rows(spark, data_dir, scope, score), SLICES, threshold)


def recall_gap_audit(
    spark: SparkSession, data_dir: str, scope: str = "test", score: str = "prob_selected",
    threshold: float = preset.FAIRNESS_THRESHOLD, limit: float = preset.MAX_RECALL_GAP,
) -> DataFrame:
    """Largest recall gap between groups of each protected attribute, against the limit."""
    sub = FA.subgroup_metrics(_scope_rows(spark, data_dir, scope, score), preset.PROTECTED, threshold)
    return FA.recall_gaps(sub, preset.PROTECTED, limit).select(
        "attribute", "max_recall", "min_recall", "gap", "passed", "all_passed"
    )


def error_types(
    spark: SparkSession, data_dir: str, scope: str = "test", score: str = "prob_selected",
    threshold: float = preset.FAIRNESS_THRESHOLD,
) -> DataFrame:
    """Correct, false-positive or false-negative label of each customer's prediction."""
    rows = _scope_rows(spark, data_dir, scope, score)
    return FA.error_types(rows, threshold, ID, score="score").select(ID, "y_true", "score", "prediction", "error_type")


def top_errors(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The highest-scored false positives and lowest-scored false negatives."""
    return FA.most_confident_errors(error_types(spark, data_dir), n, ID)


_TEST_SQL = """
s AS (SELECT *, prob_selected AS p, y_true AS y FROM scored_customers WHERE split = 'test'),
long AS (
  SELECT 'Overall' AS slice, 'all' AS subgroup, p, y FROM s
  UNION ALL SELECT 'gender', gender, p, y FROM s
  UNION ALL SELECT 'SeniorCitizen', SeniorCitizen::VARCHAR, p, y FROM s
  UNION ALL SELECT 'Contract', Contract, p, y FROM s
  UNION ALL SELECT 'InternetService', InternetService, p, y FROM s
  UNION ALL SELECT 'PaymentMethod', PaymentMethod, p, y FROM s
),
ds AS (SELECT slice, subgroup, p, count(*) AS r, sum(y) AS pos FROM long GROUP BY ALL),
c AS (SELECT *, sum(r) OVER w AS cr, sum(pos) OVER w AS cp,
             sum(r) OVER (PARTITION BY slice, subgroup ORDER BY p) - r AS below
      FROM ds WINDOW w AS (PARTITION BY slice, subgroup ORDER BY p DESC)),
g AS (
  SELECT slice, subgroup, sum(r) AS n, sum(pos) AS npos, sum(r) - sum(pos) AS nneg,
         sum(pos * (below + (r + 1) / 2.0)) AS rank_sum, sum(pos * cp / cr) AS ap_num,
         sum(CASE WHEN p >= 0.18 THEN pos ELSE 0 END) AS tp, sum(CASE WHEN p >= 0.18 THEN r ELSE 0 END) AS pp
  FROM c GROUP BY slice, subgroup
),
m AS (
  SELECT slice, subgroup, n::BIGINT AS n, npos::BIGINT AS positives,
         CASE WHEN n > 0 THEN npos / n ELSE 0.0 END AS base_rate,
         CASE WHEN n > 0 THEN pp / n ELSE 0.0 END AS selection_rate,
         CASE WHEN npos > 0 THEN tp / npos ELSE 0.0 END AS tpr,
         CASE WHEN nneg > 0 THEN (pp - tp) / nneg ELSE 0.0 END AS fpr,
         CASE WHEN pp > 0 THEN tp / pp ELSE 0.0 END AS precision,
         CASE WHEN pp + npos > 0 THEN 2.0 * tp / (pp + npos) ELSE 0.0 END AS f1,
         CASE WHEN npos > 0 AND nneg > 0 THEN (rank_sum - npos * (npos + 1) / 2.0) / (npos * nneg) END AS roc_auc,
         CASE WHEN npos > 0 AND nneg > 0 THEN ap_num / npos END AS average_precision
  FROM g
)"""

SUBGROUP_METRICS_SQL = f"WITH {_TEST_SQL} SELECT * FROM m ORDER BY slice, subgroup"

RECALL_GAP_AUDIT_SQL = f"""WITH {_TEST_SQL},
a AS (SELECT slice AS attribute, max(tpr) AS max_recall, min(tpr) AS min_recall, max(tpr) - min(tpr) AS gap,
             max(tpr) - min(tpr) <= 0.05 AS passed
      FROM m WHERE slice IN ('gender', 'SeniorCitizen') GROUP BY slice)
SELECT *, bool_and(passed) OVER () AS all_passed FROM a ORDER BY attribute
"""

ERROR_TYPES_SQL = """
SELECT customerID, y_true, prob_selected AS score, (prob_selected >= 0.18)::INTEGER AS prediction,
       CASE WHEN (prob_selected >= 0.18)::INTEGER = y_true THEN 'Correct'
            WHEN prob_selected >= 0.18 THEN 'False Positive' ELSE 'False Negative' END AS error_type
FROM scored_customers WHERE split = 'test' ORDER BY customerID
"""

TOP_ERRORS_SQL = f"""
WITH e AS ({ERROR_TYPES_SQL.replace('ORDER BY customerID', '')}),
r AS (
  SELECT error_type, row_number() OVER (PARTITION BY error_type
           ORDER BY CASE WHEN error_type = 'False Positive' THEN -score ELSE score END, customerID) AS position,
         customerID, score
  FROM e WHERE error_type <> 'Correct'
)
SELECT error_type, position::INTEGER AS position, customerID, score FROM r WHERE position <= 10 ORDER BY ALL
"""
