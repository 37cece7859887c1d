"""Customer-table jobs: scanning, validation, cleaning, splitting, features and
fitted preprocessing state, all over the raw labelled extract ``telco_customers``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.keyed import normal, uniform
from attrition.functions.numeric import round_half_even
from attrition.operators import features as FE
from attrition.operators import quality as Q
from attrition.operators import sampling as SP
from attrition.sources import tables
from attrition.session import cut_lineage
from attrition.sources.sinks import output_dir, write_splits, write_table

ID, LABEL = preset.ID, preset.LABEL


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract with its explicit schema, every row as delivered."""
    return tables.scan_customers(spark, data_dir)


def validation_report(spark: SparkSession, data_dir: str, min_rows: int = 5000, strict: bool = False) -> DataFrame:
    """Violations per rule and column of the training contract, from one scan."""
    report = Q.validation_counts(tables.scan_customers(spark, data_dir), min_rows)
    if strict:
        Q.assert_valid(report)
    return report


def null_audit(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Missing values per column after cleaning conversions; strict mode fails on any."""
    audit = Q.null_counts(tables.scan_customers(spark, data_dir))
    if strict:
        Q.assert_no_nulls(audit)
    return audit


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on more than one row, separating exact repeats from conflicting records."""
    return Q.duplicate_ids(tables.scan_customers(spark, data_dir))


def accepted_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, validated customers, one row per id (no side effects)."""
    accepted, _ = Q.split_clean(tables.scan_customers(spark, data_dir))
    return accepted


def clean_customers(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted customers; rejected rows are written with their failed rules."""
    accepted, rejected = Q.split_clean(tables.scan_customers(spark, data_dir))
    write_table(rejected, output_dir(rejected, quarantine_dir, "customer_quarantine"))
    return accepted


def split_customers(
    spark: SparkSession, data_dir: str, ratios=preset.SPLIT_RATIOS, seed: int = preset.SEED, folds: int = preset.FOLDS
) -> DataFrame:
    """Accepted customers with exact stratified split and folds (no side effects)."""
    return SP.split_with_folds(accepted_customers(spark, data_dir), LABEL, ratios, folds, seed)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ratios=preset.SPLIT_RATIOS,
    seed: int = preset.SEED,
    folds: int = preset.FOLDS,
    min_rows: int = 5000,
) -> DataFrame:
    """Validate, clean, split 70/15/15 by label with folds, and write the splits.

    Fails before any split is written when fewer than ``min_rows`` customers are accepted. The split table is
    written once (partitioned by split, Parquet and CSV) and the returned
    DataFrame reads it back, so later steps do not recompute the lineage.
    """
    SP.check_ratios(ratios)
    raw = tables.scan_customers(spark, data_dir)
    accepted, rejected = Q.split_clean(raw)
    out = output_dir(raw, out_dir, "prepared_customers")
    write_table(rejected, f"{out}/quarantine")
    accepted = cut_lineage(accepted)
    n = accepted.count()
    if n < min_rows:
        raise Q.ValidationError(f"only {n} customers accepted, fewer than min_rows={min_rows}")
    split = SP.split_with_folds(accepted, LABEL, ratios, folds, seed)
    paths = write_splits(split, out)
    return spark.read.parquet(paths["parquet"]).select(*preset.RAW_COLUMNS, "split", "fold")


def stratified_folds(spark: SparkSession, data_dir: str, include_val: bool = True, k: int = preset.FOLDS, seed: int = preset.SEED) -> DataFrame:
    """Seeded, label-balanced folds over train (and by default val) customers."""
    split = SP.stratified_split(accepted_customers(spark, data_dir), LABEL, seed=seed)
    keep = ["train", "val"] if include_val else ["train"]
    return SP.stratified_folds(split.filter(F.col("split").isin(keep)), LABEL, k, seed).select(ID, "fold")


def sample_rows(spark: SparkSession, data_dir: str, size: int = 500, seed: int = preset.SEED) -> DataFrame:
    """A seeded sample of min(size, n) accepted customers."""
    return SP.seeded_sample(accepted_customers(spark, data_dir), size, seed)


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_customers(spark, data_dir).filter(F.col("split") == "train")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights and the positive-class weight ratio from training labels."""
    return FE.class_weight_table(_train(spark, data_dir), LABEL)


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight engineered features and customer value of every accepted customer."""
    eng = FE.engineer(accepted_customers(spark, data_dir))
    return eng.select(ID, "tenure_bucket", "avg_monthly_spend", "charge_increase_ratio", "num_services",
                      "has_protection_bundle", "is_auto_pay", "is_month_to_month", "fiber_no_support", "customer_value")


def _train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.engineer(_train(spark, data_dir))


def impute_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians of numeric features and modes of categorical features."""
    return FE.fit_imputer(_train_features(spark, data_dir)).select("feature", "kind", "value", "level")


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population scale of each numeric feature after imputation."""
    train = _train_features(spark, data_dir).cache()
    return FE.fit_scaler(train, FE.fit_imputer(train, categorical=[]))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of every accepted customer over the training levels."""
    split = FE.engineer(split_customers(spark, data_dir))
    train = split.filter(F.col("split") == "train")
    levels = FE.fit_levels(train)
    modes = FE.fit_imputer(train, numeric=[]).filter(F.col("kind") == "categorical")
    return FE.one_hot_long(split, levels, modes)


PERTURB_DEFAULTS = {
    "price_inflation": 1.25, "price_noise": 0.05, "p_month_to_month": 0.35, "p_fiber": 0.25,
    "p_electronic_check": 0.20, "p_short_tenure": 0.30, "total_noise": 5.0,
}


def perturb_customers(df: DataFrame, seed: int = preset.SEED, **params) -> DataFrame:
    """A what-if copy with higher prices and riskier contracts, payments, internet and tenure.

    Draws are keyed by (seed, customerID), independent of order and partitioning.
    """
    p = {**PERTURB_DEFAULTS, **params}
    key = F.col(ID)
    price = F.col("MonthlyCharges") * F.lit(p["price_inflation"]) * (F.lit(1.0) + F.lit(p["price_noise"]) * normal(seed, "price", key))
    contract = F.when(uniform(seed, "contract", key) < F.lit(p["p_month_to_month"]), F.lit("Month-to-month")).otherwise(F.col("Contract"))
    internet = F.when(
        (F.col("InternetService") == "DSL") & (uniform(seed, "internet", key) < F.lit(p["p_fiber"])), F.lit("Fiber optic")
    ).otherwise(F.col("InternetService"))
    payment = F.when(
        (F.col("PaymentMethod") != "Electronic check") & (uniform(seed, "payment", key) < F.lit(p["p_electronic_check"])),
        F.lit("Electronic check"),
    ).otherwise(F.col("PaymentMethod"))
    short = (F.floor(uniform(seed, "tenure_value", key) * 6) + 1).cast("int")
    tenure = F.when(
        (F.col("tenure") > 6) & (uniform(seed, "tenure", key) < F.lit(p["p_short_tenure"])), short
    ).otherwise(F.col("tenure"))
    out = df.withColumns({"MonthlyCharges": price, "Contract": contract, "InternetService": internet,
                          "PaymentMethod": payment, "tenure": tenure})
    total = F.greatest(
        F.lit(0.0),
        F.col("MonthlyCharges") * F.col("tenure") + F.lit(p["total_noise"]) * normal(seed, "total", key),
    )
    out = out.withColumn("TotalCharges", total)
    return out.withColumns({
        "MonthlyCharges": round_half_even("MonthlyCharges", 2),
        "TotalCharges": round_half_even("TotalCharges", 2),
    })


def perturb_table(spark: SparkSession, data_dir: str, seed: int = preset.SEED) -> DataFrame:
    """The drift-drill batch: the test customers with the default perturbations."""
    test = split_customers(spark, data_dir).filter(F.col("split") == "test")
    return perturb_customers(test, seed).select(
        ID, "Contract", "InternetService", "PaymentMethod", "tenure", "MonthlyCharges", "TotalCharges", LABEL
    )


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Row checks of the training contract, written out as SQL.
_BAD_ROW_SQL = " OR ".join(
    [f"{c} IS NULL" for c in preset.RAW_COLUMNS]
    + ["NOT isfinite(MonthlyCharges)", "MonthlyCharges <= 0", "tenure NOT BETWEEN 0 AND 72", "SeniorCitizen NOT IN (0, 1)",
       "Churn NOT IN ('Yes', 'No')"]
    + [f"{c} NOT IN ({_sql_list(levels)})" for c, levels in preset.DOMAINS.items()]
)

_CLEAN_SQL = f"""
ok AS (SELECT * FROM telco_customers WHERE NOT ({_BAD_ROW_SQL})),
typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?')
              AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
         THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END AS TotalCharges,
    CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END::INTEGER AS Churn)
  FROM ok
),
dist AS (SELECT DISTINCT * FROM typed),
clean AS (SELECT * FROM dist WHERE customerID IN (SELECT customerID FROM dist GROUP BY customerID HAVING count(*) = 1))"""

CLEAN_CUSTOMERS_SQL = f"WITH {_CLEAN_SQL} SELECT * FROM clean ORDER BY customerID"

_SPLIT_SQL = f"""{_CLEAN_SQL},
r AS (
  SELECT *, row_number() OVER (PARTITION BY Churn ORDER BY substr(md5(concat_ws('|', '42', 'split', customerID)), 1, 16), customerID) AS rk,
         count(*) OVER (PARTITION BY Churn) AS m
  FROM clean
),
s AS (
  SELECT * EXCLUDE (rk, m),
         CASE WHEN rk <= round(m * 0.7) THEN 'train' WHEN rk <= round(m * 0.7) + round(m * 0.15) THEN 'val' ELSE 'test' END AS split
  FROM r
),
f AS (
  SELECT *, CASE WHEN split = 'test' THEN NULL ELSE
         ((row_number() OVER (PARTITION BY Churn, split = 'test'
                              ORDER BY substr(md5(concat_ws('|', '42', 'fold', customerID)), 1, 16), customerID) - 1) % 5)::INTEGER END AS fold
  FROM s
)"""

PREPARE_DATASET_SQL = f"WITH {_SPLIT_SQL} SELECT * FROM f ORDER BY customerID"

STRATIFIED_FOLDS_SQL = f"WITH {_SPLIT_SQL} SELECT customerID, fold FROM f WHERE split <> 'test' ORDER BY customerID"

CLASS_WEIGHTS_SQL = f"""WITH {_SPLIT_SQL},
c AS (SELECT Churn AS label, count(*) AS rows FROM f WHERE split = 'train' GROUP BY Churn),
t AS (SELECT sum(rows) AS n, sum(CASE WHEN label = 1 THEN rows END) AS npos, sum(CASE WHEN label = 0 THEN rows END) AS nneg FROM c)
SELECT label, rows::BIGINT AS rows, n / (2.0 * rows) AS balanced_weight,
       CASE WHEN npos > 0 THEN coalesce(nneg, 0) / npos END AS positive_ratio
FROM c CROSS JOIN t ORDER BY label
"""

_ENGINEER_SQL = """
e AS (
  SELECT *,
    CASE WHEN tenure BETWEEN 0 AND 6 THEN '0-6m' WHEN tenure BETWEEN 7 AND 12 THEN '7-12m'
         WHEN tenure BETWEEN 13 AND 24 THEN '13-24m' WHEN tenure BETWEEN 25 AND 48 THEN '25-48m'
         WHEN tenure BETWEEN 49 AND 72 THEN '49-72m' END AS tenure_bucket,
    TotalCharges / greatest(tenure, 1) AS avg_monthly_spend,
    MonthlyCharges / greatest(TotalCharges / greatest(tenure, 1), 1) AS charge_increase_ratio,
    ((PhoneService = 'Yes')::INT + (MultipleLines = 'Yes')::INT + (OnlineSecurity = 'Yes')::INT + (OnlineBackup = 'Yes')::INT
     + (DeviceProtection = 'Yes')::INT + (TechSupport = 'Yes')::INT + (StreamingTV = 'Yes')::INT + (StreamingMovies = 'Yes')::INT)::INTEGER AS num_services,
    (OnlineSecurity = 'Yes' OR TechSupport = 'Yes')::INTEGER AS has_protection_bundle,
    contains(lower(PaymentMethod), 'automatic')::INTEGER AS is_auto_pay,
    (Contract = 'Month-to-month')::INTEGER AS is_month_to_month,
    (InternetService = 'Fiber optic' AND TechSupport = 'No')::INTEGER AS fiber_no_support,
    12.0 * MonthlyCharges AS customer_value
  FROM src
)"""

ENGINEER_FEATURES_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_ENGINEER_SQL}
SELECT customerID, tenure_bucket, avg_monthly_spend, charge_increase_ratio, num_services, has_protection_bundle,
       is_auto_pay, is_month_to_month, fiber_no_support, customer_value
FROM e ORDER BY customerID
"""

_TRAIN_FEATURES_SQL = f"""{_SPLIT_SQL}, src AS (SELECT * FROM f WHERE split = 'train'), {_ENGINEER_SQL}"""

IMPUTE_FIT_SQL = f"""WITH {_TRAIN_FEATURES_SQL},
num AS (
  SELECT feature, 'numeric' AS kind, median(value) AS value, NULL::VARCHAR AS level FROM (
    UNPIVOT (SELECT tenure::DOUBLE AS tenure, MonthlyCharges, TotalCharges, avg_monthly_spend, charge_increase_ratio,
                    num_services::DOUBLE AS num_services FROM e)
    ON tenure, MonthlyCharges, TotalCharges, avg_monthly_spend, charge_increase_ratio, num_services
    INTO NAME feature VALUE value)
  GROUP BY feature
),
cat AS (
  SELECT feature, value, count(*) AS k FROM (
    UNPIVOT (SELECT {", ".join(f"{c}::VARCHAR AS {c}" for c in preset.CATEGORICAL_FEATURES)} FROM e)
    ON {", ".join(preset.CATEGORICAL_FEATURES)} INTO NAME feature VALUE value)
  GROUP BY feature, value
),
modes AS (
  SELECT feature, 'categorical' AS kind, NULL::DOUBLE AS value, value AS level
  FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY k DESC, value) AS r FROM cat) WHERE r = 1
)
SELECT * FROM num UNION ALL SELECT * FROM modes ORDER BY feature
"""

STANDARDIZE_FIT_SQL = f"""WITH {_TRAIN_FEATURES_SQL},
long AS (
  UNPIVOT (SELECT tenure::DOUBLE AS tenure, MonthlyCharges, TotalCharges, avg_monthly_spend, charge_increase_ratio,
                  num_services::DOUBLE AS num_services FROM e)
  ON tenure, MonthlyCharges, TotalCharges, avg_monthly_spend, charge_increase_ratio, num_services
  INTO NAME feature VALUE value
)
SELECT feature, avg(value) AS mean, CASE WHEN stddev_pop(value) = 0 THEN 1.0 ELSE stddev_pop(value) END AS std
FROM long GROUP BY feature ORDER BY feature
"""

ONE_HOT_ENCODE_SQL = f"""WITH {_SPLIT_SQL}, src AS (SELECT * FROM f), {_ENGINEER_SQL},
long AS (
  SELECT customerID, split, feature, value FROM (
    UNPIVOT (SELECT customerID, split, {", ".join(f"{c}::VARCHAR AS {c}" for c in preset.CATEGORICAL_FEATURES)} FROM e)
    ON {", ".join(preset.CATEGORICAL_FEATURES)} INTO NAME feature VALUE value)
),
levels AS (SELECT DISTINCT feature, value AS level FROM long WHERE split = 'train')
SELECT l.customerID, l.feature, v.level, (l.value = v.level)::INTEGER AS indicator
FROM long l JOIN levels v USING (feature) ORDER BY ALL
"""

DUPLICATE_CUSTOMERS_SQL = """
WITH d AS (SELECT customerID, count(*) AS k FROM telco_customers GROUP BY ALL)
SELECT customerID, sum(k)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct, count(*) > 1 AS conflicting
FROM (SELECT * EXCLUDE (k), k FROM (
        SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines,
               InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
               StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn,
               count(*) AS k
        FROM telco_customers GROUP BY ALL))
GROUP BY customerID HAVING sum(k) > 1 ORDER BY customerID
"""

NULL_AUDIT_SQL = "WITH a AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {cond})::BIGINT AS nulls FROM telco_customers"
    for c, cond in [
        (c, "FALSE" if c == "TotalCharges"
         else "MonthlyCharges IS NULL OR NOT isfinite(MonthlyCharges)" if c == "MonthlyCharges"
         else "Churn IS NULL OR Churn NOT IN ('Yes', 'No')" if c == "Churn"
         else f"{c} IS NULL")
        for c in preset.RAW_COLUMNS
    ]
) + ') SELECT "column", nulls, nulls > 0 AS blocking FROM a ORDER BY "column"'

_VALIDATION_ROWS = (
    [(f"'not_null'", f"'{c}'", f"{c} IS NULL" + (" OR NOT isfinite(MonthlyCharges)" if c == "MonthlyCharges" else ""))
     for c in preset.RAW_COLUMNS]
    + [("'domain'", f"'{c}'", f"{c} IS NOT NULL AND {c} NOT IN ({_sql_list(levels)})") for c, levels in preset.DOMAINS.items()]
    + [("'domain'", "'Churn'", "Churn IS NOT NULL AND Churn NOT IN ('Yes', 'No')"),
       ("'domain'", "'SeniorCitizen'", "SeniorCitizen IS NOT NULL AND SeniorCitizen NOT IN (0, 1)"),
       ("'range'", "'tenure'", "tenure IS NOT NULL AND tenure NOT BETWEEN 0 AND 72"),
       ("'range'", "'MonthlyCharges'", "MonthlyCharges IS NOT NULL AND isfinite(MonthlyCharges) AND MonthlyCharges <= 0"),
       ("'numeric'", "'TotalCharges'",
        "TotalCharges IS NOT NULL AND trim(TotalCharges) <> '' AND NOT regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?')")]
)

VALIDATION_REPORT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT {r} AS rule, {c} AS \"column\", count(*) FILTER (WHERE {cond})::BIGINT AS violations FROM telco_customers"
    for r, c, cond in _VALIDATION_ROWS
) + """
UNION ALL SELECT 'unique', 'customerID', coalesce(sum(k) FILTER (WHERE k > 1), 0)::BIGINT
  FROM (SELECT customerID, count(*) AS k FROM telco_customers GROUP BY customerID)
UNION ALL SELECT 'row_count', '*', (CASE WHEN count(*) < 5000 THEN 1 ELSE 0 END)::BIGINT FROM telco_customers)
SELECT rule, "column", violations, violations = 0 AS passed FROM v ORDER BY rule, "column"
"""

SCAN_CUSTOMERS_SQL = "SELECT " + ", ".join(preset.RAW_COLUMNS) + " FROM telco_customers"
