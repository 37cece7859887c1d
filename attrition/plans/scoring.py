"""Scoring jobs: score customers with the deployed model, rank them, summarise
tiers, build contact lists and export files, and project a campaign on the
latest monthly extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.numeric import parse_plain_number, round_half_even
from attrition.operators import explain as EX
from attrition.operators import quality as Q
from attrition.operators import scoring as S
from attrition.plans.customers import _CLEAN_SQL, accepted_customers
from attrition.session import cut_lineage
from attrition.sources import tables
from attrition.sources.sinks import flatten_array, output_dir, write_csv, write_table

ID = preset.ID


def scored_customers(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    return S.score(accepted_customers(spark, data_dir), S.load_model(spark, data_dir, version))


def score_batch(spark: SparkSession, data_dir: str, version: str | None = None) -> DataFrame:
    """Churn probability, risk tier and model version of every accepted customer."""
    return scored_customers(spark, data_dir, version)


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers numbered from highest to lowest churn risk (ties by id)."""
    ranked = S.rank_by_risk(scored_customers(spark, data_dir))
    return ranked.select(ID, F.col("rank").cast("long"), "churn_probability", "risk_tier")


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of scored customers per risk tier, empty tiers included."""
    return S.tier_counts(scored_customers(spark, data_dir))


def top_n_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n customers with the highest churn risk (a bounded top-k, not a full sort)."""
    scored = scored_customers(spark, data_dir)
    top = scored.orderBy(F.col("churn_probability").desc(), F.col(ID).asc()).limit(n)
    ranked = S.rank_by_risk(top)
    return ranked.select(F.col("rank").cast("long"), ID, "churn_probability", "risk_tier")


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention action for each scored customer's risk tier."""
    scored = scored_customers(spark, data_dir)
    return scored.select(ID, "risk_tier", S.action_for_tier(F.col("risk_tier")).alias("recommended_action"))


def contact_list(spark: SparkSession, data_dir: str, tiers: Sequence[str] = ("High", "Medium")) -> DataFrame:
    """Every customer in the chosen tiers, ranked, with the recommended action."""
    ranked = S.rank_by_risk(scored_customers(spark, data_dir))
    chosen = ranked.filter(F.col("risk_tier").isin(list(tiers)))
    return chosen.select(
        ID, F.col("rank").cast("long"), "churn_probability", "risk_tier",
        S.action_for_tier(F.col("risk_tier")).alias("recommended_action"),
    )


def scored_test_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Held-out customers with label, charge, rounded score, prediction and tier, ranked; written as CSV."""
    versions = tables.read_table(spark, data_dir, "model_versions").filter(F.col("role") == "champion").orderBy(F.desc("created_at")).limit(1)
    test = tables.read_table(spark, data_dir, "scored_customers").filter(F.col("split") == "test")
    t = test.crossJoin(F.broadcast(versions.select("threshold", "medium_threshold")))
    prob = round_half_even("prob_selected", 4)
    t = t.select(
        ID, "y_true", "MonthlyCharges", "prob_selected", prob.alias("churn_probability"),
        (F.col("prob_selected") >= F.col("threshold")).cast("int").alias("prediction"),
        F.when(prob >= F.col("threshold"), "High").when(prob >= F.col("medium_threshold"), "Medium")
        .otherwise("Low").alias("risk_tier"),
    )
    ranked = S.rank_by_risk(t, score_col="prob_selected").select(
        F.col("rank").cast("long"), ID, "y_true", "MonthlyCharges", "churn_probability", "prediction", "risk_tier"
    )
    write_csv(ranked, output_dir(ranked, out_dir, "scored_test_export"))
    return ranked


# Extract scoring: the scoring contract applied to monthly extracts.


def _typed_extract(raw: DataFrame) -> DataFrame:
    """TotalCharges parsed (blank or unparsable 0.0); NaN charges treated as missing."""
    out = raw.withColumn("_total_text", F.col("TotalCharges"))
    out = out.withColumn("TotalCharges", F.when(F.col("_total_text").isNotNull(), parse_plain_number("_total_text", 0.0)))
    return out.withColumn(
        "MonthlyCharges", F.when(~F.isnan("MonthlyCharges"), F.col("MonthlyCharges"))
    ).drop("_total_text")


def checked_extract(raw: DataFrame, by: Sequence[str] = ("extract_month",)) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) extract rows under the scoring contract.

    Exact repeats count once; an id with two different valid rows in the same
    ``by`` group (a month) is quarantined. One pass of checks, one aggregation.
    """
    typed = _typed_extract(raw)
    checked = Q.with_errors(typed, Q.request_rule_checks(typed))
    valid = checked.filter(F.size("errors") == 0).drop("errors")
    cols = [c for c in valid.columns if c not in (ID, *by)]
    row = F.struct(*[F.col(c) for c in cols])
    per_id = valid.groupBy(*by, ID).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    accepted = per_id.filter(F.col("_lo") == F.col("_hi")).select(*by, ID, "_lo.*")
    conflicted = per_id.filter(F.col("_lo") != F.col("_hi")).select(*by, ID)
    conflict_rows = valid.join(conflicted, [*by, ID], "left_semi").withColumn("errors", F.array(F.lit(f"{ID}:conflict")))
    quarantine = checked.filter(F.size("errors") > 0).unionByName(conflict_rows)
    return accepted, quarantine


def latest_extract(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Rows of the latest extract_month (from ``path``, Parquet or CSV by suffix, or the data folder)."""
    schema = tables.SCHEMAS["customer_extracts"]
    raw = tables.read_by_suffix(spark, path, schema) if path else tables.read_table(spark, data_dir, "customer_extracts")
    latest = raw.agg(F.max("extract_month")).first()[0]
    return raw.where(F.col("extract_month") == F.lit(latest).cast("date"))


def _scored_latest(spark: SparkSession, data_dir: str, path: str | None = None, rounded: bool = True) -> tuple[DataFrame, DataFrame, S.Model]:
    model = S.load_model(spark, data_dir)
    accepted, quarantine = checked_extract(latest_extract(spark, data_dir, path))
    return accepted, quarantine, model


def score_customer_file(
    spark: SparkSession, data_dir: str, input_path: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score the latest monthly extract and write a ranked contact file with three reasons."""
    accepted, quarantine, model = _scored_latest(spark, data_dir, input_path)
    feats = S.with_model_features(accepted)
    reasons = EX.top_reason_texts(feats, model, k=3)
    scored = S.score(reasons, model, keep=["_reasons"])
    ranked = S.rank_by_risk(scored)
    flat = flatten_array(ranked.withColumn("_r", F.col("_reasons.sentence")), "_r", "reason", 3)
    out = flat.select(F.col("rank").cast("int"), ID, "churn_probability", "risk_tier", "model_version",
                      "reason_1", "reason_2", "reason_3")
    dest = output_dir(out, out_dir, "scored_customer_file")
    write_table(quarantine, f"{dest}/quarantine")
    write_csv(out, f"{dest}/ranked")
    return out


def campaign_projection(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] | None = None,
    offer_cost: float = preset.OFFER_COST, acceptance: float = preset.SUCCESS_RATE,
) -> DataFrame:
    """Targeted customers, expected saves, cost and net value on the latest extract, no labels needed."""
    accepted, _, model = _scored_latest(spark, data_dir)
    ts = list(thresholds) if thresholds else [model.threshold]
    scored = S.score(accepted, model, keep=["MonthlyCharges"])
    tdf = spark.createDataFrame([(float(t),) for t in ts], "threshold double")
    value = F.lit(float(model.value_months)) * F.col("MonthlyCharges")
    hit = F.col("churn_probability") >= F.col("threshold")
    p = F.col("churn_probability")
    per = scored.crossJoin(F.broadcast(tdf)).groupBy("threshold").agg(
        F.count_if(hit).alias("targeted"),
        F.sum(F.when(hit, p)).alias("_sp"),
        F.sum(F.when(hit, value)).alias("_sv"),
        F.sum(F.when(hit, p * value)).alias("_spv"),
    )
    t = tdf.join(per, "threshold", "left")
    n = F.coalesce("targeted", F.lit(0)).cast("long")
    cost = F.lit(offer_cost) * n
    a = F.lit(acceptance)
    return t.select(
        "threshold", n.alias("targeted"),
        (a * n).cast("double").alias("saved_flat"),
        (a * F.coalesce("_sp", F.lit(0.0))).alias("saved_expected"),
        cost.cast("double").alias("cost"),
        (a * F.coalesce("_sv", F.lit(0.0)) - cost).alias("net_flat"),
        (a * F.coalesce("_spv", F.lit(0.0)) - cost).alias("net_expected"),
    )


def campaign_targets(
    spark: SparkSession, data_dir: str, budget: float | None = None, out_dir: str | None = None,
    offer_cost: float = preset.OFFER_COST, acceptance: float = preset.SUCCESS_RATE,
) -> DataFrame:
    """Whom to contact from the latest extract so that ``budget`` earns the highest expected profit.

    By default the budget pays for a fifth of the scored customers. Only contacts with an
    expected profit are made, best first; ties go to the smaller id. Written as CSV.
    """
    accepted, _, model = _scored_latest(spark, data_dir)
    scored = cut_lineage(S.score(accepted, model, keep=["MonthlyCharges"]))
    contacts = scored.count() // 5 if budget is None else int(budget // offer_cost)
    risked = F.col("churn_probability") * F.col("MonthlyCharges")
    net = F.lit(acceptance * model.value_months) * risked - F.lit(offer_cost)
    worth = scored.withColumn("expected_net", net).where("expected_net > 0").withColumn("risked", F.round(risked, 6))
    chosen = S.rank_by_risk(worth, score_col="risked").where(F.col("rank") <= contacts).select(
        F.col("rank").cast("long"), ID, "churn_probability", "MonthlyCharges", "expected_net"
    )
    write_csv(chosen, output_dir(chosen, out_dir, "campaign_targets"))
    return chosen


#: What may change between two extracts of a customer; tenure and its charges always do.
COMPARED = [c for c in preset.FEATURE_FIELDS if c not in ("tenure", "TotalCharges")]


def risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored customer's risk beside that of the latest earlier extract that held them.

    ``changed_fields`` names the attributes that differ between both rows.
    """
    accepted, _ = checked_extract(tables.read_table(spark, data_dir, "customer_extracts"))
    scored = S.score(accepted, S.load_model(spark, data_dir), keep=["extract_month", *COMPARED])
    # A customer has one row a month at most.
    row = F.struct("extract_month", "churn_probability", "risk_tier", *COMPARED)
    before = scored.withColumn("before", F.lag(row).over(Window.partitionBy(ID).orderBy("extract_month"))).where("before is not null")
    changed = F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED])
    return before.select(
        "extract_month", ID, F.col("before.extract_month").alias("previous_month"),
        F.col("before.churn_probability").alias("previous_probability"), "churn_probability",
        F.col("before.risk_tier").alias("previous_tier"), "risk_tier", F.array_sort(F.array_compact(changed)).alias("changed_fields"),
    )


def tier_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-tier counts, shares and mean risk for every monthly extract."""
    model = S.load_model(spark, data_dir)
    extracts = tables.read_table(spark, data_dir, "customer_extracts")
    accepted, _ = checked_extract(extracts)
    scored = S.score(accepted, model, keep=["extract_month"])
    counts = scored.groupBy("extract_month", "risk_tier").agg(
        F.count("*").alias("_k"), F.avg("churn_probability").alias("_mp")
    )
    months = extracts.select("extract_month").distinct().join(
        counts.groupBy("extract_month").agg(F.sum("_k").alias("_n")), "extract_month", "left"
    )
    tiers = spark.createDataFrame([(t,) for t in preset.TIERS], "risk_tier string")
    grid = months.crossJoin(tiers).join(counts, ["extract_month", "risk_tier"], "left")
    k = F.coalesce("_k", F.lit(0)).cast("long")
    return grid.select(
        "extract_month", "risk_tier", k.alias("customers"),
        F.when(F.col("_n") > 0, k / F.col("_n")).otherwise(0.0).alias("share"),
        F.col("_mp").alias("mean_probability"),
    )


_MODEL_SCORE_SQL = """
v AS (SELECT * FROM model_versions WHERE role = 'champion' ORDER BY created_at DESC LIMIT 1),
t AS (SELECT DISTINCT * FROM model_terms WHERE model_version = (SELECT model_version FROM v)),
mem AS (SELECT DISTINCT member FROM t),
e AS (
  SELECT *,
    CASE WHEN tenure BETWEEN 0 AND 6 THEN '0-6m' WHEN tenure BETWEEN 7 AND 12 THEN '7-12m'
         WHEN tenure BETWEEN 13 AND 24 THEN '13-24m' WHEN tenure BETWEEN 25 AND 48 THEN '25-48m'
         WHEN tenure BETWEEN 49 AND 72 THEN '49-72m' WHEN tenure IS NOT NULL THEN 'out_of_range' END AS tenure_bucket,
    TotalCharges / greatest(tenure, 1) AS avg_monthly_spend,
    MonthlyCharges / greatest(TotalCharges / greatest(tenure, 1), 1) AS charge_increase_ratio,
    ((PhoneService = 'Yes')::INT + (MultipleLines = 'Yes')::INT + (OnlineSecurity = 'Yes')::INT + (OnlineBackup = 'Yes')::INT
     + (DeviceProtection = 'Yes')::INT + (TechSupport = 'Yes')::INT + (StreamingTV = 'Yes')::INT + (StreamingMovies = 'Yes')::INT) AS num_services,
    (OnlineSecurity = 'Yes' OR TechSupport = 'Yes')::INTEGER AS has_protection_bundle,
    contains(lower(PaymentMethod), 'automatic')::INTEGER AS is_auto_pay,
    (Contract = 'Month-to-month')::INTEGER AS is_month_to_month,
    (InternetService = 'Fiber optic' AND TechSupport = 'No')::INTEGER AS fiber_no_support
  FROM src
),
num AS (
  UNPIVOT (SELECT customerID, tenure::DOUBLE AS tenure, MonthlyCharges, TotalCharges, avg_monthly_spend,
                  charge_increase_ratio, num_services::DOUBLE AS num_services FROM e)
  ON tenure, MonthlyCharges, TotalCharges, avg_monthly_spend, charge_increase_ratio, num_services
  INTO NAME feature VALUE x
),
cat AS (
  UNPIVOT (SELECT customerID, gender, SeniorCitizen::VARCHAR AS SeniorCitizen, Partner, Dependents, PhoneService,
                  MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV,
                  StreamingMovies, Contract, PaperlessBilling, PaymentMethod, tenure_bucket,
                  has_protection_bundle::VARCHAR AS has_protection_bundle, is_auto_pay::VARCHAR AS is_auto_pay,
                  is_month_to_month::VARCHAR AS is_month_to_month, fiber_no_support::VARCHAR AS fiber_no_support FROM e)
  ON gender, SeniorCitizen, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity,
     OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling,
     PaymentMethod, tenure_bucket, has_protection_bundle, is_auto_pay, is_month_to_month, fiber_no_support
  INTO NAME feature VALUE lv
),
nterm AS (
  SELECT n.customerID, m.member,
         c.value * ((coalesce(n.x, md.value) - mu.value) / sd.value) AS term
  FROM num n CROSS JOIN mem m
  JOIN t c ON c.member = m.member AND c.kind = 'coef' AND c.feature = n.feature AND c.level IS NULL
  LEFT JOIN t md ON md.member = m.member AND md.kind = 'median' AND md.feature = n.feature
  JOIN t mu ON mu.member = m.member AND mu.kind = 'mean' AND mu.feature = n.feature
  JOIN t sd ON sd.member = m.member AND sd.kind = 'std' AND sd.feature = n.feature
  WHERE list_contains((SELECT numeric_features FROM v), n.feature)
),
cterm AS (
  SELECT k.customerID, m.member, coalesce(c.value, 0) AS term
  FROM cat k CROSS JOIN mem m
  LEFT JOIN t mo ON mo.member = m.member AND mo.kind = 'mode' AND mo.feature = k.feature
  LEFT JOIN t c ON c.member = m.member AND c.kind = 'coef' AND c.feature = k.feature AND c.level = coalesce(k.lv, mo.level)
  WHERE list_contains((SELECT categorical_features FROM v), k.feature)
),
margin AS (
  SELECT customerID, member, sum(term) AS s FROM (SELECT * FROM nterm UNION ALL SELECT * FROM cterm) GROUP BY ALL
),
pm AS (
  SELECT g.customerID, 1.0 / (1.0 + exp(a.value * (g.s + i.value) + b.value)) AS p
  FROM margin g
  JOIN t i ON i.member = g.member AND i.kind = 'intercept'
  JOIN t a ON a.member = g.member AND a.kind = 'platt_a'
  JOIN t b ON b.member = g.member AND b.kind = 'platt_b'
),
scored AS (
  SELECT customerID, round_even(avg(p) * 10000, 0) / 10000 AS churn_probability, avg(p) AS raw_probability
  FROM pm GROUP BY customerID
),
tiered AS (
  SELECT s.customerID, s.churn_probability, s.raw_probability,
         CASE WHEN s.churn_probability >= v.threshold THEN 'High'
              WHEN s.churn_probability >= v.medium_threshold THEN 'Medium' ELSE 'Low' END AS risk_tier,
         v.model_version
  FROM scored s CROSS JOIN v
)"""

SCORE_BATCH_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL}
SELECT customerID, churn_probability, risk_tier, model_version FROM tiered ORDER BY customerID
"""

RANK_CUSTOMERS_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL}
SELECT customerID, row_number() OVER (ORDER BY churn_probability DESC, customerID) AS rank, churn_probability, risk_tier
FROM tiered ORDER BY rank
"""

TIER_SUMMARY_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL},
tiers AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low')) x(risk_tier)),
tot AS (SELECT count(*) AS total FROM tiered)
SELECT tiers.risk_tier, count(tiered.customerID) AS customers,
       CASE WHEN any_value(tot.total) > 0 THEN count(tiered.customerID) / any_value(tot.total) ELSE 0.0 END AS share,
       any_value(tot.total) AS total
FROM tiers CROSS JOIN tot LEFT JOIN tiered USING (risk_tier) GROUP BY tiers.risk_tier ORDER BY 1
"""

TOP_N_CUSTOMERS_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL},
r AS (SELECT row_number() OVER (ORDER BY churn_probability DESC, customerID) AS rank, customerID, churn_probability, risk_tier FROM tiered)
SELECT * FROM r WHERE rank <= 10 ORDER BY rank
"""

RECOMMENDED_ACTION_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL}
SELECT customerID, risk_tier,
       CASE risk_tier WHEN 'High' THEN 'voucher_or_upgrade' WHEN 'Medium' THEN 'engagement_or_survey' ELSE 'cross_sell' END
         AS recommended_action
FROM tiered ORDER BY customerID
"""

CONTACT_LIST_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL},
r AS (SELECT customerID, row_number() OVER (ORDER BY churn_probability DESC, customerID) AS rank, churn_probability, risk_tier FROM tiered)
SELECT customerID, rank, churn_probability, risk_tier,
       CASE risk_tier WHEN 'High' THEN 'voucher_or_upgrade' ELSE 'engagement_or_survey' END AS recommended_action
FROM r WHERE risk_tier IN ('High', 'Medium') ORDER BY rank
"""

SCORED_TEST_EXPORT_SQL = """
WITH v AS (SELECT * FROM model_versions WHERE role = 'champion' LIMIT 1),
s AS (SELECT *, round_even(prob_selected * 10000, 0) / 10000 AS cp FROM scored_customers WHERE split = 'test')
SELECT row_number() OVER (ORDER BY prob_selected DESC, customerID) AS rank, customerID, y_true, MonthlyCharges,
       cp AS churn_probability, (prob_selected >= v.threshold)::INTEGER AS prediction,
       CASE WHEN cp >= v.threshold THEN 'High' WHEN cp >= v.medium_threshold THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM s CROSS JOIN v ORDER BY rank
"""

# The scoring contract for extracts, written out as SQL.
_EXTRACT_OK_SQL = " AND ".join(
    [f"{c} IS NOT NULL" for c in preset.FEATURE_FIELDS if c not in ("MonthlyCharges",)]
    + ["MonthlyCharges IS NOT NULL", "isfinite(MonthlyCharges)", "MonthlyCharges >= 0", "tenure BETWEEN 0 AND 100",
       "SeniorCitizen IN (0, 1)",
       "(NOT regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?') OR NOT isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE)) OR TRY_CAST(trim(TotalCharges) AS DOUBLE) >= 0)"]
    + [f"{c} IN ({', '.join(repr(v) for v in levels)})" for c, levels in preset.DOMAINS.items()]
)

_EXTRACT_SQL = f"""
ok AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(TotalCharges), '[+-]?[0-9]+(\\.[0-9]+)?') AND isfinite(TRY_CAST(trim(TotalCharges) AS DOUBLE))
         THEN TRY_CAST(trim(TotalCharges) AS DOUBLE) ELSE 0.0 END AS TotalCharges)
  FROM customer_extracts WHERE {_EXTRACT_OK_SQL}
),
dist AS (SELECT DISTINCT * FROM ok),
acc AS (SELECT * FROM dist WHERE (extract_month, customerID) IN
        (SELECT (extract_month, customerID) FROM dist GROUP BY extract_month, customerID HAVING count(*) = 1))"""

TIER_TREND_BY_MONTH_SQL = f"""WITH {_EXTRACT_SQL},
src AS (SELECT extract_month || '|' || customerID AS customerID, * EXCLUDE (customerID) FROM acc),
{_MODEL_SCORE_SQL},
m AS (SELECT split_part(customerID, '|', 1)::DATE AS extract_month, churn_probability, risk_tier FROM tiered),
months AS (SELECT extract_month, count(*) AS n FROM m GROUP BY 1),
tiers AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low')) x(risk_tier))
SELECT months.extract_month, tiers.risk_tier, count(m.churn_probability) AS customers,
       count(m.churn_probability) / any_value(months.n) AS share, avg(m.churn_probability) AS mean_probability
FROM months CROSS JOIN tiers LEFT JOIN m ON m.extract_month = months.extract_month AND m.risk_tier = tiers.risk_tier
GROUP BY ALL ORDER BY ALL
"""

CAMPAIGN_PROJECTION_SQL = f"""WITH {_EXTRACT_SQL},
src AS (SELECT * FROM acc WHERE extract_month = (SELECT max(extract_month) FROM customer_extracts)),
{_MODEL_SCORE_SQL},
j AS (SELECT tiered.*, src.MonthlyCharges * v.value_months AS value, v.threshold AS t
      FROM tiered JOIN src USING (customerID) CROSS JOIN v)
SELECT any_value(t) AS threshold, count(*) FILTER (WHERE churn_probability >= t) AS targeted,
       0.3 * count(*) FILTER (WHERE churn_probability >= t) AS saved_flat,
       0.3 * coalesce(sum(churn_probability) FILTER (WHERE churn_probability >= t), 0) AS saved_expected,
       50.0 * count(*) FILTER (WHERE churn_probability >= t) AS cost,
       0.3 * coalesce(sum(value) FILTER (WHERE churn_probability >= t), 0) - 50.0 * count(*) FILTER (WHERE churn_probability >= t) AS net_flat,
       0.3 * coalesce(sum(churn_probability * value) FILTER (WHERE churn_probability >= t), 0)
         - 50.0 * count(*) FILTER (WHERE churn_probability >= t) AS net_expected
FROM j
"""


def _explained(spark: SparkSession, data_dir: str):
    return accepted_customers(spark, data_dir), S.load_model(spark, data_dir)


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model term's contribution to member 0's margin, per customer."""
    df, model = _explained(spark, data_dir)
    return EX.contributions(df, model).select(ID, "feature", "level", "value", "contribution")


def global_importance(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """The model terms with the largest mean absolute contribution over all customers."""
    df, model = _explained(spark, data_dir)
    return EX.importance(EX.contributions(df, model), top=top)


def reason_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reason group and plain-language sentence of every active term of every customer."""
    df, model = _explained(spark, data_dir)
    c = EX.contributions(df, model, with_reasons=True)
    return c.select(ID, "feature", "level", "contribution", F.col("group").alias("reason_group"), F.col("sentence").alias("reason"))


def top_reasons(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each customer's strongest churn-raising reasons, at most one per reason group."""
    df, model = _explained(spark, data_dir)
    r = EX.top_reason_texts(S.with_model_features(df), model, k)
    return r.select(ID, F.col("_reasons.sentence").alias("reasons"), F.col("_reasons.group").alias("reason_groups"))


_CONTRIB_SQL = """
c0 AS (
  SELECT n.customerID, n.feature, NULL::VARCHAR AS level, (coalesce(x, md.value) - mu.value) / sd.value AS value,
         c.value * ((coalesce(x, md.value) - mu.value) / sd.value) AS contribution
  FROM num n
  JOIN t c ON c.member = 0 AND c.kind = 'coef' AND c.feature = n.feature AND c.level IS NULL
  LEFT JOIN t md ON md.member = 0 AND md.kind = 'median' AND md.feature = n.feature
  JOIN t mu ON mu.member = 0 AND mu.kind = 'mean' AND mu.feature = n.feature
  JOIN t sd ON sd.member = 0 AND sd.kind = 'std' AND sd.feature = n.feature
  WHERE list_contains((SELECT numeric_features FROM v), n.feature)
  UNION ALL
  SELECT k.customerID, k.feature, coalesce(k.lv, mo.level), 1.0, c.value
  FROM cat k
  LEFT JOIN t mo ON mo.member = 0 AND mo.kind = 'mode' AND mo.feature = k.feature
  JOIN t c ON c.member = 0 AND c.kind = 'coef' AND c.feature = k.feature AND c.level = coalesce(k.lv, mo.level)
  WHERE list_contains((SELECT categorical_features FROM v), k.feature)
)"""

LINEAR_CONTRIBUTIONS_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL}, {_CONTRIB_SQL}
SELECT customerID, feature, level, value, contribution FROM c0 ORDER BY ALL
"""

GLOBAL_IMPORTANCE_SQL = f"""WITH {_CLEAN_SQL}, src AS (SELECT * FROM clean), {_MODEL_SCORE_SQL}, {_CONTRIB_SQL},
m AS (SELECT feature, level, sum(abs(contribution)) / (SELECT count(DISTINCT customerID) FROM c0) AS mean_abs
      FROM c0 GROUP BY feature, level)
SELECT (row_number() OVER (ORDER BY mean_abs DESC, feature, level NULLS FIRST))::INTEGER AS rank, feature, level, mean_abs
FROM m ORDER BY rank LIMIT 15
"""
