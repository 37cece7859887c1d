"""Feature engineering and fitted preprocessing state (medians, modes, scales, levels).

The engineered features are one projection. Fitted state is small (one row per
feature or level) and is kept as a DataFrame, so applying it is a broadcast join
or, for scoring, literal column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.numeric import safe_div
from attrition.operators.metrics import exact_quantiles


def tenure_bucket(tenure: Column, outside: str | None = None) -> Column:
    """Right-closed month buckets 0-6m ... 49-72m; ``outside`` beyond 0-72, null when null."""
    expr = None
    for lo, hi, label in preset.TENURE_BUCKETS:
        cond = tenure.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.when(tenure.isNotNull(), F.lit(outside))
    return expr


def _all_present(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def engineered_columns(columns: Sequence[str], outside_bucket: str | None = None) -> dict[str, Column]:
    """The eight engineered features and customer value as expressions.

    Rules whose input columns are absent are skipped. A null input gives a null
    feature (``greatest`` would otherwise skip nulls).
    """
    have = set(columns)
    out: dict[str, Column] = {}
    if "tenure" in have:
        out["tenure_bucket"] = tenure_bucket(F.col("tenure"), outside_bucket)
    if {"TotalCharges", "tenure"} <= have:
        avg = F.col("TotalCharges") / F.greatest(F.col("tenure"), F.lit(1)).cast("double")
        out["avg_monthly_spend"] = F.when(_all_present(["TotalCharges", "tenure"]), avg)
        if "MonthlyCharges" in have:
            out["charge_increase_ratio"] = F.when(
                _all_present(["TotalCharges", "tenure", "MonthlyCharges"]),
                F.col("MonthlyCharges") / F.greatest(avg, F.lit(1.0)),
            )
    services = [c for c in preset.SERVICE_COLUMNS if c in have]
    if services:
        out["num_services"] = sum((F.col(c) == "Yes").cast("int") for c in services)
    if {"OnlineSecurity", "TechSupport"} <= have:
        out["has_protection_bundle"] = F.when(
            _all_present(["OnlineSecurity", "TechSupport"]),
            ((F.col("OnlineSecurity") == "Yes") | (F.col("TechSupport") == "Yes")).cast("int"),
        )
    if "PaymentMethod" in have:
        out["is_auto_pay"] = F.lower(F.col("PaymentMethod")).contains("automatic").cast("int")
    if "Contract" in have:
        out["is_month_to_month"] = (F.col("Contract") == "Month-to-month").cast("int")
    if {"InternetService", "TechSupport"} <= have:
        out["fiber_no_support"] = F.when(
            _all_present(["InternetService", "TechSupport"]),
            ((F.col("InternetService") == "Fiber optic") & (F.col("TechSupport") == "No")).cast("int"),
        )
    if "MonthlyCharges" in have:
        out["customer_value"] = F.lit(float(preset.VALUE_MONTHS)) * F.col("MonthlyCharges")
    return out


def engineer(df: DataFrame, outside_bucket: str | None = None) -> DataFrame:
    return df.withColumns(engineered_columns(df.columns, outside_bucket))


def categorical_text(c: str) -> Column:
    """A categorical feature as text: 0/1 features and SeniorCitizen as '0'/'1'."""
    return F.col(c).cast("string")


def numeric_long(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """(feature, value) rows for numeric features."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features
    ])))


def categorical_long(df: DataFrame, features: Sequence[str], id_col: str | None = None) -> DataFrame:
    """(id?, feature, value) rows for categorical features, values as text."""
    keep = [F.col(id_col)] if id_col else []
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), categorical_text(f).alias("value")) for f in features
    ])))


def fit_imputer(
    train: DataFrame,
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
) -> DataFrame:
    """Medians of numerics (exact, interpolated) and modes of categoricals (ties: smallest).

    Medians are read from running counts over distinct values (no group is sorted
    in one task); modes from one count per (feature, level).
    """
    parts = []
    if numeric:
        nl = numeric_long(train, numeric).filter(F.col("value").isNotNull())
        st = nl.groupBy("feature", F.col("value").alias("score")).agg(F.count("*").alias("rows"))
        parts.append(exact_quantiles(st, ["feature"], [0.5]).select(
            "feature", F.lit("numeric").alias("kind"), "value", F.lit(None).cast("string").alias("level")
        ))
    if categorical:
        cl = categorical_long(train, categorical).filter(F.col("value").isNotNull())
        counts = cl.groupBy("feature", "value").agg(F.count("*").alias("k"))
        parts.append(counts.groupBy("feature").agg(
            F.min_by("value", F.struct(-F.col("k"), F.col("value"))).alias("level")
        ).select("feature", F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("value"), "level"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_scaler(train: DataFrame, medians: DataFrame, numeric: Sequence[str] = preset.NUMERIC_FEATURES) -> DataFrame:
    """Mean and population std (1 when 0) of numerics after median imputation."""
    nl = numeric_long(train, numeric)
    med = medians.filter(F.col("kind") == "numeric").select("feature", F.col("value").alias("_m"))
    filled = nl.join(F.broadcast(med), "feature", "left").withColumn("value", F.coalesce("value", "_m"))
    agg = filled.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("_s"))
    return agg.select("feature", "mean", F.when(F.col("_s") == 0, 1.0).otherwise(F.col("_s")).alias("std"))


def fit_levels(train: DataFrame, categorical: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Sorted distinct non-null training levels per categorical feature."""
    cl = categorical_long(train, categorical).filter(F.col("value").isNotNull())
    return cl.groupBy("feature").agg(F.array_sort(F.collect_set("value")).alias("levels"))


def one_hot_long(
    df: DataFrame, levels: DataFrame, modes: DataFrame, id_col: str = preset.ID,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
) -> DataFrame:
    """(id, feature, level, indicator) over fitted levels; nulls take the mode first."""
    cl = categorical_long(df, categorical, id_col)
    m = modes.select("feature", F.col("level").alias("_mode"))
    filled = cl.join(F.broadcast(m), "feature", "left").withColumn("value", F.coalesce("value", "_mode"))
    withlv = filled.join(F.broadcast(levels), "feature", "inner")
    ex = withlv.select(id_col, "feature", "value", F.explode("levels").alias("level"))
    return ex.select(
        id_col, "feature", "level",
        F.coalesce((F.col("value") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"),
    )


def class_weight_table(train: DataFrame, label: str) -> DataFrame:
    """Rows per label, balanced weight n / (2 rows) and the negatives/positives ratio."""
    counts = train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count("*").alias("rows"))
    tot = counts.agg(
        F.sum("rows").alias("_n"),
        F.sum(F.when(F.col("label") == 1, F.col("rows"))).alias("_p"),
        F.sum(F.when(F.col("label") == 0, F.col("rows"))).alias("_q"),
    )
    t = counts.crossJoin(tot)
    return t.select(
        "label", F.col("rows").cast("long"),
        (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        safe_div(F.coalesce(F.col("_q"), F.lit(0)), F.col("_p"), default=None).alias("positive_ratio"),
    )
