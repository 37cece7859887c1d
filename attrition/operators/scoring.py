"""Scoring with a deployed calibrated logistic ensemble stored as fitted terms.

A model version is a few hundred rows of ``model_terms`` (medians, means, scales,
modes, coefficients, Platt parameters per ensemble member) plus one row of
``model_versions``. That state is fixed-size, so it is read once (with a size
guard) and compiled into literal column expressions: scoring is then a single
projection inside whole-stage codegen, needs no join or shuffle, and runs the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.numeric import round_half_even
from attrition.functions.ordered import row_numbers
from attrition.operators.features import engineered_columns
from attrition.session import cut_lineage
from attrition.sources.tables import read_table

MAX_TERM_ROWS = 100_000
UNSEEN_BUCKET = "out_of_range"


@dataclass
class Member:
    """Fitted state of one ensemble member; a null fitted value is kept as None."""

    intercept: float | None = 0.0
    median: dict[str, float] = field(default_factory=dict)
    mean: dict[str, float] = field(default_factory=dict)
    std: dict[str, float] = field(default_factory=dict)
    coef: dict[str, float] = field(default_factory=dict)
    level_coef: dict[str, dict[str, float]] = field(default_factory=dict)
    mode: dict[str, str] = field(default_factory=dict)
    platt_a: float | None = 1.0
    platt_b: float | None = 0.0

    def complete(self) -> bool:
        return None not in (self.intercept, self.platt_a, self.platt_b)


@dataclass
class Model:
    version: str
    threshold: float
    medium_threshold: float
    numeric: list[str]
    categorical: list[str]
    offer_cost: float
    success_rate: float
    value_months: int
    members: list[Member]


class ModelError(RuntimeError):
    pass


def load_model(spark: SparkSession, data_dir: str, version: str | None = None) -> Model:
    """Read one model version (default: the champion) and its fitted terms."""
    versions = read_table(spark, data_dir, "model_versions")
    pick = versions.filter(F.col("model_version") == version) if version else versions.filter(F.col("role") == "champion")
    meta = pick.orderBy(F.col("created_at").desc()).limit(1).collect()
    if not meta:
        raise ModelError(f"no model version {'named ' + version if version else 'with role champion'}")
    m = meta[0]
    terms = read_table(spark, data_dir, "model_terms").filter(F.col("model_version") == m["model_version"]).dropDuplicates()
    rows = terms.limit(MAX_TERM_ROWS + 1).collect()
    if len(rows) > MAX_TERM_ROWS:
        raise ModelError(f"model {m['model_version']} has more than {MAX_TERM_ROWS} terms")
    members: dict[int, Member] = {}
    for r in rows:
        mem = members.setdefault(int(r["member"]), Member())
        kind, feat, lvl = r["kind"], r["feature"], r["level"]
        val = None if r["value"] is None else float(r["value"])
        if kind == "intercept":
            mem.intercept = val
        elif kind in ("median", "mean", "std"):
            getattr(mem, kind)[feat] = val
        elif kind == "coef" and lvl is None:
            mem.coef[feat] = val
        elif kind == "coef":
            mem.level_coef.setdefault(feat, {})[lvl] = val
        elif kind == "mode":
            mem.mode[feat] = lvl
        elif kind == "platt_a":
            mem.platt_a = val
        elif kind == "platt_b":
            mem.platt_b = val
    if not any(v.complete() for v in members.values()):
        raise ModelError(f"model {m['model_version']} has no member with complete terms")
    return Model(
        version=m["model_version"], threshold=float(m["threshold"]), medium_threshold=float(m["medium_threshold"]),
        numeric=list(m["numeric_features"]), categorical=list(m["categorical_features"]),
        offer_cost=float(m["offer_cost"]), success_rate=float(m["success_rate"]), value_months=int(m["value_months"]),
        members=[members[k] for k in sorted(members)],
    )


def with_model_features(df: DataFrame) -> DataFrame:
    """Engineered features as the model sees them; tenure beyond 0-72 is an unseen bucket."""
    return df.withColumns(engineered_columns(df.columns, outside_bucket=UNSEEN_BUCKET))


def _lit_case(value: Column, table: dict[str, float | None]) -> Column:
    """Coefficient of the level ``value`` takes; 0 for levels without a (non-null) coefficient."""
    table = {k: v for k, v in table.items() if v is not None}
    expr = None
    for lvl in sorted(table):
        cond = value == F.lit(lvl)
        expr = F.when(cond, F.lit(float(table[lvl]))) if expr is None else expr.when(cond, F.lit(float(table[lvl])))
    return F.coalesce(expr, F.lit(0.0)) if expr is not None else F.lit(0.0)


def encoded_numeric(model: Model, mem: Member, f: str) -> Column:
    """(x - mean) / std with nulls imputed by the median; null when a fitted value is null."""
    x = F.coalesce(F.col(f).cast("double"), F.lit(mem.median.get(f)).cast("double"))
    mean, std = mem.mean.get(f, 0.0), mem.std.get(f, 1.0)
    if mean is None or std is None:
        return F.lit(None).cast("double")
    return (x - F.lit(mean)) / F.lit(std or 1.0)


def usable_numeric(mem: Member, f: str) -> bool:
    return mem.coef.get(f) is not None and mem.mean.get(f, 0.0) is not None and mem.std.get(f, 1.0) is not None


def encoded_level(mem: Member, f: str) -> Column:
    v = F.col(f).cast("string")
    mode = mem.mode.get(f)
    return F.coalesce(v, F.lit(mode)) if mode is not None else v


def member_margin(model: Model, mem: Member) -> Column:
    terms = [F.lit(mem.intercept)]
    for f in model.numeric:
        if usable_numeric(mem, f):
            terms.append(F.coalesce(F.lit(mem.coef[f]) * encoded_numeric(model, mem, f), F.lit(0.0)))
    for f in model.categorical:
        if f in mem.level_coef:
            terms.append(_lit_case(encoded_level(mem, f), mem.level_coef[f]))
    return sum(terms[1:], terms[0])


def probability(model: Model) -> Column:
    """Mean over complete members of 1 / (1 + exp(a * margin + b)), unrounded."""
    ps = [F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(m.platt_a) * member_margin(model, m) + F.lit(m.platt_b)))
          for m in model.members if m.complete()]
    return sum(ps[1:], ps[0]) / F.lit(float(len(ps)))


def risk_tier(p: Column, threshold: float, medium_threshold: float) -> Column:
    return F.when(p >= F.lit(threshold), "High").when(p >= F.lit(medium_threshold), "Medium").otherwise("Low")


def score(df: DataFrame, model: Model, id_col: str = preset.ID, keep: Sequence[str] = (), rounded: bool = True) -> DataFrame:
    """customerID, churn_probability (4 decimals), risk_tier, model_version (+ ``keep``)."""
    feats = with_model_features(df)
    p = probability(model)
    prob = round_half_even(p, 4) if rounded else p
    out = feats.select(id_col, *keep, prob.alias("churn_probability"))
    return out.select(
        id_col, *keep, "churn_probability",
        risk_tier(F.col("churn_probability"), model.threshold, model.medium_threshold).alias("risk_tier"),
        F.lit(model.version).alias("model_version"),
    )


def rank_by_risk(scored: DataFrame, id_col: str = preset.ID, score_col: str = "churn_probability", name: str = "rank") -> DataFrame:
    """Number rows 1..n by score descending, ties by id ascending, without a single-task sort.

    Rows are dealt out by ranges of (score, id), which stay even when very many customers
    share a score; each range is numbered on its own and moved by the rows before it.
    """
    dealt = scored.repartitionByRange(F.desc(score_col), F.asc(id_col)).withColumn("_range", F.spark_partition_id())
    return row_numbers(
        cut_lineage(dealt), [], [(score_col, True), (id_col, False)], buckets=[(F.col("_range"), False)], name=name
    ).drop("_range")


def tier_counts(scored: DataFrame) -> DataFrame:
    """Exactly three rows (High, Medium, Low) with count, share and total."""
    spark = scored.sparkSession
    counts = scored.groupBy("risk_tier").agg(F.count("*").alias("_k"))
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(preset.TIERS)], "risk_tier string, _o int")
    tot = scored.agg(F.count("*").alias("total"))
    t = tiers.join(counts, "risk_tier", "left").crossJoin(tot)
    k = F.coalesce("_k", F.lit(0)).cast("long")
    return t.select(
        "risk_tier", k.alias("customers"),
        F.when(F.col("total") > 0, k / F.col("total")).otherwise(0.0).alias("share"),
        F.col("total").cast("long"),
    )


def action_for_tier(tier: Column) -> Column:
    expr = None
    for t, a in preset.TIER_ACTIONS.items():
        expr = F.when(tier == t, F.lit(a)) if expr is None else expr.when(tier == t, F.lit(a))
    return expr
