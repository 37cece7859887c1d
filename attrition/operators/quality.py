"""Validation and cleaning of customer extracts.

Rules are evaluated in one pass as an ``errors`` array column of ``column:rule``
strings, so a whole extract is checked with one scan and invalid rows can be
quarantined with every reason they failed, instead of stopping at the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.numeric import PLAIN_NUMBER, parse_plain_number


class ValidationError(RuntimeError):
    """Raised by strict checks when a table breaks its contract."""


def _missing(c: str) -> Column:
    x = F.col(c)
    if c == "MonthlyCharges":
        return x.isNull() | F.isnan(x)
    return x.isNull()


def training_rule_checks(columns: Sequence[str], numeric_text: bool = True) -> list[tuple[str, str, Column]]:
    """(rule, column, violated) for the training contract, for columns present.

    ``numeric_text`` adds the report-only check that TotalCharges text is blank or
    a plain number; cleaning does not reject on it (unreadable totals become 0.0).
    """
    present = set(columns)
    checks: list[tuple[str, str, Column]] = []
    for c in preset.RAW_COLUMNS:
        if c in present:
            checks.append(("not_null", c, _missing(c)))
    for c, levels in preset.DOMAINS.items():
        if c in present:
            checks.append(("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(levels)))
    if preset.LABEL in present:
        checks.append(("domain", preset.LABEL, F.col(preset.LABEL).isNotNull() & ~F.col(preset.LABEL).isin(preset.LABEL_LEVELS)))
    if "SeniorCitizen" in present:
        checks.append(("domain", "SeniorCitizen", F.col("SeniorCitizen").isNotNull() & ~F.col("SeniorCitizen").isin(preset.SENIOR_LEVELS)))
    if "tenure" in present:
        lo, hi = preset.TENURE_RANGE
        checks.append(("range", "tenure", F.col("tenure").isNotNull() & ~F.col("tenure").between(lo, hi)))
    if "MonthlyCharges" in present:
        m = F.col("MonthlyCharges")
        checks.append(("range", "MonthlyCharges", m.isNotNull() & ~F.isnan(m) & (m <= F.lit(0.0))))
    if numeric_text and "TotalCharges" in present:
        t = F.trim(F.col("TotalCharges"))
        checks.append(("numeric", "TotalCharges", F.col("TotalCharges").isNotNull() & (t != "") & ~t.rlike(PLAIN_NUMBER)))
    return checks


def with_errors(df: DataFrame, checks: Sequence[tuple[str, str, Column]], name: str = "errors") -> DataFrame:
    """Add a sorted array of ``column:rule`` for every violated check."""
    flags = [F.when(cond, F.lit(f"{col}:{rule}")) for rule, col, cond in checks]
    return df.withColumn(name, F.array_sort(F.array_compact(F.array(*flags))))


def cleaned_values(df: DataFrame) -> DataFrame:
    """Type conversions of the cleaning step, applied to every row (no rejection).

    TotalCharges: trimmed, kept when a plain finite decimal, else 0.0.
    Churn: Yes -> 1, No -> 0, anything else null.
    """
    out = df
    if "TotalCharges" in df.columns:
        out = out.withColumn("TotalCharges", parse_plain_number("TotalCharges", 0.0))
    if preset.LABEL in df.columns:
        y = F.col(preset.LABEL)
        out = out.withColumn(preset.LABEL, F.when(y == "Yes", 1).when(y == "No", 0).cast("int"))
    return out


def validation_counts(raw: DataFrame, min_rows: int = 5000) -> DataFrame:
    """Violations per (rule, column) over every raw row, zero-violation rules included."""
    checks = training_rule_checks(raw.columns)
    aggs = [F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)]
    counts = raw.agg(F.count("*").alias("_rows"), *aggs)
    id_col = preset.ID
    per_id = raw.groupBy(id_col).agg(F.count("*").alias("_k"))
    dup_rows = per_id.agg(F.coalesce(F.sum(F.when(F.col("_k") > 1, F.col("_k"))), F.lit(0)).alias("_dups"))
    both = counts.crossJoin(dup_rows)
    rows = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column"), F.col(f"v{i}").cast("long").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ]
    rows.append(F.struct(F.lit("unique").alias("rule"), F.lit(id_col).alias("column"), F.col("_dups").cast("long").alias("violations")))
    rows.append(F.struct(
        F.lit("row_count").alias("rule"), F.lit("*").alias("column"),
        F.when(F.col("_rows") < F.lit(min_rows), 1).otherwise(0).cast("long").alias("violations"),
    ))
    out = both.select(F.inline(F.array(*rows)))
    return out.withColumn("passed", F.col("violations") == 0)


def null_counts(raw: DataFrame) -> DataFrame:
    """Nulls per column after the cleaning conversions, every row counted."""
    clean = cleaned_values(raw)
    cols = [c for c in preset.RAW_COLUMNS if c in clean.columns]
    counts = clean.agg(*[F.count_if(_missing(c)).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("long").alias("nulls")) for c in cols]
    return counts.select(F.inline(F.array(*rows))).withColumn("blocking", F.col("nulls") > 0)


def assert_no_nulls(audit: DataFrame) -> None:
    """Fail listing the columns with missing values (the strict null audit)."""
    bad = audit.filter("blocking").select("column", "nulls").collect()
    if bad:
        raise ValidationError("missing values: " + ", ".join(f"{r['column']}={r['nulls']}" for r in bad))


def assert_valid(report: DataFrame) -> None:
    """Fail when any rule of a validation report has violations (strict mode)."""
    bad = report.filter(~F.col("passed")).select("rule", "column", "violations").collect()
    if bad:
        raise ValidationError("; ".join(f"{r['rule']}({r['column']})={r['violations']}" for r in bad))


def duplicate_ids(raw: DataFrame) -> DataFrame:
    """Ids on more than one raw row, with their number of distinct rows.

    Exact repeats collapse in a map-side partial aggregation on the whole row
    before the shuffle, so a hot id repeated millions of times costs one row.
    """
    id_col = preset.ID
    others = [c for c in raw.columns if c != id_col]
    per_row = raw.groupBy(id_col, *others).agg(F.count("*").alias("_k"))
    per_id = per_row.groupBy(id_col).agg(F.sum("_k").alias("n_rows"), F.count("*").alias("n_distinct"))
    return per_id.filter(F.col("n_rows") > 1).select(
        id_col, F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
        (F.col("n_distinct") > 1).alias("conflicting"),
    )


def split_clean(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) customers of a raw labelled extract.

    Accepted: rows passing every rule, cleaned, exact repeats collapsed, one row per
    id; ids with two different valid rows are rejected. Rejected rows keep their
    raw values and list their failed rules in ``errors``.
    """
    id_col = preset.ID
    checked = with_errors(raw, training_rule_checks(raw.columns, numeric_text=False))
    valid = cleaned_values(checked.filter(F.size("errors") == 0).drop("errors"))
    cols = [c for c in raw.columns if c != id_col]
    row = F.struct(*[F.col(c) for c in cols])
    per_id = valid.groupBy(id_col).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    accepted = per_id.filter(F.col("_lo") == F.col("_hi")).select(id_col, "_lo.*")
    conflicted = per_id.filter(F.col("_lo") != F.col("_hi")).select(id_col)
    invalid = checked.filter(F.size("errors") > 0)
    conflict_rows = (
        checked.filter(F.size("errors") == 0)
        .join(conflicted, id_col, "left_semi")
        .withColumn("errors", F.array(F.lit(f"{id_col}:conflict")))
    )
    rejected = invalid.unionByName(conflict_rows)
    return accepted.select(*raw.columns), rejected


def request_rule_checks(typed: DataFrame, type_errors: dict[str, Column] | None = None) -> list[tuple[str, str, Column]]:
    """Scoring-contract checks over typed request records.

    ``missing``: absent or null (all feature fields required); ``type``: present but
    not readable as its type (flags given by the parser); ``domain``: text outside
    its levels or SeniorCitizen not 0/1; ``range``: tenure outside 0-100 or a
    negative charge.
    """
    type_errors = type_errors or {}
    checks: list[tuple[str, str, Column]] = []
    for c in preset.FEATURE_FIELDS:
        bad_type = type_errors.get(c, F.lit(False))
        checks.append(("missing", c, F.col(c).isNull() & ~bad_type))
        if c in type_errors:
            checks.append(("type", c, bad_type))
    for c, levels in preset.DOMAINS.items():
        checks.append(("domain", c, F.col(c).isNotNull() & ~F.col(c).isin(levels)))
    checks.append(("domain", "SeniorCitizen", F.col("SeniorCitizen").isNotNull() & ~F.col("SeniorCitizen").isin(preset.SENIOR_LEVELS)))
    lo, hi = preset.REQUEST_TENURE_RANGE
    checks.append(("range", "tenure", F.col("tenure").isNotNull() & ~F.col("tenure").between(lo, hi)))
    for c in ("MonthlyCharges", "TotalCharges"):
        checks.append(("range", c, F.col(c).isNotNull() & (F.col(c) < F.lit(0.0))))
    if preset.ID in type_errors:
        checks.append(("type", preset.ID, type_errors[preset.ID]))
    return checks
