"""Jobs on small inputs whose results are worked out by hand."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from attrition.operators.quality import ValidationError
from attrition.operators.scoring import rank_by_risk
from attrition.plans import campaign, customers, evaluation, scoring
from attrition.sources.tables import SCHEMAS, read_by_suffix, read_table


def tables_with(spark, source: str, folder: str, **changed) -> str:
    """A data folder of ``source``'s model tables and the changed tables."""
    for name in ("model_terms", "model_versions"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for name, df in changed.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_ranks_with_tied_scores(spark):
    rows = [(f"c{i:03d}", 0.5 if i % 2 else i / 1000) for i in range(300)]
    got = {r.customerID: r["rank"] for r in rank_by_risk(spark.createDataFrame(rows, "customerID string, churn_probability double")).collect()}
    assert got == {c: n for n, (c, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1)}


def test_policy_table_without_scores(spark, sf0001, scratch):
    none = spark.createDataFrame([], SCHEMAS["scored_customers"])
    rows = campaign.threshold_policy(spark, tables_with(spark, sf0001, scratch, scored_customers=none)).collect()
    assert len(rows) == 6 and all(r.contacted == 0 and r.cost == 0 and r.net_profit == 0 for r in rows)


def test_trend_keeps_a_month_of_rejected_rows(spark, sf0001, scratch):
    extract = spark.read.parquet(os.path.join(sf0001, "customer_extracts.parquet"))
    bad = extract.limit(3).withColumns({"extract_month": F.lit("2030-01-01").cast("date"), "MonthlyCharges": F.lit(-1.0)})
    data = tables_with(spark, sf0001, scratch, customer_extracts=extract.unionByName(bad))
    rows = scoring.tier_trend_by_month(spark, data).where("extract_month = '2030-01-01'").collect()
    assert len(rows) == 3 and all(r.customers == 0 and r.share == 0 for r in rows)


def test_no_splits_of_a_short_extract(spark, sf0001, scratch):
    with pytest.raises(ValidationError):
        customers.prepare_dataset(spark, sf0001, scratch)
    assert set(os.listdir(scratch)) <= {"quarantine"}


def test_leaderboard_of_logged_runs(spark, scratch):
    entries = [
        (1, 1, 1, "forest", "mean_ap", 0.6), (2, 1, 1, "booster", "mean_ap", 0.5), (3, 1, 9, "booster", "mean_ap", 0.7),
        (3, 1, 9, "booster", "mean_ap", 0.7), (4, 2, 2, "forest", "mean_ap", float("nan")), (5, 2, 2, "booster", "std_ap", 0.1),
        (6, 3, 3, "forest", "mean_ap", 0.6),
    ]
    log = spark.createDataFrame(entries, "entry_id long, run int, logged int, variant string, name string, number double").select(
        "entry_id", F.timestamp_seconds("run").alias("run_at"), F.timestamp_seconds("logged").alias("logged_at"),
        F.lit("model_comparison").alias("job"), "variant", F.lit("metric").alias("kind"), "name", "number",
    )
    log.write.parquet(os.path.join(scratch, "run_entries.parquet"))
    got = {(r.run_at.second, r.variant): (r.mean_ap, r["rank"], r.previous_rank) for r in evaluation.leaderboard_runs(spark, scratch).collect()}
    assert got == {
        (1, "booster"): (0.7, 1, None), (1, "forest"): (0.6, 2, None), (2, "forest"): (None, None, 2),
        (2, "booster"): (None, None, 1), (3, "forest"): (0.6, 1, 2),
    }


def test_csv_columns_are_found_by_name(spark, scratch):
    path = os.path.join(scratch, "rows.csv")
    with open(path, "w") as f:
        f.write("b,extra,a\n2.5,x,one\n,y,two\n")
    schema = StructType([StructField("a", StringType()), StructField("b", DoubleType()), StructField("c", StringType())])
    assert sorted(map(tuple, read_by_suffix(spark, path, schema).collect())) == [("one", 2.5, None), ("two", None, None)]


def test_risk_changes_and_campaign_targets_by_hand(spark, sf0001):
    """Both jobs against plain loops over the scored extracts."""
    accepted, _ = scoring.checked_extract(read_table(spark, sf0001, "customer_extracts"))
    scored = scoring.S.score(accepted, scoring.S.load_model(spark, sf0001), keep=["extract_month", *scoring.COMPARED]).collect()
    history, want = {}, {}
    for r in sorted(scored, key=lambda r: r.extract_month):
        if before := history.get(r.customerID):
            changed = sorted(c for c in scoring.COMPARED if r[c] != before[c])
            want[r.extract_month, r.customerID] = (before.extract_month, before.churn_probability, r.churn_probability, changed)
        history[r.customerID] = r
    got = {
        (r.extract_month, r.customerID): (r.previous_month, r.previous_probability, r.churn_probability, r.changed_fields)
        for r in scoring.risk_changes(spark, sf0001).collect()
    }
    assert want and got == want

    latest = [r for r in scored if r.extract_month == max(x.extract_month for x in scored)]
    worth = sorted((-round(r.churn_probability * r.MonthlyCharges, 6), r.customerID) for r in latest
                   if 0.3 * 12 * r.churn_probability * r.MonthlyCharges > 50)
    for budget, n in ((None, len(latest) // 5), (0, 0), (149, 2), (1e9, len(worth))):
        chosen = sorted(scoring.campaign_targets(spark, sf0001, budget).collect(), key=lambda r: r["rank"])
        assert [r.customerID for r in chosen] == [i for _, i in worth[:n]] and [r["rank"] for r in chosen] == list(range(1, len(chosen) + 1))
