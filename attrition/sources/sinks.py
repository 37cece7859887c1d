"""Writers: reports, quarantines, split tables, flat CSV exports and the run log."""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.session import checkpoint_root, scratch_path


def output_dir(df: DataFrame, path: str | None, name: str) -> str:
    """``path`` when given, else a fresh folder under the shared checkpoint folder."""
    return path if path else scratch_path(df.sparkSession, name)


def write_report(df: DataFrame, path: str) -> str:
    """Write a small summary table as JSON lines (one file: reports have a few rows)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Header CSV; arrays must be flattened first (CSV cannot hold them)."""
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def write_splits(df: DataFrame, path: str, split_col: str = "split") -> dict[str, str]:
    """Write a split table partitioned by split, as Parquet and as CSV."""
    parquet = os.path.join(path, "parquet")
    csv = os.path.join(path, "csv")
    write_table(df, parquet, [split_col])
    write_csv(df, csv, [split_col])
    return {"parquet": parquet, "csv": csv}


def flatten_array(df: DataFrame, col: str, prefix: str, width: int, pad: str = "") -> DataFrame:
    """Spread an array column over ``prefix_1..prefix_width``, padding with ``pad``."""
    cols = {f"{prefix}_{i}": F.coalesce(F.get(F.col(col), i - 1), F.lit(pad)) for i in range(1, width + 1)}
    return df.withColumns(cols).drop(col)


RUN_LOG_COLUMNS = ["entry_id", "run_at", "logged_at", "job", "variant", "kind", "name", "number", "text"]


def run_log_path(spark: SparkSession, folder: str | None = None) -> str:
    """Where runs are logged: table ``run_entries`` of ``folder``, or of one that all jobs of the cluster share."""
    return os.path.join(folder or os.path.join(checkpoint_root(spark), "run_log"), "run_entries.parquet")


def run_entries(
    runs: DataFrame,
    job: str,
    variant: str,
    metrics: Sequence[str],
    params: dict | None = None,
    tags: dict | None = None,
    artifacts: dict | None = None,
) -> DataFrame:
    """Long run-log rows from a table with one row per compared variant.

    Each row of ``runs`` logs its ``metrics`` columns, and the given parameters, tags and
    artifact paths, under the name in its column ``variant``. All share the time of the run.
    """

    def entry(kind: str, name: str, number: Column, text: str | None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), number.cast("double").alias("number"),
                        F.lit(text).cast("string").alias("text"))

    items = [entry("metric", m, F.col(m), None) for m in metrics]
    for kind, values in (("param", params), ("tag", tags), ("artifact", artifacts)):
        items += [entry(kind, k, F.lit(None), None if v is None else str(v)) for k, v in (values or {}).items()]
    now = F.lit(datetime.now(timezone.utc))
    return runs.select(F.col(variant).cast("string").alias("variant"), F.inline(F.array(*items))).select(
        F.xxhash64(F.lit(job), "variant", "kind", "name", now).alias("entry_id"), now.alias("run_at"), now.alias("logged_at"),
        F.lit(job).alias("job"), "variant", "kind", "name", "number", "text",
    )


def append_runs(entries: DataFrame, path: str) -> str:
    """Append run-log rows to the log at ``path`` (never rewrites earlier runs)."""
    entries.select(*RUN_LOG_COLUMNS).write.mode("append").parquet(path)
    return path
