"""Exact stratified splits, stratified folds and seeded samples.

Assignment is a pure function of (seed, id): each row gets a hash order key, rows
are ranked within their label with the distributed row number of
``attrition.functions.ordered`` (buckets of the hash prefix, so no label ever
lands in one task), and quotas are cut on the rank. Sizes are exact, unlike
``randomSplit`` or ``sampleBy``, and reruns or retried tasks give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition import preset
from attrition.functions.keyed import order_key
from attrition.functions.ordered import row_numbers, text_bucket


def ranked_within(df: DataFrame, by: Sequence[str], seed: int, salt: str, id_col: str = preset.ID, name: str = "_rank") -> DataFrame:
    """Number rows 1..m within ``by`` in a seeded pseudo-random order of ``id_col``."""
    keyed = df.withColumn("_okey", order_key(seed, salt, F.col(id_col)))
    ranked = row_numbers(
        keyed, by, [("_okey", False), (id_col, False)],
        buckets=[(text_bucket("_okey", 3), False)], name=name,
    )
    return ranked.drop("_okey")


def check_ratios(ratios: Sequence[float]) -> None:
    if len(ratios) != 3 or abs(sum(ratios) - 1.0) > 1e-6 or min(ratios) < 0:
        raise ValueError(f"split ratios must be three non-negative numbers summing to 1, got {tuple(ratios)}")


def stratified_split(
    df: DataFrame,
    label: str,
    ratios: Sequence[float] = preset.SPLIT_RATIOS,
    seed: int = preset.SEED,
    id_col: str = preset.ID,
) -> DataFrame:
    """Add ``split``: exactly round(r_train m) train and round(r_val m) val rows per label."""
    check_ratios(ratios)
    ranked = ranked_within(df, [label], seed, "split", id_col)
    sizes = df.groupBy(label).agg(F.count("*").alias("_m")).select(
        label,
        F.round(F.col("_m") * F.lit(float(ratios[0]))).cast("long").alias("_ntrain"),
        F.round(F.col("_m") * F.lit(float(ratios[1]))).cast("long").alias("_nval"),
    )
    t = ranked.join(F.broadcast(sizes), label, "inner")
    r = F.col("_rank")
    split = (
        F.when(r <= F.col("_ntrain"), F.lit("train"))
        .when(r <= F.col("_ntrain") + F.col("_nval"), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return t.withColumn("split", split).drop("_rank", "_ntrain", "_nval")


def stratified_folds(
    df: DataFrame, label: str, k: int = preset.FOLDS, seed: int = preset.SEED, id_col: str = preset.ID
) -> DataFrame:
    """Add ``fold`` in 0..k-1; within each label fold sizes differ by at most one."""
    ranked = ranked_within(df, [label], seed, "fold", id_col)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % F.lit(k)).cast("int")).drop("_rank")


def split_with_folds(
    df: DataFrame,
    label: str,
    ratios: Sequence[float] = preset.SPLIT_RATIOS,
    k: int = preset.FOLDS,
    seed: int = preset.SEED,
    id_col: str = preset.ID,
) -> DataFrame:
    """Stratified split plus folds over train and val rows (null for test)."""
    split = stratified_split(df, label, ratios, seed, id_col)
    trval = stratified_folds(split.filter(F.col("split") != "test"), label, k, seed, id_col)
    test = split.filter(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
    return trval.unionByName(test)


def seeded_sample(df: DataFrame, size: int = 500, seed: int = preset.SEED, id_col: str = preset.ID) -> DataFrame:
    """Exactly min(size, n) rows chosen by a keyed hash; a bounded top-k, never a full sort."""
    keyed = df.withColumn("_okey", order_key(seed, "sample", F.col(id_col)))
    return keyed.orderBy("_okey", id_col).limit(size).drop("_okey")
