"""Distributed running sums and ranks.

A window with an ORDER BY but no fine PARTITION BY moves a whole group into one
task. These helpers split each group into order-preserving buckets, run the window
inside each bucket, total the buckets, prefix-sum the (few) bucket totals and add
them back. The bucket totals table has at most groups x buckets rows, so the
running sum scales with the number of tasks instead of the largest group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS_PER_UNIT = 1024


def value_bucket(c: str | Column, per_unit: int = SCORE_BUCKETS_PER_UNIT) -> Column:
    """An order-preserving integer bucket for any double: floor(asinh(x) * per_unit).

    asinh is increasing, nearly linear on [0, 1] (about 900 buckets for scores) and
    logarithmic for large magnitudes, so money and counts also spread over buckets.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.floor(F.asinh(x.cast("double")) * F.lit(float(per_unit))).cast("long")


def text_bucket(c: str | Column, chars: int = 2) -> Column:
    """An order-preserving bucket for text: its first characters."""
    x = F.col(c) if isinstance(c, str) else c
    return F.substring(x, 1, chars)


def _sort(col: str, descending: bool) -> Column:
    return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_first()


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[str, bool]],
    sums: Sequence[str],
    buckets: Sequence[tuple[Column, bool]] | None = None,
    prefix: str = "cum_",
) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``sums`` within ``by`` along ``order``.

    ``order`` is a list of (column, descending). ``buckets`` is a list of
    (expression, descending) that coarsens ``order`` without changing it: rows in
    an earlier bucket always come earlier in ``order``. It defaults to
    :func:`value_bucket` of the first order column. Rows tied on every order
    column get a deterministic but arbitrary relative order; callers that need
    tie-free sums aggregate ties first.
    """
    by = list(by)
    if buckets is None:
        first, desc = order[0]
        buckets = [(value_bucket(first), desc)]
    bnames = [f"_bkt{i}" for i in range(len(buckets))]
    bdesc = [d for _, d in buckets]
    tagged = df.withColumns({n: e for n, (e, _) in zip(bnames, buckets)})

    inner = (
        Window.partitionBy(*[F.col(c) for c in by + bnames])
        .orderBy(*[_sort(c, d) for c, d in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = tagged.withColumns({f"_in_{c}": F.sum(c).over(inner) for c in sums})

    totals = tagged.groupBy(*by, *bnames).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    part = [F.col(c) for c in by] if by else [F.lit(0)]
    before = (
        Window.partitionBy(*part)
        .orderBy(*[_sort(n, d) for n, d in zip(bnames, bdesc)])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *[F.col(c).alias(f"_k_{c}") for c in by + bnames],
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    cond = [tagged[c].eqNullSafe(offsets[f"_k_{c}"]) for c in by + bnames]
    joined = tagged.join(offsets, on=cond, how="inner")
    out = joined.withColumns({f"{prefix}{c}": F.col(f"_in_{c}") + F.col(f"_o_{c}") for c in sums})
    drop = bnames + [f"_in_{c}" for c in sums] + [f"_o_{c}" for c in sums] + [f"_k_{c}" for c in by + bnames]
    return out.drop(*drop)


def row_numbers(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[tuple[str, bool]],
    buckets: Sequence[tuple[Column, bool]] | None = None,
    name: str = "row_number",
) -> DataFrame:
    """Number rows 1..n within ``by`` along ``order`` (a distributed ROW_NUMBER)."""
    one = "_one_for_rank"
    ranked = running_sums(df.withColumn(one, F.lit(1).cast("long")), by, order, [one], buckets, prefix="_rn")
    return ranked.withColumnRenamed(f"_rn{one}", name).drop(one)
