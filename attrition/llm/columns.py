"""Columns of callers, kept apart from the helper columns of an operator."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with every column outside ``used`` renamed, and the selection that restores all.

    An operator can then add columns of any name without hiding or replacing a caller's.
    """
    names = {c: c if c in used else f"aside {i}" for i, c in enumerate(df.columns)}
    renamed = df.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return renamed, [F.col(f"`{name}`").alias(c) for c, name in names.items()]
