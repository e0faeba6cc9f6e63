"""Data-quality reports in long form: one row per (entity, problem) with a row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_problems(sums: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    long = sums.unpivot(list(keys), list(names), "problem", "rows")
    return long.where(F.col("rows") > 0).select(*keys, "problem", F.col("rows").cast("bigint").alias("rows"))


def first_problem(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first check that is true, in the given order; null if none."""
    out = None
    for name, cond in reversed(list(checks)):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if out is None else F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(out)
    return out
