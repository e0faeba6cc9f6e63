"""Chart-ready tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_series(df: DataFrame, month: str, measures: Sequence[str]) -> DataFrame:
    """Long form: one row per (month, series) holding the measure as a double, ordered."""
    wide = df.select(month, *[F.col(m).cast("double").alias(m) for m in measures])
    long = wide.unpivot(month, list(measures), "series", "value")
    return long.orderBy(month, "series")


def actual_vs_predicted(scored: DataFrame, key: str, label: str, prediction: str = "prediction") -> DataFrame:
    """Label and prediction side by side, paired by key rather than by row order."""
    return scored.select(key, F.col(label).cast("double").alias("actual"), F.col(prediction).alias("predicted"))
