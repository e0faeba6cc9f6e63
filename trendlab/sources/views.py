"""Named views and SQL over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlab.sources.tables import read_table


def register_views(spark: SparkSession, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Register each DataFrame as a session view under its name, replacing older ones."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


def register_tables(spark: SparkSession, source: str, tables) -> dict[str, DataFrame]:
    """Register the named input tables of ``source`` as views of the same names."""
    return register_views(spark, {t: read_table(spark, source, t) for t in tables})


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the registered views; ``args`` binds named parameters."""
    return spark.sql(text, args=args) if args else spark.sql(text)
