"""Looking at the inputs: schemas as read, row counts, a preview, ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.sources.tables import TABLES, read_table, table_path
from trendlab.sources.views import register_tables, run_sql

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("ordinal", T.IntegerType(), False),
        T.StructField("column_name", T.StringType(), False),
        T.StructField("data_type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
    ]
)


def schema_report(spark: SparkSession, tables: Mapping[str, str | DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, type and nullability as read.

    A table is a Parquet path or a DataFrame, such as a CSV scan. Types of
    Parquet files come from their own metadata (no inference from text), so a
    text column holding dates stays ``string``.
    """
    rows = []
    for name, table in tables.items():
        df = spark.read.parquet(table) if isinstance(table, str) else table
        for i, field in enumerate(df.schema.fields, start=1):
            rows.append((name, i, field.name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def table_schema_report(spark: SparkSession, source: str, *, tables=TABLES) -> DataFrame:
    """Schema report of the project's input tables in ``source``."""
    return schema_report(spark, {t: source[t] if isinstance(source, Mapping) else table_path(source, t) for t in tables})


def table_row_counts(spark: SparkSession, source: str, *, tables=TABLES) -> DataFrame:
    """Stored row count of each input table, copies and rows with nulls included."""
    counts = [
        read_table(spark, source, t, []).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows of ``df``, unchanged."""
    return df.limit(n)


def table_preview(spark: SparkSession, source: str, *, table: str = "liquor_invoices", n: int = 5) -> DataFrame:
    """A quick look at ``n`` raw rows of a table with all its columns in stored order."""
    return preview(read_table(spark, source, table), n)


DEFAULT_SQL = """
SELECT year_text, sum(litres) AS volume_liters, sum(crash_row) AS crash_rows, sum(reported) AS reported_crashes
FROM (
    SELECT substr(sale_date, 7, 4) AS year_text, volume_sold_liters AS litres, 0 AS crash_row, 0 AS reported FROM liquor_invoices
    UNION ALL
    SELECT substr(crash_date, 7, 4), 0, 1, 0 FROM crash_reports
    UNION ALL
    SELECT substr(report_date, 7, 4), 0, 0, crashes FROM daily_crash_counts
)
GROUP BY year_text
"""


def ad_hoc_sql_over_views(
    spark: SparkSession,
    source: str,
    *,
    sql: str = DEFAULT_SQL,
    tables=("liquor_invoices", "crash_reports", "daily_crash_counts"),
    args: dict | None = None,
) -> DataFrame:
    """Register ``tables`` as views named after them and run the caller's SQL over them."""
    register_tables(spark, source, tables)
    return run_sql(spark, sql, args)
