"""Dated views of the input tables, raw or typed by the ingest jobs, shared by the analyses.

Each helper reads only the columns it needs (column pruning reaches the
Parquet scan) and adds parsed calendar keys. Range filters on months are
applied before any de-duplication or shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.functions.dates import date_in_years, month_key, parse_us_date, us_text_month
from trendlab.functions.text import whole_number
from trendlab.operators.aggregate import distinct_rows
from trendlab.operators.compare import in_years
from trendlab.sources.tables import read_table

MONTH = "monthOfYear"


def _is_typed(df: DataFrame, date_col: str) -> bool:
    """Whether the date column holds dates, as the ingest jobs write them, and not raw text."""
    kind = df.schema[date_col].dataType
    if not isinstance(kind, (T.StringType, T.DateType)):
        raise TypeError(f"{date_col} must be MM/dd/yyyy text or a date, not {kind.simpleString()}")
    return isinstance(kind, T.DateType)


def _dated(df: DataFrame, date_col: str, first_year: int | None, last_year: int | None, every_copy: bool = False) -> DataFrame:
    """Dated rows with their ``day`` and ``monthOfYear``, within the years when given.

    Of text dates, the month range is tested on the text first, so rows of
    other years are dropped before any date is parsed; the parse then drops
    unreal days. Typed dates are compared as they are, so the range reaches the
    scan. ``every_copy`` tells that the caller counts repeated rows, which typed
    tables no longer hold.
    """
    if _is_typed(df, date_col):
        if every_copy:
            raise ValueError(f"this job counts repeated rows and needs the raw table: {date_col} is already a date")
        kept = F.col(date_col).isNotNull() if first_year is None else date_in_years(date_col, first_year, last_year)
        return df.where(kept).withColumn("day", F.col(date_col)).withColumn(MONTH, month_key(date_col))
    df = df.withColumn("day", parse_us_date(date_col)).withColumn(MONTH, us_text_month(date_col))
    if first_year is None:
        return df.where(F.col("day").isNotNull())
    return df.where(in_years(us_text_month(date_col), first_year, last_year) & F.col("day").isNotNull())


def _frame(spark, source, table, cols, frame) -> DataFrame:
    return read_table(spark, source, table, cols) if frame is None else frame.select(*cols)


def sales(spark: SparkSession, source, columns=("volume_sold_liters",), first_year=None, last_year=None, frame=None, every_copy=True) -> DataFrame:
    """All raw invoice lines, copies included, with a parsed ``day`` and ``monthOfYear``; undated lines dropped."""
    df = _frame(spark, source, "liquor_invoices", ["sale_date", *columns], frame)
    return _dated(df, "sale_date", first_year, last_year, every_copy)


def distinct_sales(spark: SparkSession, source, first_year=None, last_year=None, columns=None) -> DataFrame:
    """Dated invoice lines with exact copies (equal in every column) kept once.

    A job that names the ``columns`` it needs gets only those, and the other
    columns of a line are not shuffled.

    A typed table of the ingest job holds each line once already. It is not
    de-duplicated again: it has fewer columns, so different lines may look equal.
    """
    df = read_table(spark, source, "liquor_invoices")
    dated = _dated(df, "sale_date", first_year, last_year)
    if columns is not None:
        return dated.select(*columns) if _is_typed(df, "sale_date") else distinct_rows(dated, df.columns, columns)
    # The calendar columns derive from sale_date, so keeping them in the key
    # changes nothing and lets Spark de-duplicate with a plain hash aggregate.
    return dated if _is_typed(df, "sale_date") else distinct_rows(dated)


def crashes(spark: SparkSession, source, columns=(), first_year=None, last_year=None, frame=None, every_copy=False) -> DataFrame:
    """Crash unit rows with a parsed ``day`` and ``monthOfYear``; undated rows dropped."""
    df = read_table(spark, source, "crash_reports") if frame is None else frame
    if "crash_severity" not in df.columns and "severity" in df.columns:
        df = df.withColumn("crash_severity", F.col("severity").cast("string"))
    return _dated(df.select("crash_date", *columns), "crash_date", first_year, last_year, every_copy)


def daily_counts(spark: SparkSession, source, columns=("crashes",), first_year=None, last_year=None, frame=None, every_copy=False) -> DataFrame:
    """Daily crash totals with a parsed ``day`` and ``monthOfYear``; undated rows dropped."""
    df = _frame(spark, source, "daily_crash_counts", ["report_date", *columns], frame)
    return _dated(df, "report_date", first_year, last_year, every_copy)


def severity_value(col: str = "crash_severity"):
    """Severity code as a number when its trimmed text is a whole number, else null."""
    return whole_number(col)
