"""Loading raw tables into typed tables, and data-quality reports.

Ingest jobs keep exact copies once, parse the text date, and split rows into
a clean table and a quarantine table that keeps the raw values and a reason.
Both are written with overwrite, so a rerun on the same input gives the same
tables. Validation jobs list problems per entity in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import parse_us_date
from trendlab.functions.text import whole_number
from trendlab.operators.aggregate import distinct_rows
from trendlab.operators.quality import long_problems
from trendlab.sources.tables import SCHEMAS, read_table
from trendlab.storage import new_run_dir, write_parquet

BAD_DATE = "date is not MM/dd/yyyy naming a real day"


def split_on_date(raw: DataFrame, date_col: str, parsed: str = "_parsed") -> tuple[DataFrame, DataFrame]:
    """(clean rows with ``parsed`` set, quarantined raw rows with a ``reason``)."""
    dated = raw.withColumn(parsed, parse_us_date(date_col))
    clean = dated.where(F.col(parsed).isNotNull())
    quarantine = dated.where(F.col(parsed).isNull()).drop(parsed).withColumn("reason", F.lit(BAD_DATE))
    return clean, quarantine


def _ingest(spark, source, table, date_col, shape, output, job) -> DataFrame:
    # Exact copies share their date text, so splitting before de-duplicating
    # gives the same tables; each side then shuffles only its own rows instead
    # of both outputs shuffling the whole table.
    names = list(SCHEMAS[table].names)
    clean, quarantine = split_on_date(read_table(spark, source, table), date_col)
    clean, quarantine = distinct_rows(clean, names), distinct_rows(quarantine, names)
    base = output or new_run_dir(spark, job)
    write_parquet(quarantine, f"{base}/quarantine")
    # Each file of the typed table is written in date order, so its row groups
    # cover narrow date ranges and date filters on the table skip most of them.
    return write_parquet(clean.select(*shape).sortWithinPartitions(date_col), f"{base}/clean")


def liquor_invoices_ingest(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Typed sales table: distinct lines with a parsed ``sale_date``; undated lines quarantined."""
    shape = [
        "invoice_line_id", F.col("_parsed").alias("sale_date"), "store_number", "county_number",
        "category_name", "item_number", "bottles_sold", "sale_dollars", "volume_sold_liters", "loaded_at",
    ]
    return _ingest(spark, source, "liquor_invoices", "sale_date", shape, output, "liquor_invoices_ingest")


def crash_shape():
    return [
        "case_number", "unit_number", F.col("_parsed").alias("crash_date"),
        whole_number("crash_severity").try_cast("int").alias("severity"),
        "drug_or_alcohol", "county_number", "reported_at",
    ]


def crash_reports_ingest(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Typed crash table: distinct unit rows, parsed ``crash_date`` and numeric ``severity``."""
    return _ingest(spark, source, "crash_reports", "crash_date", crash_shape(), output, "crash_reports_ingest")


def daily_crash_counts_ingest(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Typed daily totals: distinct rows with a parsed ``report_date``; re-submissions all kept."""
    shape = ["agency_id", F.col("_parsed").alias("report_date"), "crash_severity", "crashes", "submitted_at"]
    return _ingest(spark, source, "daily_crash_counts", "report_date", shape, output, "daily_crash_counts_ingest")


def liquor_invoices_validate(spark: SparkSession, source: str) -> DataFrame:
    """Problems per invoice line id: bad_date, null_volume, negative_volume, repeated_id."""
    s = read_table(spark, source, "liquor_invoices", ["invoice_line_id", "sale_date", "volume_sold_liters"])
    vol = F.col("volume_sold_liters")
    sums = s.groupBy("invoice_line_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(parse_us_date("sale_date").isNull(), 1)).alias("bad_date"),
        F.count(F.when(vol.isNull(), 1)).alias("null_volume"),
        F.count(F.when(vol < 0, 1)).alias("negative_volume"),
    )
    sums = sums.withColumn("repeated_id", F.when(F.col("_n") > 1, F.col("_n")).otherwise(F.lit(0))).drop("_n")
    return long_problems(sums, ["invoice_line_id"], ["bad_date", "null_volume", "negative_volume", "repeated_id"])


def crash_reports_validate(spark: SparkSession, source: str) -> DataFrame:
    """Problems per case: bad_date, bad_severity, null_substance, repeated_unit, date_conflict.

    Aggregated in two steps, by (case, unit) and then by case, so no row is
    joined back and a case with many rows is combined partially per task.
    """
    c = read_table(spark, source, "crash_reports", ["case_number", "unit_number", "crash_date", "crash_severity", "drug_or_alcohol"])
    sev = whole_number("crash_severity")
    per_unit = c.groupBy("case_number", "unit_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(parse_us_date("crash_date").isNull(), 1)).alias("bad_date"),
        F.count(F.when(~F.coalesce(sev.between(1, 5), F.lit(False)), 1)).alias("bad_severity"),
        F.count(F.when(F.col("drug_or_alcohol").isNull(), 1)).alias("null_substance"),
        F.min("crash_date").alias("lo"),
        F.max("crash_date").alias("hi"),
    )
    per_case = per_unit.groupBy("case_number").agg(
        F.sum("bad_date").alias("bad_date"),
        F.sum("bad_severity").alias("bad_severity"),
        F.sum("null_substance").alias("null_substance"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("repeated_unit"),
        F.sum("n").alias("_rows"),
        F.min("lo").alias("_lo"),
        F.max("hi").alias("_hi"),
    )
    per_case = per_case.withColumn(
        "date_conflict", F.when(F.col("_lo") != F.col("_hi"), F.col("_rows")).otherwise(F.lit(0))
    ).drop("_rows", "_lo", "_hi")
    return long_problems(per_case, ["case_number"], ["bad_date", "bad_severity", "null_substance", "repeated_unit", "date_conflict"])


def daily_crash_counts_validate(spark: SparkSession, source: str) -> DataFrame:
    """Problems per (agency, date text, severity): bad_date, null_crashes, negative_crashes, resubmitted.

    A row is re-submitted when another, different row shares its agency,
    severity and parsed day, i.e. when the key holds two or more distinct rows.
    """
    d = read_table(spark, source, "daily_crash_counts")
    per_row = d.groupBy(*d.columns).agg(F.count(F.lit(1)).alias("n"))
    parsed = parse_us_date("report_date").isNotNull()
    key = ["agency_id", "report_date", "crash_severity"]
    sums = per_row.groupBy(*key).agg(
        F.sum(F.when(~parsed, F.col("n")).otherwise(0)).alias("bad_date"),
        F.sum(F.when(F.col("crashes").isNull(), F.col("n")).otherwise(0)).alias("null_crashes"),
        F.sum(F.when(F.col("crashes") < 0, F.col("n")).otherwise(0)).alias("negative_crashes"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum("n").alias("_rows"),
        F.max(parsed).alias("_parsed"),
    )
    sums = sums.withColumn(
        "resubmitted", F.when(F.col("_parsed") & (F.col("_distinct") > 1), F.col("_rows")).otherwise(F.lit(0))
    ).drop("_distinct", "_rows", "_parsed")
    return long_problems(sums, key, ["bad_date", "null_crashes", "negative_crashes", "resubmitted"])
