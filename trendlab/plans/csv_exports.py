"""Jobs that start from headered CSV exports of the tables, as analyses outside the warehouse do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlab.plans import monthly
from trendlab.plans.profile import schema_report
from trendlab.sources.csv_files import export_csv, infer_csv, load_csv
from trendlab.sources.tables import SCHEMAS, TableFolder, read_table, table_path
from trendlab.storage import new_run_dir


def export_tables(spark: SparkSession, source, tables, folder: str) -> str:
    """Export the named tables whole as ``<folder>/<table>.csv`` and return the folder."""
    for table in tables:
        export_csv(read_table(spark, source, table), table_path(folder, table, "csv"))
    return folder


def csv_monthly_volume_vs_crash_count(spark: SparkSession, source: str, *, exports: str | None = None) -> DataFrame:
    """The monthly table of litres against crash rows, computed from CSV exports of both tables."""
    folder = exports or new_run_dir(spark, "csv_monthly_volume_vs_crash_count")
    export_tables(spark, source, ["liquor_invoices", "crash_reports"], folder)
    return monthly.monthly_volume_vs_crash_count(spark, TableFolder(spark, folder, "csv"))


def csv_schema_report(spark: SparkSession, source: str, *, exports: str | None = None) -> DataFrame:
    """Column names and types that a type-inferring scan of the CSV exports finds.

    Case numbers made of digits come out as numbers and US dates as text, which
    is what an analysis that infers its types would work with.
    """
    tables = ["liquor_invoices", "crash_reports", "daily_crash_counts"]
    folder = export_tables(spark, source, tables, exports or new_run_dir(spark, "csv_schema_report"))
    return schema_report(spark, {t: infer_csv(spark, table_path(folder, t, "csv")) for t in tables})


def load_crash_reports(spark: SparkSession, path: str, *, output: str | None = None) -> DataFrame:
    """Load crash reports from CSV files: sound records into ``clean``, damaged ones into ``quarantine``.

    Returns a row per record of the files: of sound ones the case number, unit
    and weather, of damaged ones the case number, what is wrong and the text.
    """
    clean, quarantine = load_csv(spark, path, SCHEMAS["crash_reports"], output or new_run_dir(spark, "load_crash_reports"))
    damaged = quarantine.select("case_number", "problem", "record")
    return clean.select("case_number", "unit_number", "weather").unionByName(damaged, allowMissingColumns=True)
