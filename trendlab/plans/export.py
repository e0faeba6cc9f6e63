"""Exporting results as JSON documents for a document store.

Documents are written by the executors straight to the target (a folder of
JSON lines by default, or any Spark data source format such as a document
database connector when installed), appending on every run. A failed write
fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.documents import KEEP_NULLS, timestamp_text, to_document
from trendlab.plans.breakdowns import distinct_cases_by_substance
from trendlab.sources.tables import SCHEMAS, read_table
from trendlab.storage import new_run_dir, shared_dir

CATEGORY_FIELD = "Drug or Alcohol "  # the field name of the exported documents, trailing space included


def write_documents(df: DataFrame, target: str, *, fmt: str = "json", options: dict | None = None, mode: str = "append") -> None:
    """Write one document per row; null fields are written as nulls, not omitted."""
    writer = df.write.format(fmt).mode(mode)
    if fmt == "json":
        writer = writer.options(**KEEP_NULLS)
    writer.options(**(options or {})).save(target)


def substance_case_counts_export(spark: SparkSession, source: str, *, target: str | None = None, fmt: str = "json", options: dict | None = None) -> DataFrame:
    """Distinct crash cases per category as stored, appended as documents {category, amount}."""
    rows = read_table(spark, source, "crash_reports", ["drug_or_alcohol", "case_number"], as_text=True)
    # One row per category: stored once, so writing the documents and
    # returning the counts do not run the distinct count twice.
    shared_dir(spark)
    counts = distinct_cases_by_substance(rows).checkpoint(eager=True)
    docs = counts.select(F.col("drug_or_alcohol").alias(CATEGORY_FIELD), F.col("amount"))
    write_documents(docs, target or new_run_dir(spark, "substance_case_counts_export"), fmt=fmt, options=options)
    return counts.select("drug_or_alcohol", "amount")


def crash_document(columns) -> F.Column:
    """A crash row as a JSON object; the report timestamp as ISO text with its fraction."""
    fields = [timestamp_text(c).alias(c) if c == "reported_at" else F.col(c) for c in columns]
    return to_document(*fields)


def crash_case_documents_export(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Every crash unit row as a JSON document with all fields, appended to ``target``."""
    rows = read_table(spark, source, "crash_reports")
    docs = rows.select("case_number", "unit_number", crash_document(SCHEMAS["crash_reports"].names).alias("document"))
    out = target or new_run_dir(spark, "crash_case_documents_export")
    docs.select(F.col("document").alias("value")).write.mode("append").text(out)
    return docs
