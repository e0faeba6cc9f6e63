"""Monthly sales and crash figures kept current while rows stream in.

Late rows count whatever their timestamps: months are not closed by a
watermark, so their state lives as long as the job (one small row per month).
Distinct crash cases are found by streaming de-duplication on (month, case),
whose state is keyed and spread over the state store's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import parse_us_date, us_text_month
from trendlab.operators.compare import in_years, round_half_away
from trendlab.plans.inputs import MONTH
from trendlab.plans.monthly import FIRST_YEAR, LAST_YEAR
from trendlab.sources.tables import SCHEMAS
from trendlab.storage import VersionedTable
from trendlab.streaming.common import job_folders, run_available, stream_table, upsert_batch


def _dated(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("day", parse_us_date(date_col)).where(F.col("day").isNotNull()).withColumn(MONTH, us_text_month(date_col))


def sales_stream_monthly_totals(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-month line rows, litres and dollars, updated batch by batch; returns the final table."""
    target, checkpoint = job_folders(spark, "sales_stream_monthly_totals", target, checkpoint)
    s = _dated(stream_table(spark, source, "liquor_invoices", max_files_per_trigger=max_files_per_trigger), "sale_date")
    totals = s.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("volume_sold_liters").alias("volume_liters"),
        F.sum("sale_dollars").alias("sale_dollars"),
    )
    table = VersionedTable(spark, target)
    run_available(totals, upsert_batch(table, [MONTH]), checkpoint)
    return table.read_or_empty(f"{MONTH} string, line_rows bigint, volume_liters double, sale_dollars double").orderBy(MONTH)


def crash_stream_monthly_cases(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-month distinct crash cases and crash rows, however far apart copies and units arrive."""
    target, checkpoint = job_folders(spark, "crash_stream_monthly_cases", target, checkpoint)
    c = _dated(stream_table(spark, source, "crash_reports", max_files_per_trigger=max_files_per_trigger), "crash_date")
    rows = c.select(MONTH, F.lit(None).cast("string").alias("case_number"), F.lit(1).alias("r"))
    first_sightings = c.dropDuplicates([MONTH, "case_number"]).select(MONTH, "case_number", F.lit(0).alias("r"))
    counts = rows.unionByName(first_sightings).groupBy(MONTH).agg(
        F.count("case_number").alias("cases"), F.sum("r").cast("bigint").alias("crash_rows")
    )
    table = VersionedTable(spark, target)
    run_available(counts, upsert_batch(table, [MONTH]), checkpoint)
    return table.read_or_empty(f"{MONTH} string, cases bigint, crash_rows bigint").select(MONTH, "cases", "crash_rows").orderBy(MONTH)


def monthly_comparison_stream(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """True monthly comparison (litres over distinct lines, distinct cases) kept current from both streams."""
    target, checkpoint = job_folders(spark, "monthly_comparison_stream", target, checkpoint)
    span = in_years(F.col(MONTH), first_year, last_year)
    s = _dated(stream_table(spark, source, "liquor_invoices", max_files_per_trigger=max_files_per_trigger), "sale_date").where(span)
    c = _dated(stream_table(spark, source, "crash_reports", max_files_per_trigger=max_files_per_trigger), "crash_date").where(span)
    lines = s.dropDuplicates(list(SCHEMAS["liquor_invoices"].names)).select(
        MONTH, F.col("volume_sold_liters").alias("v"), F.lit(1).alias("sales_row"),
        F.lit(None).cast("string").alias("case_number"), F.lit(0).alias("crash_row"),
    )
    cases = c.dropDuplicates([MONTH, "case_number"]).select(
        MONTH, F.lit(None).cast("double").alias("v"), F.lit(0).alias("sales_row"), "case_number", F.lit(1).alias("crash_row"),
    )
    sides = lines.unionByName(cases).groupBy(MONTH).agg(
        F.sum("v").alias("volume"),
        F.sum("sales_row").cast("bigint").alias("sales_rows"),
        F.count("case_number").alias("crashes"),
        F.sum("crash_row").cast("bigint").alias("crash_rows"),
    )
    table = VersionedTable(spark, target)
    run_available(sides, upsert_batch(table, [MONTH]), checkpoint)
    sums = f"{MONTH} string, volume double, sales_rows bigint, crashes bigint, crash_rows bigint"
    final = table.read_or_empty(sums).where((F.col("sales_rows") > 0) & (F.col("crash_rows") > 0))
    return final.select(MONTH, round_half_away(F.col("volume")).alias("liquor_sold"), F.col("crashes").cast("bigint")).orderBy(MONTH)
