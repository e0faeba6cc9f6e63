"""Breakdowns of sales and crashes by county, day, year, store, category and substance.

Sales volumes are summed over distinct invoice lines (exact copies once);
crashes are counted as distinct case numbers, compared as text. Distinct
counts aggregate first by (group, case) and then by group, so a group holding
a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.text import unicode_strip
from trendlab.operators.aggregate import approx_distinct_by
from trendlab.plans.inputs import MONTH, crashes, distinct_sales, severity_value
from trendlab.plans.monthly import FIRST_YEAR, LAST_YEAR
from trendlab.sources.tables import read_table


def monthly_comparison_by_county(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Per county and month: litres over distinct sales lines beside distinct crash cases."""
    s = (
        distinct_sales(spark, source, first_year, last_year)
        .where(F.col("county_number").isNotNull())
        .groupBy("county_number", MONTH)
        .agg(F.sum("volume_sold_liters").alias("volume"))
    )
    c = (
        crashes(spark, source, ["case_number", "county_number"], first_year, last_year)
        .where(F.col("county_number").isNotNull())
        .groupBy("county_number", MONTH)
        .agg(F.count_distinct("case_number").alias("crashes"))
    )
    return s.join(c, ["county_number", MONTH]).select("county_number", MONTH, "volume", "crashes")


def daily_volume_vs_crashes(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Per day of the study years: litres over distinct sales lines beside distinct crash cases."""
    s = distinct_sales(spark, source, first_year, last_year).groupBy("day").agg(F.sum("volume_sold_liters").alias("volume"))
    c = crashes(spark, source, ["case_number"], first_year, last_year).groupBy("day").agg(
        F.count_distinct("case_number").alias("crashes")
    )
    return s.join(c, "day").select("day", "volume", "crashes").orderBy("day")


def yearly_volume_vs_crashes(spark: SparkSession, source: str) -> DataFrame:
    """Per calendar year present on both sides: litres over distinct sales lines beside distinct crash cases."""
    lines = distinct_sales(spark, source, columns=["day", "volume_sold_liters"])
    s = lines.groupBy(F.year("day").alias("year")).agg(F.sum("volume_sold_liters").alias("volume"))
    c = crashes(spark, source, ["case_number"]).groupBy(F.year("day").alias("year")).agg(
        F.count_distinct("case_number").alias("crashes")
    )
    return s.join(c, "year").select("year", "volume", "crashes").orderBy("year")


def alcohol_involved(col: str = "drug_or_alcohol"):
    """True when the substance text, trimmed and lower-cased, mentions alcohol."""
    return F.lower(unicode_strip(col)).contains("alcohol")


def alcohol_crashes_vs_volume_monthly(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Per month: litres, distinct crash cases, and distinct cases with alcohol involvement."""
    s = distinct_sales(spark, source, first_year, last_year).groupBy(MONTH).agg(F.sum("volume_sold_liters").alias("volume"))
    c = crashes(spark, source, ["case_number", "drug_or_alcohol"], first_year, last_year)
    per_case = c.groupBy(MONTH, "case_number").agg(F.max(F.coalesce(alcohol_involved(), F.lit(False))).alias("alc"))
    counts = per_case.groupBy(MONTH).agg(
        F.count("case_number").alias("cases"), F.count(F.when(F.col("alc"), 1)).alias("alcohol_cases")
    )
    return s.join(counts, MONTH).select(MONTH, "volume", "cases", "alcohol_cases").orderBy(MONTH)


def store_monthly_volume(spark: SparkSession, source: str) -> DataFrame:
    """Per store and month over all dates: distinct lines, litres, bottles and dollars (returns negative)."""
    s = distinct_sales(spark, source)
    return s.groupBy("store_number", MONTH).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("volume_sold_liters").alias("volume"),
        F.sum("bottles_sold").cast("bigint").alias("bottles"),
        F.sum("sale_dollars").alias("dollars"),
    )


def category_monthly_volume(spark: SparkSession, source: str) -> DataFrame:
    """Per product category (as stored) and month: litres and dollars over distinct lines."""
    s = distinct_sales(spark, source)
    return s.groupBy("category_name", MONTH).agg(
        F.sum("volume_sold_liters").alias("volume"), F.sum("sale_dollars").alias("dollars")
    )


def substance_monthly_case_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct crash cases per month and drug-or-alcohol category exactly as stored."""
    c = crashes(spark, source, ["case_number", "drug_or_alcohol"])
    return c.groupBy(MONTH, "drug_or_alcohol").agg(F.count_distinct("case_number").alias("cases"))


def severity_by_substance_cases(spark: SparkSession, source: str) -> DataFrame:
    """Distinct crash cases per (drug-or-alcohol category, severity code), both as stored, all dates."""
    c = read_table(spark, source, "crash_reports", ["case_number", "drug_or_alcohol", "crash_severity"])
    return c.groupBy("drug_or_alcohol", "crash_severity").agg(F.count_distinct("case_number").alias("cases"))


def approx_distinct_cases_by_substance(spark: SparkSession, source: str, *, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crash cases per category as stored, from one fixed-size sketch per group."""
    c = read_table(spark, source, "crash_reports", ["case_number", "drug_or_alcohol"])
    return approx_distinct_by(c, ["drug_or_alcohol"], "case_number", name="amount", rsd=rsd)


def approx_distinct_cases_by_month(spark: SparkSession, source: str, *, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct crash cases per month over all dates."""
    c = crashes(spark, source, ["case_number"])
    return approx_distinct_by(c, [MONTH], "case_number", name="cases", rsd=rsd)


def substance_category(col: str = "drug_or_alcohol"):
    """Category folded for comparison: trimmed of Unicode white space, lower-cased, empty as null."""
    folded = F.lower(unicode_strip(col))
    return F.when(folded != "", folded)


def distinct_cases_by_substance_normalized(spark: SparkSession, source: str) -> DataFrame:
    """Distinct crash cases per folded category, so case and padding variants count together."""
    c = read_table(spark, source, "crash_reports", ["case_number", "drug_or_alcohol"])
    return c.groupBy(substance_category().alias("category")).agg(F.count_distinct("case_number").alias("cases"))


def distinct_cases_by_substance(crash_rows: DataFrame) -> DataFrame:
    """Distinct case-number texts per drug-or-alcohol category exactly as stored; null is a group."""
    return crash_rows.groupBy("drug_or_alcohol").agg(F.count_distinct("case_number").alias("amount"))


def crash_cases(spark: SparkSession, source: str) -> DataFrame:
    """One row per crash case: agreed date, smallest severity code, distinct units and rows."""
    from trendlab.functions.dates import parse_us_date

    c = read_table(spark, source, "crash_reports", ["case_number", "unit_number", "crash_date", "crash_severity"])
    c = c.where(F.col("case_number").isNotNull()).withColumn("day", parse_us_date("crash_date"))
    agg = c.groupBy("case_number").agg(
        F.min("day").alias("lo"),
        F.max("day").alias("hi"),
        F.min(severity_value()).try_cast("int").alias("severity"),
        F.count_distinct("unit_number").alias("units"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "case_number",
        F.when(F.col("lo") == F.col("hi"), F.col("lo")).alias("crash_date"),
        "severity",
        F.col("units").cast("bigint"),
        F.col("rows").cast("bigint"),
    )
