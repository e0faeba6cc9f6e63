"""Monthly comparison jobs: liquor volume sold against crash measures.

Two families. The *joined-row* jobs give the totals of joining raw sales rows
to raw crash rows on the month and summing afterwards, so each side's measure
is multiplied by the other side's row count. The *aligned* jobs put each side's true monthly total next to the
other's, counting exact copies of a sales line once and a crash case once.
Both families aggregate each side per month before joining, so the join pairs
at most one row per month and side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import month_spine
from trendlab.operators.aggregate import latest_per_key
from trendlab.operators.compare import join_on_month, month_pairs, pairs_weighted, round_half_away
from trendlab.operators.reports import monthly_series
from trendlab.plans.inputs import MONTH, crashes, daily_counts, distinct_sales, sales, severity_value
from trendlab.sources.views import register_tables
from trendlab.storage import new_run_dir, write_parquet

FIRST_YEAR, LAST_YEAR = 2014, 2016


def _write_ordered(df: DataFrame, path: str, order: str = MONTH) -> DataFrame:
    return write_parquet(df, path).orderBy(order)


def _sales_by_month(spark, source, first_year, last_year, frame=None) -> DataFrame:
    return (
        sales(spark, source, first_year=first_year, last_year=last_year, frame=frame)
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("n"), F.sum("volume_sold_liters").alias("V"))
    )


def _joined_row_table(sales_monthly: DataFrame, other_monthly: DataFrame, other_sum: str) -> DataFrame:
    t = pairs_weighted(
        sales_monthly, other_monthly, left_rows="n", left_sum="V", right_rows="k", right_sum=other_sum
    )
    return t.select(
        round_half_away(F.col("left_total")).alias("liquorSold"),
        F.col("right_total").cast("bigint").alias("Crashes"),
        F.col(MONTH),
    )


def volume_vs_crash_count_plan(spark: SparkSession, source: str, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Lazy plan of the joined-row monthly table with the crash row count as measure."""
    views = register_tables(spark, source, ["liquor_invoices", "crash_reports"])
    s = _sales_by_month(spark, source, first_year, last_year, views["liquor_invoices"])
    c = (
        crashes(spark, source, first_year=first_year, last_year=last_year, frame=views["crash_reports"], every_copy=True)
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("k"), F.count(F.lit(1)).alias("C"))
    )
    return _joined_row_table(s, c, "C")


def volume_vs_severity_plan(spark: SparkSession, source: str, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    views = register_tables(spark, source, ["liquor_invoices", "crash_reports"])
    s = _sales_by_month(spark, source, first_year, last_year, views["liquor_invoices"])
    c = (
        crashes(spark, source, ["crash_severity"], first_year, last_year, frame=views["crash_reports"], every_copy=True)
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("k"), F.sum(severity_value()).alias("S"))
    )
    return _joined_row_table(s, c, "S")


def volume_vs_daily_totals_plan(spark: SparkSession, source: str, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    views = register_tables(spark, source, ["liquor_invoices", "daily_crash_counts"])
    s = _sales_by_month(spark, source, first_year, last_year, views["liquor_invoices"])
    c = (
        daily_counts(spark, source, ["crashes"], first_year, last_year, frame=views["daily_crash_counts"], every_copy=True)
        .groupBy(MONTH)
        .agg(F.count(F.lit(1)).alias("k"), F.sum("crashes").alias("C"))
    )
    return _joined_row_table(s, c, "C")


def monthly_volume_vs_crash_count(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, output: str | None = None) -> DataFrame:
    """Joined-row totals per month: ``liquorSold`` = k·V rounded, ``Crashes`` = n·k.

    n and V are the month's sales rows and litres, k its crash rows. The table
    is written to ``output`` (a fresh run folder by default) and returned in
    month order.
    """
    plan = volume_vs_crash_count_plan(spark, source, first_year, last_year)
    return _write_ordered(plan, output or new_run_dir(spark, "monthly_volume_vs_crash_count"))


def monthly_volume_vs_severity(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, output: str | None = None) -> DataFrame:
    """Joined-row totals per month with summed severity: ``Crashes`` = n·S."""
    plan = volume_vs_severity_plan(spark, source, first_year, last_year)
    return _write_ordered(plan, output or new_run_dir(spark, "monthly_volume_vs_severity"))


def monthly_volume_vs_daily_totals(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, output: str | None = None) -> DataFrame:
    """Joined-row totals per month with summed daily crash totals: ``Crashes`` = n·C."""
    plan = volume_vs_daily_totals_plan(spark, source, first_year, last_year)
    return _write_ordered(plan, output or new_run_dir(spark, "monthly_volume_vs_daily_totals"))


def sales_crash_month_pairs(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, pairs_per_task: int = 20_000_000) -> DataFrame:
    """Every (invoice row, crash row) pair of the same month: the row-level join on month.

    A month with n invoice rows and k crash rows yields n·k rows. Each
    month's pairs are laid on a grid of cells of about ``pairs_per_task``
    pairs, so no month, and no group of copied rows, is one task.
    """
    s = sales(spark, source, ["invoice_line_id"], first_year, last_year).select("invoice_line_id", MONTH)
    c = crashes(spark, source, ["case_number", "unit_number"], first_year, last_year, every_copy=True).select("case_number", "unit_number", MONTH)
    pairs = month_pairs(s, c, month=MONTH, pairs_per_task=pairs_per_task)
    return pairs.select("invoice_line_id", "case_number", "unit_number", MONTH)


def _aligned_sales(spark, source, first_year, last_year) -> DataFrame:
    return (
        distinct_sales(spark, source, first_year, last_year)
        .groupBy(MONTH)
        .agg(round_half_away(F.sum("volume_sold_liters")).alias("liquor_sold"))
    )


def monthly_aligned_comparison(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """True monthly totals: litres over distinct sales lines, and distinct crash cases."""
    c = crashes(spark, source, ["case_number"], first_year, last_year).groupBy(MONTH).agg(
        F.count_distinct("case_number").alias("crashes")
    )
    out = join_on_month(_aligned_sales(spark, source, first_year, last_year), c)
    return out.select(MONTH, "liquor_sold", F.col("crashes").cast("bigint")).orderBy(MONTH)


def monthly_aligned_severity(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """True monthly totals: litres, and the sum over cases of each case's smallest severity code."""
    per_case = (
        crashes(spark, source, ["case_number", "crash_severity"], first_year, last_year)
        .groupBy(MONTH, "case_number")
        .agg(F.min(severity_value()).alias("severity"))
    )
    c = per_case.groupBy(MONTH).agg(F.sum("severity").cast("bigint").alias("severity"))
    out = join_on_month(_aligned_sales(spark, source, first_year, last_year), c)
    return out.select(MONTH, "liquor_sold", "severity").orderBy(MONTH)


def latest_daily_counts(df: DataFrame) -> DataFrame:
    """Per (agency, day, severity) the latest submission; ties go to the larger count, null lowest."""
    return latest_per_key(
        df, ["agency_id", "day", "crash_severity"], ["submitted_at", "crashes"], ["submitted_at", "crashes", MONTH]
    )


def monthly_aligned_daily_totals(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """True monthly totals: litres, and reported daily crash totals counting only the latest submission."""
    d = daily_counts(spark, source, ["agency_id", "crash_severity", "crashes", "submitted_at"], first_year, last_year)
    c = latest_daily_counts(d).groupBy(MONTH).agg(F.sum("crashes").cast("bigint").alias("crashes"))
    out = join_on_month(_aligned_sales(spark, source, first_year, last_year), c)
    return out.select(MONTH, "liquor_sold", "crashes").orderBy(MONTH)


def monthly_sales_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per month over all dates: raw line rows, litres and dollars (copies and returns included)."""
    s = sales(spark, source, ["volume_sold_liters", "sale_dollars"])
    return s.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("volume_sold_liters").alias("volume_liters"),
        F.sum("sale_dollars").alias("sale_dollars"),
    ).orderBy(MONTH)


def monthly_crash_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per month over all dates: raw crash rows, distinct cases and summed severity codes."""
    c = crashes(spark, source, ["case_number", "crash_severity"], every_copy=True)
    return c.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("crash_rows"),
        F.count_distinct("case_number").alias("cases"),
        F.sum(severity_value()).cast("bigint").alias("severity_sum"),
    ).orderBy(MONTH)


def monthly_daily_count_totals(spark: SparkSession, source: str) -> DataFrame:
    """Raw daily crash totals rolled up to months over all dates."""
    d = daily_counts(spark, source, ["crashes"], every_copy=True)
    return d.groupBy(MONTH).agg(
        F.count(F.lit(1)).alias("daily_rows"), F.sum("crashes").cast("bigint").alias("crashes")
    ).orderBy(MONTH)


def month_coverage(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Every month of the study years with its sales and crash row counts and which sides have data."""
    s = sales(spark, source, (), first_year, last_year).groupBy(MONTH).agg(F.count(F.lit(1)).alias("sales_rows"))
    c = crashes(spark, source, (), first_year, last_year, every_copy=True).groupBy(MONTH).agg(F.count(F.lit(1)).alias("crash_rows"))
    spine = spark.range(1).select(F.explode(month_spine(first_year, last_year)).alias(MONTH))
    # At most one row per month of the span on each side: small by construction.
    t = spine.join(F.broadcast(s), MONTH, "left").join(F.broadcast(c), MONTH, "left")
    sales_rows = F.coalesce(F.col("sales_rows"), F.lit(0)).cast("bigint")
    crash_rows = F.coalesce(F.col("crash_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when((sales_rows > 0) & (crash_rows > 0), "both")
        .when(sales_rows > 0, "sales_only")
        .when(crash_rows > 0, "crashes_only")
        .otherwise("neither")
    )
    return t.select(MONTH, sales_rows.alias("sales_rows"), crash_rows.alias("crash_rows"), status.alias("status")).orderBy(MONTH)


def monthly_series_long(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Chart data: liquorSold and Crashes of the joined-row table as two labelled series."""
    t = volume_vs_crash_count_plan(spark, source, first_year, last_year)
    return monthly_series(t, MONTH, ["liquorSold", "Crashes"])


def sales_in_study_years(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Invoice lines dated in the study years, with the date parsed."""
    s = sales(spark, source, ["invoice_line_id", "volume_sold_liters"], first_year, last_year)
    return s.select("invoice_line_id", F.col("day").alias("sale_date"), "volume_sold_liters")
