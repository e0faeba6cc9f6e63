"""Looking for a relation between the two series beyond one regression line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.operators.compare import in_years
from trendlab.plans.breakdowns import alcohol_involved
from trendlab.plans.inputs import MONTH, crashes, distinct_sales
from trendlab.plans.monthly import FIRST_YEAR, LAST_YEAR


def _monthly_sides(spark, source, first_year, last_year) -> tuple[DataFrame, DataFrame]:
    s = distinct_sales(spark, source, first_year, last_year).groupBy(MONTH).agg(F.sum("volume_sold_liters").alias("volume"))
    c = crashes(spark, source, ["case_number"], first_year, last_year).groupBy(MONTH).agg(
        F.count_distinct("case_number").alias("cases")
    )
    return s, c


def shift_month(month, months) -> F.Column:
    """``yyyyMM`` text moved by ``months`` calendar months."""
    start = F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd")
    return F.date_format(F.add_months(start, months), "yyyyMM")


def monthly_lagged_correlation(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, max_lag: int = 3) -> DataFrame:
    """Correlation of monthly litres with distinct crash cases ``lag`` months later, lag 0 to ``max_lag``.

    Each month's litres (over distinct invoice lines) are paired with the
    distinct crash cases of the month ``lag`` months later, both within the
    study years; a pair needs both months present. A positive correlation at
    a positive lag would mean sales lead crashes. Rows: lag, months (pairs
    used), correlation (null with fewer than two pairs or a constant series).
    """
    s, c = _monthly_sides(spark, source, first_year, last_year)
    lagged = s.where(F.col("volume").isNotNull()).withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    lagged = lagged.withColumn("crash_month", shift_month(F.col(MONTH), F.col("lag")))
    pairs = lagged.join(c.withColumnRenamed(MONTH, "crash_month"), "crash_month")
    cases = F.col("cases").cast("double")
    return pairs.groupBy("lag").agg(
        F.count(F.lit(1)).alias("months"),
        F.try_divide(F.covar_pop("volume", cases), F.stddev_pop("volume") * F.stddev_pop(cases)).alias("correlation"),
    ).select(F.col("lag").cast("int"), "months", "correlation").orderBy("lag")


def monthly_year_over_year_change(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Each month of the study years beside the same month a year earlier, on both series.

    Litres (over distinct invoice lines) and distinct crash cases share a
    seasonal pattern, so raw monthly series look related even when they are
    not. Comparing each month with the same calendar month a year before
    removes the season: the two change columns show whether sales and crashes
    rise and fall together beyond it. A month needs sales and crash rows both
    in it and in the month a year earlier; a relative change is null where the
    earlier value is zero or null. The table has one row per month, so the
    look-back window holds at most a few dozen rows.
    """
    s, c = _monthly_sides(spark, source, first_year - 1, last_year)
    both = s.join(c, MONTH)
    # The monthly table is read once: each month looks back to the latest
    # earlier row of the same calendar month, which is kept only when it is
    # exactly one year earlier. One row per month, so the window is tiny.
    same_calendar_month = Window.partitionBy(F.substring(MONTH, 5, 2)).orderBy(MONTH)
    before = F.lag(F.struct(MONTH, "volume", "cases")).over(same_calendar_month)
    t = (
        both.withColumn("_before", before)
        .where(in_years(F.col(MONTH), first_year, last_year))
        .where(F.col("_before").getField(MONTH) == shift_month(F.col(MONTH), -12))
        .withColumn("volume_year_before", F.col("_before.volume"))
        .withColumn("cases_year_before", F.col("_before.cases"))
    )

    def change(now: str, before: str) -> F.Column:
        return F.when(F.col(before) != 0, (F.col(now) - F.col(before)) / F.col(before))

    return t.select(
        MONTH,
        "volume",
        "volume_year_before",
        change("volume", "volume_year_before").alias("volume_change"),
        F.col("cases").cast("bigint").alias("cases"),
        F.col("cases_year_before").cast("bigint").alias("cases_year_before"),
        change("cases", "cases_year_before").alias("cases_change"),
    ).orderBy(MONTH)


# Day names for ISO day numbers 1 (Monday) to 7 (Sunday).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def iso_weekday(day: str = "day") -> F.Column:
    """ISO day of the week: 1 for Monday to 7 for Sunday."""
    return F.weekday(F.col(day)) + F.lit(1)


def weekday_volume_vs_alcohol_crashes(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Per day of the week over the study years: litres sold beside crash cases and alcohol-involved cases.

    The weekly rhythm is a second view of the question: if drinking drives
    crashes, alcohol-involved cases should gather on the days after heavy
    sales (weekends) more than all crashes do, which follow traffic. Litres
    are summed over distinct invoice lines; a case counts on the weekday of
    its dated rows and is alcohol-involved when any of its rows is. There are
    at most seven rows per side, so the final join is tiny.
    """
    s = distinct_sales(spark, source, first_year, last_year).groupBy(iso_weekday().alias("weekday")).agg(
        F.sum("volume_sold_liters").alias("volume")
    )
    c = crashes(spark, source, ["case_number", "drug_or_alcohol"], first_year, last_year)
    per_case = c.groupBy(iso_weekday().alias("weekday"), "case_number").agg(
        F.max(F.coalesce(alcohol_involved(), F.lit(False))).alias("alc")
    )
    counts = per_case.groupBy("weekday").agg(
        F.count("case_number").alias("cases"),
        F.count(F.when(F.col("alc"), F.col("case_number"))).alias("alcohol_cases"),
    )
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return (
        s.join(counts, "weekday")
        .select(
            F.col("weekday").cast("int").alias("weekday"),
            F.element_at(names, F.col("weekday").cast("int")).alias("day_name"),
            "volume",
            "cases",
            "alcohol_cases",
            (F.col("alcohol_cases") / F.col("cases")).alias("alcohol_share"),
        )
        .orderBy("weekday")
    )


def county_alcohol_share_trend(spark: SparkSession, source: str) -> DataFrame:
    """Per county and year: distinct crash cases, those with alcohol involvement, their share,
    and litres sold over distinct invoice lines beside litres per crash case.

    County and year pairs need crash rows; litres are null where the county
    sold nothing that year. Rows with a null county are left out.
    """
    c = crashes(spark, source, ["case_number", "county_number", "drug_or_alcohol"]).where(F.col("county_number").isNotNull())
    per_case = c.groupBy("county_number", F.year("day").alias("year"), "case_number").agg(
        F.max(F.coalesce(alcohol_involved(), F.lit(False))).alias("alc")
    )
    cases = per_case.groupBy("county_number", "year").agg(
        F.count("case_number").alias("cases"), F.count(F.when(F.col("alc"), 1)).alias("alcohol_cases")
    )
    volume = (
        distinct_sales(spark, source)
        .where(F.col("county_number").isNotNull())
        .groupBy("county_number", F.year("day").alias("year"))
        .agg(F.sum("volume_sold_liters").alias("volume"))
    )
    t = cases.join(volume, ["county_number", "year"], "left")
    return t.select(
        "county_number",
        F.col("year").cast("int"),
        "cases",
        "alcohol_cases",
        (F.col("alcohol_cases") / F.col("cases")).alias("alcohol_share"),
        "volume",
        (F.col("volume") / F.col("cases")).alias("litres_per_case"),
    )
