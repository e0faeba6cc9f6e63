"""How far sales and crashes really move together: effects removed, uncertainty shown, days before and after compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.functions.dates import month_spine
from trendlab.operators.regression import bootstrap_slopes, two_way_regression
from trendlab.plans.breakdowns import alcohol_crashes_vs_volume_monthly
from trendlab.plans.inputs import MONTH, crashes, distinct_sales
from trendlab.plans.monthly import FIRST_YEAR, LAST_YEAR


def _county_sums(spark, source, period: str, first_year, last_year) -> DataFrame:
    """Litres over distinct sales lines per county and period."""
    s = distinct_sales(spark, source, first_year, last_year).where("county_number is not null")
    return s.groupBy("county_number", period).agg(F.coalesce(F.sum("volume_sold_liters"), F.lit(0.0)).alias("volume"))


def _county_cases(spark, source, period: str, first_year=None, last_year=None) -> DataFrame:
    c = crashes(spark, source, ["case_number", "county_number"], first_year, last_year).where("county_number is not null")
    return c.groupBy("county_number", period).agg(F.count_distinct("case_number").alias("cases"))


def _on_every(counties: DataFrame, periods: Column, name: str) -> DataFrame:
    return counties.select("county_number").distinct().withColumn(name, F.explode(periods))


def county_month_panel_regression(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Whether counties see more crashes in months when they buy more liquor than usual.

    One observation for every county and month, months without sales or
    crashes included. County and month effects take out the size of a county
    and the season that all share.
    """
    s = _county_sums(spark, source, MONTH, first_year, last_year)
    c = _county_cases(spark, source, MONTH, first_year, last_year)
    seen = s.join(c, ["county_number", MONTH], "full_outer").groupBy("county_number", MONTH).agg(F.first("volume").alias("volume"), F.first("cases").alias("cases"))
    panel = _on_every(seen, month_spine(first_year, last_year), MONTH).join(seen, ["county_number", MONTH], "left")
    panel = panel.na.fill(0, ["volume", "cases"])
    fit = two_way_regression(panel, ["county_number", MONTH], "volume", "cases")
    return fit.select("slope", "std_error", "r2_within", F.col("county_number_count").alias("counties"))


def monthly_regression_confidence(spark: SparkSession, source: str, *, draws: int = 1000, block: int = 3, seed: int = 42) -> DataFrame:
    """The slope of monthly crash cases on litres with the range that 95 % of resampled histories give."""
    monthly = alcohol_crashes_vs_volume_monthly(spark, source).where("volume is not null")
    return bootstrap_slopes(monthly, MONTH, "volume", "cases", draws=draws, block=block, seed=seed)


def county_sales_spike_crashes(
    spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR, deviations: float = 2.0, days: int = 7
) -> DataFrame:
    """Distinct crash cases per day before and after days on which a county bought unusually much liquor.

    A spike lies more than ``deviations`` standard deviations above the mean of
    all days of the county, days without sales included.
    """
    sold = _county_sums(spark, source, "day", first_year, last_year)
    every_day = F.sequence(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.make_date(F.lit(last_year), F.lit(12), F.lit(31)))
    daily = _on_every(sold, every_day, "day").join(sold, ["county_number", "day"], "left").na.fill(0, ["volume"])
    county = Window.partitionBy("county_number")
    usual = F.avg("volume").over(county) + deviations * F.stddev_pop("volume").over(county)
    spikes = daily.withColumn("usual", usual).where("volume > usual")
    offsets = F.sequence(F.lit(-days), F.lit(days))
    around = spikes.select("county_number", "day", F.explode(offsets).alias("offset_days"))
    around = around.select("county_number", F.date_add("day", F.col("offset_days")).alias("day"), "offset_days")
    counted = around.join(_county_cases(spark, source, "day"), ["county_number", "day"], "left")
    totals = counted.groupBy("offset_days").agg(F.count(F.lit(1)).alias("spikes"), F.sum("cases").alias("cases"))
    return spark.range(1).select(F.explode(offsets).alias("offset_days")).join(totals, "offset_days", "left").na.fill(0).orderBy("offset_days")
