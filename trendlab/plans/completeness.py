"""How complete the inputs are: late rows, sources that disagree, missing county numbers, and counts from stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlab.functions.dates import month_key
from trendlab.functions.text import unicode_strip, whole_number
from trendlab.operators.aggregate import distinct_sketches, united_counts
from trendlab.plans.breakdowns import crash_cases
from trendlab.plans.daily import merge_latest, typed_daily_rows
from trendlab.plans.inputs import MONTH, crashes, distinct_sales, sales
from trendlab.plans.monthly import FIRST_YEAR, LAST_YEAR
from trendlab.sources.tables import read_table
from trendlab.storage import new_run_dir, write_parquet


def monthly_comparison_revisions(spark: SparkSession, source: str, *, first_year=FIRST_YEAR, last_year=LAST_YEAR) -> DataFrame:
    """Litres and distinct crash cases of each month as they were known after every month in which rows arrived.

    Shows how long after its end a month keeps growing. Only the new litres
    and the cases first seen are counted per arrival month; running sums over
    these few rows then give what was known.
    """
    arrivals = [MONTH, "known_by"]
    s = distinct_sales(spark, source, first_year, last_year).withColumn("known_by", month_key("loaded_at"))
    s = s.groupBy(*arrivals).agg(F.sum("volume_sold_liters").alias("litres"))
    c = crashes(spark, source, ["case_number", "reported_at"], first_year, last_year).withColumn("known_by", month_key("reported_at"))
    cases = c.groupBy(MONTH, "case_number").agg(F.min("known_by").alias("first"), F.collect_set("known_by").alias("all"))
    new = (F.col("known_by") == F.col("first")) & F.col("case_number").isNotNull()
    c = cases.select(MONTH, "case_number", "first", F.explode("all").alias("known_by")).groupBy(*arrivals).agg(F.count_if(new).alias("new_cases"))
    so_far = Window.partitionBy(MONTH).orderBy("known_by")
    return s.join(c, arrivals, "full_outer").select(
        *arrivals, F.sum("litres").over(so_far).alias("volume"), F.coalesce(F.sum("new_cases").over(so_far), F.lit(0)).alias("crashes")
    )


def crash_totals_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Crashes that agencies reported per day and severity beside those counted from the crash reports.

    Days and severities that only one source knows stay in. A reported 0 is a
    report; null means that no agency reported anything.
    """
    key = ["day", "severity"]
    reported = merge_latest(None, typed_daily_rows(spark, source)).select(
        F.col("report_date").alias("day"), whole_number("crash_severity").try_cast("int").alias("severity"), "crashes"
    )
    reported = reported.where("severity is not null").groupBy(*key).agg(F.sum("crashes").alias("reported"))
    cases = crash_cases(spark, source).where("crash_date is not null and severity is not null")
    counted = cases.groupBy(F.col("crash_date").alias("day"), "severity").agg(F.count(F.lit(1)).alias("counted"))
    both = reported.join(counted, key, "full_outer").withColumn("counted", F.coalesce("counted", F.lit(0)))
    return both.select(*key, "reported", "counted", (F.col("reported") - F.col("counted")).alias("difference"))


def _one_number(rows: DataFrame, key: str) -> DataFrame:
    """The county number that all numbered rows of a key agree on."""
    known = rows.where(F.col(key).isNotNull() & F.col("county_number").isNotNull())
    numbers = known.groupBy(key).agg(F.min("county_number").alias(f"{key}_number"), F.max("county_number").alias("_most"))
    return numbers.where(F.col(f"{key}_number") == F.col("_most")).drop("_most")


def county_number_repair(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Fill missing county numbers from the county's name, else from the store, where the data leave no doubt.

    Writes both tables whole with the found numbers below ``output`` and
    returns a row per row that had no number. Rows that have one are copied
    without a shuffle; only the others are joined.
    """
    folder = output or new_run_dir(spark, "county_number_repair")
    folded = F.lower(unicode_strip("county"))
    named = lambda df: df.withColumn("name", F.when(folded != "", folded))
    lines, reports = named(read_table(spark, source, "liquor_invoices")), named(read_table(spark, source, "crash_reports"))
    both = lines.select("name", "county_number").union(reports.select("name", "county_number"))
    by_name = write_parquet(_one_number(both, "name"), f"{folder}/names")

    def repaired(df: DataFrame, table: str, by_store: DataFrame | None = None) -> DataFrame:
        found = df.where("county_number is null").join(by_name, "name", "left")
        found = found.withColumn("store_number_number", F.lit(None)) if by_store is None else found.join(by_store, "store_number", "left")
        filled_from = F.when(F.col("name_number").isNotNull(), "name").when(F.col("store_number_number").isNotNull(), "store")
        found = found.withColumn("county_number", F.coalesce("name_number", "store_number_number")).withColumn("filled_from", filled_from)
        columns = [c for c in df.columns if c != "name"]
        found = write_parquet(found.select(*columns, "filled_from"), f"{folder}/{table}-filled")
        whole = df.where("county_number is not null").select(*columns).unionByName(found.select(*columns))
        write_parquet(whole, f"{folder}/{table}.parquet")
        return found

    listed = lambda df, label, record: df.select(F.lit(label).alias("source"), F.col(record).alias("record_id"), "county_number", "filled_from")
    s = repaired(lines, "liquor_invoices", _one_number(lines, "store_number"))
    c = repaired(reports, "crash_reports")
    return listed(s, "sales", "invoice_line_id").union(listed(c, "crashes", "case_number"))


def daily_distinct_summaries(spark: SparkSession, source: str) -> DataFrame:
    """Per day one small sketch of the crash cases and one of the selling stores; null where a side has no rows."""
    cases = distinct_sketches(crashes(spark, source, ["case_number"]), ["day"], "case_number", name="cases")
    stores = distinct_sketches(sales(spark, source, ["store_number"], every_copy=False), ["day"], "store_number", name="stores")
    return cases.join(stores, "day", "full_outer")


def distinct_counts_by_period(spark: SparkSession, source: str, *, summaries: str | None = None) -> DataFrame:
    """Estimated distinct crash cases and selling stores of every day, month and year.

    The rows are read once, to store the daily summaries; each period unites
    those of its days, so a store that sells on many days counts once.
    """
    daily = write_parquet(daily_distinct_summaries(spark, source), summaries or new_run_dir(spark, "distinct_counts_by_period"))
    patterns = {"day": "yyyyMMdd", "month": "yyyyMM", "year": "yyyy"}
    periods = F.array(*[F.struct(F.lit(level).alias("level"), F.date_format("day", p).alias("period")) for level, p in patterns.items()])
    each = daily.select(F.inline(periods), "cases", "stores")
    return united_counts(each, ["level", "period"], ["cases", "stores"])
