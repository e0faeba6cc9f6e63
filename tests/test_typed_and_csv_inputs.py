"""Analyses over typed tables of the ingest jobs and over CSV exports."""

import pytest

from compare import diff_rows
from trendlab.__main__ import main
from trendlab.catalog import JOBS
from trendlab.plans import ingest, monthly, profile
from trendlab.sources.tables import TableFolder, read_csv, read_table

OVER_DISTINCT_LINES = [
    "monthly_aligned_comparison", "monthly_aligned_severity", "monthly_aligned_daily_totals",
    "monthly_comparison_by_county", "daily_volume_vs_crashes", "yearly_volume_vs_crashes",
    "alcohol_crashes_vs_volume_monthly", "store_monthly_volume", "category_monthly_volume",
    "monthly_lagged_correlation", "county_alcohol_share_trend", "monthly_year_over_year_change",
    "weekday_volume_vs_alcohol_crashes", "monthly_aligned_regression", "county_monthly_regressions",
]


@pytest.fixture(scope="module")
def raw(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def typed(spark, raw, tmp_path_factory):
    folder = tmp_path_factory.mktemp("typed")
    jobs = {
        "liquor_invoices": ingest.liquor_invoices_ingest,
        "crash_reports": ingest.crash_reports_ingest,
        "daily_crash_counts": ingest.daily_crash_counts_ingest,
    }
    for table, job in jobs.items():
        job(spark, raw, output=f"{folder}/{table}")
    return TableFolder(spark, raw, replaced={t: f"{folder}/{t}/clean" for t in jobs})


@pytest.mark.parametrize("job", OVER_DISTINCT_LINES)
def test_typed_tables_give_the_same_result(spark, raw, typed, job):
    expected = JOBS[job](spark, raw).collect()
    assert expected
    assert diff_rows(JOBS[job](spark, typed).collect(), expected) == []


@pytest.mark.parametrize("job", ["monthly_volume_vs_crash_count", "monthly_crash_totals", "monthly_daily_count_totals"])
def test_jobs_that_count_copies_refuse_typed_tables(spark, typed, job):
    with pytest.raises(ValueError, match="needs the raw table"):
        JOBS[job](spark, typed)


def test_date_range_reaches_the_scan_of_a_typed_table(spark, typed):
    plan = monthly.distinct_sales(spark, typed, 2014, 2016)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sale_date,2014-01-01)" in plan
    assert "Exchange" not in plan


def test_dates_of_another_type_are_refused(spark, raw):
    lines = read_table(spark, raw, "liquor_invoices").selectExpr("* except (sale_date)", "loaded_at as sale_date")
    with pytest.raises(TypeError, match="sale_date must be"):
        monthly.distinct_sales(spark, {"liquor_invoices": lines})


def test_csv_exports_on_the_command_line(spark, raw, tmp_path):
    for table in ("liquor_invoices", "crash_reports"):
        read_table(spark, raw, table).write.option("header", True).option("escape", '"').csv(f"{tmp_path}/{table}.csv")
    job = JOBS["monthly_volume_vs_crash_count"]
    main(["run", "monthly_volume_vs_crash_count", "--source", str(tmp_path), "--format", "csv", "--output", f"{tmp_path}/out"])
    assert diff_rows(spark.read.parquet(f"{tmp_path}/out").collect(), job(spark, raw).collect()) == []


def test_a_csv_file_is_read_by_several_tasks_and_has_a_schema_report(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("n,name\n" + "".join(f"{i},row {i}\n" for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv(spark, str(path))
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    report = profile.schema_report(spark, {"numbers": df}).collect()
    assert [tuple(r) for r in report] == [("numbers", 1, "n", "string", True), ("numbers", 2, "name", "string", True)]
