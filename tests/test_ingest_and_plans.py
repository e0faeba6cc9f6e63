"""Ingest outputs, validation on odd rows, exports, and the shape of the physical plans."""

import json

import pytest
from pyspark.sql import functions as F

from compare import diff_rows
from tables import ts, write_tables
from trendlab.plans import export, ingest, monthly, profile
from trendlab.plans.monthly import volume_vs_crash_count_plan


def test_ingest_quarantines_bad_dates_and_reruns_identically(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    first = ingest.liquor_invoices_ingest(spark, source, output=f"{scratch}/run").collect()
    n_clean = len(first)
    quarantine = spark.read.parquet(f"{scratch}/run/quarantine")
    raw = spark.read.parquet(f"{source}/liquor_invoices.parquet")
    assert n_clean + quarantine.count() == raw.distinct().count()
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) == {ingest.BAD_DATE}
    again = ingest.liquor_invoices_ingest(spark, source, output=f"{scratch}/run")
    assert diff_rows(again.collect(), first) == []


def test_daily_validation_on_built_rows(spark, tmp_path):
    folder = write_tables(
        spark,
        str(tmp_path),
        daily_crash_counts=[
            {"agency_id": 1, "report_date": "01/02/2014", "crash_severity": "1", "crashes": 3, "submitted_at": ts("2014-01-03")},
            {"agency_id": 1, "report_date": "01/02/2014", "crash_severity": "1", "crashes": 3, "submitted_at": ts("2014-01-03")},
            {"agency_id": 1, "report_date": "01/03/2014", "crash_severity": "1", "crashes": 3, "submitted_at": ts("2014-01-04")},
            {"agency_id": 1, "report_date": "01/03/2014", "crash_severity": "1", "crashes": 4, "submitted_at": ts("2014-02-04")},
            {"agency_id": 2, "report_date": "1/3/2014", "crash_severity": "2", "crashes": -1, "submitted_at": ts("2014-01-04")},
            {"agency_id": 2, "report_date": None, "crash_severity": "2", "crashes": None, "submitted_at": ts("2014-01-04")},
        ],
    )
    got = {(r[0], r[1], r[3]): r[4] for r in ingest.daily_crash_counts_validate(spark, folder).collect()}
    assert got == {
        (1, "01/03/2014", "resubmitted"): 2,
        (2, "1/3/2014", "bad_date"): 1,
        (2, "1/3/2014", "negative_crashes"): 1,
        (2, None, "bad_date"): 1,
        (2, None, "null_crashes"): 1,
    }


def test_crash_documents_round_trip(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    docs = export.crash_case_documents_export(spark, source, target=f"{scratch}/docs")
    rows = spark.read.parquet(f"{source}/crash_reports.parquet").collect()
    parsed = [json.loads(r["document"]) for r in docs.collect()]
    assert len(parsed) == len(rows)
    assert all(len(p) == 18 for p in parsed)
    assert spark.read.text(f"{scratch}/docs").count() == len(rows)
    by_case = {}
    for r in rows:
        by_case.setdefault((r["case_number"], r["unit_number"]), []).append(r)
    sample = parsed[0]
    match = by_case[(sample["case_number"], sample["unit_number"])]
    assert any(all(sample[k] == (v.isoformat() if hasattr(v, "isoformat") else v) for k, v in m.asDict().items()) for m in match)


def test_approx_counts_are_within_five_percent(spark, data_dir):
    from trendlab.plans import breakdowns

    source = f"{data_dir}/sf0.01"
    exact = {r[0]: r[1] for r in breakdowns.distinct_cases_by_substance(spark.read.parquet(f"{source}/crash_reports.parquet")).collect()}
    approx = {r[0]: r[1] for r in breakdowns.approx_distinct_cases_by_substance(spark, source).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)


def test_schema_report_keeps_text_dates_as_text(spark, data_dir):
    rows = {(r["table_name"], r["column_name"]): r["data_type"] for r in profile.table_schema_report(spark, f"{data_dir}/sf0.001").collect()}
    assert rows[("liquor_invoices", "sale_date")] == "string"
    assert rows[("crash_reports", "case_number")] == "string"
    assert rows[("liquor_invoices", "loaded_at")] == "timestamp_ntz"


def test_preview_rows_are_stored_rows(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = profile.table_preview(spark, source).collect()
    stored = set(map(tuple, spark.read.parquet(f"{source}/liquor_invoices.parquet").collect()))
    assert len(got) == 5 and all(tuple(r) in stored for r in got)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_aggregates_before_joining(spark, data_dir):
    plan = volume_vs_crash_count_plan(spark, f"{data_dir}/sf0.001")
    text = plan_text(plan)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EvalPython" not in text
    formatted = plan._sc._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<sale_date:string,volume_sold_liters:double>" in formatted
    assert "ReadSchema: struct<crash_date:string>" in formatted
    assert formatted.count("HashAggregate") >= 4


def test_ad_hoc_sql_runs_over_registered_views(spark, data_dir):
    got = profile.ad_hoc_sql_over_views(
        spark, f"{data_dir}/sf0.001", sql="SELECT count(*) AS n FROM crash_reports WHERE crash_date LIKE :pat", args={"pat": "%/2015"}
    ).first()["n"]
    assert got > 0


def test_iterative_fit_matches_exact_solution(spark, data_dir):
    from trendlab.plans import regression

    source = f"{data_dir}/sf0.001"
    exact = regression.monthly_crash_regression(spark, source).first()
    iterative = regression.monthly_regression_iterative(spark, source).first()
    assert iterative["slope"] == pytest.approx(exact["slope"], rel=1e-4)
    assert iterative["intercept"] == pytest.approx(exact["intercept"], rel=1e-4)
    assert iterative["iterations"] >= 1
    diagnostics = regression.regression_solver_diagnostics(spark, source).collect()
    assert len(diagnostics) >= 1 and diagnostics[0]["total_iterations"] >= 1


def test_flagship_results_are_written(spark, data_dir, scratch):
    out = f"{scratch}/q1"
    monthly.monthly_volume_vs_crash_count(spark, f"{data_dir}/sf0.001", output=out)
    assert spark.read.parquet(out).count() == volume_vs_crash_count_plan(spark, f"{data_dir}/sf0.001").count() > 0


def test_year_range_on_typed_dates_reaches_the_scan(spark, data_dir, scratch, capsys):
    from trendlab.functions.dates import date_in_years

    clean = ingest.liquor_invoices_ingest(spark, f"{data_dir}/sf0.001", output=f"{scratch}/typed")
    typed = spark.read.parquet(f"{scratch}/typed/clean")
    picked = typed.where(date_in_years("sale_date", 2014, 2016))
    capsys.readouterr()
    picked.explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(sale_date,2014-01-01)" in plan and "LessThan(sale_date,2017-01-01)" in plan
    years = [r[0] for r in clean.select(F.year("sale_date")).collect()]
    assert picked.count() == sum(2014 <= y <= 2016 for y in years) > 0


def test_typed_table_files_are_in_date_order(spark, data_dir, scratch):
    import glob

    import pyarrow.parquet as pq

    ingest.crash_reports_ingest(spark, f"{data_dir}/sf0.01", output=f"{scratch}/typed")
    files = glob.glob(f"{scratch}/typed/clean/*.parquet")
    assert files
    for path in files:
        dates = pq.read_table(path, columns=["crash_date"]).column("crash_date").to_pylist()
        assert dates == sorted(dates)


def test_solver_history_ends_at_the_exact_least_squares_loss(spark, data_dir):
    from trendlab.plans import regression

    source = f"{data_dir}/sf0.01"
    exact = regression.monthly_crash_regression(spark, source).first()
    history = sorted(regression.regression_solver_diagnostics(spark, source).collect(), key=lambda r: r["iteration"])
    n = exact["n_train"]
    assert [r["iteration"] for r in history] == list(range(len(history)))
    assert history[0]["total_iterations"] == len(history) - 1
    objectives = [r["objective"] for r in history]
    assert all(later <= earlier + 1e-12 for earlier, later in zip(objectives, objectives[1:]))
    # The solver works on labels scaled by their sample deviation: its loss
    # starts at (n-1)/(2n) and ends at that times 1 - R^2 of the exact fit.
    assert objectives[0] == pytest.approx((n - 1) / (2 * n), rel=1e-9)
    assert objectives[-1] == pytest.approx((1 - exact["train_r2"]) * (n - 1) / (2 * n), rel=1e-4)
