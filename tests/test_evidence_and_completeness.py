"""Known answers for the panel regression, resampling, revisions, repair, summaries and version differences."""

import duckdb
import numpy as np
import pytest

from tables import ts, write_tables
from trendlab.operators.keyed import version_diff
from trendlab.operators.regression import TooLittleData, bootstrap_slopes, two_way_regression
from trendlab.plans import completeness, monthly


def test_panel_equals_regression_on_dummy_variables(spark):
    random_ = np.random.default_rng(1)
    n, m = 7, 12
    x = random_.gamma(2, 50, (n, m))
    y = 0.3 * x + 10 * np.arange(n)[:, None] + random_.normal(0, 20, (n, m)) + np.arange(m)
    rows = [(i, j, float(x[i, j]), float(y[i, j])) for i in range(n) for j in range(m)]
    got = two_way_regression(spark.createDataFrame(rows, "county int, month int, x double, y double"), ["county", "month"], "x", "y").first()
    dummies = np.array([[x[i, j], *(i == np.arange(n)), *(j == np.arange(1, m))] for i in range(n) for j in range(m)], dtype=float)
    beta, residual, *_ = np.linalg.lstsq(dummies, y.ravel(), rcond=None)
    freedom = n * m - dummies.shape[1]
    error = np.sqrt(residual[0] / freedom * np.linalg.inv(dummies.T @ dummies)[0, 0])
    alone = np.linalg.lstsq(dummies[:, 1:], y.ravel(), rcond=None)[1][0]
    assert (got.slope, got.std_error, got.r2_within) == pytest.approx((beta[0], error, 1 - residual[0] / alone))
    assert (got.county_count, got.month_count) == (n, m)


@pytest.mark.parametrize("counties", [1, 3])
def test_panel_without_information_fails(spark, counties):
    panel = spark.createDataFrame([(i, j, 1.1 * i + 0.7 * j, 1.0) for i in range(counties) for j in range(5)], "county int, month int, x double, y double")
    with pytest.raises(Exception, match="at least two values|does not vary"):
        two_way_regression(panel, ["county", "month"], "x", "y").collect()


def test_resampled_slopes_of_too_short_series_fail(spark):
    series = spark.createDataFrame([("201401", 1.0, 2), ("201402", 1.0, 3)], "m string, x double, y int")
    for rows in (series.limit(0), series.limit(1), series):
        with pytest.raises(TooLittleData):
            bootstrap_slopes(rows, "m", "x", "y")


def test_resampled_slopes_of_a_line_are_its_slope(spark):
    series = spark.range(20).selectExpr("id as m", "double(id) as x", "3 * id + 1 as y").repartition(5)
    got = bootstrap_slopes(series, "m", "x", "y", draws=50).first()
    assert tuple(got) == pytest.approx((3, 3, 3, 50))


def test_revisions_of_a_month(spark, scratch):
    line = lambda i, litres, loaded: {"invoice_line_id": i, "sale_date": "01/31/2015", "volume_sold_liters": litres, "loaded_at": ts(loaded)}
    report = lambda case, filed, unit=1: {"case_number": case, "unit_number": unit, "crash_date": "01/02/2015", "reported_at": ts(filed)}
    write_tables(
        spark, scratch,
        liquor_invoices=[line("a", 2.0, "2015-02-01"), line("a", 2.0, "2015-02-01"), line("b", None, "2015-01-31"), line("c", 3.5, "2016-01-01")],
        crash_reports=[report("1", "2015-01-05"), report("1", "2015-04-01", 2), report("2", "2015-02-28"), report("3", "2016-01-01")],
    )
    got = completeness.monthly_comparison_revisions(spark, scratch).orderBy("known_by").collect()
    assert [tuple(r)[1:] for r in got] == [("201501", None, 1), ("201502", 2.0, 2), ("201504", 2.0, 2), ("201601", 5.5, 3)]


def test_last_revision_is_the_final_total(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    last = {r.monthOfYear: r for r in completeness.monthly_comparison_revisions(spark, source).orderBy("known_by").collect()}
    for r in monthly.monthly_aligned_comparison(spark, source).collect():
        assert last[r.monthOfYear].crashes == r.crashes and last[r.monthOfYear].volume == pytest.approx(r.liquor_sold, abs=0.51)


def test_a_reported_zero_is_no_gap(spark, scratch):
    count = lambda agency, crashes, severity, at="2015-01-03": {"agency_id": agency, "report_date": "01/02/2015", "crash_severity": severity, "crashes": crashes, "submitted_at": ts(at)}
    case = lambda number, severity: {"case_number": number, "unit_number": 1, "crash_date": "01/02/2015", "crash_severity": severity}
    write_tables(
        spark, scratch,
        daily_crash_counts=[count(1, 0, "1"), count(2, 5, "2"), count(2, 4, "2", "2015-01-04"), count(3, 1, "2"), count(3, 1, "2"), count(1, None, "4"), count(1, 9, "x")],
        crash_reports=[case("a", "2"), case("a", "2"), case("b", "3"), case("c", "n/a")],
    )
    got = {r.severity: tuple(r)[2:] for r in completeness.crash_totals_reconciliation(spark, scratch).collect()}
    assert got == {1: (0, 0, 0), 2: (5, 1, 4), 3: (None, 1, None), 4: (None, 0, None)}


def test_repair_changes_only_missing_numbers(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    completeness.county_number_repair(spark, source, output=scratch)
    for table in ("liquor_invoices", "crash_reports"):
        before, after = spark.read.parquet(f"{source}/{table}.parquet"), spark.read.parquet(f"{scratch}/{table}.parquet")
        assert after.columns == before.columns and after.count() == before.count()
        assert before.where("county_number is not null").exceptAll(after).isEmpty()
        assert before.drop("county_number").exceptAll(after.drop("county_number")).isEmpty()
        assert after.where("county_number is null").count() < before.where("county_number is null").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_summaries_count_within_five_percent(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    exact = {}
    for column, table, date in (("case_number", "crash_reports", "crash_date"), ("store_number", "liquor_invoices", "sale_date")):
        dated = f"(SELECT {column} AS id, try_strptime({date}, '%m/%d/%Y') AS d FROM '{source}/{table}.parquet' WHERE regexp_full_match({date}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}'))"
        for pattern in ("%Y%m%d", "%Y%m", "%Y"):
            for period, count in duckdb.sql(f"SELECT strftime(d, '{pattern}'), COUNT(DISTINCT id) FROM {dated} WHERE d IS NOT NULL GROUP BY 1").fetchall():
                exact.setdefault(period, {})[column] = count
    got = {r.period: r for r in completeness.distinct_counts_by_period(spark, source).collect()}
    assert set(got) == set(exact)
    for period, counts in exact.items():
        for column, estimate in (("case_number", got[period].cases), ("store_number", got[period].stores)):
            count = counts.get(column, 0)
            assert abs(estimate - count) <= max(2, 0.05 * count)
    assert {len(p): r.level for p, r in got.items()} == {8: "day", 6: "month", 4: "year"}


def test_version_diff(spark):
    version = lambda rows: spark.createDataFrame(rows, "k string, v string")
    old, new = version([("a", "1"), ("b", ""), ("c", "é"), ("d", "x")]), version([("a", "1"), ("b", " "), ("c", "e\u0301"), ("e", "")])
    got = {r.k: tuple(r)[1:] for r in version_diff(old, new, "k", "v").collect()}
    assert got == {"b": ("changed", "", " "), "c": ("changed", "é", "e\u0301"), "d": ("removed", "x", None), "e": ("added", None, "")}
    assert version_diff(old, old, "k", "v").isEmpty()
