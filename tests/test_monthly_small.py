"""Monthly jobs on a hand-built set of rows with known answers."""

import pytest

from tables import ts, write_tables
from trendlab.plans import breakdowns, export, monthly

SALES = [
    ("12/31/2013", 100.0), ("01/01/2014", 1.5), ("01/20/2014", 3.0), ("02/10/2014", 7.0),
    ("06/15/2015", None), ("12/31/2016", 2.5), ("01/01/2017", 50.0), (None, 9.0),
]
CRASHES = [
    ("001", "Alcohol", "12/31/2013", "1"), ("1", "Alcohol", "01/05/2014", "1"), ("2", "Neither", "01/05/2014", "2"),
    ("2", "Neither", "01/31/2014", "3"), ("3", "Drug", "03/01/2014", "1"), ("4", None, "06/01/2015", None),
    ("5", "Alcohol", "12/01/2016", "4"), ("6", "Neither", "01/02/2017", "1"), (None, "Drug", None, "2"),
]
DAILY = [("01/05/2014", 10), ("01/31/2014", 5), ("06/01/2015", None), ("12/01/2016", 7)]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("monthly"))
    return write_tables(
        spark,
        folder,
        liquor_invoices=[
            {"invoice_line_id": f"INV-{i}", "sale_date": d, "volume_sold_liters": v, "store_number": 1,
             "sale_dollars": 1.0, "bottles_sold": 1, "loaded_at": ts("2020-01-01")}
            for i, (d, v) in enumerate(SALES)
        ],
        crash_reports=[
            {"case_number": c, "unit_number": 1, "drug_or_alcohol": s, "crash_date": d, "crash_severity": sev,
             "county": "X", "reported_at": ts("2020-01-01")}
            for c, s, d, sev in CRASHES
        ],
        daily_crash_counts=[
            {"agency_id": 1, "report_date": d, "crash_severity": "1", "crashes": n, "submitted_at": ts("2020-01-01")}
            for d, n in DAILY
        ],
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_joined_row_crash_count(spark, source):
    assert rows(monthly.monthly_volume_vs_crash_count(spark, source)) == [
        (14.0, 6, "201401"), (None, 1, "201506"), (3.0, 1, "201612"),
    ]


def test_joined_row_severity(spark, source):
    assert rows(monthly.monthly_volume_vs_severity(spark, source)) == [
        (14.0, 12, "201401"), (None, None, "201506"), (3.0, 4, "201612"),
    ]


def test_joined_row_daily_totals(spark, source):
    assert rows(monthly.monthly_volume_vs_daily_totals(spark, source)) == [
        (9.0, 30, "201401"), (None, None, "201506"), (3.0, 7, "201612"),
    ]


def test_aligned_counts_cases_once(spark, source):
    assert rows(monthly.monthly_aligned_comparison(spark, source)) == [
        ("201401", 5.0, 2), ("201506", None, 1), ("201612", 3.0, 1),
    ]


def test_pairs_equal_the_row_level_join(spark, source):
    pairs = monthly.sales_crash_month_pairs(spark, source, pairs_per_task=2)
    counts = {r[0]: r[1] for r in pairs.groupBy("monthOfYear").count().collect()}
    assert counts == {"201401": 6, "201506": 1, "201612": 1}


def test_coverage_marks_one_sided_months(spark, source):
    got = {r[0]: (r[1], r[2], r[3]) for r in monthly.month_coverage(spark, source).collect()}
    assert len(got) == 36
    assert got["201401"] == (2, 3, "both")
    assert got["201402"] == (1, 0, "sales_only")
    assert got["201403"] == (0, 1, "crashes_only")
    assert got["201404"] == (0, 0, "neither")


def test_series_are_ordered(spark, source):
    got = rows(monthly.monthly_series_long(spark, source))
    assert [(m, s) for m, s, _ in got] == sorted((m, s) for m, s, _ in got)
    assert got[0] == ("201401", "Crashes", 6.0)


def test_results_come_in_month_order(spark, data_dir):
    for job in (monthly.monthly_volume_vs_crash_count, monthly.monthly_aligned_comparison, monthly.monthly_sales_totals):
        months = [r["monthOfYear"] for r in job(spark, f"{data_dir}/sf0.001").collect()]
        assert months == sorted(months)


def test_category_counts_read_text_and_export_documents(spark, source, scratch):
    got = dict(rows(export.substance_case_counts_export(spark, source, target=f"{scratch}/docs")))
    assert got == {"Alcohol": 3, "Neither": 2, "Drug": 1, None: 1}
    export.substance_case_counts_export(spark, source, target=f"{scratch}/docs")
    docs = spark.read.json(f"{scratch}/docs")
    assert docs.count() == 8
    assert set(docs.columns) == {"Drug or Alcohol ", "amount"}
    raw = spark.read.text(f"{scratch}/docs").collect()
    assert any('"Drug or Alcohol ":null' in r[0] for r in raw)


def test_alcohol_involvement_folds_case_and_padding(spark, tmp_path):
    # Substance labels made up for the test, with case and padding variants.
    folder = write_tables(
        spark,
        str(tmp_path),
        liquor_invoices=[{"invoice_line_id": "A", "sale_date": "01/02/2014", "volume_sold_liters": 1.0}],
        crash_reports=[
            {"case_number": "1", "unit_number": 1, "crash_date": "01/03/2014", "drug_or_alcohol": " ALCOHOL (Statutory) "},
            {"case_number": "1", "unit_number": 2, "crash_date": "01/03/2014", "drug_or_alcohol": "None Indicated"},
            {"case_number": "2", "unit_number": 1, "crash_date": "01/04/2014", "drug_or_alcohol": "Drug"},
            {"case_number": "3", "unit_number": 1, "crash_date": "01/04/2014", "drug_or_alcohol": None},
        ],
    )
    assert rows(breakdowns.alcohol_crashes_vs_volume_monthly(spark, folder)) == [("201401", 1.0, 3, 1)]
    normalized = dict(rows(breakdowns.distinct_cases_by_substance_normalized(spark, folder)))
    assert normalized == {"alcohol (statutory)": 1, "none indicated": 1, "drug": 1, None: 1}


def test_year_over_year_change_needs_both_months(spark, tmp_path):
    from trendlab.plans import relations

    # Jan 2014 has a year-earlier month; Feb 2014's earlier month sold zero
    # litres (change null); Mar 2014 has no crash a year earlier, so it drops.
    # An exact copy of an invoice line counts once.
    sales = [("A", "01/10/2013", 4.0), ("B", "01/11/2014", 6.0), ("B", "01/11/2014", 6.0),
             ("C", "02/01/2013", 0.0), ("D", "02/02/2014", 5.0), ("E", "03/03/2013", 1.0), ("F", "03/03/2014", 2.0)]
    crashes = [("1", "01/01/2013"), ("2", "01/02/2014"), ("2", "01/02/2014"), ("3", "01/03/2014"),
               ("4", "02/01/2013"), ("5", "02/05/2014"), ("6", "03/09/2014")]
    folder = write_tables(
        spark,
        str(tmp_path),
        liquor_invoices=[{"invoice_line_id": i, "sale_date": d, "volume_sold_liters": v} for i, d, v in sales],
        crash_reports=[{"case_number": c, "unit_number": 1, "crash_date": d} for c, d in crashes],
    )
    got = rows(relations.monthly_year_over_year_change(spark, folder))
    assert got == [
        ("201401", 6.0, 4.0, pytest.approx(0.5), 2, 1, pytest.approx(1.0)),
        ("201402", 5.0, 0.0, None, 1, 1, pytest.approx(0.0)),
    ]


def test_weekday_breakdown_counts_cases_once(spark, tmp_path):
    from trendlab.plans import relations

    # 2015-03-02 is a Monday and 2015-03-08 a Sunday. Case 1 has two units,
    # one alcohol-involved (upper case, padded); case 2 is a copied row; a
    # 2013 sale and a crash with an unreal date fall outside.
    folder = write_tables(
        spark,
        str(tmp_path),
        liquor_invoices=[
            {"invoice_line_id": "A", "sale_date": "03/02/2015", "volume_sold_liters": 2.0},
            {"invoice_line_id": "A", "sale_date": "03/02/2015", "volume_sold_liters": 2.0},
            {"invoice_line_id": "B", "sale_date": "03/08/2015", "volume_sold_liters": 1.5},
            {"invoice_line_id": "C", "sale_date": "03/04/2013", "volume_sold_liters": 9.0},
        ],
        crash_reports=[
            {"case_number": "1", "unit_number": 1, "crash_date": "03/02/2015", "drug_or_alcohol": "None Indicated"},
            {"case_number": "1", "unit_number": 2, "crash_date": "03/02/2015", "drug_or_alcohol": " ALCOHOL (< Statutory)"},
            {"case_number": "2", "unit_number": 1, "crash_date": "03/08/2015", "drug_or_alcohol": "Drug"},
            {"case_number": "2", "unit_number": 1, "crash_date": "03/08/2015", "drug_or_alcohol": "Drug"},
            {"case_number": "3", "unit_number": 1, "crash_date": "02/30/2015", "drug_or_alcohol": "Alcohol"},
        ],
    )
    got = rows(relations.weekday_volume_vs_alcohol_crashes(spark, folder))
    assert got == [(1, "Monday", 2.0, 1, 1, 1.0), (7, "Sunday", 1.5, 1, 0, 0.0)]


def test_true_monthly_severity_takes_each_case_once(spark, source):
    assert rows(monthly.monthly_aligned_severity(spark, source)) == [("201401", 5.0, 3), ("201506", None, None), ("201612", 3.0, 4)]


def test_true_monthly_daily_totals(spark, source):
    assert rows(monthly.monthly_aligned_daily_totals(spark, source)) == [("201401", 5.0, 15), ("201506", None, None), ("201612", 3.0, 7)]


def test_daily_totals_rolled_up(spark, source):
    assert rows(monthly.monthly_daily_count_totals(spark, source)) == [("201401", 2, 15), ("201506", 1, None), ("201612", 1, 7)]


def test_lines_of_the_study_years(spark, source):
    got = {(r[0], str(r[1]), r[2]) for r in monthly.sales_in_study_years(spark, source).collect()}
    assert got == {
        ("INV-1", "2014-01-01", 1.5), ("INV-2", "2014-01-20", 3.0), ("INV-3", "2014-02-10", 7.0),
        ("INV-4", "2015-06-15", None), ("INV-5", "2016-12-31", 2.5),
    }


def test_yearly_volume_and_cases(spark, source):
    assert rows(breakdowns.yearly_volume_vs_crashes(spark, source)) == [
        (2013, 100.0, 1), (2014, 11.5, 3), (2015, None, 1), (2016, 2.5, 1), (2017, 50.0, 1),
    ]


def test_store_and_category_volume(spark, source):
    volume = {"201312": 100.0, "201401": 4.5, "201402": 7.0, "201506": None, "201612": 2.5, "201701": 50.0}
    lines = {month: 2 if month == "201401" else 1 for month in volume}
    assert set(rows(breakdowns.store_monthly_volume(spark, source))) == {(1, m, lines[m], v, lines[m], float(lines[m])) for m, v in volume.items()}
    assert set(rows(breakdowns.category_monthly_volume(spark, source))) == {(None, m, v, float(lines[m])) for m, v in volume.items()}


def test_cases_by_month_and_substance(spark, source):
    assert set(rows(breakdowns.substance_monthly_case_counts(spark, source))) == {
        ("201312", "Alcohol", 1), ("201401", "Alcohol", 1), ("201401", "Neither", 1), ("201403", "Drug", 1),
        ("201506", None, 1), ("201612", "Alcohol", 1), ("201701", "Neither", 1),
    }


def test_cases_by_substance_and_severity(spark, source):
    assert set(rows(breakdowns.severity_by_substance_cases(spark, source))) == {
        ("Alcohol", "1", 2), ("Alcohol", "4", 1), ("Neither", "1", 1), ("Neither", "2", 1), ("Neither", "3", 1),
        ("Drug", "1", 1), ("Drug", "2", 0), (None, None, 1),
    }


def test_estimated_cases_are_exact_for_few(spark, source):
    assert set(rows(breakdowns.approx_distinct_cases_by_month(spark, source))) == {
        ("201312", 1), ("201401", 2), ("201403", 1), ("201506", 1), ("201612", 1), ("201701", 1),
    }


def test_one_row_per_case(spark, source):
    got = {(r[0], r[1] and str(r[1]), *r[2:]) for r in breakdowns.crash_cases(spark, source).collect()}
    assert got == {
        ("001", "2013-12-31", 1, 1, 1), ("1", "2014-01-05", 1, 1, 1), ("2", None, 2, 1, 2), ("3", "2014-03-01", 1, 1, 1),
        ("4", "2015-06-01", None, 1, 1), ("5", "2016-12-01", 4, 1, 1), ("6", "2017-01-02", 1, 1, 1),
    }
