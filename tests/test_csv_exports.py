"""CSV exports change no value, whatever the text columns hold."""

import datetime as dt

import duckdb

from tables import write_tables
from trendlab.plans import csv_exports, monthly
from trendlab.sources.csv_files import export_csv, infer_csv
from trendlab.sources.tables import TableFolder, read_table

# Made-up text that a careless writer or reader would split, trim or lose.
AWKWARD = ["a,b", 'x"y', '"q"', "back\\slash", "end\\", "line\nbreak", "\r", "\r\n", " pad ", "\t", "", None, '""', ",", "#c", "é"]


def awkward_tables(spark, folder):
    dates = ["01/05/2015", " 01/05/2015", "01/05/2015 ", "\t01/05/2015", "02/30/2015", "", None, "1/5/2015", "01/06/2015", "01/05/2015\n"]
    lines = [
        {"invoice_line_id": str(i), "sale_date": date, "store_name": text, "item_description": text, "county": text, "volume_sold_liters": 1 / 3, "loaded_at": dt.datetime(2015, 2, 1, 0, 0, 0, i)}
        for i, (date, text) in enumerate((d, t) for d in dates for t in AWKWARD)
    ]
    reports = [{"case_number": f"00{i}", "crash_date": date, "weather": text, "city": text} for i, (date, text) in enumerate(zip(dates * 2, AWKWARD))]
    return write_tables(spark, folder, liquor_invoices=lines, crash_reports=reports)


def test_exports_keep_every_value(spark, scratch):
    source = awkward_tables(spark, scratch)
    folder = csv_exports.export_tables(spark, source, ["liquor_invoices", "crash_reports"], f"{scratch}/csv")
    for table in ("liquor_invoices", "crash_reports"):
        stored, exported = read_table(spark, source, table), TableFolder(spark, folder, "csv")[table]
        assert exported.schema == stored.schema
        assert sorted(exported.collect(), key=str) == sorted(stored.collect(), key=str)


def test_monthly_table_from_exports(spark, scratch):
    source = awkward_tables(spark, scratch)
    expected = monthly.monthly_volume_vs_crash_count(spark, source).collect()
    assert len(expected) == 1
    assert csv_exports.csv_monthly_volume_vs_crash_count(spark, source).collect() == expected


def test_large_exports_are_cut_into_files(spark, scratch):
    export_csv(spark.range(1000).coalesce(1), f"{scratch}/ids", rows_per_file=300)
    assert len(spark.read.text(f"{scratch}/ids").inputFiles()) == 4
    assert infer_csv(spark, f"{scratch}/ids").agg({"id": "sum"}).first()[0] == 499500


def test_inferred_types(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    got = {(r.table_name, r.column_name): r.data_type for r in csv_exports.csv_schema_report(spark, source).collect()}
    shapes = {"int": r"[+-]?0*\d{1,9}", "double": r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?"}
    for (table, column), kind in got.items():
        if column == "crash_time":
            continue
        file = f"'{source}/{table}.parquet'"
        fits = lambda shape: duckdb.sql(f"SELECT bool_and(regexp_full_match({column}::VARCHAR, '{shape}')) FROM {file} WHERE {column}::VARCHAR <> ''").fetchall()[0][0]
        assert kind == next((k for k, shape in shapes.items() if fits(shape)), "string"), column


def test_columns_without_values_are_text(spark, scratch):
    rows = [(None, "", "2015-01-02", "3000000000", "true", "1.5", "07")] * 3
    export_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string"), f"{scratch}/x")
    assert [t for _, t in infer_csv(spark, f"{scratch}/x").dtypes] == ["string", "string", "date", "bigint", "boolean", "double", "int"]
