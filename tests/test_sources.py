"""CSV exports, the stored daily table and JSON documents read back."""

from pyspark.sql import functions as F

from tables import ts, write_tables
from trendlab.functions.documents import from_document, to_document
from trendlab.plans import daily
from trendlab.sources.tables import SCHEMAS, read_csv


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_strings_keep_quotes_leading_zeros_and_header_spaces(spark, tmp_path):
    path = str(tmp_path / "crashes.csv")
    write_text(path, 'DOT Case Number,Drug or Alcohol ,Note\n001,Alcohol,"x ""y"", z"\n1,Alcohol,plain\n')
    df = read_csv(spark, path)
    assert df.columns == ["DOT Case Number", "Drug or Alcohol ", "Note"]
    rows = df.collect()
    assert rows[0]["Note"] == 'x "y", z'
    got = df.groupBy(F.col("`Drug or Alcohol `")).agg(F.count_distinct("DOT Case Number").alias("n")).first()
    assert got["n"] == 2
    inferred = read_csv(spark, path, infer=True)
    assert inferred.schema["DOT Case Number"].dataType.simpleString() == "int"


def test_csv_with_declared_schema_matches_by_name(spark, tmp_path):
    path = str(tmp_path / "daily.csv")
    write_text(path, "crashes,report_date,agency_id,submitted_at\n3,01/02/2014,7,2014-01-03 10:00:00\nn/a,01/03/2014,7,\n")
    df = read_csv(spark, path, SCHEMAS["daily_crash_counts"])
    assert df.columns == SCHEMAS["daily_crash_counts"].names
    rows = df.collect()
    assert (rows[0]["agency_id"], rows[0]["crashes"], rows[0]["crash_severity"]) == (7, 3, None)
    assert rows[1]["crashes"] is None


def test_stored_daily_table_is_unchanged_by_a_rerun(spark, data_dir, scratch):
    store = f"{scratch}/daily"
    first = sorted(map(str, daily.daily_counts_merge_latest(spark, f"{data_dir}/sf0.001", store=store).collect()))
    second = sorted(map(str, daily.daily_counts_merge_latest(spark, f"{data_dir}/sf0.001", store=store).collect()))
    assert first == second


def test_daily_merge_takes_later_submissions(spark, tmp_path, scratch):
    early = write_tables(spark, str(tmp_path / "a"), daily_crash_counts=[
        {"agency_id": 1, "report_date": "01/02/2014", "crash_severity": "1", "crashes": 3, "submitted_at": ts("2014-01-03")},
    ])
    late = write_tables(spark, str(tmp_path / "b"), daily_crash_counts=[
        {"agency_id": 1, "report_date": "01/02/2014", "crash_severity": "1", "crashes": 5, "submitted_at": ts("2014-02-01")},
        {"agency_id": 1, "report_date": "01/02/2014", "crash_severity": "1", "crashes": None, "submitted_at": ts("2014-02-01")},
    ])
    store = f"{scratch}/daily"
    daily.daily_counts_merge_latest(spark, late, store=store)
    got = daily.daily_counts_merge_latest(spark, early, store=store).collect()
    assert [(r["crashes"], r["submitted_at"]) for r in got] == [(5, ts("2014-02-01"))]


def test_documents_round_trip(spark):
    schema = "a bigint, b string, c double"
    df = spark.createDataFrame([(1, "x", None), (None, "ü", 2.5)], schema)
    back = df.select(from_document(to_document(F.col("a"), F.col("b"), F.col("c")), schema).alias("s")).select("s.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    broken = spark.createDataFrame([("{bad",)], "t string").select(from_document("t", schema).alias("s")).first()["s"]
    assert broken is None or all(v is None for v in broken)


def test_flagship_from_csv_exports_equals_parquet(spark, data_dir, scratch):
    from compare import diff_rows
    from trendlab.plans import monthly

    source = f"{data_dir}/sf0.001"
    frames = {}
    for table in ("liquor_invoices", "crash_reports"):
        path = f"{scratch}/{table}.csv"
        spark.read.parquet(f"{source}/{table}.parquet").write.option("header", True).option("escape", '"').csv(path)
        frames[table] = read_csv(spark, path, SCHEMAS[table])
    from_csv = monthly.monthly_volume_vs_crash_count(spark, frames, output=f"{scratch}/q1csv").collect()
    from_parquet = monthly.monthly_volume_vs_crash_count(spark, source, output=f"{scratch}/q1pq").collect()
    assert diff_rows(from_csv, from_parquet) == []
