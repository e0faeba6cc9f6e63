"""Column functions on small, deliberately awkward inputs."""

import calendar
import hashlib
import json

from pyspark.sql import functions as F

from trendlab.functions import documents, hashing
from trendlab.functions.dates import month_key, parse_us_date, us_text_month
from trendlab.functions.text import PYTHON_STRIP_CHARS, python_strip, unicode_strip, whole_number


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_only_exact_us_dates_parse(spark):
    values = ["03/07/2021", "3/7/2021", "02/30/2021", "2021-03-07", "03/07/2021 10:00:00 AM", "13/01/2016", "N/A", "", None]
    got = [r[0] for r in one_column(spark, values).select(parse_us_date("x")).collect()]
    assert str(got[0]) == "2021-03-07"
    assert got[1:] == [None] * 8


def test_month_key_is_sortable_text(spark):
    got = one_column(spark, ["12/31/2016", "01/01/2014"]).select(month_key(parse_us_date("x"))).collect()
    assert [r[0] for r in got] == ["201612", "201401"]


def test_python_strip_matches_python(spark):
    samples = ["\t a \n", " key　", "\x1cx\x1f", " inner  space ", "", None, "  z "]
    got = [r[0] for r in one_column(spark, samples).select(python_strip("x")).collect()]
    assert got == [s.strip() if s is not None else None for s in samples]
    assert sorted(PYTHON_STRIP_CHARS) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


def test_unicode_strip_keeps_separators(spark):
    got = one_column(spark, ["\x1cDrug "]).select(unicode_strip("x")).first()[0]
    assert got == "\x1cDrug"


def test_whole_numbers(spark):
    values = ["1", " 5 ", "abc", "n/a", "Unknown", "2.5", "+3", "-2", None, ""]
    got = [r[0] for r in one_column(spark, values).select(whole_number("x")).collect()]
    assert got == [1, 5, None, None, None, None, 3, -2, None, None]


def test_hash_split_follows_md5_of_seed_and_key(spark):
    months = [f"{y}{m:02d}" for y in (2014, 2015, 2016) for m in range(1, 13)]
    got = dict(one_column(spark, months).select("x", hashing.split_label("x")).collect())
    for m in months:
        bucket = int(hashlib.md5(f"42:{m}".encode()).hexdigest()[:8], 16) % 100
        assert got[m] == ("train" if bucket < 70 else "test")


def test_documents_keep_nulls(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert df.select(documents.to_document(F.col("a"), F.col("b"))).first()[0] == '{"a":1,"b":null}'


def test_payload_parsing_flags_malformed(spark):
    # Payloads made up for the test, including broken JSON on purpose.
    payloads = [
        '{"id": 5, "name": "Aé", "email": null}',
        "{bad",
        "null",
        "[]",
        "",
        '{"id": "7", "name": 3, "email": "x@example.com"}',
        '{"id": 5.0}',
        '{"id": 123456789012345678901234567890}',
        '{"id": -4, "name": " padded "}',
    ]
    parsed = documents.parse_user_payload("x")
    rows = one_column(spark, payloads).select(*[parsed[k].alias(k) for k in ("valid", "id", "name", "email")]).collect()
    assert [tuple(r) for r in rows] == [
        (True, 5, "Aé", None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (True, None, None, "x@example.com"),
        (True, None, None, None),
        (True, None, None, None),
        (True, -4, " padded ", None),
    ]


def test_user_document_round_trip(spark):
    from trendlab.plans.users import user_document

    df = spark.createDataFrame([(7, "Zoë 東", None)], "user_id long, name string, email string")
    text = df.select(user_document()).first()[0]
    assert json.loads(text) == {"id": 7, "name": "Zoë 東", "email": None}


def test_us_dates_equal_spark_pattern_parsing(spark):
    # Every month 00-19 and day 00-39 over years with leap-year edges, plus
    # near-miss shapes: the digit-built parse must equal Spark's pattern parser.
    years = ["0000", "0001", "0004", "1582", "1600", "1900", "2000", "2015", "2016", "2100", "9999"]
    texts = [f"{m:02d}/{d:02d}/{y}" for m in range(20) for d in range(40) for y in years]
    texts += ["1/02/2015", "01/2/2015", "2015-01-02", "01/02/2015 12:00:00 AM", "N/A", "", None,
              "０1/02/2015", "01/02/15", " 01/02/2015", "01-02-2015", "+1/02/2015", "01/+2/2015",
              "01/02/2015\n", "01/02/2015\r\n", "\n01/02/2015", "01/02/2015 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    pattern = F.when(F.col("t").rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.try_to_date(F.col("t"), "MM/dd/yyyy"))
    ours = parse_us_date("t")
    assert df.where(~ours.eqNullSafe(pattern)).count() == 0
    assert df.where(ours.isNotNull()).count() == sum(366 if calendar.isleap(int(y)) else 365 for y in years)
    month = us_text_month("t")
    assert df.where(ours.isNotNull() & (month != F.date_format(ours, "yyyyMM"))).count() == 0
