"""Date parsing and calendar keys.

Source dates are text in US form ``MM/dd/yyyy``. Only that exact shape, with
two-digit month and day and a real calendar day, yields a date; other shapes
(``3/7/2021``, ISO text, a trailing time, ``02/30/2015``, junk) give null
rather than failing the job, so one bad line cannot stop a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly two digits, slash, two digits, slash, four digits; \z ends the text
# (a plain $ would also accept a trailing line break).
US_DATE_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
US_DATE_FORMAT = "MM/dd/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_us_date(text, *, strict: bool = False) -> Column:
    """Parse ``MM/dd/yyyy`` text to a date; null for anything else.

    Once the text has the exact shape, the date is built from its digits
    (month 1-12, day within the month's length in the proleptic Gregorian
    calendar), which gives the same dates as Spark's pattern parser at a
    fraction of its cost. ``strict=True`` raises on unparseable text instead
    (Spark's ``to_date``).
    """
    c = _col(text)
    if strict:
        return F.to_date(c, US_DATE_FORMAT)
    year, month, day = _digits(c, 7, 4), _digits(c, 1, 2), _digits(c, 4, 2)
    month_ok = month.between(1, 12)
    first_of_month = F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))
    real_day = c.rlike(US_DATE_SHAPE) & month_ok & day.between(F.lit(1), F.dayofmonth(F.last_day(first_of_month)))
    return F.when(real_day, F.make_date(year, month, day))


def us_text_month(text) -> Column:
    """``yyyyMM`` cut from text shaped ``MM/dd/yyyy``, whether or not it names a real day.

    Cheap enough to test a month range before parsing: for text that parses
    it equals the parsed date's month.
    """
    t = _col(text)
    return F.concat(F.substring(t, 7, 4), F.substring(t, 1, 2))


def month_key(date) -> Column:
    """Six-character ``yyyyMM`` text; text order is chronological."""
    return F.date_format(_col(date), "yyyyMM")


def us_month_key(text, date) -> Column:
    """``yyyyMM`` of a parsed ``MM/dd/yyyy`` text, cut from the text itself.

    Equal to ``month_key(parse_us_date(text))`` but skips formatting the date;
    null wherever the text did not parse.
    """
    return F.when(_col(date).isNotNull(), us_text_month(text))


def month_spine(first_year: int, last_year: int) -> Column:
    """Array of every ``yyyyMM`` key from January of ``first_year`` to December of ``last_year``."""
    months = F.sequence(
        F.make_date(F.lit(first_year), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last_year), F.lit(12), F.lit(1)),
        F.expr("INTERVAL 1 MONTH"),
    )
    return F.transform(months, lambda d: F.date_format(d, "yyyyMM"))


def date_in_years(date, first_year: int, last_year: int) -> Column:
    """A typed date lies in ``first_year`` to ``last_year`` (inclusive); null is outside.

    Written as a half-open range against date literals, so Parquet scans of a
    typed table (such as an ingested one) receive it as pushed filters and
    skip row groups by their statistics; ``year(d) BETWEEN ...`` would not.
    """
    c = _col(date)
    return (c >= F.lit(dt.date(first_year, 1, 1))) & (c < F.lit(dt.date(last_year + 1, 1, 1)))


def timestamp_literal(value) -> Column:
    """A zone-free ``timestamp_ntz`` literal for a naive datetime.

    Built from text, so the value does not move with the session time zone
    (a Python datetime literal would be read as a local, zone-aware time).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_bounds(first_year: int, last_year: int) -> tuple[str, str]:
    """Inclusive ``yyyyMM`` bounds of a span of whole years."""
    return f"{first_year:04d}01", f"{last_year:04d}12"


def wall_clock_micros(timestamp) -> Column:
    """Microseconds of a zone-free timestamp since 1970-01-01 00:00, whatever the session time zone."""
    t = _col(timestamp)
    days = F.unix_date(t.cast("date")).cast("bigint")
    minutes = days * 1440 + F.hour(t) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
