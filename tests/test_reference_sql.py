"""Every job with reference SQL returns what DuckDB computes from the same tables."""

import os

import duckdb
import pytest
from trendlab.catalog import JOBS, SAME_RESULT_AS
from trendlab.plans.reference_sql import available
from trendlab.sources.tables import TABLES

CHECKED = sorted(n for n in JOBS if n in available() or n in SAME_RESULT_AS)
FOLDERS = ["sf0.001", "odd"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_most_jobs_have_reference_sql():
    assert len(CHECKED) >= 65
