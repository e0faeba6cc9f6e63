"""Small input tables built by the tests, written with the declared schemas."""

from __future__ import annotations

import datetime as dt

from trendlab.sources.tables import SCHEMAS


def write_tables(spark, folder: str, **tables: list[dict]) -> str:
    """Write each ``name=[{column: value}, ...]`` as ``<folder>/<name>.parquet``; absent columns are null."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(tuples, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
