"""The current daily crash table: one row per agency, day and severity.

Agencies re-submit a day's total when they correct it. The current table keeps,
per (agency, day, severity), the latest submission; ties on the submission
time go to the larger count, a null count lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.operators.aggregate import latest_per_key
from trendlab.plans.inputs import daily_counts
from trendlab.storage import VersionedTable, new_run_dir

KEY = ["agency_id", "report_date", "crash_severity"]
COLUMNS = ["agency_id", "report_date", "crash_severity", "crashes", "submitted_at"]


def typed_daily_rows(spark: SparkSession, source: str) -> DataFrame:
    """Dated daily rows with ``report_date`` as a date; undated rows left out."""
    d = daily_counts(spark, source, ["agency_id", "crash_severity", "crashes", "submitted_at"])
    return d.select("agency_id", F.col("day").alias("report_date"), "crash_severity", "crashes", "submitted_at")


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Combine stored rows with new submissions, keeping the winner per key."""
    both = incoming if current is None else current.select(*COLUMNS).unionByName(incoming.select(*COLUMNS))
    return latest_per_key(both, KEY, ["submitted_at", "crashes"], ["crashes", "submitted_at"]).select(*COLUMNS)


def daily_counts_merge_latest(spark: SparkSession, source: str, *, store: str | None = None) -> DataFrame:
    """Merge all submissions into the stored daily table and return its new version.

    Merging is idempotent: running again with the same input writes a version
    equal to the previous one.
    """
    table = VersionedTable(spark, store or new_run_dir(spark, "daily_counts_merge_latest"))
    merged = merge_latest(table.read(), typed_daily_rows(spark, source))
    return table.commit(merged)
