"""Streaming jobs: files arriving in several batches, in shuffled order, with a restart."""

import os
import shutil

import pytest

from compare import diff_rows
from tables import ts, write_tables
from trendlab.catalog import JOBS, SAME_RESULT_AS
from trendlab.plans import monthly
from trendlab.sources.tables import SCHEMAS, TABLES, table_path

STREAMS = {
    "sales_stream_monthly_totals": "liquor_invoices",
    "crash_stream_monthly_cases": "crash_reports",
    "monthly_comparison_stream": "liquor_invoices",
    "config_changelog_stream_apply": "config_commands",
    "user_updates_stream_invalidate": "user_updates",
    "daily_counts_stream_merge": "daily_crash_counts",
    "crash_reports_incremental_ingest": "crash_reports",
}


def split_into_files(spark, source, table, out_dir, parts=4):
    """Write ``table`` as ``parts`` files in a reversed, shuffled order of its rows."""
    df = spark.read.parquet(table_path(source, table))
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, piece in enumerate(reversed(pieces)):
        p = f"{out_dir}/{table}_part{i}"
        piece.coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(next(f"{p}/{f}" for f in os.listdir(p) if f.endswith(".parquet")))
    return paths


def staged_source(spark, source, streamed_tables, scratch):
    """A source folder where streamed tables are folders filled file by file."""
    folder = f"{scratch}/src"
    os.makedirs(folder)
    for t in TABLES:
        if t in streamed_tables:
            os.makedirs(f"{folder}/{t}.parquet")
        else:
            shutil.copy(table_path(source, t), table_path(folder, t))
    return folder


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_resumes_and_matches_batch(spark, data_dir, scratch, name):
    source = f"{data_dir}/sf0.001"
    streamed = {STREAMS[name]} | ({"crash_reports"} if name == "monthly_comparison_stream" else set())
    folder = staged_source(spark, source, streamed, scratch)
    files = {t: split_into_files(spark, source, t, f"{scratch}/parts", parts=4) for t in streamed}
    target, checkpoint = f"{scratch}/result", f"{scratch}/checkpoint"
    job = JOBS[name]
    for step in (slice(0, 2), slice(2, 4)):
        for t, paths in files.items():
            for i, p in enumerate(paths[step], start=step.start):
                shutil.copy(p, f"{folder}/{t}.parquet/part-{i}.parquet")
        got = job(spark, folder, target=target, checkpoint=checkpoint, max_files_per_trigger=1).collect()
    # Running again with nothing new changes nothing.
    again = job(spark, folder, target=target, checkpoint=checkpoint).collect()
    batch_name = SAME_RESULT_AS.get(name)
    want = (JOBS[batch_name] if batch_name else monthly.monthly_crash_totals)(spark, source)
    if name == "crash_stream_monthly_cases":
        want = want.select("monthOfYear", "cases", "crash_rows")
    want_rows = want.collect()
    assert diff_rows(got, want_rows) == []
    assert diff_rows(again, want_rows) == []


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_over_a_folder_without_files(spark, data_dir, scratch, name):
    source = f"{data_dir}/sf0.001"
    folder = staged_source(spark, source, {STREAMS[name], "crash_reports"}, scratch)
    got = JOBS[name](spark, folder, target=f"{scratch}/result", checkpoint=f"{scratch}/checkpoint")
    assert got.columns == JOBS[name](spark, source).columns
    stored = {"config_changelog_stream_apply": "config_entries", "user_updates_stream_invalidate": "app_users"}.get(name)
    assert (got.count() > 0) == (stored is not None)


def test_a_batch_stores_only_the_keys_it_changed(spark, scratch):
    at = ts("2020-01-01")
    keys = [{"config_key": f"k{i}", "config_value": "old", "updated_at": at} for i in range(50)]
    source = write_tables(spark, f"{scratch}/src", config_entries=keys, config_commands=[])
    commands = [(1, "k3", "new"), (2, "k4", "new"), (3, "k3", "newer")]
    for n, (seq, key, value) in enumerate(commands):
        row = [(seq, "1", key, value, at)]
        spark.createDataFrame(row, SCHEMAS["config_commands"]).coalesce(1).write.mode("append").parquet(f"{source}/config_commands.parquet")
        got = JOBS["config_changelog_stream_apply"](spark, source, target=f"{scratch}/t", checkpoint=f"{scratch}/c")
        values = {r["config_key"]: r["config_value"] for r in got.collect()}
        assert len(values) == 50 and values[key] == value
    changes = spark.read.parquet(f"{scratch}/t/changes")
    assert sorted(r["config_key"] for r in changes.collect()) == ["k3", "k3", "k4"]
