"""Keyed tables maintained from streamed commands and requests.

The winner per key (highest seq, latest request, latest submission) is held
in the state store by a streaming aggregation, so arrival order does not
matter: a command arriving after a higher one for its key never overwrites
it. Each micro-batch stores only the keys it changed; the end of a run folds
them into the next version of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import parse_us_date
from trendlab.functions.text import namespaced_key
from trendlab.plans import config as cfg
from trendlab.plans.daily import COLUMNS as DAILY_COLUMNS
from trendlab.plans.daily import KEY as DAILY_KEY
from trendlab.plans.ingest import crash_shape, split_on_date
from trendlab.plans.users import PREFIX, valid_updates
from trendlab.sources.tables import SCHEMAS, read_table
from trendlab.storage import VersionedTable, is_directory, write_parquet
from trendlab.streaming.common import fold_changes, job_folders, newest_rows, run_available, save_changes, stream_table

DAILY_SCHEMA = "agency_id bigint, report_date date, crash_severity string, crashes int, submitted_at timestamp_ntz"


def _or(df: DataFrame | None, fallback) -> DataFrame:
    return fallback() if df is None else df


def config_changelog_stream_apply(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The configuration store kept current from the streamed command log; returns the final store."""
    target, checkpoint = job_folders(spark, "config_changelog_stream_apply", target, checkpoint)
    cmds = cfg.effective(cfg.normalize_stream(stream_table(spark, source, "config_commands", max_files_per_trigger=max_files_per_trigger)))
    winners = cmds.groupBy(cfg.KEY).agg(F.max(F.struct("seq", "op", cfg.VALUE)).alias("_w"))
    table = VersionedTable(spark, target)

    def merge(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        stored = _or(previous, lambda: cfg.store(spark, source)).select(cfg.KEY, F.lit("set").alias("op"), cfg.VALUE, F.lit(-1).alias("batch"))
        return newest_rows(stored.unionByName(changes), [cfg.KEY]).where("op = 'set'").select(cfg.KEY, cfg.VALUE)

    run_available(winners.select(cfg.KEY, "_w.op", f"_w.{cfg.VALUE}"), save_changes(target), checkpoint)
    fold_changes(table, target, [cfg.KEY], merge)
    return _or(table.read(), lambda: cfg.store(spark, source)).select(cfg.KEY, cfg.VALUE)


def user_updates_stream_invalidate(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The user table kept current from streamed update requests; cache entries of updated users dropped."""
    target, checkpoint = job_folders(spark, "user_updates_stream_invalidate", target, checkpoint)
    updates = valid_updates(stream_table(spark, source, "user_updates", max_files_per_trigger=max_files_per_trigger))
    winners = updates.groupBy("user_id").agg(F.max(F.struct("requested_at", "update_id", "name", "email")).alias("_w"))
    users_t, cache_t = VersionedTable(spark, f"{target}/users"), VersionedTable(spark, f"{target}/cache")

    def merge_users(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        users = _or(previous, lambda: read_table(spark, source, "app_users"))
        hit = F.col("_w").isNotNull()
        return users.join(changes, "user_id", "left").select(
            "user_id",
            F.when(hit, F.col("_w.name")).otherwise(F.col("name")).alias("name"),
            F.when(hit, F.col("_w.email")).otherwise(F.col("email")).alias("email"),
            "created_at",
        )

    def merge_cache(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        cache = _or(previous, lambda: read_table(spark, source, "user_cache"))
        # Updates never add users, so the table's first version names them all.
        touched = changes.join(read_table(spark, source, "app_users", ["user_id"]), "user_id", "left_semi")
        return cache.join(touched.select(namespaced_key(PREFIX, "user_id").alias("cache_key")), "cache_key", "left_anti")

    run_available(winners, save_changes(target), checkpoint)
    fold_changes(users_t, target, ["user_id"], merge_users)
    fold_changes(cache_t, target, ["user_id"], merge_cache)
    return _or(users_t.read(), lambda: read_table(spark, source, "app_users"))


def daily_counts_stream_merge(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current daily table kept from streamed submissions, later submissions winning."""
    target, checkpoint = job_folders(spark, "daily_counts_stream_merge", target, checkpoint)
    d = stream_table(spark, source, "daily_crash_counts", max_files_per_trigger=max_files_per_trigger)
    d = d.withColumn("report_date", parse_us_date("report_date")).where(F.col("report_date").isNotNull())
    winners = d.groupBy(*DAILY_KEY).agg(F.max(F.struct("submitted_at", "crashes")).alias("_w")).select(
        *DAILY_KEY, F.col("_w.crashes").alias("crashes"), F.col("_w.submitted_at").alias("submitted_at")
    )
    table = VersionedTable(spark, target)

    def merge(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        rows = changes if previous is None else previous.withColumn("batch", F.lit(-1)).unionByName(changes)
        return newest_rows(rows, DAILY_KEY).drop("batch")

    run_available(winners, save_changes(target), checkpoint)
    fold_changes(table, target, DAILY_KEY, merge)
    return table.read_or_empty(DAILY_SCHEMA).select(*DAILY_COLUMNS)


def crash_reports_incremental_ingest(spark: SparkSession, source: str, *, target: str | None = None, checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed crash table built file by file: copies kept once across batches, bad dates quarantined.

    Each batch appends its clean and quarantined rows under ``batch=<id>``;
    a retried batch overwrites its own folder.
    """
    target, checkpoint = job_folders(spark, "crash_reports_incremental_ingest", target, checkpoint)
    raw = stream_table(spark, source, "crash_reports", max_files_per_trigger=max_files_per_trigger)
    distinct = raw.dropDuplicates(list(SCHEMAS["crash_reports"].names))

    def apply(batch: DataFrame, batch_id: int) -> None:
        clean, quarantine = split_on_date(batch.checkpoint(), "crash_date")
        write_parquet(clean.select(*crash_shape()).sortWithinPartitions("crash_date"), f"{target}/clean/batch={batch_id}")
        write_parquet(quarantine, f"{target}/quarantine/batch={batch_id}")

    run_available(distinct, apply, checkpoint, output_mode="append")
    if not is_directory(spark, f"{target}/clean"):
        nothing, _ = split_on_date(spark.createDataFrame([], SCHEMAS["crash_reports"]), "crash_date")
        return nothing.select(*crash_shape())
    return spark.read.parquet(f"{target}/clean").drop("batch")
