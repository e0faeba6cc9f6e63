"""Stream sources, sinks and the run loop shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.sources.tables import SCHEMAS, table_path
from trendlab.storage import VersionedTable, is_directory, new_run_dir, write_parquet


def stream_table(spark: SparkSession, source: str, table: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``table`` of ``source`` as an unbounded stream with its declared schema.

    ``<source>/<table>.parquet`` may be a folder that receives new files over
    time, or a single file; each file is picked up exactly once.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(source)


def upsert_batch(table: VersionedTable, keys: Sequence[str]):
    """A ``foreachBatch`` function replacing the rows of the batch's keys in a small ``table``.

    Batch ``n`` is written as version ``n + 1`` from the latest version before
    it, so a retried batch yields the same version again.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(before=batch_id + 1)
        merged = batch if previous is None else previous.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
        table.commit(merged, version=batch_id + 1)

    return apply


def save_changes(target: str):
    """A ``foreachBatch`` function storing only the keys a batch changed; a retried batch replaces its own folder."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, f"{target}/changes/batch={batch_id}")

    return apply


def newest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of each key the row of the highest ``batch``; a null key is a key of its own."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch").alias("_row")).select(*keys, *[f"_row.{c}" for c in rest])


def fold_changes(table: VersionedTable, target: str, keys: Sequence[str], merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> None:
    """Write the changes stored since the latest version of ``table`` as one new version.

    ``merge`` gets the latest version (or None) and the newest change of each
    key. Version ``n`` holds the batches below ``n``, so a fold that was cut
    short is simply done again by the next run.
    """
    if not is_directory(table.spark, f"{target}/changes"):
        return
    changes = table.spark.read.parquet(f"{target}/changes").where(F.col("batch") >= max(table.versions(), default=0))
    last = changes.agg(F.max("batch")).first()[0]
    if last is not None:
        table.commit(merge(table.read(), newest_rows(changes, keys)), version=last + 1)


def run_available(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output_mode: str = "update",
) -> None:
    """Process everything available now through ``sink`` and stop; resumable from ``checkpoint``."""
    query = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def job_folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Result and checkpoint folders: the given ones, else fresh ones in the shared folder."""
    if target is None or checkpoint is None:
        run = new_run_dir(spark, job)
        target = target or f"{run}/result"
        checkpoint = checkpoint or f"{run}/checkpoint"
    return target, checkpoint
