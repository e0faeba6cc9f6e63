"""Where jobs write: a shared folder named by the session.

Jobs that must persist tables (ingest outputs, stored snapshots, stream
checkpoints, documents) write below ``spark.checkpoint.dir``, the folder a
cluster shares between executors. The folder is read from the session; only a
local session without one gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # a Connect session has no SparkContext
        return None


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only if unset."""
    sc = _context(spark)
    found = sc.getCheckpointDir() if sc is not None else None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if sc is not None and not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not str(master).startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="trendlab-")
    spark.conf.set("spark.checkpoint.dir", local)
    if sc is not None:
        sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/") if sc is not None else local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/trendlab/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``.

    Reading back cuts the lineage: later steps start from stored files, so a
    lost executor costs a re-read instead of a recomputation of the plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


class VersionedTable:
    """A keyed table stored as numbered Parquet snapshots ``<path>/v=<n>``.

    Parquet files cannot be updated in place, so each change writes a whole
    new snapshot next to the old ones; readers take the highest complete
    version (one with Spark's ``_SUCCESS`` marker). Writing a given version
    again replaces it, which makes a retried stream batch idempotent.
    Old versions are kept for the owner to retire.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        fs, root = _fs(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(status.getPath().suffix("/_SUCCESS")):
                    found.append(int(name[2:]))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def read(self, before: int | None = None) -> DataFrame | None:
        """The latest complete snapshot (older than ``before`` when given), or None."""
        candidates = [v for v in self.versions() if before is None or v < before]
        if not candidates:
            return None
        return self.spark.read.parquet(self.version_path(candidates[-1]))

    def read_or_empty(self, schema: str) -> DataFrame:
        """The latest complete snapshot, or an empty table while nothing has been written."""
        found = self.read()
        return self.spark.createDataFrame([], schema) if found is None else found

    def commit(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (next free one by default) and return it read back."""
        if version is None:
            existing = self.versions()
            version = existing[-1] + 1 if existing else 0
        return write_parquet(df, self.version_path(version))
