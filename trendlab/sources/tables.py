"""Declared schemas of the input tables and the scans that use them.

Tables are read by column name with the types declared here, never inferred:
dates arrive as raw text and stay text until the date functions parse them,
and case numbers with leading zeros stay text. Timestamps are stored without a
zone and read as ``timestamp_ntz``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "liquor_invoices": _schema(
        ("invoice_line_id", S), ("sale_date", S), ("store_number", L), ("store_name", S),
        ("city", S), ("county_number", L), ("county", S), ("category_name", S),
        ("vendor_number", L), ("item_number", L), ("item_description", S),
        ("bottle_volume_ml", I), ("state_bottle_cost", D), ("state_bottle_retail", D),
        ("bottles_sold", I), ("sale_dollars", D), ("volume_sold_liters", D),
        ("volume_sold_gallons", D), ("loaded_at", TS),
    ),
    "crash_reports": _schema(
        ("case_number", S), ("unit_number", I), ("crash_date", S), ("crash_time", S),
        ("crash_severity", S), ("drug_or_alcohol", S), ("county_number", L), ("county", S),
        ("city", S), ("total_vehicles", I), ("injuries", I), ("fatalities", I),
        ("weather", S), ("surface", S), ("light", S), ("latitude", D), ("longitude", D),
        ("reported_at", TS),
    ),
    "daily_crash_counts": _schema(
        ("agency_id", L), ("report_date", S), ("crash_severity", S), ("crashes", I),
        ("submitted_at", TS),
    ),
    "config_entries": _schema(("config_key", S), ("config_value", S), ("updated_at", TS)),
    "config_commands": _schema(
        ("seq", L), ("op_code", S), ("config_key", S), ("config_value", S), ("issued_at", TS),
    ),
    "app_users": _schema(("user_id", L), ("name", S), ("email", S), ("created_at", TS)),
    "user_cache": _schema(("cache_key", S), ("payload", S), ("cached_at", TS)),
    "user_updates": _schema(
        ("update_id", L), ("user_id", L), ("name", S), ("email", S), ("requested_at", TS),
    ),
    "user_lookups": _schema(("lookup_id", L), ("user_id", L), ("requested_at", TS)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def table_path(source: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` inside the folder ``source`` (``<table>.<fmt>``)."""
    return f"{source.rstrip('/')}/{table}.{fmt}"


def read_table(
    spark: SparkSession,
    source,
    table: str,
    columns: list[str] | None = None,
    *,
    as_text: bool = False,
) -> DataFrame:
    """Scan a table with its declared schema.

    ``source`` is a folder holding ``<table>.parquet``, or a mapping from table
    names to DataFrames (such as a ``TableFolder`` of CSV exports). Only ``columns`` are selected, so a Parquet scan
    reads just those column chunks. ``as_text`` casts every selected column to
    string, for jobs that must treat all values as text.
    """
    if isinstance(source, Mapping):
        df = source[table]
    else:
        df = spark.read.schema(SCHEMAS[table]).parquet(table_path(source, table))
    if columns is not None:
        df = df.select(*columns)
    if as_text:
        df = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    return df


# What the CSV parser puts for an empty field without quotes; a quoted one is empty text.
NO_FIELD = "\x00no field"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    *,
    escape: str = '"',
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read a headered CSV export.

    With ``schema``, columns are matched by header name and cast to the declared
    types (text that does not fit a numeric or timestamp type becomes null);
    without it every column stays text, unless ``infer`` asks Spark to guess
    types from the content. Header names are kept exactly, trailing spaces
    included. A doubled quote inside a quoted field is a literal quote.
    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", escape)
        .option("multiLine", multi_line)
        .option("nullValue", NO_FIELD)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if multi_line:
        # Without this, Spark takes the first line break of a file for its line separator.
        reader = reader.option("lineSep", "\n")
    if infer and schema is None:
        return reader.option("inferSchema", True).csv(path)
    df = reader.option("inferSchema", False).csv(path)
    if schema is None:
        return df
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


class TableFolder(Mapping):
    """The input tables of a folder, each opened when a job asks for it; jobs take it in place of the folder.

    ``fmt`` is ``parquet`` or ``csv`` (headered exports named ``<table>.csv``).
    Quoted CSV fields may hold line breaks, so each file is read by one task:
    export large tables as many files, or set ``multi_line=False`` if no field
    holds one. ``replaced`` names other Parquet folders for single tables, such as the
    typed tables that the ingest jobs write.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", replaced: Mapping[str, str] | None = None, multi_line: bool = True):
        self.spark, self.folder, self.fmt, self.replaced = spark, folder, fmt, dict(replaced or {})
        self.multi_line = multi_line

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.replaced:
            return self.spark.read.parquet(self.replaced[table])
        if self.fmt == "csv":
            return read_csv(self.spark, table_path(self.folder, table, "csv"), SCHEMAS[table], multi_line=self.multi_line)
        return read_table(self.spark, self.folder, table)

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table over JDBC, split into parallel range reads.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    queries over disjoint ranges instead of one serial scan; selected
    ``columns`` and later filters are pushed into those queries. Connection
    settings come from the caller.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 8)
        )
    df = reader.load()
    return df.select(*columns) if columns else df
