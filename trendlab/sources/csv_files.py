"""Headered CSV exports: written so that no value changes, and read with broken records kept apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.sources.tables import NO_FIELD, read_csv
from trendlab.storage import write_parquet

# A doubled quote is a quote, white space counts, an empty field is null and a quoted empty field is empty text.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}
READING = {**DIALECT, "header": "true", "multiLine": "true", "lineSep": "\n", "nullValue": NO_FIELD}
ROWS_PER_FILE = 1_000_000
QUOTED_FIELD = r'(?s)(^|,)"(?:[^"]++|"")*+"'


def export_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` whole as CSV files with a header line.

    Commas, quotes, backslashes, line breaks and surrounding white space stay
    in their values, and null stays apart from empty text. A value may hold a
    line break, so a file can only be read by one task: ``rows_per_file``
    keeps the files small enough to read the export in parallel.
    """
    df.write.options(header=True, maxRecordsPerFile=rows_per_file, **DIALECT).csv(path)


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan CSV files with the types inferred from all their values."""
    return spark.read.options(**READING, inferSchema=True).csv(path)


def field_count(record: Column) -> Column:
    """Number of fields in the text of a CSV record; commas inside quotes separate none."""
    bare = F.regexp_replace(record, QUOTED_FIELD, "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def load_csv(spark: SparkSession, path: str, schema: T.StructType, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into two tables below ``folder``: ``clean`` with the declared types, and ``quarantine``.

    Every record is in exactly one of them. ``quarantine`` holds the fields of
    a damaged record that could be read, ``problem`` (``too_few_fields``,
    ``too_many_fields``, or ``bad_value`` for a value that does not fit its
    type) and ``record``, its text as it stands in the file. Columns are
    matched with ``schema`` by the names in the header line.
    """
    header = read_csv(spark, path, multi_line=True).columns
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"the header line of {path} lacks {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in schema.fields}
    in_file = T.StructType([T.StructField(name, kinds.get(name, T.StringType())) for name in header])
    rows = spark.read.schema(in_file.add("record", T.StringType())).options(**READING, columnNameOfCorruptRecord="record").csv(path)
    fields = field_count(F.col("record"))
    problem = F.when(fields < len(header), "too_few_fields").when(fields > len(header), "too_many_fields").otherwise("bad_value")
    # Spark checks only the columns that a plan reads, so both tables are written with all of them.
    columns = [F.col(f"`{name}`") for name in schema.names]
    clean = rows.where(F.col("record").isNull()).select(*columns)
    damaged = rows.where(F.col("record").isNotNull()).select(*columns, problem.alias("problem"), "record")
    return write_parquet(clean, f"{folder}/clean"), write_parquet(damaged, f"{folder}/quarantine")
