"""The configuration store and its menu command log.

Commands were typed into a menu: ``1`` set, ``2`` get, ``3`` delete, ``4``
exit. Raw op codes, keys and values may carry stray white space, so they are
stripped as Python's ``str.strip()`` would before use. Rows repeating a
sequence number are copies of one command. Every job takes the whole log and
the whole store and returns a new table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import timestamp_literal
from trendlab.functions.text import python_strip
from trendlab.operators.keyed import apply_changelog, as_of_lookup, keyed_delete, keyed_lookup, keyed_upsert, version_diff
from trendlab.operators.quality import first_problem
from trendlab.sources.tables import read_table
from trendlab.storage import VersionedTable, new_run_dir, write_parquet

# Menu choices and the operation each one names.
MENU_OPS = {"1": "set", "2": "get", "3": "delete", "4": "exit"}
KEY, VALUE = "config_key", "config_value"


def decode_op(op_text) -> F.Column:
    out = F.lit("invalid")
    for code, name in reversed(list(MENU_OPS.items())):
        out = F.when(op_text == code, F.lit(name)).otherwise(out)
    return out


def normalize_stream(raw: DataFrame) -> DataFrame:
    """Stripped and decoded commands, copies not yet removed (for streams, where the
    per-key maximum makes repeated commands harmless)."""
    return raw.select(
        "seq",
        python_strip("op_code").alias("op_text"),
        decode_op(python_strip("op_code")).alias("op"),
        python_strip(KEY).alias(KEY),
        python_strip(VALUE).alias(VALUE),
        "issued_at",
    )


def normalize_commands(raw: DataFrame) -> DataFrame:
    """One row per seq: stripped key (kept even when empty) and value, decoded ``op``.

    Rows repeating a seq are copies of one command, so the log is grouped on
    ``seq`` alone: a one-number key instead of every text column, aggregated
    partially before the shuffle. Should two rows of a seq ever differ, the
    greatest by (op_code, key, value, issue time) is kept, so the choice is
    repeatable.
    """
    others = [c for c in raw.columns if c != "seq"]
    one = raw.groupBy("seq").agg(F.max(F.struct(*others)).alias("_c"))
    return normalize_stream(one.select("seq", *[F.col(f"_c.{c}").alias(c) for c in others]))


def commands(spark: SparkSession, source: str) -> DataFrame:
    return normalize_commands(read_table(spark, source, "config_commands"))


def store(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "config_entries", [KEY, VALUE])


def effective(cmds: DataFrame) -> DataFrame:
    """Commands that change the store: sets with a key and a value, deletes with a key."""
    has_key = F.col(KEY) != ""
    return cmds.where(
        ((F.col("op") == "set") & has_key & F.col(VALUE).isNotNull()) | ((F.col("op") == "delete") & has_key)
    )


def config_commands_normalized(spark: SparkSession, source: str) -> DataFrame:
    """Normalised commands: op name, stripped key (null when empty) and value, issue time."""
    c = commands(spark, source)
    return c.select("seq", "op", F.when(F.col(KEY) != "", F.col(KEY)).alias(KEY), VALUE, "issued_at")


def config_commands_validate(spark: SparkSession, source: str) -> DataFrame:
    """Commands that cannot take effect, with the first reason: bad_op, blank_key, missing_value."""
    c = commands(spark, source)
    problem = first_problem(
        [
            ("bad_op", F.col("op") == "invalid"),
            ("blank_key", F.coalesce(F.col(KEY), F.lit("")) == ""),
            ("missing_value", (F.col("op") == "set") & F.col(VALUE).isNull()),
        ]
    )
    return c.select("seq", problem.alias("problem")).where(F.col("problem").isNotNull())


def config_bulk_upsert(spark: SparkSession, source: str) -> DataFrame:
    """The store after applying every set command; per key the highest seq wins."""
    sets = effective(commands(spark, source)).where(F.col("op") == "set")
    return keyed_upsert(store(spark, source), sets, KEY, "seq", [VALUE])


def config_bulk_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Every get command answered from the store as stored, with a ``found`` flag."""
    gets = commands(spark, source).where(F.col("op") == "get").select("seq", KEY)
    answered = keyed_lookup(store(spark, source), gets, KEY, [VALUE])
    blank = F.col(KEY) == ""
    return answered.select(
        "seq", KEY, F.when(~blank, F.col(VALUE)).alias(VALUE), (F.col("found") & ~blank).alias("found")
    )


def config_bulk_delete(spark: SparkSession, source: str) -> DataFrame:
    """The store without every key named by a delete command."""
    deletes = commands(spark, source).where((F.col("op") == "delete") & (F.col(KEY) != ""))
    return keyed_delete(store(spark, source), deletes, KEY)


def config_command_log_apply(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Replay the whole command log against the store; written as a new table."""
    result = apply_changelog(store(spark, source), effective(commands(spark, source)), KEY, VALUE)
    return write_parquet(result, output or new_run_dir(spark, "config_command_log_apply"))


AS_OF = datetime(2024, 2, 15, 0, 0, 0)


def config_state_as_of(spark: SparkSession, source: str, *, at: datetime = AS_OF) -> DataFrame:
    """The store as it stood at ``at``: effective commands issued up to then, applied in seq order."""
    log = effective(commands(spark, source)).where(F.col("issued_at") <= timestamp_literal(at))
    return apply_changelog(store(spark, source), log, KEY, VALUE)


def config_lookup_as_of_request(spark: SparkSession, source: str, *, chunk_size: int = 1 << 20, staging: str | None = None) -> DataFrame:
    """Each get answered with its key's value after all earlier effective commands (by seq).

    The normalised log feeds four branches of the lookup; it is written once
    to ``staging`` (a fresh run folder by default), so copies are removed by
    one shuffle and the branches read only the columns they need.
    """
    normalized = commands(spark, source).select("seq", "op", KEY, VALUE)
    cmds = write_parquet(normalized, staging or f"{new_run_dir(spark, 'config_lookup_as_of_request')}/commands")
    gets = cmds.where(F.col("op") == "get").select("seq", KEY)
    log = effective(cmds).select("seq", KEY, "op", VALUE)
    answered = as_of_lookup(store(spark, source), log, gets, KEY, VALUE, chunk_size=chunk_size)
    blank = F.col(KEY) == ""
    return answered.select(
        "seq", KEY, F.when(~blank, F.col(VALUE)).alias(VALUE), (F.col("found") & ~blank).alias("found")
    )


def config_key_history(spark: SparkSession, source: str) -> DataFrame:
    """Per key: how often it was set, read and deleted, its first and last seq, and the last op."""
    c = commands(spark, source).where(F.col("op").isin("set", "get", "delete") & (F.col(KEY) != ""))
    return c.groupBy(KEY).agg(
        F.count(F.when(F.col("op") == "set", 1)).alias("sets"),
        F.count(F.when(F.col("op") == "get", 1)).alias("gets"),
        F.count(F.when(F.col("op") == "delete", 1)).alias("deletes"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.max(F.struct("seq", "op")).getField("op").alias("last_op"),
    )


def config_store_version_diff(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Keys that the command log added, removed or changed, from the stored versions before and after it."""
    table = VersionedTable(spark, output or new_run_dir(spark, "config_store_version_diff"))
    before = table.commit(store(spark, source))
    after = table.commit(apply_changelog(before, effective(commands(spark, source)), KEY, VALUE))
    return version_diff(before, after, KEY, VALUE)
