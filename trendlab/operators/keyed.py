"""Keyed-table maintenance: bulk upserts, lookups, deletes, command logs, expiry.

A keyed table has one row per non-null key. Operations take a whole table of
requests or changes and return a new table; the caller decides where the new
version is stored. Per-key winners are chosen with partial aggregation, and
lookups are joins against one row per key, so a hot key (many requests for the
same key) is split by adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlab.functions.dates import timestamp_literal


def keyed_upsert(base: DataFrame, changes: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite existing ones; per key the change greatest by ``order`` wins."""
    last = changes.groupBy(key).agg(F.max(F.struct(order, *values)).alias("_c"))
    merged = base.select(key, *values).join(last, on=key, how="full_outer")
    return merged.select(
        key,
        *[F.when(F.col("_c").isNotNull(), F.col(f"_c.{v}")).otherwise(F.col(v)).alias(v) for v in values],
    )


def keyed_lookup(base: DataFrame, requests: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Each request row with the stored values of its key and a ``found`` flag.

    An empty stored value counts as found; a null request key is never found.
    """
    stored = base.select(F.col(key).alias("_k"), *values, F.lit(True).alias("_found"))
    joined = requests.join(stored, requests[key] == stored["_k"], "left")
    return joined.drop("_k").withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_found")


def keyed_delete(base: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Base rows whose key is not named in ``keys``; absent keys are no error."""
    return base.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), on=key, how="left_anti")


def apply_changelog(
    base: DataFrame,
    log: DataFrame,
    key: str,
    value: str,
    *,
    seq: str = "seq",
    op: str = "op",
    set_op: str = "set",
    delete_op: str = "delete",
) -> DataFrame:
    """Apply ordered set and delete commands; per key the command with the highest ``seq`` wins.

    ``log`` must hold only effective commands (one row per ``seq``). Keys the
    log never touches keep their base value.
    """
    last = (
        log.where(F.col(op).isin(set_op, delete_op))
        .groupBy(key)
        .agg(F.max(F.struct(seq, op, value)).alias("_c"))
    )
    merged = base.select(key, value).join(last, on=key, how="full_outer")
    return merged.where(F.col("_c").isNull() | (F.col("_c.op") == set_op)).select(
        key, F.when(F.col("_c").isNotNull(), F.col(f"_c.{value}")).otherwise(F.col(value)).alias(value)
    )


def as_of_lookup(
    base: DataFrame,
    log: DataFrame,
    requests: DataFrame,
    key: str,
    value: str,
    *,
    seq: str = "seq",
    op: str = "op",
    set_op: str = "set",
    chunk_size: int = 1 << 20,
) -> DataFrame:
    """Answer each request with its key's value after all log commands with a smaller ``seq``.

    The log and the requests are cut into ``seq`` ranges of ``chunk_size``.
    Inside a (key, range) window a request sees the latest earlier command of
    its range; a second, small window over one summary row per (key, range)
    carries the latest command of all earlier ranges. A hot key therefore
    spreads over as many windows as its commands span ranges, instead of
    being ordered in one task. Requests with no earlier command read ``base``.

    ``requests`` has ``seq`` and ``key``; the result adds ``value`` and ``found``.
    """
    chunk = F.floor(F.col(seq) / F.lit(chunk_size)).cast("bigint")
    cmd = F.struct(F.col(seq).alias("s"), F.col(op).alias("o"), F.col(value).alias("v"))
    events = log.select(key, seq, chunk.alias("_chunk"), cmd.alias("_cmd"), F.lit(None).cast("boolean").alias("_req"))
    asks = requests.select(key, seq, chunk.alias("_chunk"), F.lit(None).cast(events.schema["_cmd"].dataType).alias("_cmd"), F.lit(True).alias("_req"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    local = (
        events.unionByName(asks)
        .withColumn("_prior", F.last("_cmd", ignorenulls=True).over(in_chunk))
        .where(F.col("_req"))
    )
    summary = log.select(key, chunk.alias("_chunk"), cmd.alias("_cmd")).groupBy(key, "_chunk").agg(F.max("_cmd").alias("_last"))
    wanted = asks.select(key, "_chunk").distinct().withColumn("_last", F.lit(None).cast(summary.schema["_last"].dataType))
    earlier = Window.partitionBy(key).orderBy("_chunk").rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        summary.withColumn("_is_req", F.lit(False))
        .unionByName(wanted.withColumn("_is_req", F.lit(True)))
        .withColumn("_carry", F.max("_last").over(earlier))
        .where(F.col("_is_req"))
        .select(key, "_chunk", "_carry")
    )
    answered = local.join(carried, on=[key, "_chunk"], how="left").withColumn(
        "_state", F.coalesce(F.col("_prior"), F.col("_carry"))
    )
    stored = base.select(F.col(key).alias("_k"), F.col(value).alias("_base_v"))
    out = answered.join(stored, answered[key] == stored["_k"], "left")
    from_log = F.col("_state").isNotNull()
    found = F.when(from_log, F.col("_state.o") == set_op).otherwise(F.col("_k").isNotNull())
    val = F.when(from_log, F.when(F.col("_state.o") == set_op, F.col("_state.v"))).otherwise(F.col("_base_v"))
    return out.select(seq, key, val.alias(value), found.alias("found"))


def expire_rows(df: DataFrame, written_at: str, lifetime_seconds: int, as_of: datetime) -> DataFrame:
    """Stamp rows with ``expires_at`` and keep those still live at ``as_of`` (strictly later)."""
    stamped = df.withColumn("expires_at", F.col(written_at) + F.make_dt_interval(secs=F.lit(lifetime_seconds)))
    return stamped.where(F.col("expires_at") > timestamp_literal(as_of))


def is_live(written_at: str, lifetime_seconds: int, as_of: datetime) -> Column:
    return (F.col(written_at) + F.make_dt_interval(secs=F.lit(lifetime_seconds))) > timestamp_literal(as_of)


def update_matched(
    base: DataFrame, changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Overwrite ``values`` of existing keys with the latest change by ``order``; never insert."""
    last = changes.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("_c"))
    joined = base.join(last, on=key, how="left")
    return joined.select(
        *[
            (F.when(F.col("_c").isNotNull(), F.col(f"_c.{c}")).otherwise(F.col(c)) if c in values else F.col(c)).alias(c)
            for c in base.columns
        ]
    )


def invalidate_keys(snapshot: DataFrame, snapshot_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Snapshot rows whose key is not among ``keys`` (anti join on distinct keys)."""
    drop = keys.select(F.col(key).alias(snapshot_key)).where(F.col(snapshot_key).isNotNull()).distinct()
    return snapshot.join(drop, on=snapshot_key, how="left_anti")


def version_diff(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """Keys in which two versions of a keyed table differ: ``change`` (added, removed or changed) and both values.

    Text is compared exactly. Removing the removed keys from ``old`` and
    storing ``new_value`` for the others gives ``new``.
    """
    side = lambda df, name: df.select(key, F.struct(F.col(value).alias("value")).alias(name))
    both = side(old, "_old").join(side(new, "_new"), key, "full_outer")
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~F.col("_old").eqNullSafe(F.col("_new")), "changed")
    return both.select(
        key, change.alias("change"), F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value")
    ).where("change is not null")
