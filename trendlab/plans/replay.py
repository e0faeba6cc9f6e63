"""The user service's requests replayed in time order.

What a lookup would have been answered depends on the requests before it, but
never on all of them: an update leaves the user without a cache entry, and so
does a pause as long as an entry's lifetime. The lookups between two such
points form a session. Sessions are found with joins and small windows and are
spread over the tasks; inside one, lookups are passed in time order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlab.functions.dates import wall_clock_micros
from trendlab.plans.users import LIFETIME_SECONDS, users, valid_updates
from trendlab.sources.tables import read_table
from trendlab.storage import new_run_dir, write_parquet

SESSION = ["user_id", "run", "change"]
NO_CHANGE = -(2**63)


def lookup_sessions(lookups: DataFrame, updates: DataFrame, lifetime: int) -> DataFrame:
    """Each lookup with its time ``at``, its session and the latest update before it (``latest``).

    ``updates`` holds those that take effect; at equal times they come before
    lookups. Time is cut into slots as long as ``lifetime``. Requests are
    ordered inside a user's slot only; what reaches over slots is worked out
    on one row per user and slot, so a user with very many requests is not
    ordered in one task.
    """
    slot = F.floor(F.col("at") / lifetime).alias("slot")
    change = F.struct("at", F.col("update_id").alias("id"), "name", "email")
    changes = updates.withColumn("at", wall_clock_micros("requested_at")).select(
        "user_id", "at", slot, F.lit(None).cast("long").alias("lookup_id"), change.alias("change")
    )
    asked = lookups.withColumn("at", wall_clock_micros("requested_at")).select("user_id", "at", slot, "lookup_id")
    requests = changes.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("user_id", "slot").orderBy("at", F.col("lookup_id").asc_nulls_first())
    in_slot = requests.withColumn("in_slot", F.max("change").over(so_far)).where("lookup_id is not null")

    slots = requests.groupBy("user_id", "slot").agg(
        F.max("change").alias("last"),
        F.min(F.when(F.col("lookup_id").isNotNull(), F.col("at"))).alias("first_at"),
        F.max(F.when(F.col("lookup_id").isNotNull(), F.col("at"))).alias("last_at"),
    )
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    before = by_slot.rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("user_id", "slot", "first_at", F.max("last").over(before).alias("earlier"), F.max("last_at").over(before).alias("before_at"))
    paused = F.col("before_at").isNull() | (F.col("first_at") - F.col("before_at") >= lifetime)
    slots = slots.select("user_id", "slot", "earlier", F.max(F.when(paused, F.col("first_at"))).over(by_slot).alias("run"))

    latest = F.greatest("in_slot", "earlier")
    return in_slot.join(slots, ["user_id", "slot"]).select(
        "lookup_id", "user_id", "at", "run", F.coalesce(latest["id"], F.lit(NO_CHANGE)).alias("change"), latest.alias("latest")
    )


def _without_entry(batches: Iterator[pa.RecordBatch], lifetime: int) -> Iterator[pa.RecordBatch]:
    """Mark the lookups that find no live cache entry and so write one. Rows come sorted by session and time."""
    session, cached = None, 0
    for batch in batches:
        at, keys = batch["at"].to_numpy(), np.stack([batch[name].to_numpy() for name in SESSION])
        fresh = np.zeros(len(at), dtype=bool)
        borders = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *borders], [*borders, len(at)], strict=True):
            if start == stop:
                continue
            if (key := keys[:, start].tolist()) != session:
                session, following = key, start
            else:
                following = start + int(np.searchsorted(at[start:stop], cached + lifetime))
            while following < stop:
                fresh[following], cached = True, int(at[following])
                following += int(np.searchsorted(at[following:stop], cached + lifetime))
        yield batch.append_column("fresh", pa.array(fresh))


def replay_lookups(base: DataFrame, lookups: DataFrame, updates: DataFrame, lifetime_seconds: int = LIFETIME_SECONDS) -> DataFrame:
    """Answer every lookup as the service would have: ``source``, and ``name`` and ``email`` as they stood.

    The cache starts empty. An answer from the user table writes a cache entry
    that serves lookups less than ``lifetime_seconds`` later; answers from the
    cache do not prolong it. An update with name and email of an existing user
    changes the record and drops the entry. An entry therefore always equals
    the record, and only ``source`` depends on the lookups before.
    """
    lifetime = lifetime_seconds * 1_000_000
    known = valid_updates(updates).join(base.select("user_id"), "user_id", "left_semi")
    asked = lookup_sessions(lookups, known, lifetime)
    ordered = asked.repartition(*SESSION).sortWithinPartitions(*SESSION, "at", "lookup_id")
    schema = T.StructType([*ordered.schema.fields, T.StructField("fresh", T.BooleanType())])
    marked = ordered.mapInArrow(partial(_without_entry, lifetime=lifetime), schema)
    stored = base.select("user_id", F.struct("name", "email").alias("stored"))
    latest = F.when(F.col("latest").isNotNull(), F.struct("latest.name", "latest.email")).otherwise(F.col("stored"))
    source = F.when(F.col("stored").isNull(), "missing").when(F.col("fresh"), "base").otherwise("cache")
    return marked.join(stored, "user_id", "left").select(
        "lookup_id", "user_id", source.alias("source"), latest["name"].alias("name"), latest["email"].alias("email")
    )


def user_requests_replay(spark: SparkSession, source: str, *, lifetime_seconds: int = LIFETIME_SECONDS, output: str | None = None) -> DataFrame:
    """Each lookup with the answer it would have got, had all lookups and updates come in time order."""
    lookups, updates = (read_table(spark, source, t) for t in ("user_lookups", "user_updates"))
    answers = replay_lookups(users(spark, source), lookups, updates, lifetime_seconds)
    return write_parquet(answers, output or new_run_dir(spark, "user_requests_replay"))
