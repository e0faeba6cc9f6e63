"""The user table, its update requests and its read-through cache.

The cache holds JSON snapshots of user rows under keys ``user:<id>``; an
entry lives 60 seconds after it was written. Lookups are answered from a live
cache entry first, then from the user table; updates overwrite existing users
only and invalidate their cache entries. Every job handles all requests of a
table at once: joins against one row per user, so a user requested very often
is split by adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlab.functions.dates import timestamp_literal
from trendlab.functions.documents import parse_user_payload, to_document
from trendlab.functions.text import namespaced_key
from trendlab.operators.keyed import expire_rows, invalidate_keys, is_live, update_matched
from trendlab.sources.tables import read_table
from trendlab.storage import new_run_dir, write_parquet

AS_OF = datetime(2024, 3, 1, 12, 0, 0)
LIFETIME_SECONDS = 60
PREFIX = "user"


def users(spark, source) -> DataFrame:
    return read_table(spark, source, "app_users")


def cache(spark, source) -> DataFrame:
    return read_table(spark, source, "user_cache")


def user_document(id_col="user_id", name="name", email="email") -> F.Column:
    """JSON object with keys id, name and email; nulls written as JSON null."""
    return to_document(F.col(id_col).alias("id"), F.col(name).alias("name"), F.col(email).alias("email"))


def user_cache_documents(spark: SparkSession, source: str) -> DataFrame:
    """Every user as a cache entry: key ``user:<id>`` and a JSON payload of its fields."""
    return users(spark, source).select(namespaced_key(PREFIX, "user_id").alias("cache_key"), user_document().alias("payload"))


def cache_payload_parse(spark: SparkSession, source: str) -> DataFrame:
    """Cached payloads decoded into user columns; malformed ones flagged, never failing."""
    c = cache(spark, source)
    parsed = parse_user_payload("payload")
    return c.select("cache_key", *[parsed[k].alias(k) for k in ("valid", "id", "name", "email")])


def cache_expire(spark: SparkSession, source: str, *, as_of: datetime = AS_OF, lifetime_seconds: int = LIFETIME_SECONDS) -> DataFrame:
    """Cache entries stamped with ``expires_at`` and kept only while still live at ``as_of``."""
    return expire_rows(cache(spark, source), "cached_at", lifetime_seconds, as_of).select(
        "cache_key", "payload", "cached_at", "expires_at"
    )


def valid_updates(updates: DataFrame) -> DataFrame:
    """Requests carrying both a name and an email."""
    return updates.where(F.col("name").isNotNull() & F.col("email").isNotNull())


def apply_user_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Users with name and email from their latest valid request by (requested_at, update_id)."""
    return update_matched(base, valid_updates(updates), "user_id", ["requested_at", "update_id"], ["name", "email"])


def updated_user_ids(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct ids of existing users with at least one valid request."""
    ids = valid_updates(updates).select("user_id").distinct()
    return ids.join(base.select("user_id"), "user_id", "left_semi")


def user_update_matched(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Existing users updated from valid requests, latest winning; written as a new table version."""
    result = apply_user_updates(users(spark, source), read_table(spark, source, "user_updates"))
    return write_parquet(result, output or new_run_dir(spark, "user_update_matched"))


def invalidated_cache(cache_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Cache entries whose ``user:<id>`` key does not belong to ``ids``."""
    keys = ids.select(namespaced_key(PREFIX, "user_id").alias("cache_key"))
    return invalidate_keys(cache_df, "cache_key", keys, "cache_key")


def cache_invalidate_updated(spark: SparkSession, source: str) -> DataFrame:
    """The cache without entries of users whose record was updated."""
    ids = updated_user_ids(users(spark, source), read_table(spark, source, "user_updates"))
    return invalidated_cache(cache(spark, source), ids).select("cache_key", "payload", "cached_at")


def update_outcomes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Per request: 'rejected' without name or email, 'missing' for unknown users, else 'updated'."""
    known = base.select("user_id", F.lit(True).alias("_known"))
    joined = updates.join(known, "user_id", "left")
    outcome = (
        F.when(F.col("name").isNull() | F.col("email").isNull(), "rejected")
        .when(F.col("_known").isNull(), "missing")
        .otherwise("updated")
    )
    return joined.select("update_id", "user_id", outcome.alias("outcome"))


def user_update_with_invalidation(spark: SparkSession, source: str, *, output: str | None = None) -> DataFrame:
    """Outcome per update request; writes the updated user table and the invalidated cache."""
    base, updates, snapshot = users(spark, source), read_table(spark, source, "user_updates"), cache(spark, source)
    out = output or new_run_dir(spark, "user_update_with_invalidation")
    write_parquet(apply_user_updates(base, updates), f"{out}/users")
    write_parquet(invalidated_cache(snapshot, updated_user_ids(base, updates)), f"{out}/cache")
    return update_outcomes(base, updates)


def serve_lookups(lookups: DataFrame, cache_df: DataFrame, base: DataFrame, as_of: datetime, lifetime_seconds: int) -> DataFrame:
    """Answer each lookup from a live, well-formed cache entry, else the user table, else 'missing'."""
    parsed = parse_user_payload("payload")
    live = cache_df.where(is_live("cached_at", lifetime_seconds, as_of) & parsed["valid"]).select(
        "cache_key", parsed["name"].alias("_c_name"), parsed["email"].alias("_c_email"), F.lit(True).alias("_hit")
    )
    stored = base.select("user_id", F.col("name").alias("_b_name"), F.col("email").alias("_b_email"), F.lit(True).alias("_known"))
    keyed = lookups.withColumn("cache_key", namespaced_key(PREFIX, "user_id"))
    joined = keyed.join(live, "cache_key", "left").join(stored, "user_id", "left")
    hit, known = F.col("_hit").isNotNull(), F.col("_known").isNotNull()
    return joined.select(
        "lookup_id",
        "user_id",
        F.when(hit, "cache").when(known, "base").otherwise("missing").alias("source"),
        F.when(hit, F.col("_c_name")).when(known, F.col("_b_name")).alias("name"),
        F.when(hit, F.col("_c_email")).when(known, F.col("_b_email")).alias("email"),
    )


def refreshed_cache(served: DataFrame, cache_df: DataFrame, as_of: datetime, lifetime_seconds: int) -> DataFrame:
    """Live entries kept; users answered from the table (re)written with ``cached_at = as_of``."""
    fresh = (
        served.where(F.col("source") == "base")
        .groupBy("user_id")
        .agg(F.first("name").alias("name"), F.first("email").alias("email"))
        .select(
            namespaced_key(PREFIX, "user_id").alias("cache_key"),
            user_document().alias("payload"),
            timestamp_literal(as_of).alias("cached_at"),
        )
    )
    live = cache_df.where(is_live("cached_at", lifetime_seconds, as_of)).select(
        "cache_key", F.col("payload").alias("_live_payload"), F.col("cached_at").alias("_live_at")
    )
    # One full outer join instead of an anti-join plus a union, so the
    # lookups behind ``fresh`` are served once.
    both = live.join(fresh, "cache_key", "full_outer")
    rewritten = F.col("cached_at").isNotNull()
    return both.select(
        "cache_key",
        F.when(rewritten, F.col("payload")).otherwise(F.col("_live_payload")).alias("payload"),
        F.when(rewritten, F.col("cached_at")).otherwise(F.col("_live_at")).alias("cached_at"),
    )


def user_lookup_with_cache(spark: SparkSession, source: str, *, as_of: datetime = AS_OF, lifetime_seconds: int = LIFETIME_SECONDS, output: str | None = None) -> DataFrame:
    """Each lookup answered from cache, table or as missing; writes the refreshed cache snapshot."""
    lookups = read_table(spark, source, "user_lookups", ["lookup_id", "user_id"])
    served = serve_lookups(lookups, cache(spark, source), users(spark, source), as_of, lifetime_seconds)
    out = output or new_run_dir(spark, "user_lookup_with_cache")
    answers = write_parquet(served, f"{out}/answers")
    write_parquet(refreshed_cache(answers, cache(spark, source), as_of, lifetime_seconds), f"{out}/cache")
    return answers


def user_cache_refresh(spark: SparkSession, source: str, *, as_of: datetime = AS_OF, lifetime_seconds: int = LIFETIME_SECONDS) -> DataFrame:
    """The cache snapshot after serving all lookups."""
    # Each user is served once, however often it was looked up.
    lookups = read_table(spark, source, "user_lookups", ["user_id"]).distinct().withColumn("lookup_id", F.lit(None))
    served = serve_lookups(lookups, cache(spark, source), users(spark, source), as_of, lifetime_seconds)
    return refreshed_cache(served, cache(spark, source), as_of, lifetime_seconds)


def user_lookup_outcome_summary(spark: SparkSession, source: str, *, as_of: datetime = AS_OF, lifetime_seconds: int = LIFETIME_SECONDS) -> DataFrame:
    """How lookups were served: per source, the number of lookups and of distinct users."""
    # Lookups are counted per user first, so a user looked up very often is one row in the joins.
    counted = read_table(spark, source, "user_lookups", ["user_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("lookup_id"))
    served = serve_lookups(counted, cache(spark, source), users(spark, source), as_of, lifetime_seconds)
    return served.groupBy("source").agg(F.sum("lookup_id").alias("lookups"), F.count("user_id").alias("users"))


def users_by_requested_id(spark: SparkSession, source: str) -> DataFrame:
    """User rows for every id that was looked up, each once: a key-filtered read of the table."""
    ids = read_table(spark, source, "user_lookups", ["user_id"]).distinct()
    return users(spark, source).join(ids, "user_id", "left_semi").select("user_id", "name", "email")
