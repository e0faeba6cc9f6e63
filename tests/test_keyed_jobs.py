"""Configuration and user-cache jobs on hand-built tables."""

import json

import pytest

from tables import ts, write_tables
from trendlab.plans import config, users

# Menu commands made up for the test, typed with stray white space.
COMMANDS = [
    (1, " 1", " a ", " 1 "), (2, "1", "b", "2"), (3, "1\n", "a", "3"), (4, "3", "b", None),
    (5, "3", "z", None), (6, "1", "c", ""), (7, "2", "a", None), (8, "2", "\tb", None),
    (9, "2", "c", None), (10, "2", "z", None), (11, "x", "a", "9"), (12, "1", "   ", "v"),
    (13, "1", "d", None), (14, None, "a", "8"), (14, None, "a", "8"), (15, "4", "a", None),
]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("config"))
    return write_tables(
        spark,
        folder,
        config_entries=[{"config_key": "keep", "config_value": "k", "updated_at": ts("2023-01-01")}],
        config_commands=[
            {"seq": s, "op_code": op, "config_key": k, "config_value": v, "issued_at": ts(f"2024-01-{s:02d}")}
            for s, op, k, v in COMMANDS
        ],
    )


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_one_command_per_seq(spark):
    # Made-up raw rows: seq 1 is an exact copy, seq 2 breaks the promise that
    # rows sharing a seq are copies; the greatest row is kept, every time.
    raw = spark.createDataFrame(
        [(1, "1", "a", "x", ts("2024-01-01")), (1, "1", "a", "x", ts("2024-01-01")),
         (2, "1", "b", "y", ts("2024-01-02")), (2, "3", "b", None, ts("2024-01-02"))],
        "seq long, op_code string, config_key string, config_value string, issued_at timestamp_ntz",
    )
    got = sorted((r["seq"], r["op"], r["config_key"], r["config_value"]) for r in config.normalize_commands(raw).collect())
    assert got == [(1, "set", "a", "x"), (2, "delete", "b", None)]


def test_log_replay(spark, source):
    assert as_dict(config.config_command_log_apply(spark, source)) == {"keep": "k", "a": "3", "c": ""}


def test_bulk_operations(spark, source):
    assert as_dict(config.config_bulk_upsert(spark, source)) == {"keep": "k", "a": "3", "b": "2", "c": ""}
    assert as_dict(config.config_bulk_delete(spark, source)) == {"keep": "k"}
    lookups = {r["seq"]: (r["config_key"], r["found"]) for r in config.config_bulk_lookup(spark, source).collect()}
    assert lookups == {7: ("a", False), 8: ("b", False), 9: ("c", False), 10: ("z", False)}


def test_lookup_sees_the_log_up_to_the_request(spark, source):
    got = {r["seq"]: (r["config_value"], r["found"]) for r in config.config_lookup_as_of_request(spark, source).collect()}
    assert got == {7: ("3", True), 8: (None, False), 9: ("", True), 10: (None, False)}


def test_state_as_of_a_time(spark, source):
    at = ts("2024-01-03 12:00:00")
    assert as_dict(config.config_state_as_of(spark, source, at=at)) == {"keep": "k", "a": "3", "b": "2"}


def test_validation_and_history(spark, source):
    problems = as_dict(config.config_commands_validate(spark, source))
    assert problems == {11: "bad_op", 12: "blank_key", 13: "missing_value", 14: "bad_op"}
    history = {r["config_key"]: r for r in config.config_key_history(spark, source).collect()}
    assert (history["a"]["sets"], history["a"]["gets"], history["a"]["last_op"]) == (2, 1, "get")
    assert history["d"]["sets"] == 1
    normalized = {r["seq"]: (r["op"], r["config_key"], r["config_value"]) for r in config.config_commands_normalized(spark, source).collect()}
    assert normalized[1] == ("set", "a", "1") and normalized[12] == ("set", None, "v") and normalized[14] == ("invalid", "a", "8")
    assert len(normalized) == 15


AS_OF = ts("2024-03-01 12:00:00")


@pytest.fixture(scope="module")
def user_source(spark, tmp_path_factory):
    # Users, cached payloads, updates and lookups made up for the test.
    folder = str(tmp_path_factory.mktemp("users"))
    doc = lambda i, n: json.dumps({"id": i, "name": n, "email": f"{n}@example.com"})
    return write_tables(
        spark,
        folder,
        app_users=[{"user_id": i, "name": f"u{i}", "email": f"u{i}@example.com", "created_at": ts("2023-01-01")} for i in (1, 2, 3)],
        user_cache=[
            {"cache_key": "user:1", "payload": doc(1, "old1"), "cached_at": ts("2024-03-01 11:59:30")},
            {"cache_key": "user:2", "payload": doc(2, "old2"), "cached_at": ts("2024-03-01 11:59:00")},
            {"cache_key": "user:3", "payload": "{bad", "cached_at": ts("2024-03-01 11:59:59")},  # broken on purpose
        ],
        user_lookups=[{"lookup_id": i, "user_id": u, "requested_at": AS_OF} for i, u in enumerate([1, 2, 3, 9, 1], start=1)],
        user_updates=[
            {"update_id": 1, "user_id": 1, "name": "n1", "email": "e1", "requested_at": ts("2024-03-01 12:00:01")},
            {"update_id": 2, "user_id": 1, "name": "n1b", "email": "e1b", "requested_at": ts("2024-03-01 12:00:02")},
            {"update_id": 3, "user_id": 2, "name": None, "email": "e2", "requested_at": ts("2024-03-01 12:00:03")},
            {"update_id": 4, "user_id": 9, "name": "n9", "email": "e9", "requested_at": ts("2024-03-01 12:00:04")},
        ],
    )


def test_lookups_prefer_live_cache(spark, user_source):
    got = {r["lookup_id"]: (r["source"], r["name"]) for r in users.user_lookup_with_cache(spark, user_source).collect()}
    assert got == {1: ("cache", "old1"), 2: ("base", "u2"), 3: ("base", "u3"), 4: ("missing", None), 5: ("cache", "old1")}
    summary = {r["source"]: (r["lookups"], r["users"]) for r in users.user_lookup_outcome_summary(spark, user_source).collect()}
    assert summary == {"cache": (2, 1), "base": (2, 2), "missing": (1, 1)}


def test_cache_refresh_rewrites_base_answers(spark, user_source):
    got = {r["cache_key"]: r for r in users.user_cache_refresh(spark, user_source).collect()}
    assert set(got) == {"user:1", "user:2", "user:3"}
    assert json.loads(got["user:1"]["payload"])["name"] == "old1"
    assert json.loads(got["user:2"]["payload"]) == {"id": 2, "name": "u2", "email": "u2@example.com"}
    assert got["user:3"]["cached_at"] == AS_OF
    assert sorted(r["cache_key"] for r in users.cache_expire(spark, user_source).collect()) == ["user:1", "user:3"]


def test_updates_never_insert_and_invalidate(spark, user_source, scratch):
    table = {r["user_id"]: (r["name"], r["email"]) for r in users.user_update_matched(spark, user_source, output=f"{scratch}/u").collect()}
    assert table == {1: ("n1b", "e1b"), 2: ("u2", "u2@example.com"), 3: ("u3", "u3@example.com")}
    outcomes = {r["update_id"]: r["outcome"] for r in users.user_update_with_invalidation(spark, user_source, output=f"{scratch}/w").collect()}
    assert outcomes == {1: "updated", 2: "updated", 3: "rejected", 4: "missing"}
    assert sorted(r["cache_key"] for r in spark.read.parquet(f"{scratch}/w/cache").collect()) == ["user:2", "user:3"]
    assert sorted(r["cache_key"] for r in users.cache_invalidate_updated(spark, user_source).collect()) == ["user:2", "user:3"]


def test_time_parameters_do_not_move_with_the_session_zone(spark, user_source, source):
    before = sorted(r["cache_key"] for r in users.cache_expire(spark, user_source).collect())
    refreshed = {r["cache_key"]: r["cached_at"] for r in users.user_cache_refresh(spark, user_source).collect()}
    state = as_dict(config.config_state_as_of(spark, source, at=ts("2024-01-03 12:00:00")))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        assert sorted(r["cache_key"] for r in users.cache_expire(spark, user_source).collect()) == before
        assert {r["cache_key"]: r["cached_at"] for r in users.user_cache_refresh(spark, user_source).collect()} == refreshed
        assert as_dict(config.config_state_as_of(spark, source, at=ts("2024-01-03 12:00:00"))) == state
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
