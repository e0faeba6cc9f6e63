"""The replay of the user service against a plain loop over its requests."""

import datetime as dt
import random

import pytest

from tables import write_tables
from trendlab.plans.replay import user_requests_replay
from trendlab.sources.tables import read_table


def answers_in_a_loop(users, updates, lookups):
    """One request after the other, with the state in dictionaries."""
    record, cached, found = {u.user_id: (u.name, u.email) for u in users}, {}, {}
    requests = [(u.requested_at, 0, u.update_id, u) for u in updates] + [(r.requested_at, 1, r.lookup_id, r) for r in lookups]
    for at, is_lookup, _, r in sorted(requests, key=lambda x: x[:3]):
        if not is_lookup:
            if r.name is not None and r.email is not None and r.user_id in record:
                record[r.user_id] = r.name, r.email
                cached.pop(r.user_id, None)
        elif r.user_id not in record:
            found[r.lookup_id] = (r.user_id, "missing", None, None)
        elif r.user_id in cached and at - cached[r.user_id] < dt.timedelta(seconds=60):
            found[r.lookup_id] = (r.user_id, "cache", *record[r.user_id])
        else:
            cached[r.user_id] = at
            found[r.lookup_id] = (r.user_id, "base", *record[r.user_id])
    return found


def check(spark, folder):
    tables = [read_table(spark, folder, t).collect() for t in ("app_users", "user_updates", "user_lookups")]
    got = user_requests_replay(spark, folder)
    assert got.columns == ["lookup_id", "user_id", "source", "name", "email"]
    rows = got.collect()
    assert len(rows) == len(tables[2])
    assert {r.lookup_id: tuple(r)[1:] for r in rows} == answers_in_a_loop(*tables)
    return rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_given_requests(spark, data_dir, folder):
    assert {r.source for r in check(spark, f"{data_dir}/{folder}")} >= {"base", "missing"}


@pytest.mark.parametrize("seed", range(3))
def test_random_requests(spark, scratch, seed):
    # Made-up users and requests: dense and sparse times, many of them equal, some a lifetime apart.
    pick = random.Random(seed)
    start = dt.datetime(2024, 3, 1, 12)
    at = lambda: start + pick.choice([dt.timedelta(seconds=pick.randrange(0, 1200, 20)), dt.timedelta(milliseconds=pick.randrange(900_000))])
    text = lambda: pick.choice([None, "", " a ", "é", "b"])
    write_tables(
        spark, scratch,
        app_users=[{"user_id": i, "name": text(), "email": text()} for i in (-1, 0, 1, 2, 3)],
        user_updates=[{"update_id": i, "user_id": pick.randrange(-1, 6), "name": text(), "email": text(), "requested_at": at()} for i in range(40)],
        user_lookups=[{"lookup_id": i, "user_id": pick.choice([-1, 0, 0, 0, 1, 2, 5]), "requested_at": at()} for i in range(600)],
    )
    assert {r.source for r in check(spark, scratch)} == {"base", "cache", "missing"}


def test_no_requests(spark, scratch):
    write_tables(spark, scratch, app_users=[{"user_id": 1}], user_updates=[], user_lookups=[])
    assert user_requests_replay(spark, scratch).collect() == []
