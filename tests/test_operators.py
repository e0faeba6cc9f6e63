"""Operators checked against brute-force versions on small tables."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlab.operators.aggregate import distinct_rows, latest_per_key
from trendlab.operators.compare import month_pairs
from trendlab.operators.keyed import apply_changelog, as_of_lookup, keyed_delete, keyed_lookup, keyed_upsert
from trendlab.operators.regression import TooLittleData, fit_line, fit_report, grouped_lines, residuals


def test_salted_pairs_equal_the_plain_join(spark):
    rng = random.Random(7)
    left = [(f"L{i}", rng.choice(["m1", "m2", "m3"])) for i in range(60)] + [("L0", "m1")]
    right = [(f"R{i}", rng.choice(["m1", "m2", "m4"])) for i in range(25)]
    ldf = spark.createDataFrame(left, "lid string, m string")
    rdf = spark.createDataFrame(right, "rid string, m string")
    got = Counter(tuple(r) for r in month_pairs(ldf, rdf, month="m", pairs_per_task=50).select("lid", "rid", "m").collect())
    want = Counter((l, r, m) for l, m in left for r, n in right if m == n)
    assert got == want


def test_salted_pairs_split_a_hot_group_of_copies(spark):
    # One left row copied 400 times (most of its month), a few unique rows, a
    # null month and right-side copies: counts must equal the plain join.
    left = [("HOT", "m1")] * 400 + [(f"L{i}", "m1") for i in range(20)] + [(f"L{i}", "m2") for i in range(5)] + [("N", None)]
    right = [("R1", "m1"), ("R1", "m1"), ("R2", "m1"), ("R3", "m2"), ("R4", None)]
    ldf = spark.createDataFrame(left, "lid string, m string")
    rdf = spark.createDataFrame(right, "rid string, m string")
    pairs = month_pairs(ldf, rdf, month="m", pairs_per_task=100)
    got = Counter(tuple(r) for r in pairs.select("lid", "rid", "m").collect())
    want = Counter((l, r, m) for l, m in left for r, n in right if m is not None and m == n)
    assert got == want
    # The copies of the hot row are spread over several tasks of the join,
    # with adaptive partition coalescing left on.
    tasks = pairs.where(F.col("lid") == "HOT").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_grid_pairs_split_hot_copies_on_the_right(spark):
    # A right row copied 300 times next to a few left rows, so the right side
    # alone exceeds a task's pair budget; counts must equal the plain join.
    left = [(f"L{i}", "m1") for i in range(6)] + [("L0", "m1"), ("X", "m2")]
    right = [("HOT", "m1")] * 300 + [(f"R{i}", "m1") for i in range(10)] + [("Y", "m2"), ("Z", "m3")]
    ldf = spark.createDataFrame(left, "lid string, m string")
    rdf = spark.createDataFrame(right, "rid string, m string")
    pairs = month_pairs(ldf, rdf, month="m", pairs_per_task=40)
    got = Counter(tuple(r) for r in pairs.select("lid", "rid", "m").collect())
    want = Counter((l, r, m) for l, m in left for r, n in right if m == n)
    assert got == want
    tasks = pairs.where(F.col("rid") == "HOT").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_grid_pairs_need_no_adaptive_execution(spark):
    # With adaptive execution and automatic broadcasts off, the grid must still
    # be exact and keep a hot group of copies spread over several tasks.
    left = [("HOT", "m1")] * 200 + [(f"L{i}", "m1") for i in range(10)] + [("X", "m2")]
    right = [(f"R{i}", "m1") for i in range(4)] + [("Y", "m2")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        ldf = spark.createDataFrame(left, "lid string, m string")
        rdf = spark.createDataFrame(right, "rid string, m string")
        pairs = month_pairs(ldf, rdf, month="m", pairs_per_task=50)
        got = Counter(tuple(r) for r in pairs.select("lid", "rid", "m").collect())
        tasks = pairs.where(F.col("lid") == "HOT").select(F.spark_partition_id()).distinct().count()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert got == Counter((l, r, m) for l, m in left for r, n in right if m == n)
    assert tasks > 1


def test_latest_per_key_breaks_ties_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [("k", 2, None), ("k", 2, 5), ("k", 1, 9), ("j", 1, None)], "key string, t int, v int"
    )
    got = {r[0]: (r[1], r[2]) for r in latest_per_key(df, ["key"], ["t", "v"], ["t", "v"]).collect()}
    assert got == {"k": (2, 5), "j": (1, None)}


def test_distinct_values_of_odd_rows(spark):
    # Nulls that stand in other columns, empty texts and swapped texts make other
    # rows; copies, two zeros of either sign and two NaNs do not.
    rows = [
        ("1", "a", None, 1.0), ("1", None, "a", 1.0), ("1", "", "a", 1.0), ("1", "a", "", 1.0), ("1", "a", None, 1.0),
        (None, None, None, None), (None, None, None, None), ("2", "ab", "c", 2.0), ("2", "a", "bc", 2.0), ("2", "a", "bc", None),
        ("3", "x", "y", 0.0), ("3", "x", "y", -0.0), ("4", "x", "y", float("nan")), ("4", "x", "y", float("nan")),
    ]
    df = spark.createDataFrame(rows * 3, "id string, a string, b string, v double")
    got = Counter(str(r["v"]) for r in distinct_rows(df, values=["v"]).collect())
    assert got == {"1.0": 4, "None": 2, "2.0": 2, "0.0": 1, "nan": 1}
    assert got == Counter(str(r["v"]) for r in distinct_rows(df).collect())
    assert distinct_rows(df.limit(0), values=["v"]).collect() == []


def test_keyed_upsert_lookup_delete(spark):
    base = spark.createDataFrame([("a", "1"), ("b", "")], "k string, v string")
    changes = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("c", 2, "z")], "k string, seq long, v string")
    assert sorted(map(tuple, keyed_upsert(base, changes, "k", "seq", ["v"]).collect())) == [("a", "y"), ("b", ""), ("c", "z")]
    asks = spark.createDataFrame([(1, "b"), (2, "q"), (3, None)], "id int, k string")
    found = {r["id"]: (r["v"], r["found"]) for r in keyed_lookup(base, asks, "k", ["v"]).collect()}
    assert found == {1: ("", True), 2: (None, False), 3: (None, False)}
    gone = spark.createDataFrame([("a",), ("zz",)], "k string")
    assert [tuple(r) for r in keyed_delete(base, gone, "k").collect()] == [("b", "")]


def replay(base, log, asks):
    """Brute force: walk the commands in seq order and answer each request."""
    state = dict(base)
    answers = {}
    events = sorted([(s, "cmd", k, op, v) for s, k, op, v in log] + [(s, "ask", k, None, None) for s, k in asks])
    for s, kind, k, op, v in events:
        if kind == "ask":
            answers[s] = (state.get(k), k in state)
        elif op == "set":
            state[k] = v
        else:
            state.pop(k, None)
    return answers, state


commands = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["set", "delete", "get"]), st.sampled_from(["", "1", "2"])),
    max_size=25,
)


@settings(max_examples=8, deadline=None)
@given(cmds=commands, base=st.dictionaries(st.sampled_from(["a", "b", "d"]), st.sampled_from(["0", ""]), max_size=3))
def test_as_of_lookup_equals_replay(spark, cmds, base):
    log = [(i * 3 + 1, k, op, v) for i, (k, op, v) in enumerate(cmds) if op != "get"]
    asks = [(i * 3 + 1, k) for i, (k, op, v) in enumerate(cmds) if op == "get"]
    base_df = spark.createDataFrame(list(base.items()), "k string, v string")
    log_df = spark.createDataFrame(log, "seq long, k string, op string, v string")
    ask_df = spark.createDataFrame(asks, "seq long, k string")
    got = {r["seq"]: (r["v"], r["found"]) for r in as_of_lookup(base_df, log_df, ask_df, "k", "v", chunk_size=4).collect()}
    want, final = replay(base, log, asks)
    assert got == want
    applied = {r[0]: r[1] for r in apply_changelog(base_df, log_df, "k", "v").collect()}
    assert applied == final


def test_regression_on_known_points(spark):
    pts = [(1.0, 2, "train"), (2.0, 3, "train"), (3.0, 5, "train"), (4.0, 6, "train"), (5.0, 8, "test"), (6.0, 8, "test")]
    df = spark.createDataFrame([(f"k{i}", x, y, s) for i, (x, y, s) in enumerate(pts)], "key string, x double, y long, split string")
    fit = fit_line(df, "x", "y")
    assert fit.slope == pytest.approx(1.4) and fit.intercept == pytest.approx(0.5)
    report = fit_report(fit).first()
    assert report["train_rmse"] == pytest.approx(0.223607, abs=1e-6)
    assert report["train_r2"] == pytest.approx(0.98)
    assert report["test_rmse"] == pytest.approx(0.728011, abs=1e-6)
    assert (report["n_train"], report["n_test"]) == (4, 2)
    train = sorted((r["key"], r["residual"]) for r in residuals(fit, "train", "key").collect())
    assert [round(v, 6) for _, v in train] == [0.1, -0.3, 0.3, -0.1]
    test = sorted((r["key"], r["prediction"]) for r in residuals(fit, "test", "key").collect())
    assert [round(v, 6) for _, v in test] == [7.5, 8.9]


def test_regression_refuses_too_little_data(spark):
    df = spark.createDataFrame([("a", 1.0, 2, "train"), ("b", 1.0, 3, "train")], "key string, x double, y long, split string")
    with pytest.raises(TooLittleData):
        fit_line(df, "x", "y")
    with pytest.raises(TooLittleData):
        fit_line(df.where(F.col("key") == "a"), "x", "y")


def test_grouped_lines(spark):
    rows = [("g", 1.0, 2.0), ("g", 2.0, 3.0), ("g", 3.0, 5.0), ("g", 4.0, 6.0),
            ("flat_x", 1.0, 1.0), ("flat_x", 1.0, 2.0), ("flat_x", 1.0, 3.0),
            ("flat_y", 1.0, 4.0), ("flat_y", 2.0, 4.0), ("flat_y", 3.0, 4.0),
            ("short", 1.0, 1.0), ("short", 2.0, 2.0)]
    df = spark.createDataFrame(rows, "grp string, x double, y double")
    got = {r["grp"]: r for r in grouped_lines(df, ["grp"], "x", "y").collect()}
    assert set(got) == {"g", "flat_x", "flat_y"}
    assert got["g"]["slope"] == pytest.approx(1.4) and got["g"]["r2"] == pytest.approx(0.98)
    assert got["flat_x"]["slope"] is None and got["flat_x"]["r2"] is None
    assert got["flat_y"]["slope"] == pytest.approx(0.0) and got["flat_y"]["r2"] is None
    assert not math.isnan(got["g"]["intercept"])
