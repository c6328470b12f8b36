"""Ranks, running sums and trailing sums over many ranges, with ties, nulls and extreme amounts."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from ledgerguard.operators.ordering import exact_quantiles, positions, running_totals, values_near_ranks
from ledgerguard.operators.sequence import sequence_features
from ledgerguard.operators.velocity import recipient_velocity, sender_velocity, trailing_amounts


@pytest.fixture
def many_ranges(spark):
    """Keeps Spark from merging the ranges of a small table."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield spark
    spark.conf.set(key, before)


def test_positions_follow_the_whole_key_with_nulls_first(many_ranges):
    rows = [(None, 2), (None, 1), (1, 7), (2, 8), (9, 5)] + [(5, i) for i in range(40, 0, -1)]
    got = {(r.a, r.b): r.position for r in positions(many_ranges.createDataFrame(rows, "a int, b int"), ["a", "b"]).collect()}
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    assert got == {row: i for i, row in enumerate(ordered)}


def test_running_totals_cross_ranges(many_ranges):
    scores = many_ranges.createDataFrame([(i / 10, i) for i in range(30)], "score double, n long")
    got = {r.n: r.cum_n for r in running_totals(scores, "score", ["n"]).collect()}
    assert got == {i: sum(range(i, 30)) for i in range(30)}


def test_extreme_amounts_count_only_in_windows_that_hold_them(spark):
    start = datetime(2024, 1, 1)
    amounts = {0: 1e300, 24: float("inf"), 24 * 7: 1e-12, 24 * 8: 3.0, 24 * 8 + 1: 4.0}
    rows = [(h, "a", start + timedelta(hours=h), x) for h, x in amounts.items()]
    out = trailing_amounts(spark.createDataFrame(rows, "transaction_id int, account_id string, timestamp timestamp, amount double"))
    got = {r.transaction_id: r.sender_amount_sum_7d for r in out.collect()}
    assert got == {0: 0.0, 24: 1e300, 24 * 7: float("inf"), 24 * 8: float("inf"), 24 * 8 + 1: 3.0 + 1e-12}


def test_a_senders_previous_steps_cross_ranges(many_ranges):
    """One sender holds most rows, all of one instant; another and a null sender have few."""
    start = datetime(2024, 1, 1)
    rows = [(i, "hot", float(i), "TRANSFER", start) for i in range(60)]
    rows += [(100 + i, sender, float(i), "PAYMENT", start + timedelta(hours=i)) for sender in ("a", None) for i in range(3)]
    df = many_ranges.createDataFrame(
        [(i + 10 * (s is None), s, *rest) for i, s, *rest in rows],
        "transaction_id long, account_id string, amount double, transaction_type string, timestamp timestamp")
    got = {r.transaction_id: r for r in sequence_features(df).collect()}
    assert len(got) == len(rows)
    for first, n, transfer in ((0, 60, 1.0), (100, 3, 0.0), (110, 3, 0.0)):
        for i in range(n):
            for slot in range(5):
                before = i - 5 + slot
                row = got[first + i]
                assert row[f"seq{slot}_log_amount"] == pytest.approx(math.log1p(before) if before >= 0 else 0.0)
                assert row[f"seq{slot}_is_transfer"] == (transfer if before >= 0 else 0.0)


def test_quantiles_are_exact_with_ties_null_groups_and_few_rows(spark):
    made = random.Random(0)
    values = {"ties": [float(made.choice([0, 0, 0, 1, 7])) for _ in range(999)], "one": [3.0], None: [made.gauss(0, 9) for _ in range(2500)]}
    rows = [(g, v) for g, vs in values.items() for v in vs] + [("ties", None), ("one", float("nan"))]
    probs = [0.0, 0.1, 0.5, 0.99, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    df = spark.createDataFrame(rows, "kind string, value double")
    got = {r.kind: r for r in exact_quantiles(df, "value", probs, names, ["kind"]).collect()}
    assert {g: r.n for g, r in got.items()} == {g: len(vs) for g, vs in values.items()}
    for g, vs in values.items():
        assert list(got[g][2:]) == pytest.approx(list(np.quantile(vs, probs)))
    nothing = exact_quantiles(df.limit(0), "value", probs, names).collect()
    assert [tuple(r) for r in nothing] == [(0, *[None] * len(probs))]


def test_quantiles_rank_only_the_values_near_them(spark):
    values = spark.range(100_000).selectExpr("true AS _g", "double(hash(id)) AS _v")
    groups, near = values_near_ranks(values, [0.25, 0.5])
    assert groups.first().n == 100_000
    assert 0 < near.count() < 1000


def test_velocity_crosses_ranges(many_ranges):
    """One recipient holds most rows, many of them at one instant; a null recipient and a row without a time are there too."""
    start = datetime(2024, 1, 1)
    rows = [(i, "hot", start + timedelta(hours=i // 30)) for i in range(900)]
    rows += [(1000 + i, None, start + timedelta(hours=12 * i)) for i in range(5)] + [(2000, "hot", None)]
    df = many_ranges.createDataFrame(rows, "transaction_id long, recipient_id string, timestamp timestamp")
    got = {r.transaction_id: r.recipient_txn_count_recent for r in recipient_velocity(df).collect()}
    expected = {i: 30 * min(i // 30, 24) for i in range(900)}
    assert got == expected | {1000: 0, 1001: 1, 1002: 2, 1003: 2, 1004: 2, 2000: 0}


def test_velocity_shuffles_rows_twice(spark):
    """Once into sorted ranges and once by range; the other shuffle holds one row per range."""
    df = spark.range(100).selectExpr("id AS transaction_id", "string(id % 7) AS account_id", "timestamp_seconds(id) AS timestamp")
    plan = sender_velocity(df)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Join") == 1 and "Generate" not in plan
