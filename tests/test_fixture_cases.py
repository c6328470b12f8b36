"""Small worked cases of the rules, windows, split, metrics and drift measures."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerguard.functions import rules
from ledgerguard.operators import drift as Dr
from ledgerguard.operators.metrics import pr_curve, ranking_metrics
from ledgerguard.operators.sequence import sequence_features
from ledgerguard.operators.split import split_cut, time_split
from ledgerguard.operators.velocity import recipient_velocity, sender_velocity, velocity

T0 = dt.datetime(2024, 1, 1)


def minutes(m):
    return T0 + dt.timedelta(minutes=m)


def test_high_amount_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(499.99,), (500.0,), (float("nan"),), (None,)], "amount double")
    got = [r[0] for r in df.select(rules.high_amount("amount", 500.0)).collect()]
    assert got == [False, True, False, False]
    df = spark.createDataFrame([(10.0,), (400000.0,), (999999.99,)], "amount double")
    assert [r[0] for r in df.select(rules.high_amount("amount")).collect()] == [False, True, True]


def test_type_flags_and_rules_score(spark):
    df = spark.createDataFrame([("PAYMENT",), ("TRANSFER",), ("CASH_OUT",), ("CASH_IN",), ("transfer",), (None,)], "t string")
    got = [(r[0], r[1]) for r in df.select(rules.is_transfer("t"), rules.is_cash_out("t")).collect()]
    assert got == [(False, False), (True, False), (False, True), (False, False), (False, False), (False, False)]
    df = spark.createDataFrame([(500000.0, "TRANSFER"), (500000.0, "CASH_OUT"), (10.0, "PAYMENT"), (500000.0, "PAYMENT")],
                               "amount double, transaction_type string")
    assert [r[0] for r in df.select(rules.rules_score()).collect()] == [1.0, 1.0, 0.0, 0.0]


def test_block_cutoff_and_decisions(spark):
    df = spark.createDataFrame([(5.0,), (800000.0,), (0.0,)], "amount double")
    got = [r[0] for r in df.select(rules.block_threshold("amount")).collect()]
    assert math.isclose(got[0], 10 / 15) and math.isclose(got[1], 10 / 800010) and got[2] == 1.0
    c = 10 / 110
    df = spark.createDataFrame([(c,), (1.0,), (0.75 * c,), (0.0,), (float("nan"),)], "p double").withColumn(
        "cut", rules.block_threshold(F.lit(100.0))
    )
    assert [r[0] for r in df.select(rules.cost_decision("p", "cut")).collect()] == [
        "block", "block", "review", "allow", None,
    ]


def _velocity_rows(spark, rows):
    return spark.createDataFrame(
        [(i, a, r, t) for i, (a, r, t) in enumerate(rows)],
        "transaction_id long, account_id string, recipient_id string, timestamp timestamp",
    )


def test_window_lower_bound_is_inclusive(spark):
    df = _velocity_rows(spark, [("A", "X", minutes(0)), ("A", "X", minutes(60)), ("B", "X", minutes(0)), ("B", "X", minutes(61))])
    out = velocity(df, "account_id", "n", 60).orderBy("transaction_id")
    assert [r["n"] for r in out.collect()] == [0, 1, 0, 0]


def test_sender_and_recipient_counts(spark):
    df = _velocity_rows(spark, [("A", "X", minutes(0)), ("A", "Y", minutes(10)), ("B", "X", minutes(20)), ("A", "X", minutes(90))])
    out = recipient_velocity(sender_velocity(df, 60), 60).orderBy("transaction_id")
    got = [(r["sender_txn_count_recent"], r["recipient_txn_count_recent"]) for r in out.collect()]
    assert got == [(0, 0), (1, 0), (0, 1), (0, 0)]


def test_same_instant_rows_do_not_see_each_other(spark):
    t = minutes(0)
    later = t + dt.timedelta(microseconds=1)
    df = _velocity_rows(spark, [("A", "X", t), ("A", "X", t), ("A", "X", t), ("A", "X", later)])
    out = velocity(df, "account_id", "n", 60).orderBy("transaction_id")
    assert [r["n"] for r in out.collect()] == [0, 0, 0, 3]


def _sequence_rows(spark, rows):
    return spark.createDataFrame(
        [(i, a, amt, typ, t) for i, (a, amt, typ, t) in enumerate(rows)],
        "transaction_id long, account_id string, amount double, transaction_type string, timestamp timestamp",
    )


def test_sequence_slots_are_oldest_first_and_exclude_the_row(spark):
    df = _sequence_rows(spark, [("A", 100.0, "PAYMENT", minutes(0)), ("A", 200.0, "TRANSFER", minutes(10)),
                                ("A", 300.0, "CASH_OUT", minutes(20))])
    cols = [f"seq{i}_{f}" for i in range(2) for f in ("log_amount", "is_high_amount", "is_transfer", "is_cash_out")]
    rows = [[r[c] for c in cols] for r in sequence_features(df, length=2).orderBy("transaction_id").collect()]
    assert rows[0] == [0.0] * 8
    assert rows[1][:4] == [0.0] * 4 and math.isclose(rows[1][4], math.log1p(100)) and rows[1][5:] == [0.0] * 3
    assert math.isclose(rows[2][0], math.log1p(100)) and rows[2][1:4] == [0.0] * 3
    assert math.isclose(rows[2][4], math.log1p(200)) and rows[2][5:] == [0.0, 1.0, 0.0]


def test_sequence_ties_order_by_id(spark):
    t = minutes(0)
    df = _sequence_rows(spark, [("A", 100.0, "PAYMENT", t), ("A", 200.0, "PAYMENT", t)])
    rows = sequence_features(df, length=1).orderBy("transaction_id").collect()
    assert rows[0]["seq0_log_amount"] == 0.0
    assert math.isclose(rows[1]["seq0_log_amount"], math.log1p(100))


def test_split_keeps_ties_on_the_test_side(spark):
    hours = [0, 1, 1, 1, 2]
    df = spark.createDataFrame([(i, T0 + dt.timedelta(hours=h)) for i, h in enumerate(hours)], "id long, timestamp timestamp")
    cut, n = split_cut(df, 0.4)
    assert cut.replace(tzinfo=None) == T0 + dt.timedelta(hours=1) and n == 5
    sides = [r["split"] for r in time_split(df, 0.4).orderBy("id").collect()]
    assert sides == ["train", "test", "test", "test", "test"]
    ten = spark.createDataFrame([(i, T0 + dt.timedelta(hours=i)) for i in range(10)], "id long, timestamp timestamp")
    assert time_split(ten, 0.9).filter(F.col("split") == "train").count() == 0


def _scores(spark, labels, scores):
    return spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "score double, label int")


def test_metrics_of_the_six_row_case(spark):
    df = _scores(spark, [0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.35, 0.8, 0.2, 0.9])
    m = ranking_metrics(df).first()
    assert math.isclose(m["roc_auc"], 8 / 9)
    assert math.isclose(m["pr_auc"], 11 / 12)
    assert math.isclose(m["precision_at_recall_50"], 1.0)
    assert math.isclose(m["precision_at_recall_80"], 0.75)
    curve = pr_curve(df).collect()
    assert any(r["threshold"] is None and r["precision"] == 1.0 and r["recall"] == 0.0 for r in curve)


def test_metrics_group_tied_scores(spark):
    df = _scores(spark, [1, 0, 1, 0, 0, 0], [1, 1, 0, 0, 0, 0])
    m = ranking_metrics(df).first()
    assert math.isclose(m["roc_auc"], 0.625)
    assert math.isclose(m["pr_auc"], 5 / 12)
    assert math.isclose(m["precision_at_recall_50"], 0.5)
    assert math.isclose(m["precision_at_recall_80"], 1 / 3)


def _baseline(spark, edges, shares):
    return spark.createDataFrame([("m", "amount", edges, shares)],
                                 "model_version string, column_name string, breakpoints array<double>, reference_pct array<double>")


def test_psi_keeps_out_of_range_values_in_the_denominator(spark):
    current = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (2.0,), (3.0,)], "amount double")
    p = Dr.psi(current, _baseline(spark, [0.0, 1.0, 2.0], [0.4, 0.6])).first()["psi"]
    assert math.isclose(p, 0.219722, abs_tol=1e-6)


def test_constant_baseline_has_no_bins(spark):
    values = spark.createDataFrame([(5.0,)] * 20, "amount double")
    fitted = Dr.fit_baselines(values, ["amount"]).first()
    assert fitted["breakpoints"] == [5.0] and fitted["reference_pct"] == [] and fitted["n_bins"] == 0
    current = spark.createDataFrame([(1.0,), (9.0,)], "amount double")
    p = Dr.psi(current, _baseline(spark, [5.0], [])).first()
    assert p["psi"] == 0.0 and p["n_bins"] == 0


def test_psi_of_a_sample_against_itself_and_a_far_shift(spark):
    rng = np.random.default_rng(0)
    same = spark.createDataFrame([(float(v),) for v in rng.uniform(0, 1000, 5000)], "amount double")
    base = Dr.fit_baselines(same, ["amount"]).withColumn("model_version", F.lit("m"))
    assert abs(Dr.psi(same, base).first()["psi"]) < 1e-12
    far = spark.createDataFrame([(float(v),) for v in rng.uniform(5000, 10000, 5000)], "amount double")
    shifted = Dr.psi(far, base).first()["psi"]
    assert math.isclose(shifted, 11.512810, abs_tol=1e-5)
    assert Dr.psi(far.withColumnRenamed("amount", "other"), base).count() == 0
