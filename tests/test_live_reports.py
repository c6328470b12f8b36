"""Reports on the live scorer and its data, on small made-up rows."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerguard.operators.cutoffs import cutoff_policies
from ledgerguard.operators.quality import failed_checks, quality_report
from ledgerguard.plans.feedback import feedback_training, production_run
from ledgerguard.plans.streams import ledger_parity
from ledgerguard.session import artifact_dir, prepare
from ledgerguard.sources.artifacts import registry
from ledgerguard.sources.ledger import LEDGER_SCHEMA
from ledgerguard.streaming.dashboard import LATENCY_QUANTILES, run_dashboard, sliding_windows

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_best_f1_equals_trying_every_score(spark):
    rng = random.Random(4)
    rows = [(str(i), rng.choice("ab"), rng.randrange(12) / 12, float(rng.randrange(1, 90)), rng.random() < 0.3) for i in range(400)]
    rows += [(str(i), "no frauds", i / 500, 1.0, False) for i in range(400, 410)]
    scores = spark.createDataFrame([r[:4] for r in rows], "transaction_id string, model_version string, fraud_probability double, amount double")
    feed = spark.createDataFrame([(int(r[0]), r[4], START) for r in rows], "transaction_id long, is_fraud boolean, label_available_at timestamp")
    found = {r.model_version: r for r in cutoff_policies(scores, feed).where("policy = 'best_f1'").collect()}
    assert set(found) == {"a", "b", "no frauds"}
    for version, row in found.items():
        own = [(p, fraud, amount) for _, v, p, amount, fraud in rows if v == version]
        frauds = sum(f for _, f, _ in own)
        f1 = lambda cut: 2 * sum(f for p, f, _ in own if p >= cut) / (sum(p >= cut for p, _, _ in own) + frauds)
        cut = max((f1(p), p) for p, _, _ in own)[1]
        assert (row.cutoff, row.blocked) == (cut, sum(p >= cut for p, _, _ in own))
        assert row.missed_fraud_amount == sum(a for p, f, a in own if f and p < cut)


def test_faulty_lines_are_set_apart_once(spark):
    line = (1, "PAYMENT", 5.0, "C1", 0.0, 0.0, "M1", 0.0, 0.0, 0, 0)
    change = lambda **new: tuple(new.get(f.name, v) for f, v in zip(LEDGER_SCHEMA.fields, line))
    nan = change(amount=math.nan, nameDest=None, isFraud=1)
    lines = [line, nan, line, nan, change(amount=-1.0, type="payment"), change(amount=None), line, change(step=2)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(lines)], "row_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA))
    quarantine = failed_checks(table)
    assert {r.row_id: r.failed for r in quarantine.collect()} == {
        1: ["missing_amount", "missing_recipient"], 2: ["repeated_line"], 3: ["missing_amount", "missing_recipient", "repeated_line"],
        4: ["negative_amount", "unknown_type"], 5: ["missing_amount"], 6: ["repeated_line"]}
    assert quarantine.count() == 6
    report = {r.check: tuple(r)[1:] for r in quality_report(quarantine, len(lines)).collect()}
    assert report["repeated_line"] == (3, 3 / 8, 1, 2)
    assert report["missing_amount"] == (3, 3 / 8, 2, 1)
    empty = quality_report(failed_checks(table.limit(0)), 0).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, None, 0, None)} and len(empty) == 5


@pytest.mark.parametrize("files", [1, 4])
def test_dashboard_quantiles_stay_near_the_exact_ones(spark, tmp_path, files):
    """Windows of 30,000 rows, in one micro-batch or several, and a minute without any latency."""
    prepare(spark)
    rng = random.Random(7)
    rows = [(START + timedelta(seconds=rng.randrange(300)), rng.random(), rng.lognormvariate(3, 1)) for _ in range(30_000)]
    rows.append((START + timedelta(hours=1), math.nan, math.nan))
    schema = "scored_at timestamp, fraud_probability double, latency_ms double"
    spark.createDataFrame(rows, schema).repartition(files).write.parquet(f"{tmp_path}/log")
    log = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/log")
    minutes = run_dashboard(log, f"{tmp_path}/run")
    windows = {r.start: r for r in sliding_windows(spark.read.parquet(minutes)).withColumn(
        "start", (F.unix_seconds("window_start") - int(START.timestamp())) / 60).collect()}
    assert sorted(windows) == [*range(-4, 5), *range(56, 61)]
    for start, row in windows.items():
        inside = [r for r in rows if start <= (r[0] - START).total_seconds() / 60 < start + 5]
        assert row.scorings == len(inside)
        assert row.score_counts == [sum(p <= i / 10 for _, p, _ in inside) for i in range(11)] + [len(inside)]
        latencies = sorted(x for _, _, x in inside if not math.isnan(x))
        for name, q in LATENCY_QUANTILES.items():
            if not latencies:
                assert row[name] is None
                continue
            last = len(latencies) - 1
            low, high = latencies[max(0, math.floor((q - 0.01) * last))], latencies[min(last, math.ceil((q + 0.01) * last))]
            assert low <= row[name] <= high, (start, name)


LEDGER = "transaction_id long, account_id string, recipient_id string, timestamp timestamp, amount double, transaction_type string, is_fraud boolean"


@pytest.mark.parametrize("slice_events", [1000, 17])
def test_parity_names_rejected_lines_and_what_they_change(spark, slice_events):
    """A clean ledger gives no rows; a line without recipient is missing from the sender's later online features."""
    prepare(spark)
    clean = [(i, f"C{i % 3}", f"M{i % 2}", START + timedelta(hours=i // 2), 10.0 + i, "TRANSFER", False) for i in range(50)]
    assert ledger_parity(spark.createDataFrame(clean, LEDGER), slice_events).count() == 0
    faulty = [r if r[0] != 40 else (*r[:2], None, *r[3:]) for r in clean]
    found = {r.transaction_id: r for r in ledger_parity(spark.createDataFrame(faulty, LEDGER), slice_events).collect()}
    assert {i for i, r in found.items() if r.rejected} == {40} and found[40].differing == []
    assert set(found) == {40, 43, 46, 49}  # the sender's later lines
    assert "sender_txn_count_recent" in found[43].differing and "seq4_log_amount" in found[43].differing
    assert found[43].differing == sorted(found[43].differing)


SNAPSHOTS = (
    "transaction_id string, event_time timestamp, amount double, is_high_amount boolean, sender_txn_count_recent long, "
    "recipient_txn_count_recent long, is_transfer boolean, is_cash_out boolean, is_fraud boolean"
)


def snapshots(spark, is_fraud):
    """Made-up snapshots: large transfers, of which ``is_fraud(i)`` tells the label."""
    rows = [(str(i), START + timedelta(minutes=i), 900_000.0 if i % 4 == 0 else 50.0, i % 4 == 0, 0, 0, i % 4 == 0, False, is_fraud(i))
            for i in range(400)]
    return spark.createDataFrame(rows, SNAPSHOTS)


def test_retrained_model_is_gated_and_never_production(spark):
    row = feedback_training(snapshots(spark, lambda i: i % 4 == 0), 0.9, "made-up", START).first()
    assert (row.train_rows, row.train_frauds, row.test_rows, row.test_frauds) == (320, 80, 80, 20)
    assert row.roc_auc > 0.99 and row.accepted
    runs = registry(spark, artifact_dir(spark)).where(F.col("model_version") == row.model_version).collect()
    assert [r.role for r in runs] == ["shadow"]


@pytest.mark.parametrize("is_fraud, learned", [(lambda i: False, False), (lambda i: i >= 320, False), (lambda i: i < 320 and i % 4 == 0, True)])
def test_what_cannot_be_measured_is_null_and_not_accepted(spark, is_fraud, learned):
    row = feedback_training(snapshots(spark, is_fraud), 0.0, "made-up", START).first()
    assert (row.model_version is not None) == learned
    assert row.roc_auc is None and row.pr_auc is None and row.precision_at_recall_50 is None and row.accepted is False


def test_retraining_needs_a_production_model(spark):
    runs = spark.createDataFrame([("v1", "shadow", START, 0.9)], "model_version string, role string, trained_at timestamp, roc_auc double")
    with pytest.raises(ValueError, match="production"):
        production_run(runs)
