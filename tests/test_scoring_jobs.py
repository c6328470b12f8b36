"""Whole scoring and drift jobs: online scoring agrees with the online counts and the cost rule."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck
from ledgerguard.functions.rules import cost_decision
from ledgerguard.plans import streams, streams_sql, training


def test_stream_scoring_scores_every_valid_event_by_the_rule(spark):
    tables = data_dir("sf0.001")
    out = streams.stream_scoring_job(spark, tables)
    rows = {r["offset_id"]: r for r in out.collect()}
    expected = duck(tables).sql(streams_sql.STREAM_VELOCITY_SQL).fetchall()
    assert len(rows) == len(expected)
    for offset_id, _, sender, recipient in expected:
        r = rows[offset_id]
        assert (r["sender_txn_count_recent"], r["recipient_txn_count_recent"]) == (sender, recipient)
    wrong = out.withColumn("rule", cost_decision("fraud_probability", "threshold_used")).filter(
        ~F.col("rule").eqNullSafe(F.col("decision"))
    )
    assert wrong.count() == 0
    assert out.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    assert out.select("model_version").distinct().count() == 1


def test_check_drift_needs_a_production_model(spark):
    tables = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="no-production-")
    runs = spark.read.parquet(os.path.join(tables, "model_runs.parquet")).filter(F.col("role") != "production")
    runs.coalesce(1).write.parquet(os.path.join(folder, "model_runs.parquet"))
    with pytest.raises(ValueError):
        training.check_drift_job(spark, folder)


def test_gate_accepts_within_the_allowed_loss(spark):
    runs = spark.createDataFrame(
        [
            ("p", "trees", "production", 0.5),
            ("a", "trees", "candidate", 0.4921875),
            ("b", "trees", "candidate", 0.48828125),
            ("c", "trees", "shadow", 0.95),
            ("d", "sequence", "shadow", 0.99),
            ("e", "trees", "retired", 0.5),
        ],
        "model_version string, model_kind string, role string, roc_auc double",
    )
    got = {r["model_version"]: r["accepted"] for r in training.evaluation_gate(runs).collect()}
    assert got == {"a": True, "b": False, "c": True}
    exact = {r["model_version"]: r["accepted"] for r in training.evaluation_gate(runs, max_loss=0.0078125).collect()}
    assert exact["a"] is True
    assert training.evaluation_gate(runs.filter(F.col("role") != "production")).count() == 0


def test_stream_scoring_resumes_without_loss_or_repeats(spark):
    import shutil

    from test_online_state import _chunked_feed

    from ledgerguard.sources.events import FEED_SCHEMA

    tables = data_dir("odd")
    scorer = training.production_scorer(spark, data_dir("sf0.001"))
    work = tempfile.mkdtemp(prefix="scoring-restart-")
    feed_dir = os.path.join(work, "feed")
    os.makedirs(feed_dir)
    files = _chunked_feed(spark, tables, feed_dir, 3)
    base = os.path.join(work, "run")

    def run():
        stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(feed_dir)
        return streams.run_stream_scoring(stream, scorer, base)

    for k, (src, dst) in enumerate(files[:1]):
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + k, 1_000_000 + k))
    run()
    for k, (src, dst) in enumerate(files[1:], start=1):
        shutil.copy(src, dst)
        os.utime(dst, (1_000_000 + k, 1_000_000 + k))
    audit = spark.read.parquet(run())
    expected = duck(tables).sql(streams_sql.STREAM_VELOCITY_SQL).fetchall()
    got = {r["offset_id"]: (r["sender_txn_count_recent"], r["recipient_txn_count_recent"]) for r in audit.collect()}
    assert audit.count() == len(got) == len(expected)
    assert got == {o: (s, r) for o, _, s, r in expected}
    quarantined = spark.read.parquet(os.path.join(base, "quarantine", "data"))
    assert quarantined.count() == quarantined.select("offset_id").distinct().count() > 0
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
