"""Retrain on what the live system saw: logged features, late labels, and a gate against production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.operators.split import split_cut, with_split
from ledgerguard.plans.streams import online_table, training_snapshots
from ledgerguard.plans.training import METRIC_COLUMNS, new_version, train_and_register
from ledgerguard.session import artifact_dir, cut_lineage, read_table, table_state
from ledgerguard.sources.artifacts import register

SUMMARY = (
    "model_version string, as_of timestamp, train_rows long, train_frauds long, test_rows long, test_frauds long, "
    "roc_auc double, pr_auc double, precision_at_recall_50 double, precision_at_recall_80 double, "
    "production_roc_auc double, accepted boolean"
)


def production_run(model_runs: DataFrame):
    """The newest registered production model; a retrained model is never compared with nothing."""
    run = model_runs.where("role = 'production'").orderBy(F.desc("trained_at")).first()
    if run is None:
        raise ValueError("no production model is registered")
    return run


def feedback_training(snapshots: DataFrame, production_roc_auc: float, source: str, as_of, max_loss: float = D.MAX_AUC_LOSS) -> DataFrame:
    """Train on labelled snapshots, evaluate on the newest fifth and register an accepted model as shadow.

    ``snapshots`` is a written table.  Without both frauds and genuine rows to
    learn from there is no model.  A metric that the test rows cannot give is
    null, and a model without ROC-AUC is not accepted.
    """
    spark = snapshots.sparkSession
    rows = snapshots.withColumnRenamed("event_time", "timestamp")
    cut, _ = split_cut(rows)
    counts = {r["split"]: (r["n"], r["frauds"]) for r in with_split(rows, cut).groupBy("split").agg(
        F.count("*").alias("n"), F.count_if("is_fraud").alias("frauds")).collect()}
    (train, train_frauds), (test, test_frauds) = counts.get("train", (0, 0)), counts.get("test", (0, 0))
    version, metrics, accepted = None, dict.fromkeys(METRIC_COLUMNS), False
    if 0 < train_frauds < train:
        version = new_version("feedback")
        _, summary = train_and_register(spark, rows, source, "candidate", version=version)
        if test_frauds:
            metrics = {c: summary[c] for c in METRIC_COLUMNS}
        roc_auc = metrics["roc_auc"]
        accepted = roc_auc is not None and production_roc_auc - roc_auc <= max_loss
        if accepted:
            register(spark, artifact_dir(spark), version, "trees", "shadow", train, metrics, source)
    row = (version, as_of, train, train_frauds, test, test_frauds, *metrics.values(), production_roc_auc, accepted)
    return spark.createDataFrame([row], SUMMARY)


def feedback_training_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The whole loop over the event feed and the label feed, as of the newest event unless a time is given."""
    production = production_run(read_table(spark, tables_dir, "model_runs"))
    online = online_table(spark, tables_dir)
    if as_of is None:
        as_of = online.agg(F.max("timestamp")).first()[0]
    snapshots = cut_lineage(training_snapshots(online, read_table(spark, tables_dir, "label_feed"), as_of), spark, "training_snapshots")
    source = f"{tables_dir}/payment_events@{table_state(spark, tables_dir, 'payment_events')}"
    return feedback_training(snapshots, production["roc_auc"], source, as_of)
