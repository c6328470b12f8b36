"""Jobs over the scorer's audit log and the delayed label feed."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.operators import labels as L
from ledgerguard.operators import monitoring as M
from ledgerguard.operators.cutoffs import cutoff_policies
from ledgerguard.plans.transactions import load_transactions
from ledgerguard.session import artifact_dir, read_table, table_state
from ledgerguard.sources.artifacts import append_audit_batch, read_audit


def cost_decision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = read_table(spark, tables_dir, "score_log")
    return M.redecide(log).select("transaction_id", "scored_at", "threshold_used", "decision", "changed")


def top_contributions_job(spark: SparkSession, tables_dir: str, n: int = D.TOP_FEATURES) -> DataFrame:
    log = read_table(spark, tables_dir, "score_log")
    return log.select("transaction_id", "scored_at", M.top_contributions(F.col("top_contributing_features"), n).alias("top"))


def decision_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decision_counts(read_table(spark, tables_dir, "score_log"))


def decision_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.decision_mix(read_table(spark, tables_dir, "score_log"))


def score_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.score_histogram(read_table(spark, tables_dir, "score_log"))


def latency_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.latency_percentiles(read_table(spark, tables_dir, "score_log"))


def label_availability_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "timestamp", "is_fraud")
    return L.label_availability(t, seed=seed)


def labels_as_of_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return L.labels_as_of(read_table(spark, tables_dir, "label_feed"), as_of)


def label_snapshot_join_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    log = read_table(spark, tables_dir, "score_log")
    return L.label_snapshot_join(log, read_table(spark, tables_dir, "label_feed"), as_of)


def rolling_precision_recall_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return L.rolling_precision_recall(label_snapshot_join_job(spark, tables_dir, as_of))


def expected_cost_job(spark: SparkSession, tables_dir: str, false_positive_cost: float = D.FALSE_POSITIVE_COST) -> DataFrame:
    log = read_table(spark, tables_dir, "score_log")
    return L.expected_cost(log, read_table(spark, tables_dir, "label_feed"), false_positive_cost)


def shadow_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each shadow model would have cost no more than production on the traffic both scored."""
    return L.shadow_review(read_table(spark, tables_dir, "score_log"), read_table(spark, tables_dir, "label_feed"))


def label_maturity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's frauds are known after each number of days."""
    return L.label_maturity(load_transactions(spark, tables_dir), read_table(spark, tables_dir, "label_feed"))


def cutoff_policies_job(spark: SparkSession, tables_dir: str, false_positive_cost: float = D.FALSE_POSITIVE_COST) -> DataFrame:
    return cutoff_policies(read_table(spark, tables_dir, "score_log"), read_table(spark, tables_dir, "label_feed"), false_positive_cost)


def audit_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the audit log to its lasting date-partitioned table and read the batch back.

    The batch is named after the state of the log, so storing the same log again replaces its own rows.
    """
    log = read_table(spark, tables_dir, "score_log")
    name = lambda text: hashlib.md5(text.encode()).hexdigest()
    path, batch = f"{artifact_dir(spark)}/audit_log/{name(tables_dir)}", "log-" + name(table_state(spark, tables_dir, "score_log"))
    append_audit_batch(log, path, batch)
    back = read_audit(spark, path).where(F.col("batch_id") == batch)
    return back.select(
        "transaction_id", "model_version", "fraud_probability", "decision", "threshold_used", "latency_ms",
        "scored_at", "event_date",
    )
