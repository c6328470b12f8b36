"""Drift jobs: fit baselines, measure PSI / KL, report, alert and stress-test.

Current data here is the audit log (amounts and production scores); the
training jobs fit baselines of their own features and scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import psi_status
from ledgerguard.operators import drift as Dr
from ledgerguard.plans.transactions import load_transactions
from ledgerguard.session import artifact_dir, read_table, run_dir
from ledgerguard.sources.artifacts import append_drift_history, load_baselines, save_baselines


def _baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drift_baselines").dropDuplicates(["model_version", "column_name"])


def drift_baseline_job(spark: SparkSession, tables_dir: str, bins: int = D.PSI_BINS) -> DataFrame:
    """Baseline of the transaction amounts."""
    return Dr.fit_baselines(load_transactions(spark, tables_dir).select("amount"), ["amount"], bins)


def drift_baselines_job(spark: SparkSession, tables_dir: str, bins: int = D.PSI_BINS, model_version: str | None = None) -> DataFrame:
    """Baselines of every monitored column of the audit log, saved under a model version.

    The version defaults to the model that scored the newest log row.
    """
    log = read_table(spark, tables_dir, "score_log")
    fitted = Dr.fit_baselines(log, list(D.MONITORED_COLUMNS), bins)
    if model_version is None:
        newest = log.agg(F.max_by("model_version", "scored_at").alias("v")).first()
        model_version = newest["v"] if newest and newest["v"] else "unversioned"
    root = run_dir(spark, "baselines")
    save_baselines(fitted, root, model_version)
    back = load_baselines(spark, root, model_version)
    return back.join(fitted.select("column_name", "n_bins"), "column_name").select(*Dr.BASELINE_COLUMNS)


def psi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Dr.psi(read_table(spark, tables_dir, "score_log"), _baselines(spark, tables_dir))


def kl_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Dr.kl_divergence(read_table(spark, tables_dir, "score_log"), _baselines(spark, tables_dir))


def psi_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = read_table(spark, tables_dir, "drift_checks")
    derived = psi_status("psi")
    return h.select("checked_at", "column_name", "psi", derived.alias("derived_status"), (derived == F.col("status")).alias("agrees"))


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Dr.drift_report(
        read_table(spark, tables_dir, "score_log"), _baselines(spark, tables_dir), read_table(spark, tables_dir, "model_runs")
    )


def drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift report against production baselines, appended to the drift history and read back."""
    runs = read_table(spark, tables_dir, "model_runs")
    prod = runs.filter(F.col("role") == "production").select("model_version").first()
    report = _report(spark, tables_dir)
    path, checked_at = append_drift_history(report, artifact_dir(spark), prod["model_version"] if prod else None)
    back = spark.read.parquet(path).filter(F.col("checked_at") == F.lit(checked_at).cast("timestamp"))
    return back.select("column_name", F.col("n_bins").cast("int").alias("n_bins"), "psi", "status")


def drift_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir).filter(F.col("status") == "alert").select("column_name", "psi")


def latest_drift_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Dr.latest_status(read_table(spark, tables_dir, "drift_checks"))


def rolling_psi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Dr.rolling_psi(
        read_table(spark, tables_dir, "score_log"), _baselines(spark, tables_dir), read_table(spark, tables_dir, "model_runs")
    )


def drift_lead_time_job(spark: SparkSession, tables_dir: str, shift_at: str = "2024-01-21 00:00:00") -> DataFrame:
    return Dr.drift_lead_time(rolling_psi_job(spark, tables_dir), shift_at)


def drift_stress_test_job(spark: SparkSession, tables_dir: str, factor: float = D.STRESS_FACTOR) -> DataFrame:
    return Dr.stress_test(
        read_table(spark, tables_dir, "score_log"), _baselines(spark, tables_dir), read_table(spark, tables_dir, "model_runs"), factor
    )


def drift_baseline_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save every baseline keyed by its model version and load them back."""
    baselines = read_table(spark, tables_dir, "drift_baselines")
    root = run_dir(spark, "baselines")
    save_baselines(baselines, root)
    return load_baselines(spark, root).select("model_version", "column_name", "breakpoints", "reference_pct")
