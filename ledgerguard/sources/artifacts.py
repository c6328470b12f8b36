"""Durable tables of the fraud engine: audit log, drift baselines, drift history, registry.

All are Parquet folders.  Writes that may be retried after a failure replace
exactly the partitions they own (dynamic partition overwrite), so a rerun of
the same batch or version never duplicates rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def append_audit_batch(records: DataFrame, path: str, batch_id: str, event_time: str = "scored_at") -> None:
    """Append scoring records to the audit table, partitioned by event date.

    The batch id is a partition column too, so writing the same batch again
    replaces its earlier files instead of adding its rows twice.  That holds if
    ``event_time`` is the same in each attempt, so it may not be the clock of
    the attempt, which may fall on another day.
    """
    out = records.withColumn("event_date", F.to_date(event_time)).withColumn("batch_id", F.lit(str(batch_id)))
    _overwrite_partitions(out, path, ["event_date", "batch_id"])


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_baselines(baselines: DataFrame, root: str, model_version: str | None = None) -> None:
    """Save drift baselines keyed by model version (replacing that version's rows)."""
    df = baselines if model_version is None else baselines.withColumn("model_version", F.lit(model_version))
    cols = ["model_version", "column_name", "breakpoints", "reference_pct"]
    _overwrite_partitions(df.select(*cols).withColumn("version", F.col("model_version")), f"{root}/drift_baselines", ["version"])


def load_baselines(spark: SparkSession, root: str, model_version: str | None = None) -> DataFrame:
    df = spark.read.parquet(f"{root}/drift_baselines")
    if model_version is not None:
        df = df.filter(F.col("version") == model_version)
    return df.drop("version")


def append_drift_history(report: DataFrame, root: str, model_version, checked_at: _dt.datetime | None = None) -> tuple[str, _dt.datetime]:
    """Append a drift report to the drift history with its check time; returns (path, checked_at)."""
    checked_at = checked_at or _dt.datetime.now(_dt.timezone.utc)
    path = f"{root}/drift_checks"
    out = report.select(
        F.lit(checked_at).cast("timestamp").alias("checked_at"),
        (F.lit(model_version).cast("string") if model_version is None or isinstance(model_version, str) else model_version).alias("model_version"),
        "column_name",
        "psi",
        "status",
        *[c for c in ("n_bins",) if c in report.columns],
    )
    out.write.mode("append").parquet(path)
    return path, checked_at


REGISTRY_SCHEMA = (
    "model_version string, model_kind string, role string, registered_at timestamp, train_rows long, "
    "roc_auc double, pr_auc double, precision_at_recall_50 double, precision_at_recall_80 double, source string"
)


def save_metrics(metrics: DataFrame, root: str, model_version: str) -> None:
    _overwrite_partitions(metrics.withColumn("model_version", F.lit(model_version)), f"{root}/metrics", ["model_version"])


def register(
    spark: SparkSession,
    root: str,
    model_version: str,
    model_kind: str,
    role: str,
    train_rows: int,
    metrics: dict,
    source: str | None = None,
) -> None:
    """Append a registry row (latest row per version wins when read).

    ``source`` names the data the model was trained on, so jobs over that
    data can find its production model.
    """
    row = {
        "model_version": model_version,
        "model_kind": model_kind,
        "role": role,
        "registered_at": _dt.datetime.now(_dt.timezone.utc),
        "train_rows": int(train_rows),
        "roc_auc": metrics.get("roc_auc"),
        "pr_auc": metrics.get("pr_auc"),
        "precision_at_recall_50": metrics.get("precision_at_recall_50"),
        "precision_at_recall_80": metrics.get("precision_at_recall_80"),
        "source": source,
    }
    schema = (
        "model_version string, model_kind string, role string, registered_at timestamp, train_rows long, "
        "roc_auc double, pr_auc double, precision_at_recall_50 double, precision_at_recall_80 double, "
        "source string"
    )
    spark.createDataFrame([row], schema).write.mode("append").parquet(f"{root}/registry")


def registry(spark: SparkSession, root: str) -> DataFrame:
    """Current registry: the newest row of each model version (empty if none was registered)."""
    from pyspark.errors import AnalysisException
    from pyspark.sql import Window

    try:
        df = spark.read.option("mergeSchema", "true").parquet(f"{root}/registry")
    except AnalysisException:
        return spark.createDataFrame([], REGISTRY_SCHEMA)
    w = Window.partitionBy("model_version").orderBy(F.col("registered_at").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")
