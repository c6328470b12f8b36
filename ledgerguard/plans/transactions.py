"""Jobs over the ledger: transactions, flags, features, splits and profiles.

Each ``*_job(spark, tables_dir)`` reads the Parquet tables in ``tables_dir``
and returns the report as a DataFrame.  Reference SQL for them lives in
``transactions_sql``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions import rules
from ledgerguard.operators.ordering import exact_quantiles, positions
from ledgerguard.operators.quality import failed_checks, quality_report
from ledgerguard.operators.sequence import sequence_columns, sequence_features
from ledgerguard.operators.split import split_cut, split_summary, time_ordered, with_split, write_time_ordered
from ledgerguard.operators.velocity import recipient_velocity, sender_velocity, trailing_amounts
from ledgerguard.plans.features import build_feature_table, feature_profile
from ledgerguard.session import cut_lineage, read_table, run_dir
from ledgerguard.sources.ledger import (
    canonical_transactions,
    read_ledger_csv,
    write_ledger_csv,
    write_transactions,
)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical transactions of the ``payments`` ledger table."""
    return canonical_transactions(read_table(spark, tables_dir, "payments"))


def canonical_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transactions table as Parquet and return it as read back."""
    path = run_dir(spark, "transactions")
    write_transactions(load_transactions(spark, tables_dir), path)
    return spark.read.parquet(path).drop("event_date")


def csv_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the ledger as a CSV extract and read it back with the declared schema."""
    path = run_dir(spark, "ledger_csv")
    write_ledger_csv(read_table(spark, tables_dir, "payments"), path)
    return read_ledger_csv(spark, path).select("line_no", "step", "type", "amount", "nameOrig", "nameDest", "isFraud")


def transaction_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of each ledger line in ``row_id`` order."""
    payments = read_table(spark, tables_dir, "payments").select("row_id")
    return positions(payments, ["row_id"], "position")


def high_amount_flag_job(spark: SparkSession, tables_dir: str, threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    return t.select("transaction_id", rules.high_amount("amount", threshold).alias("is_high_amount"))


def type_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    return t.select(
        "transaction_id",
        rules.is_transfer("transaction_type").alias("is_transfer"),
        rules.is_cash_out("transaction_type").alias("is_cash_out"),
    )


def step_vector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    v = rules.step_vector("amount", "transaction_type")
    return t.select("transaction_id", v.alias("_v")).select(
        "transaction_id", *[F.col("_v")[i].alias(f) for i, f in enumerate(D.STEP_FIELDS)]
    )


def rules_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    return t.select("transaction_id", rules.rules_score().alias("fraud_probability"))


def block_threshold_job(spark: SparkSession, tables_dir: str, false_positive_cost: float = D.FALSE_POSITIVE_COST) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    return t.select("transaction_id", rules.block_threshold("amount", false_positive_cost).alias("threshold"))


def sender_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "account_id", "timestamp")
    return sender_velocity(t).select("transaction_id", "sender_txn_count_recent")


def recipient_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "recipient_id", "timestamp")
    return recipient_velocity(t).select("transaction_id", "recipient_txn_count_recent")


def sequence_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir).select(
        "transaction_id", "account_id", "timestamp", "amount", "transaction_type"
    )
    return sequence_features(t).select("transaction_id", *sequence_columns())


def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature table, write it as Parquet and return it as read back."""
    features = build_feature_table(load_transactions(spark, tables_dir))
    return cut_lineage(features, spark, "feature_table")


def trailing_aggregates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "account_id", "timestamp", "amount")
    return trailing_amounts(t).select(
        "transaction_id", "sender_amount_sum_7d", "sender_amount_mean_7d", "hour_of_day"
    )


def feature_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_profile(build_feature_table(load_transactions(spark, tables_dir)))


def time_split_job(spark: SparkSession, tables_dir: str, test_fraction: float = D.TEST_FRACTION) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "timestamp")
    cut, _ = split_cut(t, test_fraction)
    return with_split(t, cut).select("transaction_id", "split")


def split_summary_job(spark: SparkSession, tables_dir: str, test_fraction: float = D.TEST_FRACTION) -> DataFrame:
    t = load_transactions(spark, tables_dir).select("transaction_id", "timestamp", "is_fraud")
    cut, _ = split_cut(t, test_fraction)
    return split_summary(with_split(t, cut))


def time_ordered_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the transactions as time-ordered JSON files and return each row's position."""
    t = load_transactions(spark, tables_dir)
    write_time_ordered(t, run_dir(spark, "time_ordered_export"))
    return time_ordered(t.select("transaction_id", "timestamp"))


def build_dataset_job(spark: SparkSession, tables_dir: str, test_fraction: float = D.TEST_FRACTION) -> DataFrame:
    """Raw CSV extract -> transactions -> feature table -> time split -> profile per split.

    The extract is read with its declared schema, the transactions and the
    split feature table are written as Parquet, and the profile is computed
    from the written feature table.
    """
    csv_path = run_dir(spark, "ledger_csv")
    write_ledger_csv(read_table(spark, tables_dir, "payments"), csv_path)
    ledger = read_ledger_csv(spark, csv_path).withColumnRenamed("line_no", "row_id")
    transactions_path = run_dir(spark, "transactions")
    write_transactions(canonical_transactions(ledger), transactions_path)
    transactions = spark.read.parquet(transactions_path).drop("event_date")
    features = cut_lineage(build_feature_table(transactions), spark, "feature_table")
    cut, _ = split_cut(features, test_fraction)
    split = cut_lineage(with_split(features, cut), spark, "feature_table_split")
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
        F.avg(F.col("is_high_amount").cast("double")).alias("high_amount_rate"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.avg("sender_txn_count_recent").alias("sender_count_mean"),
        F.avg("recipient_txn_count_recent").alias("recipient_count_mean"),
    )


def calibration_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction type: rows, fraud rate, amount quantiles and repeat-sender share."""
    t = load_transactions(spark, tables_dir).select("account_id", "transaction_type", "amount", "is_fraud")
    t = t.withColumn("_sender", rules.entity_key("account_id"))
    senders = t.groupBy("_sender").agg((F.count(F.lit(1)) > 1).cast("double").alias("_repeat"))
    t = t.join(senders, "_sender")
    base = t.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_fraud"), 1)).alias("frauds"),
        F.avg("_repeat").alias("repeat_sender_share"),
    )
    q = exact_quantiles(
        t, "amount", [0.5, 0.9, 0.99], ["amount_p50", "amount_p90", "amount_p99"], ["transaction_type"]
    )
    base, q = base.alias("b"), q.alias("q")
    joined = base.join(q, F.col("b.transaction_type").eqNullSafe(F.col("q.transaction_type")), "left")
    return joined.select(
        F.col("b.transaction_type").alias("transaction_type"),
        "rows",
        "frauds",
        (F.col("frauds") / F.col("rows")).alias("fraud_rate"),
        "amount_p50",
        "amount_p90",
        "amount_p99",
        "repeat_sender_share",
    )


def ledger_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set the faulty ledger lines apart in a quarantine table, each once, and count them per check."""
    payments = read_table(spark, tables_dir, "payments")
    return quality_report(cut_lineage(failed_checks(payments), spark, "ledger_quarantine"), payments.count())
