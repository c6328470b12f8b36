"""The 32-column feature table.

Seven transaction columns, three flags, the two velocity counts and the twenty
sequence values.  Every feature uses only the row itself and earlier
transactions, so a table built once can be split by time afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import high_amount, is_cash_out, is_transfer
from ledgerguard.operators.sequence import sequence_columns, sequence_features
from ledgerguard.operators.velocity import recipient_velocity, sender_velocity
from ledgerguard.sources.ledger import TRANSACTION_COLUMNS

FLAG_COLUMNS = ("is_high_amount", "is_transfer", "is_cash_out")
COUNT_COLUMNS = ("sender_txn_count_recent", "recipient_txn_count_recent")


def feature_columns(length: int = D.SEQUENCE_LENGTH) -> list[str]:
    return list(TRANSACTION_COLUMNS) + list(FLAG_COLUMNS) + list(COUNT_COLUMNS) + sequence_columns(length)


def add_flags(df: DataFrame, threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    return (
        df.withColumn("is_high_amount", high_amount("amount", threshold))
        .withColumn("is_transfer", is_transfer("transaction_type"))
        .withColumn("is_cash_out", is_cash_out("transaction_type"))
    )


def build_feature_table(
    transactions: DataFrame,
    threshold: float = D.HIGH_AMOUNT_THRESHOLD,
    sender_window_minutes: int = D.SENDER_WINDOW_MINUTES,
    recipient_window_minutes: int = D.RECIPIENT_WINDOW_MINUTES,
    length: int = D.SEQUENCE_LENGTH,
) -> DataFrame:
    """Flags, sequence values and both velocity counts for every transaction; no row is dropped."""
    # The widest columns come last, so that no later step shuffles them.
    df = sender_velocity(transactions.select(*TRANSACTION_COLUMNS), sender_window_minutes)
    df = recipient_velocity(df, recipient_window_minutes)
    df = add_flags(sequence_features(df, length=length, threshold=threshold), threshold)
    return df.select(*feature_columns(length))


def feature_profile(features: DataFrame) -> DataFrame:
    """Rows, high-amount rate, and mean and maximum of both velocity counts."""
    return features.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("is_high_amount").cast("double")).alias("high_amount_rate"),
        F.avg("sender_txn_count_recent").alias("sender_count_mean"),
        F.max("sender_txn_count_recent").alias("sender_count_max"),
        F.avg("recipient_txn_count_recent").alias("recipient_count_mean"),
        F.max("recipient_txn_count_recent").alias("recipient_count_max"),
    )
