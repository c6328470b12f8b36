"""Time-ordered splits and exports.

The cut of a time split is one order statistic, found exactly by narrowing
the time range level by level, so no step sorts the whole table in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.operators.ordering import kth_smallest_timestamp, positions


def split_cut(df: DataFrame, test_fraction: float = D.TEST_FRACTION, ts: str = "timestamp"):
    """Return ``(cut, n)``: the first test timestamp (None when every row trains) and the row count.

    k = floor(n * (1 - test_fraction)) in double arithmetic; the cut is the
    timestamp at 0-based index k of the ascending order.
    """
    if not 0.0 <= test_fraction <= 1.0:
        raise ValueError("test_fraction must lie in [0, 1]")
    n = df.count()
    k = int(math.floor(n * (1.0 - float(test_fraction))))
    if k >= n:
        return None, n
    return kth_smallest_timestamp(df, ts, k), n


def time_split(df: DataFrame, test_fraction: float = D.TEST_FRACTION, ts: str = "timestamp") -> DataFrame:
    """Add ``split``: 'train' before the cut, 'test' at or after it (ties go to test)."""
    cut, _ = split_cut(df, test_fraction, ts)
    return with_split(df, cut, ts)


def with_split(df: DataFrame, cut, ts: str = "timestamp") -> DataFrame:
    if cut is None:
        return df.withColumn("split", F.lit("train"))
    cut_col = F.lit(cut).cast("timestamp")
    return df.withColumn("split", F.when(F.col(ts) < cut_col, F.lit("train")).otherwise(F.lit("test")))


def split_summary(split_df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows, time range and fraud rate per split that has rows."""
    return split_df.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_rate"),
    )


def time_ordered(df: DataFrame, ts: str = "timestamp", id_col: str = "transaction_id") -> DataFrame:
    """Add ``position``, the exact 0-based rank by (timestamp, id)."""
    return positions(df, [ts, id_col], "position")


def write_time_ordered(df: DataFrame, path: str, ts: str = "timestamp", id_col: str = "transaction_id", fmt: str = "json") -> None:
    """Write files whose concatenation in name order is in (timestamp, id) order.

    Range partitioning gives each output file a contiguous, ordered slice, so
    the write is parallel and no task holds the whole table.
    """
    (
        df.repartitionByRange(F.col(ts), F.col(id_col))
        .sortWithinPartitions(ts, id_col)
        .write.mode("errorifexists")
        .format(fmt)
        .save(path)
    )
