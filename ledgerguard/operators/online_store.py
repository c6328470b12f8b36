"""What an online scorer has to know about every account at a given time.

The store is built from the ledger in batch, so that a scorer can start at that time
without replaying the feed.  It holds, for each id, the distinct instants inside the
velocity windows with their numbers of transactions, and the last steps it sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import step_vector


def _instants(before: DataFrame, key: str, as_of_us: int, window_minutes: int, name: str) -> DataFrame:
    """Every id with its instants inside the window; repeated instants are counted before they are gathered."""
    time_us = F.unix_micros("timestamp")
    recent = F.when(time_us >= as_of_us - window_minutes * D.MICROS_PER_MINUTE, time_us)
    counted = before.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("entity_id"), recent.alias("time_us")).agg(
        F.count(F.lit(1)).alias("transactions"))
    instant = F.when(F.col("time_us").isNotNull(), F.struct("time_us", "transactions"))
    return counted.groupBy("entity_id").agg(F.array_sort(F.collect_list(instant)).alias(name))


def online_store(
    transactions: DataFrame,
    as_of,
    sender_window_minutes: int = D.SENDER_WINDOW_MINUTES,
    recipient_window_minutes: int = D.RECIPIENT_WINDOW_MINUTES,
    length: int = D.SEQUENCE_LENGTH,
) -> DataFrame:
    """One row per account or recipient of the transactions before ``as_of`` (a UTC datetime).

    Columns: entity_id; sent and received (sorted instants inside the windows, with their
    numbers of transactions); sender_txn_count_recent and recipient_txn_count_recent (their
    sums); recent_steps (the step vectors of the last ``length`` transactions it sent, oldest
    first, zeros in front where there are fewer).  Ids are compared exactly; null ids have no row.
    """
    limit = F.lit(as_of).cast("timestamp")
    before = transactions.where(F.col("timestamp") < limit).select("transaction_id", "account_id", "recipient_id", "timestamp", "amount", "transaction_type")
    as_of_us = before.sparkSession.range(1).select(F.unix_micros(limit)).first()[0]
    newest = Window.partitionBy("account_id").orderBy(F.desc("timestamp"), F.desc("transaction_id"))
    # Spark takes each task's newest rows first, so a busy sender is not sorted whole.
    last = before.where("account_id is not null").withColumn("nth", F.row_number().over(newest)).where(F.col("nth") <= length)
    last = last.groupBy(F.col("account_id").alias("entity_id")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("nth")).alias("nth"), step_vector("amount", "transaction_type").alias("step")))).alias("last"))
    empty = F.array_repeat(F.lit(0.0), (length - F.size("last")) * len(D.STEP_FIELDS))
    steps = last.select("entity_id", F.concat(empty, F.flatten("last.step")).alias("recent_steps"))
    sides = [
        _instants(before, "account_id", as_of_us, sender_window_minutes, "sent"),
        _instants(before, "recipient_id", as_of_us, recipient_window_minutes, "received"),
    ]
    store = sides[0].join(steps, "entity_id").join(sides[1], "entity_id", "full")
    none = F.array().cast("array<struct<time_us:bigint,transactions:bigint>>")
    total = lambda side: F.aggregate(F.coalesce(side, none), F.lit(0).cast("long"), lambda n, i: n + i["transactions"])
    return store.select(
        "entity_id",
        total("sent").alias("sender_txn_count_recent"),
        total("received").alias("recipient_txn_count_recent"),
        F.coalesce("recent_steps", F.array_repeat(F.lit(0.0), length * len(D.STEP_FIELDS))).alias("recent_steps"),
        F.coalesce("sent", none).alias("sent"),
        F.coalesce("received", none).alias("received"),
    )
