"""Online counts that need bounded memory.

As in ``streaming.online``, an event counts the earlier arrivals of its sender and its
recipient inside their windows.  Here history is forgotten once it is older than the
window plus an allowed lateness, seen from the time a message arrives.  Events that are
late beyond that are counted all the same and flagged, as some of their history may be gone.

Entities share buckets of state, as in ``streaming.online``.  A bucket forgets old history of
all its entities when one has new events, and a timer removes the state of buckets without any.  The timer follows the arrival times of the feed, so a replay
forgets as the live run did.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.session import prepare
from ledgerguard.streaming import online
from ledgerguard.streaming.online import arrival_counts_by_owner, bucket_of

LATENESS_MINUTES = 24 * 60

_STATE = "entities array<string>, instants array<bigint>, times array<bigint>, counts array<bigint>"
_COUNTED = "offset_id bigint, role int, transaction_id string, is_late boolean, txn_count_recent bigint"


def _count_arrivals(windows: dict[int, int], lateness: int):
    """The update of one bucket of entities: count their new events, forget what can no longer matter, set the timer."""

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(batches, ignore_index=True).sort_values(["ingest_us", "offset_id"], kind="stable")
        names, instants, times, counts = state.get if state.exists else ([], [], [], [])
        window = windows[int(rows["role"].iat[0])]
        time, ingest = (rows[c].to_numpy(np.int64) for c in ("ts_us", "ingest_us"))
        owner, everyone = pd.factorize(np.concatenate([np.array(names, dtype=object), rows["entity"].to_numpy(dtype=object)]))
        past = (np.repeat(np.arange(len(names)), np.array(instants, np.int64)), np.array(times, np.int64), np.array(counts, np.int64))
        since = np.maximum(time - window, ingest - lateness - window)
        found, (whose, times, counts) = arrival_counts_by_owner(past, owner[len(names):], time, since)
        # Messages still to come arrived at most the lateness before the newest one.
        arrived = max(state.getCurrentWatermarkMs() * 1000, int(ingest[-1]) - lateness)
        kept = times >= arrived - lateness - window
        whose, times, counts = whose[kept], times[kept], counts[kept]
        if len(times):
            remaining, instants = np.unique(whose, return_counts=True)
            state.update((everyone[remaining].tolist(), instants.tolist(), times.tolist(), counts.tolist()))
            ends = int(times.max() + lateness + window) // 1000 + 1
            state.setTimeoutTimestamp(max(ends, state.getCurrentWatermarkMs() + 1))
        elif state.exists:
            state.remove()
        yield pd.DataFrame({
            "offset_id": rows["offset_id"], "role": rows["role"], "transaction_id": rows["transaction_id"],
            "is_late": time < ingest - lateness, "txn_count_recent": found})

    return update


def bounded_roles(
    events: DataFrame,
    lateness_minutes: int = LATENESS_MINUTES,
    sender_window_minutes: int = D.SENDER_WINDOW_MINUTES,
    recipient_window_minutes: int = D.RECIPIENT_WINDOW_MINUTES,
) -> DataFrame:
    """A stream of valid events -> two counted rows for each, its sender's (role 0) and its recipient's (role 1).

    Events are taken in the order of (ingest_time, offset_id).  Files of the feed may come
    up to ``lateness_minutes`` of arrival time out of order.
    """
    prepare(events.sparkSession)
    for module in (sys.modules[__name__], online):
        cloudpickle.register_pickle_by_value(module)
    role = lambda prefix, side, key: F.struct(F.concat(F.lit(prefix), F.col(key)).alias("entity"), F.lit(side).alias("role"))
    roles = events.withWatermark("ingest_time", f"{int(lateness_minutes)} minutes").select(
        "ingest_time", "offset_id", "transaction_id", F.unix_micros("ingest_time").alias("ingest_us"), F.unix_micros("timestamp").alias("ts_us"),
        F.explode(F.array(role("s:", 0, "account_id"), role("r:", 1, "recipient_id"))).alias("e"),
    ).select("ingest_time", "offset_id", "transaction_id", "ingest_us", "ts_us", "e.entity", "e.role")
    minute = D.MICROS_PER_MINUTE
    update = _count_arrivals({0: sender_window_minutes * minute, 1: recipient_window_minutes * minute}, lateness_minutes * minute)
    buckets = roles.withColumn("bucket", bucket_of("entity")).groupBy("role", "bucket")
    return buckets.applyInPandasWithState(update, _COUNTED, _STATE, "append", "EventTimeTimeout")


def pair_counts(roles: DataFrame) -> DataFrame:
    """One row per event from its two counted rows."""
    count = lambda side: F.max(F.when(F.col("role") == side, F.col("txn_count_recent")))
    return roles.groupBy("offset_id").agg(
        F.first("transaction_id").alias("transaction_id"), F.first("is_late").alias("is_late"),
        count(0).alias("sender_txn_count_recent"), count(1).alias("recipient_txn_count_recent"))
