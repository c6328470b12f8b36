"""Trace each logged decision back to the message it scored and the model that scored it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTS = ("sender_txn_count_recent", "recipient_txn_count_recent")


def trace_decisions(log: DataFrame, events: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Each log row with its source event, the feature values of that moment and the checks that fail.

    The source is the newest delivery of the transaction that had arrived when it was scored.
    ``events`` holds valid events with their online counts.  ``faults`` names, in order: ``amount``
    (the source has another amount than the log), ``event`` (no source) and ``model`` (no such version
    was trained by then).  Both sides go through one sort per transaction, so repeated deliveries and
    repeated scorings do not multiply.
    """
    source = F.struct("offset_id", *COUNTS, "amount").alias("source")
    logged = F.struct("scored_at", "model_version", "amount").alias("logged")
    delivered = events.select("transaction_id", F.col("ingest_time").alias("at"), "offset_id", source)
    scored = log.select("transaction_id", F.col("scored_at").alias("at"), logged)
    both = delivered.unionByName(scored, allowMissingColumns=True)
    # Of equal times, deliveries come before scorings.
    upto = Window.partitionBy("transaction_id").orderBy("at", F.col("logged").isNotNull(), "offset_id")
    upto = upto.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = both.withColumn("source", F.last("source", ignorenulls=True).over(upto)).where("logged is not null")
    rows = rows.select("transaction_id", "logged.scored_at", "logged.model_version", F.col("logged.amount").alias("amount"), "source")
    trained = model_runs.groupBy("model_version").agg(F.min("trained_at").alias("trained_at"))
    rows = rows.join(trained, "model_version", "left")
    sent, kept = (F.nanvl(a, F.lit(0.0)) for a in (F.abs("source.amount"), F.col("amount")))
    faults = {
        "amount": (sent != kept) & (F.abs(sent - kept) > 1e-9 * F.least(sent, kept)),
        "event": F.col("source").isNull(),
        "model": F.col("trained_at").isNull() | (F.col("trained_at") > F.col("scored_at")),
    }
    return rows.select(
        "transaction_id", "scored_at", "model_version", "source.offset_id", *[f"source.{c}" for c in COUNTS],
        F.array_compact(F.array(*[F.when(failed, name) for name, failed in faults.items()])).alias("faults"))
