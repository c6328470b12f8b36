"""Streaming jobs over the event feed and the audit log.

Every job reads its source as a stream from the earliest entry, writes a
checkpointed sink and returns the sink as read back once the stream has
caught up (``availableNow``).  A restarted job resumes after the last
committed micro-batch, with its state, so nothing is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions import rules
from ledgerguard.operators.labels import attach_labels, labels_as_of
from ledgerguard.operators.monitoring import decision_rates
from ledgerguard.operators.online_store import online_store
from ledgerguard.operators.sequence import sequence_columns
from ledgerguard.operators.trace import trace_decisions
from ledgerguard.operators.velocity import recipient_velocity, sender_velocity
from ledgerguard.plans.features import add_flags, build_feature_table
from ledgerguard.plans.transactions import load_transactions
from ledgerguard.session import cut_lineage, prepare, read_table, run_dir, stream_path, table_path, table_state
from ledgerguard.sources import events as E
from ledgerguard.sources.artifacts import append_audit_batch
from ledgerguard.streaming.bounded import LATENESS_MINUTES, bounded_roles, pair_counts
from ledgerguard.streaming.dashboard import run_dashboard, sliding_windows
from ledgerguard.streaming.online import online_roles, pair_roles
from ledgerguard.streaming.parity import SLICE_EVENTS, feature_differences, ledger_feed, replay

CANDIDATE_COLUMNS = ("shadow_version", "shadow_fraud_probability", "sequence_fraud_probability")

_ONLINE: dict[tuple[str, str, str], str] = {}


def feed_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The delivered feed table read as a stream from its earliest file.

    File times need not follow arrival, so by default all files that are there
    form one micro-batch, whose events the online state takes by ``offset_id``.
    A feed table is stored in few files, so a micro-batch may be a single
    split; its messages are spread over the cores before the CPU-bound JSON
    decoding.  (A Kafka source has one split per topic partition already.)
    """
    prepare(spark)
    feed = E.read_feed(spark, tables_dir, stream=True, max_files=max_files)
    return feed.repartition(spark.sparkContext.defaultParallelism)


def valid_event_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Valid typed events of the feed, read as a stream from its earliest entry."""
    return E.valid_events(feed_stream(spark, tables_dir, max_files))


def run_to_sink(stream: DataFrame, base: str, fmt: str = "parquet") -> str:
    """Run a streaming DataFrame into a checkpointed file sink until it has caught up."""
    q = (
        stream.writeStream.format(fmt)
        .option("path", f"{base}/data")
        .option("checkpointLocation", f"{base}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return f"{base}/data"


def online_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online features of every valid event of the feed (run once per session and state of the feed)."""
    key = (spark.sparkContext.applicationId, tables_dir, table_state(spark, tables_dir, "payment_events"))
    path = _ONLINE.get(key)
    if path is None:
        path = run_to_sink(online_roles(valid_event_stream(spark, tables_dir)), run_dir(spark, "online_roles"))
        _ONLINE[key] = path
    return pair_roles(spark.read.parquet(path))


def stream_flags_job(spark: SparkSession, tables_dir: str, threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    """High-amount, transfer and cash-out flags of every valid event, computed on the stream."""
    flagged = valid_event_stream(spark, tables_dir).select(
        "offset_id",
        "transaction_id",
        rules.high_amount("amount", threshold).alias("is_high_amount"),
        rules.is_transfer("transaction_type").alias("is_transfer"),
        rules.is_cash_out("transaction_type").alias("is_cash_out"),
    )
    return spark.read.parquet(run_to_sink(flagged, run_dir(spark, "stream_flags")))


def stream_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return online_table(spark, tables_dir).select(
        "offset_id", "transaction_id", "sender_txn_count_recent", "recipient_txn_count_recent"
    )


def stream_velocity_bounded_job(spark: SparkSession, tables_dir: str, lateness_minutes: int = LATENESS_MINUTES) -> DataFrame:
    """Online counts whose history is forgotten after the window plus an allowed lateness, with late events flagged."""
    roles = bounded_roles(valid_event_stream(spark, tables_dir), lateness_minutes)
    return pair_counts(spark.read.parquet(run_to_sink(roles, run_dir(spark, "bounded_velocity"))))


def online_store_job(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 2, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Write what an online scorer that starts at ``as_of`` has to know of every account, and read it back.

    The scorer takes the table as the ``history`` of ``online_roles``.
    """
    store = cut_lineage(online_store(load_transactions(spark, tables_dir), as_of), spark, "online_store")
    return store.select("entity_id", "sender_txn_count_recent", "recipient_txn_count_recent", "recent_steps")


def training_snapshots(online: DataFrame, labels: DataFrame, as_of=None, longest_delay_days: int = D.LABEL_DELAY_MAX_DAYS) -> DataFrame:
    """The features each transaction had when it first arrived, with the label known at ``as_of``.

    ``online`` holds events with their online counts.  Repeated deliveries count for later events but
    add no rows.  Transactions younger than the longest label delay are left out: of those mostly
    frauds are known.  ``as_of`` defaults to the newest event time.
    """
    if as_of is None:
        as_of = online.agg(F.max("timestamp")).first()[0]
    first = F.min_by(F.struct("offset_id", "timestamp", "amount", "transaction_type", "sender_txn_count_recent", "recipient_txn_count_recent"), "offset_id")
    snapshots = online.groupBy("transaction_id").agg(first.alias("e")).select("transaction_id", "e.*")
    mature = F.lit(as_of).cast("timestamp") - F.expr(f"INTERVAL {int(longest_delay_days)} DAYS")
    labelled = attach_labels(snapshots.where(F.col("timestamp") <= mature), labels_as_of(labels, as_of), "left")
    return labelled.select(
        "transaction_id", "offset_id", F.col("timestamp").alias("event_time"), "amount", rules.high_amount("amount").alias("is_high_amount"),
        "sender_txn_count_recent", "recipient_txn_count_recent", rules.is_transfer("transaction_type").alias("is_transfer"),
        rules.is_cash_out("transaction_type").alias("is_cash_out"), F.coalesce("is_fraud", F.lit(False)).alias("is_fraud"),
        F.col("is_fraud").isNotNull().alias("confirmed"))


def training_snapshots_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return training_snapshots(online_table(spark, tables_dir), read_table(spark, tables_dir, "label_feed"), as_of)


def decision_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged decision with the message, feature values and model behind it, and what does not add up."""
    log, runs = read_table(spark, tables_dir, "score_log"), read_table(spark, tables_dir, "model_runs")
    return trace_decisions(log, online_table(spark, tables_dir), runs)


def stream_sequence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return online_table(spark, tables_dir).select("offset_id", *sequence_columns())


def parity_audit(online: DataFrame, valid: DataFrame) -> DataFrame:
    """Events whose online counts differ from batch counts over the same valid events.

    Batch counts treat each valid event as one transaction and count by event
    time, whatever the arrival order.
    """
    base = valid.select("offset_id", "account_id", "recipient_id", "timestamp")
    batch = recipient_velocity(sender_velocity(base)).select(
        "offset_id",
        F.col("sender_txn_count_recent").alias("batch_sender"),
        F.col("recipient_txn_count_recent").alias("batch_recipient"),
    )
    joined = online.select(
        "offset_id",
        "transaction_id",
        F.col("sender_txn_count_recent").alias("online_sender"),
        F.col("recipient_txn_count_recent").alias("online_recipient"),
    ).join(batch, "offset_id")
    differs = (F.col("online_sender") != F.col("batch_sender")) | (F.col("online_recipient") != F.col("batch_recipient"))
    return joined.filter(differs).select(
        "offset_id", "transaction_id", "online_sender", "batch_sender", "online_recipient", "batch_recipient"
    )


def parity_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare online counts with batch counts; the decoded valid events are written once and reread."""
    prepare(spark)
    valid = cut_lineage(E.valid_events(E.read_feed(spark, tables_dir)), spark, "valid_events")
    return parity_audit(online_table(spark, tables_dir), valid)


def ledger_parity(transactions: DataFrame, slice_events: int = SLICE_EVENTS) -> DataFrame:
    """The transactions whose features differ between the online scorer and the batch feature table.

    The whole ledger is published as an event feed and read back as a stream.
    """
    spark = transactions.sparkSession
    feed, roles = replay(ledger_feed(transactions), run_dir(spark, "ledger_parity"), slice_events)
    number = F.col("transaction_id").cast("long")
    online = add_flags(pair_roles(spark.read.parquet(roles))).withColumn("transaction_id", number)
    messages = E.with_decoded(spark.read.schema(E.FEED_SCHEMA).parquet(feed)).withColumn("transaction_id", number)
    return feature_differences(build_feature_table(transactions), online, messages.where("NOT is_valid"))


def ledger_parity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return ledger_parity(load_transactions(spark, tables_dir))


def log_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """The audit log read as a stream from its earliest file."""
    prepare(spark)
    reader = spark.readStream.schema(spark.read.parquet(table_path(tables_dir, "score_log")).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(tables_dir, "score_log"))


def live_dashboard_job(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    """Scorings, score distribution and latency quantiles over five-minute windows that start on every minute."""
    minutes = run_dashboard(log_stream(spark, tables_dir, max_files), run_dir(spark, "live_dashboard"))
    return sliding_windows(spark.read.parquet(minutes))


def stream_monitoring(log: DataFrame, window_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Sliding decision counts and rates per second of a (streaming) audit log."""
    return decision_rates(log, window_minutes, slide_minutes)


def stream_monitoring_job(spark: SparkSession, tables_dir: str, lateness_minutes: int | None = None) -> DataFrame:
    """Five-minute sliding decision rates, from the audit log read as a stream.

    With no lateness bound the query runs in complete mode, so no row is ever
    dropped as late; the state holds one row per (window, decision), which
    grows with the time span, not with the log.  Each micro-batch rewrites the
    small result table.  With ``lateness_minutes`` the query uses a watermark
    and appends finished windows only, dropping rows later than the bound.
    """
    log = log_stream(spark, tables_dir)
    base = run_dir(spark, "stream_monitoring")
    if lateness_minutes is not None:
        rates = stream_monitoring(log.withWatermark("scored_at", f"{int(lateness_minutes)} minutes"))
        return spark.read.parquet(run_to_sink(rates, base))
    result = f"{base}/data"

    def rewrite(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    q = (
        stream_monitoring(log).writeStream.outputMode("complete")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(rewrite)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(result)


def score_online_batch(
    batch: DataFrame, scorer, false_positive_cost: float = D.FALSE_POSITIVE_COST, also_keep: Sequence[str] = ()
) -> DataFrame:
    """Score one micro-batch of online features: score, cutoff, decision and explanations."""
    from ledgerguard.plans.training import score_features

    keep = ("offset_id", "transaction_id", "amount", "timestamp", "ingest_time", "transaction_type",
            "sender_txn_count_recent", "recipient_txn_count_recent", "is_high_amount", "is_transfer", "is_cash_out", *also_keep)
    flagged = batch.withColumn("is_high_amount", rules.high_amount("amount")).withColumn(
        "is_transfer", rules.is_transfer("transaction_type")
    ).withColumn("is_cash_out", rules.is_cash_out("transaction_type"))
    return score_features(flagged, scorer, false_positive_cost=false_positive_cost, keep=keep)


def run_stream_scoring(feed: DataFrame, scorer, base: str, candidates: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Run the online scorer over a feed stream until it has caught up; returns the audit-log folder.

    One query quarantines invalid messages with their reason.  The other
    computes online features in the state store and, per micro-batch, scores
    with the given model, decides, explains and appends the records to the
    audit log; the batch id is a partition of the log, so a replayed batch
    replaces its own rows instead of adding them twice.  Rerunning with the
    same ``base`` resumes both queries from their checkpoints.
    """
    quarantine = E.with_decoded(feed).filter(~F.col("is_valid")).select(
        "offset_id", "ingest_time", "message_key", "payload", "reason"
    )
    run_to_sink(quarantine, f"{base}/quarantine")
    audit = f"{base}/audit_log"

    def score_and_log(batch: DataFrame, batch_id: int) -> None:
        scored = score_online_batch(pair_roles(batch), scorer, also_keep=sequence_columns() if candidates else ())
        if candidates:
            scored = candidates(scored)
        records = scored.select(
            *(CANDIDATE_COLUMNS if candidates else ()),
            "offset_id", "transaction_id", "model_version", "fraud_probability", "decision", "threshold_used",
            "top_contributing_features",
            ((F.unix_micros(F.current_timestamp()) - F.unix_micros("ingest_time")) / F.lit(1000.0)).alias("latency_ms"),
            F.current_timestamp().alias("scored_at"),
            "amount", "transaction_type", "sender_txn_count_recent", "recipient_txn_count_recent",
            "is_high_amount", "is_transfer", "is_cash_out", "ingest_time",
        )
        append_audit_batch(records, audit, f"{batch_id:012d}", event_time="ingest_time")

    q = (
        online_roles(E.valid_events(feed)).writeStream.outputMode("append")
        .option("checkpointLocation", f"{base}/checkpoint")
        .foreachBatch(score_and_log)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return audit


def stream_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole online scorer over the feed table, with the ledger's production model."""
    from ledgerguard.plans.training import production_scorer

    prepare(spark)
    scorer = production_scorer(spark, tables_dir)
    audit = run_stream_scoring(feed_stream(spark, tables_dir), scorer, run_dir(spark, "stream_scoring"))
    back = spark.read.parquet(audit)
    return back.select(
        "offset_id", "transaction_id", "sender_txn_count_recent", "recipient_txn_count_recent",
        "fraud_probability", "threshold_used", "decision", "model_version",
    )

