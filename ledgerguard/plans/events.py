"""Jobs over the event feed: encode, publish, read as a stream, validate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.plans.transactions import load_transactions
from ledgerguard.session import cut_lineage, prepare, run_dir
from ledgerguard.sources import events as E

READ_COLUMNS = (
    "offset_id", "ingest_time", "transaction_id", "account_id", "recipient_id", "amount", "event_time", "transaction_type",
)


def encode_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.encode_events(load_transactions(spark, tables_dir))


def publish_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a feed folder with every transaction and report what the folder holds."""
    path = run_dir(spark, "event_feed")
    E.publish_events(load_transactions(spark, tables_dir), path)
    back = E.read_published(spark, path)
    return back.agg(
        F.count(F.lit(1)).alias("events_written"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def validate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per message; rejected messages are written to a quarantine table with their reason."""
    prepare(spark)
    decoded = cut_lineage(
        E.with_decoded(E.read_feed(spark, tables_dir)).select(
            "offset_id", "ingest_time", "message_key", "payload", "is_valid", "reason"
        ),
        spark,
        "decoded_feed",
    )
    quarantine = run_dir(spark, "quarantine")
    decoded.filter(~F.col("is_valid")).drop("is_valid").write.parquet(quarantine)
    return decoded.select("offset_id", "is_valid", "reason")


def decode_stream(feed: DataFrame) -> DataFrame:
    """Typed fields of every message of a (streaming) feed."""
    return E.with_decoded(feed).select(*READ_COLUMNS)


def read_event_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the feed as a stream from its earliest entry into a checkpointed Parquet sink.

    The file sink and the checkpoint together make the copy exactly-once: a
    restarted query resumes after the last committed batch.
    """
    prepare(spark)
    base = run_dir(spark, "event_stream")
    stream = decode_stream(E.read_feed(spark, tables_dir, stream=True))
    q = (
        stream.writeStream.format("parquet")
        .option("path", f"{base}/events")
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{base}/events").select(*READ_COLUMNS)
