"""Score distribution and latency quantiles of the scorer over sliding windows, kept up to date by a stream.

The state holds one row per minute: counts below each score bound and a
quantile sketch of the latencies.  A logged row so changes one state row, not
one for each window over it, and windows are merged from their minutes when
they are read.  Nothing expires, so no row is lost however late it comes; the
state grows with the minutes covered, not with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.operators.monitoring import SCORE_BUCKET_BOUNDS

SKETCH_SIZE = 2000
"""Sketches are exact up to about this many values; above, ranks are off by about 0.25% of them."""
LATENCY_QUANTILES = {"latency_p50": 0.5, "latency_p95": 0.95, "latency_p99": 0.99}


def minute_summaries(log: DataFrame) -> DataFrame:
    """Per minute of scoring: rows, rows at or below each score bound, and a sketch of the latencies that are numbers."""
    at_most = [F.count_if(F.col("fraud_probability") <= F.lit(b)) for b in SCORE_BUCKET_BOUNDS[:-1]]
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    return log.groupBy(F.date_trunc("minute", "scored_at").alias("minute")).agg(
        F.array(*at_most, F.count("*")).alias("score_counts"),
        F.count(latency).alias("latencies"),
        F.kll_sketch_agg_double(latency, SKETCH_SIZE).alias("sketch"),
    )


def run_dashboard(log_stream: DataFrame, base: str) -> str:
    """Bring the minute summaries up to date with the log; returns their folder.

    Each micro-batch writes only the minutes it changed, in a folder of its own that a replay writes again.
    """
    path = f"{base}/minutes"

    def write_changed(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    stream = minute_summaries(log_stream).writeStream.outputMode("update").option("checkpointLocation", f"{base}/checkpoint")
    stream.foreachBatch(write_changed).trigger(availableNow=True).start().awaitTermination()
    return path


def sliding_windows(minutes: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Merge the newest summary of each minute into windows that start on every minute."""
    newest = minutes.groupBy("minute").agg(F.max_by(F.struct("score_counts", "latencies", "sketch"), "batch").alias("m")).select("minute", "m.*")
    first = F.col("minute") - F.expr(f"INTERVAL {int(window_minutes) - 1} MINUTES")
    starts = F.explode(F.sequence(first, F.col("minute"), F.expr("INTERVAL 1 MINUTE")))
    windows = newest.select(starts.alias("window_start"), "score_counts", "latencies", "sketch").groupBy("window_start").agg(
        F.array(*[F.sum(F.col("score_counts")[i]) for i in range(len(SCORE_BUCKET_BOUNDS))]).alias("score_counts"),
        F.sum("latencies").alias("n"),
        F.kll_merge_agg_double(F.when(F.col("latencies") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"),
    )
    return windows.select(
        "window_start", F.element_at("score_counts", -1).alias("scorings"), "score_counts",
        *[F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q))).alias(name) for name, q in LATENCY_QUANTILES.items()])
