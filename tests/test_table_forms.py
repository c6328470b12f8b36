"""Jobs give the same results for a table in one file and in a folder of part files, in any time zone, and after a change."""

import json
import os
import shutil
import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from ledgerguard.plans import events, streams, training
from ledgerguard.sources.events import FEED_SCHEMA, decode_columns, encode_events, is_plain, valid_events, with_decoded


def rows(df):
    return sorted(map(str, df.collect()))


def test_feed_and_log_in_part_files(spark, tiny):
    folder = tempfile.mkdtemp(prefix="parts-")
    for name in ("payment_events", "score_log"):
        spark.read.parquet(f"{tiny}/{name}.parquet").repartition(5).write.parquet(f"{folder}/{name}.parquet")
    for job in (events.validate_events_job, events.read_event_stream_job, streams.stream_flags_job, streams.stream_velocity_job,
                streams.stream_sequence_job, streams.stream_monitoring_job):
        one = rows(job(spark, tiny))
        assert one and rows(job(spark, folder)) == one, job.__name__


def test_text_around_an_object_is_broken(spark):
    # Made-up messages.
    whole = '{"transaction_id":"1","account_id":"a","recipient_id":"b","amount":1.5,"timestamp":"2024-01-01T00:00:00","transaction_type":"DEBIT"}'
    broken = [whole + " x", whole + whole, whole + "," + whole, whole.replace('"', "'"), "[" + whole + "]", json.dumps(whole), "3", "", whole + "] x", None]
    found = with_decoded(spark.createDataFrame([(i, p) for i, p in enumerate([whole, f" {whole}\n", *broken])], "i int, payload string"))
    assert [r.reason for r in found.orderBy("i").collect()] == [None, None] + ["malformed_json"] * len(broken)


def test_features_follow_the_ledger(spark, tiny):
    folder = tempfile.mkdtemp(prefix="ledger-")
    path = f"{folder}/payments.parquet"
    shutil.copyfile(f"{tiny}/payments.parquet", path)
    before = training.written_features(spark, folder).count()
    spark.read.parquet(f"{tiny}/payments.parquet").orderBy("row_id").limit(100).toPandas().to_parquet(path)
    assert before > 100 and training.written_features(spark, folder).count() == 100


def test_split_does_not_move_with_the_time_zone(tiny):
    code = (
        "import sys; from pyspark.sql import SparkSession; from ledgerguard.plans.transactions import time_split_job\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "print('ROWS', time_split_job(s, sys.argv[1]).where(\"split = 'train'\").count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    found = {zone: subprocess.run([sys.executable, "-c", code, tiny], env=os.environ | {"TZ": zone, "PYTHONPATH": root}, capture_output=True, text=True).stdout.split("ROWS")[-1] for zone in ("UTC", "America/New_York")}
    assert found["UTC"].strip() and found["UTC"] == found["America/New_York"]


def test_messages_are_parsed_once(spark):
    """The plan that keeps valid events holds one parse for each target type."""
    feed = spark.createDataFrame([(1, 0, None, None, "{}")], FEED_SCHEMA)
    plan = valid_events(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == len(decode_columns(F.col("payload")))


def test_plain_messages_decode_like_any_other(spark):
    """Messages as the ledger publishes them need one parse only, and mean the same as in any other spelling."""
    # Made-up transactions.
    sent = spark.createDataFrame(
        [(1, "C1", "M1", 0.1, "PAYMENT"), (2, "é", "", 12345678.9, "NaN"), (3, "5", "true", -0.0, "[]"), (4, " ", "{}", 1e-7, "CASH_OUT")],
        "transaction_id long, account_id string, recipient_id string, amount double, transaction_type string",
    ).withColumn("timestamp", F.timestamp_seconds(F.lit(1704067200) + F.col("transaction_id")))
    plain = encode_events(sent)
    assert plain.where(is_plain(F.col("payload"))).count() == 4
    other = plain.withColumn("payload", F.concat(F.lit(" "), "payload"))
    assert other.where(is_plain(F.col("payload"))).count() == 0
    assert rows(with_decoded(plain).drop("payload")) == rows(with_decoded(other).drop("payload"))
    assert with_decoded(plain).where("is_valid").count() == 4
