"""Stored and published tables: retried audit batches, ledger headers, encoded events.  All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from ledgerguard.sources.artifacts import append_audit_batch, read_audit
from ledgerguard.sources.events import encode_events, publish_events, read_published
from ledgerguard.sources.ledger import LEDGER_SCHEMA, read_ledger_csv, write_ledger_csv


def test_batch_replayed_on_the_next_day_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "audit")
    for day in (3, 4):
        records = spark.range(5).select(
            "id", F.lit(dt.datetime(2024, 5, day)).alias("scored_at"), F.lit(dt.datetime(2024, 5, 2)).alias("ingest_time"))
        append_audit_batch(records, path, "000000000007", event_time="ingest_time")
    assert read_audit(spark, path).count() == 5


@pytest.mark.parametrize("change", ["renamed", "extra", "none"])
def test_ledger_header_is_checked_in_columns_that_are_not_read(spark, tmp_path, change):
    names = [f.name for f in LEDGER_SCHEMA.fields]
    line = "1,PAYMENT,2.5,C1,3.0,0.5,M1,0.0,0.0,0,0"
    if change == "renamed":
        names[-1] = "flag"
    if change == "extra":
        names, line = [*names, "more"], line + ",1"
    (tmp_path / "ledger.csv").write_text(",".join(names) + "\n" + line + "\n")
    amounts = read_ledger_csv(spark, str(tmp_path / "ledger.csv")).select("amount", "line_no")
    if change == "none":
        assert [tuple(r) for r in amounts.collect()] == [(2.5, 0)]
    else:
        with pytest.raises(Exception, match="header"):
            amounts.collect()


def test_ledger_is_written_in_ranges_that_keep_its_order(spark, tmp_path):
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields if f.name != "step"]
    lines = spark.range(5000).select((4999 - F.col("id")).alias("row_id"), (4999 - F.col("id")).cast("int").alias("step"), *columns)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_ledger_csv(lines, str(tmp_path / "ledger"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(list((tmp_path / "ledger").glob("part-*.csv"))) > 1
    back = read_ledger_csv(spark, str(tmp_path / "ledger"))
    assert back.count() == 5000 and back.where("line_no <> step").count() == 0


def test_names_with_line_breaks_and_quotes_survive_the_ledger_file(spark, tmp_path):
    names = ["C1\nC2", 'C"3"', "C4\r\nC5", " C,6 ", None]
    columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields if f.name != "nameOrig"]
    lines = spark.createDataFrame(list(enumerate(names)), "row_id long, nameOrig string").select("*", *columns)
    write_ledger_csv(lines, str(tmp_path / "ledger"))
    back = read_ledger_csv(spark, str(tmp_path / "ledger")).orderBy("line_no").collect()
    assert [r.nameOrig for r in back] == names and [r.line_no for r in back] == list(range(5))


def transactions(spark):
    at = dt.datetime(2024, 2, 29, 23, 0, 0, 250_000)
    rows = [(7, "C \"7\"", "M1", at, 12.5, "PAYMENT"), (8, None, "M2", at, float("nan"), "TRANSFER"), (6, "C6", "M1", at, None, "CASH_OUT")]
    return spark.createDataFrame(rows, "transaction_id long, account_id string, recipient_id string, timestamp timestamp, amount double, transaction_type string")


def test_events_are_json_objects_of_six_fields(spark):
    events = {r["transaction_id"]: json.loads(r["payload"]) for r in encode_events(transactions(spark)).collect()}
    assert events[7] == {"transaction_id": "7", "account_id": "C \"7\"", "recipient_id": "M1", "amount": 12.5,
                         "timestamp": "2024-02-29T23:00:00.250000", "transaction_type": "PAYMENT"}
    assert events[8]["account_id"] is None and events[8]["amount"] != events[8]["amount"]
    assert events[6]["amount"] is None


def test_published_events_carry_their_sender_as_key(spark, tmp_path):
    publish_events(transactions(spark), str(tmp_path / "feed"))
    back = read_published(spark, str(tmp_path / "feed")).collect()
    assert [(r["transaction_id"], r["key"]) for r in back] == [(6, "C6"), (7, "C \"7\""), (8, None)]
