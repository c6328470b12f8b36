"""The raw ledger extract and the canonical transactions table.

The ledger is a PaySim-style extract: one line per transaction with the hour
``step``, type, amount, sender and receiver names and balances, and the fraud
label.  Every other job reads the seven-column transactions table built here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerguard import defaults as D

# The eleven ledger columns, in file order.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

TRANSACTION_COLUMNS = (
    "transaction_id",
    "account_id",
    "recipient_id",
    "timestamp",
    "amount",
    "transaction_type",
    "is_fraud",
)

LINES_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",  # names may hold line breaks
    "columnPruning": "false",  # else only the names of the columns in use are checked
    "mode": "FAILFAST",
    "nanValue": "NaN",
    "nullValue": "",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_ledger_csv(payments: DataFrame, path: str) -> None:
    """Write ledger lines in ``row_id`` order as CSV files with headers, whose names follow that order.

    A file is read by one task, as quoted names may hold line breaks, so its lines are bounded.
    """
    cols = [f.name for f in LEDGER_SCHEMA.fields]
    (
        payments.orderBy("row_id")
        .select(*cols)
        .write.options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", LINES_PER_FILE)
        .csv(path)
    )


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ledger CSV with its declared schema; a mismatching header fails the read.

    Adds ``line_no``, the 0-based position of each data line across the files
    in name order: rows are numbered inside each file by their order in it,
    and files are offset by the line counts of the files before them (a table
    with one row per file, joined back by Spark's size-checked join choice).
    """
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .schema(LEDGER_SCHEMA)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = raw.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    order = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    numbered = raw.join(splits, ["_file", "_start"])
    return numbered.withColumn("line_no", F.col("_offset") + F.col("_mono") - F.col("_first")).drop(
        "_file", "_start", "_mono", "_n", "_first", "_offset"
    )


def canonical_transactions(payments: DataFrame, epoch_seconds: int = D.EPOCH_SECONDS) -> DataFrame:
    """Ledger lines -> ``transaction_id, account_id, recipient_id, timestamp, amount, transaction_type, is_fraud``.

    Values are copied unchanged (nulls, NaN, case and spaces included); the
    time is the epoch plus ``step`` hours and the label is ``isFraud = 1``.
    Repeated lines stay separate transactions.
    """
    ts = F.timestamp_seconds(F.lit(int(epoch_seconds)) + F.col("step").cast("long") * F.lit(3600))
    return payments.select(
        F.col("row_id").cast("long").alias("transaction_id"),
        F.col("nameOrig").alias("account_id"),
        F.col("nameDest").alias("recipient_id"),
        ts.alias("timestamp"),
        F.col("amount").cast("double").alias("amount"),
        F.col("type").alias("transaction_type"),
        (F.col("isFraud") == F.lit(1)).alias("is_fraud"),
    )


def write_transactions(transactions: DataFrame, path: str) -> None:
    """Store the transactions table as Parquet, partitioned by event date."""
    (
        transactions.withColumn("event_date", F.to_date("timestamp"))
        .write.mode("overwrite")
        .partitionBy("event_date")
        .parquet(path)
    )
