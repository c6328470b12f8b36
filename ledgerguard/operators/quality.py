"""Checks of the raw ledger before anything is trained on it.

A line can fail several checks.  A repeated line is one whose columns, the line
number aside, all equal those of an earlier line; null equals null and NaN
equals NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.sources.ledger import LEDGER_SCHEMA

# Every transaction type of the ledger format.
TRANSACTION_TYPES = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
CHECKS = ("missing_amount", "negative_amount", "missing_recipient", "unknown_type", "repeated_line")


def first_copies(lines: DataFrame, id_col: str = "row_id") -> DataFrame:
    """The contents that several lines share, one row each, with the smallest line number as ``_first``."""
    contents = [f.name for f in LEDGER_SCHEMA.fields]
    copies = lines.groupBy(*contents).agg(F.min(id_col).alias("_first"), F.count("*").alias("_lines"))
    return copies.where("_lines > 1").drop("_lines")


def failed_checks(lines: DataFrame, id_col: str = "row_id") -> DataFrame:
    """The lines that fail at least one check, with the names of their failed checks as ``failed``.

    Copies are added up before the shuffle, and only contents that repeat are
    joined back to the lines, so a content with very many copies is one row on
    its side of the join and Spark can split the other side.
    """
    contents = [f.name for f in LEDGER_SCHEMA.fields]
    first = first_copies(lines, id_col).select("_first", *[F.col(c).alias(f"_{c}") for c in contents])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in contents]
    marked = lines.join(first, same, "left").select(*lines.columns, "_first")
    amount = F.col("amount")
    fails = {
        "missing_amount": amount.isNull() | F.isnan(amount),
        "negative_amount": amount < 0,
        "missing_recipient": F.col("nameDest").isNull(),
        "unknown_type": ~F.coalesce(F.col("type").isin(*TRANSACTION_TYPES), F.lit(False)),
        "repeated_line": F.col(id_col) > F.col("_first"),
    }
    names = F.array_compact(F.array(*[F.when(fails[name], F.lit(name)) for name in CHECKS]))
    return marked.withColumn("failed", names).where(F.size("failed") > 0).drop("_first")


def quality_report(quarantine: DataFrame, lines: int, id_col: str = "row_id") -> DataFrame:
    """One row per check: failing lines, their share of all ``lines``, the frauds among them and the first of them."""
    counts = quarantine.select(F.explode("failed").alias("check"), "isFraud", id_col).groupBy("check").agg(
        F.count("*").alias("rows"), F.count_if(F.col("isFraud") == 1).alias("frauds"), F.min(id_col).alias("first_row_id"))
    checks = quarantine.sparkSession.createDataFrame([(c,) for c in CHECKS], "check string")
    n = F.coalesce("rows", F.lit(0))
    return checks.join(counts, "check", "left").select(
        "check", n.alias("rows"), F.try_divide(n, F.lit(lines)).alias("share"), F.coalesce("frauds", F.lit(0)).alias("frauds"), "first_row_id")
