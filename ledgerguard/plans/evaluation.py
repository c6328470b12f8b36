"""Jobs that evaluate scorers on the ledger.

The stand-in score is deterministic, so these reports double as exact checks
of the metric code; real models are evaluated by the same operators in the
training jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import rules_score
from ledgerguard.operators import metrics as M
from ledgerguard.operators.split import split_cut, with_split
from ledgerguard.plans.transactions import load_transactions


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_transactions(spark, tables_dir)
    return t.select(M.fixed_score().alias("score"), F.col("is_fraud").alias("label"))


def pr_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.pr_curve(_scored(spark, tables_dir))


def precision_at_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.precision_at_recall(_scored(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_metrics(_scored(spark, tables_dir)).select("roc_auc")


def average_precision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.ranking_metrics(_scored(spark, tables_dir)).select("pr_auc")


def evaluation_report_job(spark: SparkSession, tables_dir: str, test_fraction: float = D.TEST_FRACTION) -> DataFrame:
    """Both fixed scorers (stand-in and rules) on the test split of the time split."""
    t = load_transactions(spark, tables_dir)
    cut, _ = split_cut(t.select("timestamp"), test_fraction)
    test = with_split(t, cut).filter(F.col("split") == "test")
    scored = test.select(
        M.fixed_score().alias("fixed"), rules_score().alias("rules"), "is_fraud"
    )
    return M.evaluation_report(scored, {"fixed": "fixed", "rules": "rules"})
