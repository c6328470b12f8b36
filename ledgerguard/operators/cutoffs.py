"""What different ways of choosing the block cutoff would have cost.

``cost`` blocks where a false alarm is cheaper than the expected loss, so its
cutoff falls with the amount.  ``half`` blocks from a probability of one half.
``best_f1`` blocks from the score that gives the greatest F1 on the judged rows
themselves, the best that any fixed cutoff chosen by F1 could have done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import block_threshold
from ledgerguard.operators.labels import attach_labels, labels_as_of
from ledgerguard.operators.metrics import score_groups
from ledgerguard.operators.ordering import running_totals
from ledgerguard.session import cut_lineage


def best_f1_cutoffs(judged: DataFrame, group: str = "model_version", score: str = "fraud_probability", label: str = "fraud") -> DataFrame:
    """Per group, the score from which blocking gives the greatest F1; of equal ones the greatest.

    With all rows at or above a score blocked, F1 = 2 * caught / (blocked + frauds).
    """
    groups = score_groups(judged.where(F.col(score).isNotNull()), score, label, [group])
    frauds = judged.groupBy(group).agg(F.count_if(label).alias("_frauds"))
    points = running_totals(groups, "score", ["pos", "neg"], group_cols=[group]).join(frauds, group)
    f1 = 2 * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg") + F.col("_frauds"))
    return points.groupBy(group).agg(F.max(F.struct(f1.alias("f1"), "score")).alias("_best")).select(
        group, F.col("_best.score").alias("best_f1"))


def cutoff_policies(scores: DataFrame, feed: DataFrame, false_positive_cost: float = D.FALSE_POSITIVE_COST) -> DataFrame:
    """One row per model version and policy: its cutoff, blocked and caught rows, and what it would have cost.

    Rows with a NaN score or amount are left out, rescorings count each, and
    unlabelled transactions are genuine.  The cost is the amount of the frauds
    let through plus a fixed cost per genuine row blocked.
    """
    known = scores.where(~F.isnan("fraud_probability") & ~F.isnan("amount"))
    labelled = attach_labels(known.select("transaction_id", "model_version", "fraud_probability", "amount"), labels_as_of(feed), "left")
    judged = cut_lineage(
        labelled.select("model_version", "fraud_probability", "amount", F.coalesce("is_fraud", F.lit(False)).alias("fraud")),
        scores.sparkSession, "judged_scores")
    policy = lambda name, fixed, cutoff: F.struct(F.lit(name).alias("policy"), fixed.cast("double").alias("cutoff"), cutoff.alias("_from"))
    half, best = F.lit(0.5), F.col("best_f1")
    policies = F.array(policy("cost", F.lit(None), block_threshold("amount", false_positive_cost)), policy("half", half, half), policy("best_f1", best, best))
    rows = judged.join(best_f1_cutoffs(judged), "model_version", "left").select("*", F.inline(policies))
    blocked = F.coalesce(F.col("fraud_probability") >= F.col("_from"), F.lit(False))
    missed = F.sum(F.when(F.col("fraud") & ~blocked, F.col("amount")).otherwise(0.0))
    return rows.groupBy("model_version", "policy").agg(
        F.first("cutoff").alias("cutoff"),
        F.count_if(blocked).alias("blocked"),
        F.count_if(blocked & F.col("fraud")).alias("caught"),
        missed.alias("missed_fraud_amount"),
    ).withColumn("total_cost", F.col("missed_fraud_amount") + F.lit(float(false_positive_cost)) * (F.col("blocked") - F.col("caught")))
