"""Ranking quality of a fraud scorer: PR curve, ROC-AUC, average precision.

Rows are first grouped by score (ties matter: the rules scorer has only two
values), then running positive and negative counts by falling score are taken
with bucketed windows, so no step orders the whole table in one task.  With
tp and fp the running counts including a score group, and P and N the totals:

* precision = tp / (tp + fp), recall = tp / P, plus an end point (1, 0);
* roc_auc = sum(neg * (tp - pos / 2)) / (P * N), ties counted as one half;
* pr_auc (average precision) = sum(pos / P * precision), with no interpolation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard.operators.ordering import running_totals
from ledgerguard.session import cut_lineage

RECALL_TARGETS = (0.5, 0.8)


def fixed_score(id_col="transaction_id", amount="amount", tx_type="transaction_type") -> Column:
    """A deterministic stand-in score for checking the metric and decision code.

    (1 + id mod 7 + b) / 100000 with b = 400 for high transfers and cash-outs,
    10 for other transfers and cash-outs, and 0 otherwise.
    """
    from ledgerguard.functions.rules import high_amount, is_cash_out, is_transfer

    risky = is_transfer(tx_type) | is_cash_out(tx_type)
    b = F.when(risky & high_amount(amount), F.lit(400)).when(risky, F.lit(10)).otherwise(F.lit(0))
    return (F.lit(1) + F.pmod(F.col(id_col), F.lit(7)) + b).cast("double") / F.lit(100000.0)


def score_groups(df: DataFrame, score: str = "score", label: str = "label", group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (of each group) with its positive and negative row counts."""
    y = F.col(label).cast("boolean")
    return df.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count(F.when(y, 1)).alias("pos"), F.count(F.when(~y, 1)).alias("neg")
    )


def _curve_points(groups: DataFrame) -> tuple[DataFrame, int, int]:
    groups = cut_lineage(groups, groups.sparkSession, "score_groups")
    totals = groups.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p, n = int(totals["P"] or 0), int(totals["N"] or 0)
    cum = running_totals(groups.filter(F.col("score").isNotNull()), "score", ["pos", "neg"], descending=True)
    points = cum.select(
        "score",
        "pos",
        "neg",
        F.col("cum_pos").cast("long").alias("tp"),
        F.col("cum_neg").cast("long").alias("fp"),
    )
    return points, p, n


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall at each distinct score, plus the end point (precision 1, recall 0)."""
    points, p, _ = _curve_points(score_groups(df, score, label))
    recall = F.col("tp") / F.lit(p) if p > 0 else F.lit(None).cast("double")
    curve = points.select(
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        recall.cast("double").alias("recall"),
    )
    spark = df.sparkSession
    end = spark.createDataFrame(
        [(None, 0, 0, 1.0, 0.0)], "threshold double, tp long, fp long, precision double, recall double"
    )
    return curve.unionByName(end)


def ranking_metrics(df: DataFrame, score: str = "score", label: str = "label", targets: Sequence[float] = RECALL_TARGETS) -> DataFrame:
    """One row: rows, roc_auc, pr_auc and precision_at_recall_<pct> for each target."""
    groups = score_groups(df, score, label)
    points, p, n = _curve_points(groups)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.lit(p) if p > 0 else F.lit(None).cast("double")
    aggs = [
        F.sum(F.col("pos") + F.col("neg")).alias("rows"),
        (F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)) / F.lit(float(p) * float(n))).alias("roc_auc")
        if p > 0 and n > 0
        else F.lit(None).cast("double").alias("roc_auc"),
        (F.sum(F.col("pos") / F.lit(float(p)) * precision)).alias("pr_auc")
        if p > 0
        else F.lit(None).cast("double").alias("pr_auc"),
    ]
    for t in targets:
        end = F.lit(1.0) if 0.0 >= t else F.lit(None).cast("double")
        best = F.max(F.when(recall >= F.lit(float(t)), precision))
        aggs.append(F.coalesce(F.greatest(best, end), best, end, F.lit(0.0)).alias(f"precision_at_recall_{int(round(t * 100))}"))
    out = points.agg(*aggs)
    return out.withColumn("rows", F.coalesce(F.col("rows"), F.lit(0)).cast("long"))


def precision_at_recall(df: DataFrame, score: str = "score", label: str = "label", targets: Sequence[float] = RECALL_TARGETS) -> DataFrame:
    """One row per target recall: the best precision among curve points reaching it (0 if none)."""
    m = ranking_metrics(df, score, label, targets)
    cols = [f"precision_at_recall_{int(round(t * 100))}" for t in targets]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(float(t)).alias("target_recall"), F.col(c).alias("precision")) for t, c in zip(targets, cols)])
    )
    return m.select(stacked.alias("s")).select("s.target_recall", "s.precision")


def evaluation_report(df: DataFrame, score_cols: dict[str, str], label: str = "is_fraud") -> DataFrame:
    """Per model: rows, roc_auc, pr_auc, precision at 50% and 80% recall.

    ``score_cols`` maps a model name to the column holding its score.
    """
    parts = []
    for model, col in score_cols.items():
        m = ranking_metrics(df.select(F.col(col).alias("score"), F.col(label).alias("label")))
        parts.append(m.select(F.lit(model).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "model", "rows", "roc_auc", "pr_auc", "precision_at_recall_50", "precision_at_recall_80"
    )
