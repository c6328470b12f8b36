"""Training, scoring and gating jobs of the tree scorer.

The feature table is built once per ledger and written under the shared
folder; training, evaluation, scoring and explanation all read the written
table, so each job reruns only its own stage after a lost executor.  Models,
metrics, baselines and the registry live under the session's artifact folder
(``ledgerguard.artifacts``, else ``<spark.checkpoint.dir>/artifacts``).  A job
that needs the production model uses the newest one registered for the same
ledger and trains one when there is none.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import block_threshold, cost_decision, psi_status, rules_score
from ledgerguard.operators import drift as Dr
from ledgerguard.operators.contributions import shap_contributions
from ledgerguard.operators.gru import SequenceScorer, fit_sequence_scorer
from ledgerguard.operators.labels import label_availability
from ledgerguard.operators.metrics import evaluation_report
from ledgerguard.operators.monitoring import contributions_to_top
from ledgerguard.operators.sequence import sequence_columns
from ledgerguard.operators.split import split_cut, with_split
from ledgerguard.operators.trees import TreeScorer, fit_tree_scorer
from ledgerguard.plans.features import build_feature_table
from ledgerguard.plans.transactions import load_transactions
from ledgerguard.session import artifact_dir, cut_lineage, read_table, run_dir, table_state
from ledgerguard.sources.artifacts import (
    append_audit_batch,
    append_drift_history,
    load_baselines,
    register,
    registry,
    save_baselines,
    save_metrics,
)

METRIC_COLUMNS = ("roc_auc", "pr_auc", "precision_at_recall_50", "precision_at_recall_80")
TRAIN_COLUMNS = ("model_version", "train_rows", "test_rows", "cut_time") + METRIC_COLUMNS

_WRITTEN: dict[tuple[str, str, str], str] = {}


def ledger_source(spark: SparkSession, tables_dir: str) -> str:
    """Names the ledger and its present state, so that a model is never used for a ledger that has changed since."""
    return f"{tables_dir}@{table_state(spark, tables_dir, 'payments')}"


def newest_version(spark: SparkSession, tables_dir: str, kind: str, role: str | None = None) -> str | None:
    """The newest model of a kind (and role) registered for the ledger as it is now."""
    known = registry(spark, artifact_dir(spark)).filter(
        (F.col("model_kind") == kind) & (F.col("source") == ledger_source(spark, tables_dir)))
    if role:
        known = known.filter(F.col("role") == role)
    row = known.orderBy(F.col("registered_at").desc()).select("model_version").first()
    return row and row["model_version"]


def new_version(kind: str = "gbt") -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    return f"{kind}-{stamp}-{uuid.uuid4().hex[:6]}"


def written_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's feature table, built and written once per session and state of the ledger."""
    key = (spark.sparkContext.applicationId, tables_dir, table_state(spark, tables_dir, "payments"))
    path = _WRITTEN.get(key)
    if path is None:
        path = run_dir(spark, "feature_table")
        build_feature_table(load_transactions(spark, tables_dir)).write.parquet(path)
        _WRITTEN[key] = path
    return spark.read.parquet(path)


def split_features(features: DataFrame, test_fraction: float = D.TEST_FRACTION):
    """(train, test, cut) of a feature table by the time split."""
    cut, _ = split_cut(features, test_fraction)
    split = with_split(features, cut)
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test"), cut


def model_path(spark: SparkSession, version: str) -> str:
    return f"{artifact_dir(spark)}/models/{version}"


def train_and_register(
    spark: SparkSession,
    features: DataFrame,
    source: str,
    role: str = "production",
    version: str | None = None,
    test_fraction: float = D.TEST_FRACTION,
    trees: int = D.GBT_TREES,
) -> tuple[TreeScorer, dict]:
    """Split, train, evaluate on the test rows, save every artifact and register the version.

    Saves the model, its test metrics and the drift baselines of the training
    features and training scores under the version, then appends a registry
    row with the given role.  Returns the scorer and a summary dict.
    """
    version = version or new_version()
    train, test, cut = split_features(features, test_fraction)
    train = cut_lineage(train, spark, "train_split")
    scorer = fit_tree_scorer(train, version, trees=trees)
    root = artifact_dir(spark)
    scorer.save(model_path(spark, version))
    test_scored = scorer.score(test)
    report = evaluation_report(test_scored, {"trees": "fraud_probability"})
    metrics_row = report.first().asDict()
    save_metrics(report.drop("model"), root, version)
    # Several passes follow, so the rows are scored once.
    train_scored = cut_lineage(scorer.score(train).select(*D.MONITORED_COLUMNS), spark, "train_scores")
    baselines = Dr.fit_baselines(train_scored, list(D.MONITORED_COLUMNS), D.PSI_BINS)
    save_baselines(baselines, root, version)
    metrics = {c: metrics_row[c] for c in METRIC_COLUMNS}
    register(spark, root, version, "trees", role, scorer.train_rows, metrics, source)
    summary = {
        "model_version": version,
        "train_rows": int(scorer.train_rows),
        "test_rows": int(metrics_row["rows"]),
        "cut_time": cut,
        **metrics,
    }
    return scorer, summary


def _summary_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = (
        "model_version string, train_rows long, test_rows long, cut_time timestamp, roc_auc double, "
        "pr_auc double, precision_at_recall_50 double, precision_at_recall_80 double"
    )
    return spark.createDataFrame([tuple(r[c] for c in TRAIN_COLUMNS) for r in rows], schema)


def train_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training run on the ledger, registered as production; one summary row."""
    _, summary = train_and_register(spark, written_features(spark, tables_dir), ledger_source(spark, tables_dir), "production")
    return _summary_frame(spark, [summary])


def production_scorer(spark: SparkSession, tables_dir: str) -> TreeScorer:
    """The newest production tree model trained on this ledger; trained now if there is none."""
    if version := newest_version(spark, tables_dir, "trees", "production"):
        return TreeScorer.load(spark, model_path(spark, version))
    scorer, _ = train_and_register(spark, written_features(spark, tables_dir), ledger_source(spark, tables_dir), "production")
    return scorer


def gbt_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe the production tree model of the ledger (trained if needed)."""
    scorer = production_scorer(spark, tables_dir)
    row = (scorer.version, list(scorer.features), int(scorer.train_rows), int(scorer.trees.getNumTrees))
    return spark.createDataFrame([row], "model_version string, feature_columns array<string>, train_rows long, trees int")


def gbt_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scorer = production_scorer(spark, tables_dir)
    return scorer.score(written_features(spark, tables_dir)).select("transaction_id", "fraud_probability")


def shap_contributions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scorer = production_scorer(spark, tables_dir)
    return shap_contributions(written_features(spark, tables_dir), scorer, keep=("transaction_id",))


def training_outputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drift baselines saved with the production model, read back from its artifacts."""
    scorer = production_scorer(spark, tables_dir)
    back = load_baselines(spark, artifact_dir(spark), scorer.version)
    return back.select("model_version", "column_name", "breakpoints", "reference_pct")


def score_features(
    features: DataFrame,
    scorer: TreeScorer,
    false_positive_cost: float = D.FALSE_POSITIVE_COST,
    review_band: float = D.REVIEW_BAND,
    n_top: int = D.TOP_FEATURES,
    keep=("transaction_id", "amount"),
) -> DataFrame:
    """Score, cutoff, decision and top explanations per row, in one pass over the rows.

    The explanations are computed per Arrow batch where the rows lie and the
    score is a JVM-side transform of the same rows, so nothing is shuffled.
    """
    keep = list(keep)
    inputs = list(dict.fromkeys(keep + list(scorer.features)))
    contrib_names = {f: f"_c_{f}" for f in scorer.features}
    explained = shap_contributions(features.select(*inputs), scorer, keep=inputs, prefix="_c_")
    scored = scorer.score(explained)
    cutoff = block_threshold("amount", false_positive_cost)
    return scored.select(
        *keep,
        "fraud_probability",
        cutoff.alias("threshold_used"),
        F.lit(scorer.version).alias("model_version"),
        contributions_to_top(contrib_names, n_top).alias("top_contributing_features"),
    ).withColumn("decision", cost_decision("fraud_probability", "threshold_used", review_band))


SCORE_COLUMNS = (
    "transaction_id", "fraud_probability", "decision", "threshold_used", "model_version", "top_contributing_features",
)


def score_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every transaction, append the records to an audit table and return them as read back."""
    scorer = production_scorer(spark, tables_dir)
    scored = score_features(written_features(spark, tables_dir), scorer, keep=("transaction_id", "amount", "timestamp"))
    records = scored.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        "model_version", "fraud_probability", "decision", "threshold_used", "top_contributing_features",
        F.lit(None).cast("double").alias("latency_ms"),
        F.col("timestamp").alias("scored_at"),
        "amount",
    )
    path = run_dir(spark, "audit_log")
    append_audit_batch(records, path, "batch-scoring")
    back = spark.read.parquet(path)
    return back.select(
        F.col("transaction_id").cast("long").alias("transaction_id"),
        "fraud_probability", "decision", "threshold_used", "model_version", "top_contributing_features",
    )


def shadow_scores(features: DataFrame, production: TreeScorer, shadow: TreeScorer) -> DataFrame:
    """Production score and decision plus the shadow's score; the shadow never feeds the decision."""
    keep = list(dict.fromkeys(["transaction_id", "amount", *shadow.features]))
    scored = score_features(features, production, keep=keep)
    with_shadow = shadow.score(scored, out="shadow_fraud_probability")
    return with_shadow.select(
        "transaction_id", "model_version", "fraud_probability", "decision", "threshold_used",
        F.lit(shadow.version).alias("shadow_version"), "shadow_fraud_probability",
    )


def shadow_scorer(spark: SparkSession, tables_dir: str, production: TreeScorer) -> TreeScorer:
    """The newest shadow tree model of the ledger; one is trained with fewer trees if none exists."""
    if version := newest_version(spark, tables_dir, "trees", "shadow"):
        return TreeScorer.load(spark, model_path(spark, version))
    scorer, _ = train_and_register(
        spark, written_features(spark, tables_dir), ledger_source(spark, tables_dir), "shadow", trees=max(1, D.GBT_TREES // 2)
    )
    return scorer


def shadow_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    production = production_scorer(spark, tables_dir)
    shadow = shadow_scorer(spark, tables_dir, production)
    out = shadow_scores(written_features(spark, tables_dir), production, shadow)
    return out.select(
        "transaction_id", "model_version", "fraud_probability", "decision", "shadow_version", "shadow_fraud_probability"
    )


def evaluation_gate(model_runs: DataFrame, max_loss: float = D.MAX_AUC_LOSS) -> DataFrame:
    """Accept each non-production tree model whose saved ROC-AUC is at most ``max_loss`` below production's.

    Production's saved value is used as is; its one registry row is read once
    and enters the plan as literals.
    """
    prod = model_runs.filter(F.col("role") == "production").select("model_version", "roc_auc").first()
    others = model_runs.filter(
        (F.col("model_kind") == "trees") & F.col("role").isin("candidate", "shadow", "rejected")
    ).select("model_version", "roc_auc")
    if prod is None:
        others = others.limit(0)
    version = F.lit(prod["model_version"] if prod else None).cast("string")
    saved = F.lit(prod["roc_auc"] if prod else None).cast("double")
    accepted = (saved - F.col("roc_auc")) <= F.lit(float(max_loss))
    return others.select(
        "model_version", "roc_auc", version.alias("production_version"), saved.alias("production_roc_auc"),
        accepted.alias("accepted"),
    )


def evaluation_gate_job(spark: SparkSession, tables_dir: str, max_loss: float = D.MAX_AUC_LOSS) -> DataFrame:
    return evaluation_gate(read_table(spark, tables_dir, "model_runs"), max_loss)


def label_delay_backtest_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Train on all labels and on the labels known at the last timestamp; evaluate each on its own split."""
    features = written_features(spark, tables_dir)
    stamped = label_availability(features, seed=seed)
    last = features.agg(F.max("timestamp").alias("t")).first()["t"]
    known = stamped.filter(F.col("label_available_at") <= F.lit(last).cast("timestamp")).drop("label_available_at")
    known = cut_lineage(known, spark, "known_labels")
    total = features.count()
    rows = []
    for side, data in (("all_labels", features), ("known_labels", known)):
        used = data.count()
        _, summary = train_and_register(spark, data, ledger_source(spark, tables_dir), "backtest")
        rows.append((side, used, total - used, summary["train_rows"], summary["test_rows"],
                     *[summary[c] for c in METRIC_COLUMNS]))
    schema = (
        "side string, rows_used long, labels_missing long, train_rows long, test_rows long, roc_auc double, "
        "pr_auc double, precision_at_recall_50 double, precision_at_recall_80 double"
    )
    return spark.createDataFrame(rows, schema)


def check_drift_job(
    spark: SparkSession,
    tables_dir: str,
    max_loss: float = D.MAX_AUC_LOSS,
    test_fraction: float = D.TEST_FRACTION,
) -> DataFrame:
    """Score the current test split with production, measure drift and retrain and gate on any alert.

    Production is the ``model_runs`` row with role 'production' and its
    baselines are those saved for it in ``drift_baselines``.  Its model is the
    newest production tree model trained on this ledger (trained if none).
    The report is appended to the drift history.  An accepted candidate is
    registered as shadow, never as production.
    """
    runs = read_table(spark, tables_dir, "model_runs")
    prod = runs.filter(F.col("role") == "production").select("model_version", "roc_auc").first()
    if prod is None:
        raise ValueError("no production model is registered")
    baselines = read_table(spark, tables_dir, "drift_baselines").filter(
        F.col("model_version") == prod["model_version"]
    ).dropDuplicates(["model_version", "column_name"])
    scorer = production_scorer(spark, tables_dir)
    features = written_features(spark, tables_dir)
    _, test, _ = split_features(features, test_fraction)
    current = scorer.score(test)
    report = Dr.psi(current, baselines).select("column_name", "n_bins", "psi", psi_status("psi").alias("status"))
    report = cut_lineage(report, spark, "drift_report")
    append_drift_history(report, artifact_dir(spark), prod["model_version"])
    alerts = sorted(r["column_name"] for r in report.filter(F.col("status") == "alert").select("column_name").collect())
    version = roc = accepted = None
    if alerts:
        version = new_version()
        _, summary = train_and_register(spark, features, ledger_source(spark, tables_dir), "candidate", version=version)
        roc = summary["roc_auc"]
        accepted = roc is not None and (prod["roc_auc"] - roc) <= max_loss
        if accepted:
            register(spark, artifact_dir(spark), version, "trees", "shadow", summary["train_rows"],
                     {c: summary[c] for c in METRIC_COLUMNS}, ledger_source(spark, tables_dir))
    schema = (
        "alert_columns array<string>, retrained boolean, candidate_version string, candidate_roc_auc double, "
        "production_roc_auc double, accepted boolean"
    )
    return spark.createDataFrame([(alerts, bool(alerts), version, roc, float(prod["roc_auc"]), accepted)], schema)


def train_sequence(
    spark: SparkSession, features: DataFrame, source: str, test_fraction: float = D.TEST_FRACTION, **kwargs
) -> tuple[SequenceScorer, dict]:
    """Train the GRU on the train split, evaluate on the test split, save and register it as shadow.

    The sequence model is only ever a shadow: it is never registered as production.
    """
    version = new_version("seq")
    train, test, _ = split_features(features, test_fraction)
    cols = sequence_columns()
    train = cut_lineage(train.select(*cols, "is_fraud"), spark, "sequence_train_split")
    scorer = fit_sequence_scorer(train, version, **kwargs)
    scorer.save(spark, model_path(spark, version))
    report = evaluation_report(scorer.score(test.select(*cols, "is_fraud")), {"sequence": "sequence_fraud_probability"})
    m = report.first().asDict()
    metrics = {c: m[c] for c in METRIC_COLUMNS}
    register(spark, artifact_dir(spark), version, "sequence", "shadow", scorer.train_rows, metrics, source)
    return scorer, {"model_version": version, "train_rows": int(scorer.train_rows), "test_rows": int(m["rows"]), **metrics}


def sequence_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, s = train_sequence(spark, written_features(spark, tables_dir), ledger_source(spark, tables_dir))
    schema = (
        "model_version string, train_rows long, test_rows long, roc_auc double, pr_auc double, "
        "precision_at_recall_50 double, precision_at_recall_80 double"
    )
    cols = ("model_version", "train_rows", "test_rows") + METRIC_COLUMNS
    return spark.createDataFrame([tuple(s[c] for c in cols)], schema)


def sequence_scorer(spark: SparkSession, tables_dir: str) -> SequenceScorer:
    """The newest sequence model trained on this ledger; trained now if there is none."""
    if version := newest_version(spark, tables_dir, "sequence"):
        return SequenceScorer.load(spark, model_path(spark, version))
    scorer, _ = train_sequence(spark, written_features(spark, tables_dir), ledger_source(spark, tables_dir))
    return scorer


def sequence_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scorer = sequence_scorer(spark, tables_dir)
    features = written_features(spark, tables_dir).select("transaction_id", *sequence_columns())
    return scorer.score(features).select("transaction_id", "sequence_fraud_probability")


def sequence_shadow_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production decisions with the sequence model's score beside them; the score feeds no decision."""
    production = production_scorer(spark, tables_dir)
    sequence = sequence_scorer(spark, tables_dir)
    keep = ["transaction_id", "amount", *sequence_columns()]
    scored = score_features(written_features(spark, tables_dir), production, keep=keep)
    return sequence.score(scored).select("transaction_id", "model_version", "decision", "sequence_fraud_probability")


def model_comparison_job(spark: SparkSession, tables_dir: str, test_fraction: float = D.TEST_FRACTION) -> DataFrame:
    """Rules, trees and the sequence model evaluated on one shared test split."""
    trees = production_scorer(spark, tables_dir)
    sequence = sequence_scorer(spark, tables_dir)
    _, test, _ = split_features(written_features(spark, tables_dir), test_fraction)
    scored = sequence.score(trees.score(test.withColumn("rules_probability", rules_score())))
    return evaluation_report(
        scored,
        {"rules": "rules_probability", "trees": "fraud_probability", "sequence": "sequence_fraud_probability"},
    )
