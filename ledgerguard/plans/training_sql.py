"""Reference SQL (DuckDB dialect) for the training jobs whose result SQL can state."""

# Each non-production tree model with role candidate, shadow or rejected,
# accepted when production's saved ROC-AUC minus its own is at most 0.01.
EVALUATION_GATE_SQL = """
WITH prod AS (
  SELECT model_version AS production_version, roc_auc AS production_roc_auc
  FROM model_runs WHERE role = 'production' LIMIT 1
)
SELECT m.model_version, m.roc_auc, p.production_version, p.production_roc_auc,
       (p.production_roc_auc - m.roc_auc) <= 0.01 AS accepted
FROM model_runs m CROSS JOIN prod p
WHERE m.model_kind = 'trees' AND m.role IN ('candidate', 'shadow', 'rejected')
"""


def _training_feature_baselines() -> str:
    from ledgerguard.plans.drift_sql import baseline_sql
    from ledgerguard.plans.transactions_sql import FEATURE_TABLE_SQL

    parts = " UNION ALL ".join(
        f"SELECT * FROM {baseline_sql(f'SELECT CAST({c} AS DOUBLE) AS value FROM train', c)}"
        for c in ("amount", "sender_txn_count_recent", "recipient_txn_count_recent")
    )
    return f"""WITH ft AS ({FEATURE_TABLE_SQL}),
ordered AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS i FROM ft),
cut AS (
  SELECT max(timestamp) AS cut FROM ordered
  WHERE i = (SELECT CAST(floor(count(*) * (1 - CAST(0.2 AS DOUBLE))) AS BIGINT) FROM ft)
),
train AS (SELECT f.* FROM ft f, cut WHERE cut.cut IS NULL OR f.timestamp < cut.cut)
{parts}"""


# Drift baselines of the training split's amount and both velocity counts, as
# a training run saves them beside the model (the score baseline depends on
# the model and is not stated here).
TRAINING_FEATURE_BASELINES_SQL = _training_feature_baselines()
