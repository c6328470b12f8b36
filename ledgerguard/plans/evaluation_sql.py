"""Reference SQL (DuckDB dialect) for the scorer-evaluation reports."""

from ledgerguard.plans.transactions_sql import HIGH_AMOUNT_EXPR, SPLIT_CTE, TRANSACTIONS_CTE

# The deterministic stand-in score over the transactions.
FIXED_SCORE_EXPR = f"""CAST(1 + transaction_id % 7 + CASE
    WHEN transaction_type IN ('TRANSFER', 'CASH_OUT') AND {HIGH_AMOUNT_EXPR} THEN 400
    WHEN transaction_type IN ('TRANSFER', 'CASH_OUT') THEN 10 ELSE 0 END AS DOUBLE) / 100000.0"""

RULES_SCORE_EXPR = f"""CASE WHEN {HIGH_AMOUNT_EXPR}
    AND coalesce(transaction_type IN ('TRANSFER', 'CASH_OUT'), false) THEN 1.0 ELSE 0.0 END"""

CURVE_CTE = """
g AS (SELECT model, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
      FROM scored GROUP BY model, score),
c AS (SELECT model, score, pos, neg,
             sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp FROM g),
tot AS (SELECT model, sum(pos) AS P, sum(neg) AS N, sum(pos + neg) AS rows FROM g GROUP BY model),
pts AS (SELECT c.*, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall, P, N, rows
        FROM c JOIN tot USING (model)),
metrics AS (
  SELECT model, any_value(rows) AS rows,
         CASE WHEN any_value(P) > 0 AND any_value(N) > 0
              THEN sum(neg * (tp - pos / 2.0)) / (any_value(P) * any_value(N)) END AS roc_auc,
         CASE WHEN any_value(P) > 0 THEN sum(pos / P * precision) END AS pr_auc,
         coalesce(max(precision) FILTER (WHERE recall >= 0.5), 0.0) AS precision_at_recall_50,
         coalesce(max(precision) FILTER (WHERE recall >= 0.8), 0.0) AS precision_at_recall_80
  FROM pts GROUP BY model
)"""

FIXED_SCORED_CTE = f"""scored AS (SELECT 'fixed' AS model, {FIXED_SCORE_EXPR} AS score, is_fraud AS label FROM transactions)"""

PR_CURVE_SQL = f"""WITH {TRANSACTIONS_CTE}, {FIXED_SCORED_CTE}, {CURVE_CTE}
SELECT score AS threshold, tp, fp, precision, recall FROM pts
UNION ALL SELECT NULL, 0, 0, 1.0, 0.0"""

ROC_AUC_SQL = f"WITH {TRANSACTIONS_CTE}, {FIXED_SCORED_CTE}, {CURVE_CTE} SELECT roc_auc FROM metrics"

AVERAGE_PRECISION_SQL = f"WITH {TRANSACTIONS_CTE}, {FIXED_SCORED_CTE}, {CURVE_CTE} SELECT pr_auc FROM metrics"

PRECISION_AT_RECALL_SQL = f"""WITH {TRANSACTIONS_CTE}, {FIXED_SCORED_CTE}, {CURVE_CTE}
SELECT 0.5 AS target_recall, precision_at_recall_50 AS precision FROM metrics
UNION ALL SELECT 0.8, precision_at_recall_80 FROM metrics"""

EVALUATION_REPORT_SQL = f"""WITH {TRANSACTIONS_CTE}, {SPLIT_CTE},
scored AS (
  SELECT 'fixed' AS model, {FIXED_SCORE_EXPR} AS score, is_fraud AS label FROM split WHERE split = 'test'
  UNION ALL
  SELECT 'rules', {RULES_SCORE_EXPR}, is_fraud FROM split WHERE split = 'test'
), {CURVE_CTE}
SELECT model, rows, roc_auc, pr_auc, precision_at_recall_50, precision_at_recall_80 FROM metrics"""
