"""Reference SQL (DuckDB dialect) for the audit-log and label reports."""

from ledgerguard.plans.transactions_sql import TRANSACTIONS_CTE

CUTOFF_EXPR = "CASE WHEN amount IS NULL OR 10.0 + amount = 0 THEN NULL ELSE 10.0 / (10.0 + amount) END"

COST_DECISION_SQL = f"""WITH s AS (SELECT *, {CUTOFF_EXPR} AS cutoff FROM score_log),
d AS (SELECT *, CASE WHEN fraud_probability >= cutoff THEN 'block'
                     WHEN fraud_probability >= cutoff * 0.5 THEN 'review' ELSE 'allow' END AS new_decision FROM s)
SELECT transaction_id, timezone('UTC', scored_at) AS scored_at, cutoff AS threshold_used,
       new_decision AS decision, new_decision IS DISTINCT FROM decision AS changed
FROM d"""

TOP_CONTRIBUTIONS_SQL = """
SELECT transaction_id, timezone('UTC', scored_at) AS scored_at,
       list_transform(
         list_sort(list_transform(top_contributing_features, lambda x: {
           'k': -abs(x.contribution),
           'o': coalesce(list_position(['amount', 'is_high_amount', 'sender_txn_count_recent',
                                        'recipient_txn_count_recent', 'is_transfer', 'is_cash_out'], x.feature), 7),
           'feature': x.feature, 'contribution': x.contribution}))[1:3],
         lambda y: {'feature': y.feature, 'contribution': y.contribution}) AS top
FROM score_log"""

DECISION_COUNTS_SQL = """
SELECT model_version, decision, count(*) AS n, sum(amount) AS amount_total FROM score_log GROUP BY ALL"""

SCORE_HISTOGRAM_SQL = """
SELECT le, count(*) FILTER (WHERE fraud_probability <= le) AS count
FROM score_log, (SELECT CAST(x AS DOUBLE) AS le FROM (VALUES ('0.0'), ('0.1'), ('0.2'), ('0.3'), ('0.4'), ('0.5'),
                 ('0.6'), ('0.7'), ('0.8'), ('0.9'), ('1.0'), ('inf')) v(x)) b
GROUP BY le"""

LATENCY_PERCENTILES_SQL = """
SELECT count(latency_ms) AS n, quantile_cont(latency_ms, 0.5) AS p50, quantile_cont(latency_ms, 0.95) AS p95,
       quantile_cont(latency_ms, 0.99) AS p99, max(latency_ms) AS max_ms
FROM score_log WHERE NOT isnan(latency_ms)"""

LABELS_AS_OF_CTE = """
labels AS (
  SELECT transaction_id, max({'t': label_available_at, 'y': is_fraud}) AS newest, count(*) AS messages
  FROM label_feed
  WHERE label_available_at <= (SELECT max(label_available_at) FROM label_feed) AND is_fraud IS NOT NULL
  GROUP BY transaction_id
)"""

LABELS_AS_OF_SQL = f"""WITH {LABELS_AS_OF_CTE}
SELECT transaction_id, newest.y AS is_fraud, timezone('UTC', newest.t) AS label_available_at, messages FROM labels"""

SNAPSHOT_CTE = f"""{LABELS_AS_OF_CTE},
snapshot AS (
  SELECT s.transaction_id, s.scored_at, s.fraud_probability, s.decision, s.model_version, s.amount,
         l.newest.y AS is_fraud, l.newest.t AS label_available_at
  FROM score_log s JOIN labels l ON s.transaction_id = CAST(l.transaction_id AS VARCHAR)
)"""

LABEL_SNAPSHOT_JOIN_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT transaction_id, timezone('UTC', scored_at) AS scored_at, fraud_probability, decision, is_fraud,
       timezone('UTC', label_available_at) AS label_available_at,
       (epoch_us(label_available_at) - epoch_us(scored_at)) / 3600000000.0 AS label_delay_hours
FROM snapshot"""

ROLLING_PRECISION_RECALL_SQL = f"""WITH {SNAPSHOT_CTE},
daily AS (
  SELECT CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS labelled,
         count(*) FILTER (WHERE is_fraud) AS frauds, count(*) FILTER (WHERE decision = 'block') AS blocked,
         count(*) FILTER (WHERE decision = 'block' AND is_fraud) AS caught
  FROM snapshot GROUP BY 1
)
SELECT day, labelled, frauds, blocked, caught,
       CASE WHEN blocked > 0 THEN caught / blocked END AS precision,
       CASE WHEN frauds > 0 THEN caught / frauds END AS recall
FROM daily"""

EXPECTED_COST_SQL = f"""WITH {LABELS_AS_OF_CTE},
j AS (
  SELECT s.model_version, s.amount, s.decision, coalesce(l.newest.y, false) AS fraud
  FROM score_log s LEFT JOIN labels l ON s.transaction_id = CAST(l.transaction_id AS VARCHAR)
)
SELECT model_version, count(*) AS rows,
       coalesce(sum(amount) FILTER (WHERE fraud AND decision <> 'block'), 0.0) AS missed_fraud_amount,
       count(*) FILTER (WHERE NOT fraud AND decision = 'block') AS wrong_blocks,
       coalesce(sum(amount) FILTER (WHERE fraud AND decision <> 'block'), 0.0)
         + 10.0 * count(*) FILTER (WHERE NOT fraud AND decision = 'block') AS total_cost
FROM j GROUP BY model_version"""

SHADOW_REVIEW_SQL = f"""WITH {LABELS_AS_OF_CTE},
j AS (
  SELECT s.*, {CUTOFF_EXPR} AS cutoff, coalesce(l.newest.y, false) AS fraud
  FROM score_log s LEFT JOIN labels l ON s.transaction_id = CAST(l.transaction_id AS VARCHAR)
  WHERE shadow_version IS NOT NULL
),
d AS (
  SELECT *, CASE WHEN fraud_probability >= cutoff THEN 2 WHEN fraud_probability >= cutoff * 0.5 THEN 1 ELSE 0 END AS p,
         CASE WHEN shadow_fraud_probability >= cutoff THEN 2
              WHEN shadow_fraud_probability >= cutoff * 0.5 THEN 1 ELSE 0 END AS s
  FROM j WHERE NOT isnan(cutoff) AND NOT isnan(fraud_probability) AND NOT isnan(shadow_fraud_probability)
),
c AS (
  SELECT model_version, shadow_version, count(*) AS rows, count(*) FILTER (WHERE p <> s) AS changed,
         count(*) FILTER (WHERE s = 2 AND p < 2) AS newly_blocked, count(*) FILTER (WHERE p = 2 AND s < 2) AS newly_passed,
         sum(CASE WHEN fraud AND p < 2 THEN amount WHEN NOT fraud AND p = 2 THEN 10.0 ELSE 0.0 END) AS production_cost,
         sum(CASE WHEN fraud AND s < 2 THEN amount WHEN NOT fraud AND s = 2 THEN 10.0 ELSE 0.0 END) AS shadow_cost
  FROM d GROUP BY model_version, shadow_version
)
SELECT *, shadow_cost <= production_cost AS passes FROM c"""

AUDIT_LOG_SQL = """
SELECT transaction_id, model_version, fraud_probability, decision, threshold_used, latency_ms,
       timezone('UTC', scored_at) AS scored_at, CAST(timezone('UTC', scored_at) AS DATE) AS event_date
FROM score_log"""

# Logged decisions per model, transaction type and decision, with the share of
# the (model, type) rows each decision takes.
DECISION_MIX_SQL = """
WITH c AS (
  SELECT model_version, transaction_type, decision, count(*) AS n, sum(amount) AS amount_total
  FROM score_log GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY model_version, transaction_type) AS share_of_type FROM c"""

# Each score of a model version is tried as its cutoff; the greatest F1 wins, and of equal ones the greatest score.
CUTOFF_POLICIES_SQL = f"""WITH {LABELS_AS_OF_CTE},
j AS (
  SELECT s.model_version, s.fraud_probability AS p, s.amount, {CUTOFF_EXPR} AS by_cost, coalesce(l.newest.y, false) AS fraud
  FROM score_log s LEFT JOIN labels l ON s.transaction_id = CAST(l.transaction_id AS VARCHAR)
  WHERE NOT isnan(s.fraud_probability) AND NOT isnan(s.amount)
),
tried AS (
  SELECT model_version, p, 2 * sum(caught) OVER w / (sum(n) OVER w + sum(caught) OVER (PARTITION BY model_version)) AS f1
  FROM (SELECT model_version, p, count(*) AS n, count(*) FILTER (WHERE fraud) AS caught FROM j GROUP BY ALL)
  WINDOW w AS (PARTITION BY model_version ORDER BY p DESC)
),
best AS (SELECT model_version, max({{'f1': f1, 'p': p}}).p AS p FROM tried GROUP BY 1),
judged AS (
  SELECT model_version, 'cost' AS policy, NULL AS cutoff, coalesce(p >= by_cost, false) AS blocked, fraud, amount FROM j
  UNION ALL SELECT model_version, 'half', 0.5, p >= 0.5, fraud, amount FROM j
  UNION ALL SELECT model_version, 'best_f1', best.p, j.p >= best.p, fraud, amount FROM j JOIN best USING (model_version)
)
SELECT model_version, policy, CAST(any_value(cutoff) AS DOUBLE) AS cutoff, count(*) FILTER (WHERE blocked) AS blocked,
       count(*) FILTER (WHERE blocked AND fraud) AS caught,
       coalesce(sum(amount) FILTER (WHERE fraud AND NOT blocked), 0.0) AS missed_fraud_amount,
       coalesce(sum(amount) FILTER (WHERE fraud AND NOT blocked), 0.0) + 10.0 * count(*) FILTER (WHERE blocked AND NOT fraud) AS total_cost
FROM judged GROUP BY ALL"""

LABEL_MATURITY_SQL = f"""WITH {TRANSACTIONS_CTE},
t AS (SELECT transaction_id, amount, CAST(timestamp AS DATE) AS day FROM transactions),
l AS (SELECT *, CAST(label_available_at AT TIME ZONE 'UTC' AS DATE) AS known FROM label_feed),
ages AS (
  SELECT day, CAST(unnest(range(date_diff('day', day, (SELECT max(known) FROM l)) + 1)) AS INTEGER) AS age_days
  FROM (SELECT DISTINCT day FROM t)
),
labelled AS (
  SELECT a.day, a.age_days, t.transaction_id, any_value(t.amount) AS amount, max({{'t': l.label_available_at, 'y': l.is_fraud}}).y AS fraud
  FROM ages a JOIN t ON t.day = a.day JOIN l ON l.transaction_id = t.transaction_id AND l.known <= a.day + a.age_days
  WHERE l.is_fraud IS NOT NULL GROUP BY ALL
),
counts AS (
  SELECT a.day, a.age_days, count(l.transaction_id) AS labelled, count(*) FILTER (WHERE fraud) AS frauds,
         coalesce(sum(amount) FILTER (WHERE fraud AND NOT isnan(amount)), 0.0) AS fraud_amount
  FROM ages a LEFT JOIN labelled l USING (day, age_days) GROUP BY ALL
)
SELECT *, frauds / nullif(last_value(frauds) OVER (PARTITION BY day ORDER BY age_days
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS share_of_final
FROM counts"""
