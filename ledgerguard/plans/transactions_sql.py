"""Reference SQL (DuckDB dialect) for the transaction-level reports.

Each constant states, over the raw tables registered as views under their own
names, what the matching Spark job returns.  The tests run both and compare.
"""

# The seven-column transactions table derived from the ledger extract.
TRANSACTIONS_CTE = """
transactions AS (
  SELECT row_id AS transaction_id, nameOrig AS account_id, nameDest AS recipient_id,
         TIMESTAMP '2024-01-01 00:00:00' + to_hours(CAST(step AS BIGINT)) AS timestamp,
         amount, type AS transaction_type, isFraud = 1 AS is_fraud
  FROM payments
)"""

HIGH_AMOUNT_EXPR = "coalesce(amount >= 350000.0 AND NOT isnan(amount), false)"
TRANSFER_EXPR = "coalesce(transaction_type = 'TRANSFER', false)"
CASH_OUT_EXPR = "coalesce(transaction_type = 'CASH_OUT', false)"
LOG_AMOUNT_EXPR = "CASE WHEN amount > -1 AND NOT isnan(amount) THEN ln(1 + amount) END"

CANONICAL_TRANSACTIONS_SQL = f"WITH {TRANSACTIONS_CTE} SELECT * FROM transactions"

TRANSACTION_IDS_SQL = """
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS position FROM payments
"""

HIGH_AMOUNT_FLAG_SQL = f"WITH {TRANSACTIONS_CTE} SELECT transaction_id, {HIGH_AMOUNT_EXPR} AS is_high_amount FROM transactions"

TYPE_FLAGS_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id, {TRANSFER_EXPR} AS is_transfer, {CASH_OUT_EXPR} AS is_cash_out FROM transactions"""

STEP_VECTOR_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id, {LOG_AMOUNT_EXPR} AS log_amount,
       CAST({HIGH_AMOUNT_EXPR} AS DOUBLE) AS is_high_amount,
       CAST({TRANSFER_EXPR} AS DOUBLE) AS is_transfer,
       CAST({CASH_OUT_EXPR} AS DOUBLE) AS is_cash_out
FROM transactions"""

RULES_SCORE_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id,
       CASE WHEN {HIGH_AMOUNT_EXPR} AND ({TRANSFER_EXPR} OR {CASH_OUT_EXPR}) THEN 1.0 ELSE 0.0 END AS fraud_probability
FROM transactions"""

BLOCK_THRESHOLD_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id,
       CASE WHEN amount IS NULL OR 10.0 + amount = 0 THEN NULL ELSE 10.0 / (10.0 + amount) END AS threshold
FROM transactions"""

SENDER_VELOCITY_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT a.transaction_id, count(b.transaction_id) AS sender_txn_count_recent
FROM transactions a LEFT JOIN transactions b
  ON a.account_id IS NOT DISTINCT FROM b.account_id
 AND b.timestamp >= a.timestamp - INTERVAL 10080 MINUTE AND b.timestamp < a.timestamp
GROUP BY a.transaction_id"""

RECIPIENT_VELOCITY_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT a.transaction_id, count(b.transaction_id) AS recipient_txn_count_recent
FROM transactions a LEFT JOIN transactions b
  ON a.recipient_id IS NOT DISTINCT FROM b.recipient_id
 AND b.timestamp >= a.timestamp - INTERVAL 1440 MINUTE AND b.timestamp < a.timestamp
GROUP BY a.transaction_id"""


def _sequence_select(length: int = 5) -> str:
    fields = {
        "log_amount": "log_amount",
        "is_high_amount": "hi",
        "is_transfer": "tr",
        "is_cash_out": "co",
    }
    parts = []
    for i in range(length):
        k = length - i
        for name, src in fields.items():
            parts.append(
                f"CASE WHEN lag(transaction_id, {k}) OVER w IS NULL THEN 0.0 ELSE lag({src}, {k}) OVER w END AS seq{i}_{name}"
            )
    return ",\n       ".join(parts)


SEQUENCE_FEATURES_SQL = f"""WITH {TRANSACTIONS_CTE},
steps AS (
  SELECT transaction_id, account_id, timestamp, {LOG_AMOUNT_EXPR} AS log_amount,
         CAST({HIGH_AMOUNT_EXPR} AS DOUBLE) AS hi, CAST({TRANSFER_EXPR} AS DOUBLE) AS tr,
         CAST({CASH_OUT_EXPR} AS DOUBLE) AS co
  FROM transactions
)
SELECT transaction_id,
       {_sequence_select()}
FROM steps
WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, transaction_id)"""

FEATURE_TABLE_SQL = f"""WITH {TRANSACTIONS_CTE},
sv AS ({SENDER_VELOCITY_SQL.split(f"WITH {TRANSACTIONS_CTE}")[1]}),
rv AS ({RECIPIENT_VELOCITY_SQL.split(f"WITH {TRANSACTIONS_CTE}")[1]}),
steps AS (
  SELECT transaction_id, account_id, timestamp, {LOG_AMOUNT_EXPR} AS log_amount,
         CAST({HIGH_AMOUNT_EXPR} AS DOUBLE) AS hi, CAST({TRANSFER_EXPR} AS DOUBLE) AS tr,
         CAST({CASH_OUT_EXPR} AS DOUBLE) AS co
  FROM transactions
),
seq AS (
  SELECT transaction_id, {_sequence_select()}
  FROM steps WINDOW w AS (PARTITION BY account_id ORDER BY timestamp, transaction_id)
)
SELECT t.*, {HIGH_AMOUNT_EXPR} AS is_high_amount, {TRANSFER_EXPR} AS is_transfer, {CASH_OUT_EXPR} AS is_cash_out,
       sv.sender_txn_count_recent, rv.recipient_txn_count_recent, seq.* EXCLUDE (transaction_id)
FROM transactions t JOIN sv USING (transaction_id) JOIN rv USING (transaction_id) JOIN seq USING (transaction_id)"""

TRAILING_AGGREGATES_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT a.transaction_id,
       coalesce(sum(b.amount) FILTER (WHERE NOT isnan(b.amount)), 0.0) AS sender_amount_sum_7d,
       avg(b.amount) FILTER (WHERE NOT isnan(b.amount)) AS sender_amount_mean_7d,
       CAST(hour(a.timestamp) AS INTEGER) AS hour_of_day
FROM transactions a LEFT JOIN transactions b
  ON a.account_id IS NOT DISTINCT FROM b.account_id
 AND b.timestamp >= a.timestamp - INTERVAL 10080 MINUTE AND b.timestamp < a.timestamp
GROUP BY a.transaction_id, a.timestamp"""

FEATURE_PROFILE_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL})
SELECT count(*) AS rows, avg(CAST(is_high_amount AS DOUBLE)) AS high_amount_rate,
       avg(sender_txn_count_recent) AS sender_count_mean, max(sender_txn_count_recent) AS sender_count_max,
       avg(recipient_txn_count_recent) AS recipient_count_mean, max(recipient_txn_count_recent) AS recipient_count_max
FROM ft"""

# The time split: the cut is the timestamp at 0-based index floor(n * 0.8) of
# the ascending order; earlier rows train, the rest (ties included) test.
SPLIT_CTE = """
ordered AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS i FROM transactions),
cut AS (
  SELECT max(timestamp) AS cut FROM ordered
  WHERE i = (SELECT CAST(floor(count(*) * (1 - CAST(0.2 AS DOUBLE))) AS BIGINT) FROM transactions)
),
split AS (
  SELECT t.*, CASE WHEN cut.cut IS NULL OR t.timestamp < cut.cut THEN 'train' ELSE 'test' END AS split
  FROM transactions t CROSS JOIN cut
)"""

TIME_SPLIT_SQL = f"WITH {TRANSACTIONS_CTE}, {SPLIT_CTE} SELECT transaction_id, split FROM split"

SPLIT_SUMMARY_SQL = f"""WITH {TRANSACTIONS_CTE}, {SPLIT_CTE}
SELECT split, count(*) AS rows, min(timestamp) AS first_time, max(timestamp) AS last_time,
       avg(CAST(is_fraud AS DOUBLE)) AS fraud_rate
FROM split GROUP BY split"""

TIME_ORDERED_EXPORT_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT transaction_id, timestamp, row_number() OVER (ORDER BY timestamp, transaction_id) - 1 AS position
FROM transactions"""

BUILD_DATASET_SQL = f"""WITH ft AS ({FEATURE_TABLE_SQL}),
transactions2 AS (SELECT * FROM ft),
ordered AS (SELECT timestamp, row_number() OVER (ORDER BY timestamp) - 1 AS i FROM ft),
cut AS (
  SELECT max(timestamp) AS cut FROM ordered
  WHERE i = (SELECT CAST(floor(count(*) * (1 - CAST(0.2 AS DOUBLE))) AS BIGINT) FROM ft)
),
split AS (
  SELECT f.*, CASE WHEN cut.cut IS NULL OR f.timestamp < cut.cut THEN 'train' ELSE 'test' END AS split
  FROM ft f CROSS JOIN cut
)
SELECT split, count(*) AS rows, avg(CAST(is_fraud AS DOUBLE)) AS fraud_rate,
       avg(CAST(is_high_amount AS DOUBLE)) AS high_amount_rate,
       min(timestamp) AS first_time, max(timestamp) AS last_time,
       avg(sender_txn_count_recent) AS sender_count_mean, avg(recipient_txn_count_recent) AS recipient_count_mean
FROM split GROUP BY split"""

CALIBRATION_PROFILE_SQL = f"""WITH {TRANSACTIONS_CTE},
senders AS (SELECT account_id, count(*) > 1 AS repeat FROM transactions GROUP BY account_id)
SELECT t.transaction_type, count(*) AS rows, count(*) FILTER (WHERE t.is_fraud) AS frauds,
       count(*) FILTER (WHERE t.is_fraud) / count(*) AS fraud_rate,
       quantile_cont(t.amount, 0.5) FILTER (WHERE NOT isnan(t.amount)) AS amount_p50,
       quantile_cont(t.amount, 0.9) FILTER (WHERE NOT isnan(t.amount)) AS amount_p90,
       quantile_cont(t.amount, 0.99) FILTER (WHERE NOT isnan(t.amount)) AS amount_p99,
       avg(CAST(s.repeat AS DOUBLE)) AS repeat_sender_share
FROM transactions t JOIN senders s ON t.account_id IS NOT DISTINCT FROM s.account_id
GROUP BY t.transaction_type"""

CSV_SCAN_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS line_no, step, type, amount, nameOrig, nameDest, isFraud
FROM payments"""

# Ledger lines that fail each check; a repeated line equals an earlier one in all columns but its number.
LEDGER_QUALITY_SQL = """WITH lines AS (
  SELECT *, row_number() OVER (
    PARTITION BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, newbalanceDest, isFraud, isFlaggedFraud
    ORDER BY row_id) AS copy
  FROM payments
),
failed AS (
  SELECT 'missing_amount' AS "check", row_id, isFraud FROM lines WHERE amount IS NULL OR isnan(amount)
  UNION ALL SELECT 'negative_amount', row_id, isFraud FROM lines WHERE amount < 0
  UNION ALL SELECT 'missing_recipient', row_id, isFraud FROM lines WHERE nameDest IS NULL
  UNION ALL SELECT 'unknown_type', row_id, isFraud FROM lines
            WHERE type IS NULL OR type NOT IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
  UNION ALL SELECT 'repeated_line', row_id, isFraud FROM lines WHERE copy > 1
)
SELECT c."check", count(row_id) AS rows, count(row_id) / nullif((SELECT count(*) FROM payments), 0) AS share,
       count(*) FILTER (WHERE isFraud = 1) AS frauds, min(row_id) AS first_row_id
FROM (VALUES ('missing_amount'), ('negative_amount'), ('missing_recipient'), ('unknown_type'), ('repeated_line')) c("check")
LEFT JOIN failed USING ("check") GROUP BY 1"""
