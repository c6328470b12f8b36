"""Reference SQL (DuckDB dialect) for the streaming jobs.

Valid events come from the same decoding rules as the feed validation SQL;
arrival order is ``offset_id``.  The online counts are written as a plain
self join restricted to earlier arrivals, independent of the state code.
"""

from ledgerguard.plans.events_sql import DECODED_CTE
from ledgerguard.plans.transactions_sql import FEATURE_TABLE_SQL
from ledgerguard.streaming.parity import COMPARED

VALID_CTE = f"""{DECODED_CTE},
valid AS (
  SELECT offset_id,
         json_extract_string(p, '$.transaction_id') AS transaction_id,
         json_extract_string(p, '$.account_id') AS account_id,
         json_extract_string(p, '$.recipient_id') AS recipient_id,
         json_extract_string(p, '$.transaction_type') AS transaction_type,
         CASE WHEN k_amount = 'NAN' THEN CAST('NaN' AS DOUBLE)
              WHEN k_amount = 'VARCHAR' THEN CAST(trim(s_amount) AS DOUBLE)
              ELSE CAST(s_amount AS DOUBLE) END AS amount,
         coalesce(iso_time, make_timestamp(CAST(round(seconds * 1000000) AS BIGINT))) AS ts
  FROM verdict WHERE reason IS NULL
),
steps AS (
  SELECT *,
         CASE WHEN amount > -1 AND NOT isnan(amount) THEN ln(1 + amount) END AS log_amount,
         CAST(coalesce(amount >= 350000 AND NOT isnan(amount), false) AS DOUBLE) AS high,
         CAST(transaction_type IS NOT DISTINCT FROM 'TRANSFER' AS DOUBLE) AS transfer,
         CAST(transaction_type IS NOT DISTINCT FROM 'CASH_OUT' AS DOUBLE) AS cash_out
  FROM valid
)"""

STREAM_FLAGS_SQL = f"""WITH {VALID_CTE}
SELECT offset_id, transaction_id,
       coalesce(amount >= 350000 AND NOT isnan(amount), false) AS is_high_amount,
       transaction_type IS NOT DISTINCT FROM 'TRANSFER' AS is_transfer,
       transaction_type IS NOT DISTINCT FROM 'CASH_OUT' AS is_cash_out
FROM valid"""

_ONLINE_COUNTS = """
online AS (
  SELECT a.offset_id, a.transaction_id,
         (SELECT count(*) FROM valid b WHERE b.account_id = a.account_id AND b.offset_id < a.offset_id
            AND b.ts >= a.ts - INTERVAL 7 DAY AND b.ts < a.ts) AS sender_txn_count_recent,
         (SELECT count(*) FROM valid b WHERE b.recipient_id = a.recipient_id AND b.offset_id < a.offset_id
            AND b.ts >= a.ts - INTERVAL 1 DAY AND b.ts < a.ts) AS recipient_txn_count_recent
  FROM valid a
)"""

STREAM_VELOCITY_SQL = f"""WITH {VALID_CTE},{_ONLINE_COUNTS}
SELECT offset_id, transaction_id, sender_txn_count_recent, recipient_txn_count_recent FROM online"""

DECISION_TRACE_SQL = f"""WITH {VALID_CTE},{_ONLINE_COUNTS},
s AS (SELECT *, row_number() OVER () AS line FROM score_log),
source AS (
  SELECT s.line, max({{'t': e.ingest_time, 'o': e.offset_id}}).o AS offset_id
  FROM s JOIN valid v USING (transaction_id) JOIN payment_events e ON e.offset_id = v.offset_id AND e.ingest_time <= s.scored_at
  GROUP BY s.line
),
j AS (
  SELECT s.*, source.offset_id, o.sender_txn_count_recent, o.recipient_txn_count_recent,
         CASE WHEN isnan(v.amount) THEN 0 ELSE abs(v.amount) END AS sent, CASE WHEN isnan(s.amount) THEN 0 ELSE s.amount END AS kept
  FROM s LEFT JOIN source USING (line) LEFT JOIN valid v ON v.offset_id = source.offset_id LEFT JOIN online o ON o.offset_id = source.offset_id
)
SELECT transaction_id, timezone('UTC', scored_at) AS scored_at, model_version, offset_id, sender_txn_count_recent, recipient_txn_count_recent,
       list_filter([CASE WHEN abs(sent - kept) > 1e-9 * kept THEN 'amount' END, CASE WHEN offset_id IS NULL THEN 'event' END,
                    CASE WHEN NOT EXISTS (SELECT 1 FROM model_runs m WHERE m.model_version = j.model_version AND m.trained_at <= j.scored_at)
                         THEN 'model' END], lambda x: x IS NOT NULL) AS faults
FROM j"""

PARITY_AUDIT_SQL = f"""WITH {VALID_CTE},{_ONLINE_COUNTS},
batch AS (
  SELECT a.offset_id,
         (SELECT count(*) FROM valid b WHERE b.account_id = a.account_id
            AND b.ts >= a.ts - INTERVAL 7 DAY AND b.ts < a.ts) AS batch_sender,
         (SELECT count(*) FROM valid b WHERE b.recipient_id = a.recipient_id
            AND b.ts >= a.ts - INTERVAL 1 DAY AND b.ts < a.ts) AS batch_recipient
  FROM valid a
)
SELECT o.offset_id, o.transaction_id, o.sender_txn_count_recent AS online_sender, b.batch_sender,
       o.recipient_txn_count_recent AS online_recipient, b.batch_recipient
FROM online o JOIN batch b USING (offset_id)
WHERE o.sender_txn_count_recent <> b.batch_sender OR o.recipient_txn_count_recent <> b.batch_recipient"""


def _slot(k: int, field: str) -> str:
    lag = f"lag({field}, {k}) OVER w"
    return f"CASE WHEN lag(offset_id, {k}) OVER w IS NOT NULL THEN {lag} ELSE 0.0 END"


_SEQ_COLUMNS = ",\n       ".join(
    f"{_slot(5 - i, src)} AS seq{i}_{name}"
    for i in range(5)
    for src, name in (("log_amount", "log_amount"), ("high", "is_high_amount"), ("transfer", "is_transfer"),
                      ("cash_out", "is_cash_out"))
)

STREAM_SEQUENCE_SQL = f"""WITH {VALID_CTE}
SELECT offset_id,
       {_SEQ_COLUMNS}
FROM steps
WINDOW w AS (PARTITION BY account_id ORDER BY offset_id)"""

STREAM_MONITORING_SQL = """
WITH w AS (
  SELECT decision,
         date_trunc('minute', timezone('UTC', scored_at)) - to_minutes(k) AS window_start
  FROM score_log, range(0, 5) r(k)
)
SELECT window_start, decision, count(*) AS n, count(*) / 300.0 AS rate_per_s
FROM w GROUP BY window_start, decision"""

STREAM_VELOCITY_BOUNDED_SQL = f"""WITH {VALID_CTE},
arrived AS (SELECT v.*, f.ingest_time FROM valid v JOIN payment_events f USING (offset_id))
SELECT offset_id, transaction_id, ts < ingest_time - INTERVAL 1 DAY AS is_late,
       (SELECT count(*) FROM arrived b WHERE b.account_id = a.account_id AND (b.ingest_time, b.offset_id) < (a.ingest_time, a.offset_id)
          AND b.ts >= greatest(a.ts, a.ingest_time - INTERVAL 1 DAY) - INTERVAL 7 DAY AND b.ts < a.ts) AS sender_txn_count_recent,
       (SELECT count(*) FROM arrived b WHERE b.recipient_id = a.recipient_id AND (b.ingest_time, b.offset_id) < (a.ingest_time, a.offset_id)
          AND b.ts >= greatest(a.ts, a.ingest_time - INTERVAL 1 DAY) - INTERVAL 1 DAY AND b.ts < a.ts) AS recipient_txn_count_recent
FROM arrived a"""

ONLINE_STORE_SQL = """WITH tx AS (
  SELECT row_id, nameOrig AS sender, nameDest AS recipient, TIMESTAMP '2024-01-01' + step * INTERVAL 1 HOUR AS ts,
         [CASE WHEN amount > -1 AND NOT isnan(amount) THEN ln(1 + amount) END,
          CAST(coalesce(amount >= 350000 AND NOT isnan(amount), false) AS DOUBLE),
          CAST(type IS NOT DISTINCT FROM 'TRANSFER' AS DOUBLE), CAST(type IS NOT DISTINCT FROM 'CASH_OUT' AS DOUBLE)] AS vec
  FROM payments WHERE step < 744),
ids AS (SELECT sender AS id FROM tx UNION SELECT recipient FROM tx),
sent AS (SELECT sender AS id, count(*) FILTER (ts >= TIMESTAMP '2024-02-01' - INTERVAL 7 DAY) AS n FROM tx GROUP BY sender),
received AS (SELECT recipient AS id, count(*) FILTER (ts >= TIMESTAMP '2024-02-01' - INTERVAL 1 DAY) AS n FROM tx GROUP BY recipient),
last AS (SELECT * FROM tx QUALIFY row_number() OVER (PARTITION BY sender ORDER BY ts DESC, row_id DESC) <= 5),
steps AS (SELECT sender AS id, flatten(list(vec ORDER BY ts, row_id)) AS s FROM last GROUP BY sender)
SELECT ids.id AS entity_id, coalesce(sent.n, 0) AS sender_txn_count_recent, coalesce(received.n, 0) AS recipient_txn_count_recent,
       list_concat(list_transform(range(20 - coalesce(len(s), 0)), lambda x: 0.0::DOUBLE), coalesce(s, [])) AS recent_steps
FROM ids LEFT JOIN sent USING (id) LEFT JOIN received USING (id) LEFT JOIN steps USING (id) WHERE ids.id IS NOT NULL"""

TRAINING_SNAPSHOTS_SQL = f"""WITH {VALID_CTE},{_ONLINE_COUNTS},
first AS (SELECT v.*, o.* EXCLUDE (offset_id, transaction_id) FROM valid v JOIN online o USING (offset_id)
  QUALIFY row_number() OVER (PARTITION BY v.transaction_id ORDER BY v.offset_id) = 1),
known AS (SELECT * FROM label_feed WHERE is_fraud IS NOT NULL AND label_available_at <= (SELECT max(ts) FROM valid)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY label_available_at DESC, is_fraud DESC) = 1)
SELECT f.transaction_id, offset_id, ts AS event_time, amount, coalesce(amount >= 350000 AND NOT isnan(amount), false) AS is_high_amount,
       sender_txn_count_recent, recipient_txn_count_recent, transaction_type IS NOT DISTINCT FROM 'TRANSFER' AS is_transfer,
       transaction_type IS NOT DISTINCT FROM 'CASH_OUT' AS is_cash_out, coalesce(k.is_fraud, false) AS is_fraud, k.is_fraud IS NOT NULL AS confirmed
FROM first f LEFT JOIN known k ON CAST(k.transaction_id AS VARCHAR) = f.transaction_id
WHERE ts <= (SELECT max(ts) FROM valid) - INTERVAL 14 DAY"""

# Quantiles are those of the sorted values, which the job's sketches give exactly in windows of up to some 2,000 rows.
LIVE_DASHBOARD_SQL = """
WITH w AS (
  SELECT date_trunc('minute', timezone('UTC', scored_at)) - to_minutes(k) AS window_start, fraud_probability AS p,
         CASE WHEN NOT isnan(latency_ms) THEN latency_ms END AS latency
  FROM score_log, range(0, 5) r(k)
)
SELECT window_start, count(*) AS scorings,
       list_transform(range(0, 11), lambda i: len(list_filter(list(p), lambda x: x <= i / 10))) || [count(*)] AS score_counts,
       quantile_disc(latency, 0.5) AS latency_p50, quantile_disc(latency, 0.95) AS latency_p95,
       quantile_disc(latency, 0.99) AS latency_p99
FROM w GROUP BY window_start"""

# Events arrive in time order, so the online features are the batch features of the ledger without its rejected lines.
# Lines with a missing value are rejected.  (One test of the joined text: DuckDB misjudges NaN after "amount IS NOT NULL".)
_ACCEPTED = "nameOrig || nameDest || type || CAST(amount AS VARCHAR) IS NOT NULL"
LEDGER_PARITY_SQL = f"""WITH batch AS ({FEATURE_TABLE_SQL}),
online AS ({FEATURE_TABLE_SQL.replace("FROM payments", f"FROM payments WHERE {_ACCEPTED}")}),
compared AS (
  SELECT b.transaction_id, o.transaction_id IS NULL AS rejected,
         list_filter([{", ".join(
             f"CASE WHEN b.{c} IS DISTINCT FROM o.{c} AND coalesce(abs(b.{c}::DOUBLE - o.{c}::DOUBLE) > 1e-9 * abs(b.{c}::DOUBLE), true) THEN '{c}' END"
             for c in sorted(COMPARED))}], lambda x: x IS NOT NULL) AS names
  FROM batch b LEFT JOIN online o USING (transaction_id)
)
SELECT transaction_id, rejected, CASE WHEN rejected THEN [] ELSE names END AS differing FROM compared WHERE rejected OR len(names) > 0"""
