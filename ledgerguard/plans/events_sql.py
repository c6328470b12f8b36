"""Reference SQL (DuckDB dialect) for the event-feed reports.

DuckDB's JSON reader rejects the bare NaN token that the feed allows as a
number, so the SQL first rewrites a bare NaN value into a marker string and
treats that marker as a number.
"""

from ledgerguard.sources.events import DECIMAL_TEXT, ISO_DATETIME

_NUMERIC = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'NAN')"

DECODED_CTE = f"""
e AS (
  SELECT offset_id, ingest_time,
         regexp_replace(payload, '(:\\s*)NaN(\\s*[,}}])', '\\1"~NaN~"\\2', 'g') AS p
  FROM payment_events
),
k AS (SELECT *, CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' ELSE false END AS is_obj FROM e),
kinds AS (
  SELECT offset_id, ingest_time, p, is_obj,
         CASE WHEN is_obj THEN json_type(p, '$.transaction_id') END AS k_id,
         CASE WHEN is_obj THEN json_type(p, '$.account_id') END AS k_acc,
         CASE WHEN is_obj THEN json_type(p, '$.recipient_id') END AS k_rec,
         CASE WHEN is_obj THEN json_type(p, '$.transaction_type') END AS k_type,
         CASE WHEN is_obj THEN CASE WHEN json_extract_string(p, '$.amount') = '~NaN~' THEN 'NAN'
                                    ELSE json_type(p, '$.amount') END END AS k_amount,
         CASE WHEN is_obj THEN json_type(p, '$.timestamp') END AS k_ts,
         CASE WHEN is_obj THEN json_extract_string(p, '$.amount') END AS s_amount,
         CASE WHEN is_obj THEN json_extract_string(p, '$.timestamp') END AS s_ts
  FROM k
),
typed AS (
  SELECT *,
         CASE WHEN k_ts = 'VARCHAR' AND regexp_full_match(s_ts, '{ISO_DATETIME[1:-1]}')
              THEN try_cast(s_ts AS TIMESTAMP) END AS iso_time,
         CASE WHEN k_ts IN {_NUMERIC} THEN try_cast(s_ts AS DOUBLE)
              WHEN k_ts = 'VARCHAR' AND regexp_full_match(s_ts, '{DECIMAL_TEXT[1:-1]}') THEN try_cast(trim(s_ts) AS DOUBLE)
         END AS seconds
  FROM kinds
),
verdict AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN coalesce(k_id, 'NULL') = 'NULL' OR coalesce(k_acc, 'NULL') = 'NULL' OR coalesce(k_rec, 'NULL') = 'NULL'
              OR coalesce(k_type, 'NULL') = 'NULL' OR coalesce(k_amount, 'NULL') = 'NULL'
              OR coalesce(k_ts, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN k_id <> 'VARCHAR' OR k_acc <> 'VARCHAR' OR k_rec <> 'VARCHAR' OR k_type <> 'VARCHAR'
              OR NOT (k_amount IN {_NUMERIC} OR (k_amount = 'VARCHAR' AND regexp_full_match(s_amount, '{DECIMAL_TEXT[1:-1]}')))
              OR (iso_time IS NULL AND (seconds IS NULL OR isnan(seconds)))
              THEN 'bad_value'
    END AS reason
  FROM typed
)"""

VALIDATE_EVENTS_SQL = f"""WITH {DECODED_CTE}
SELECT offset_id, reason IS NULL AS is_valid, reason FROM verdict"""

READ_EVENT_STREAM_SQL = f"""WITH {DECODED_CTE}
SELECT offset_id, timezone('UTC', ingest_time) AS ingest_time,
       CASE WHEN k_id = 'VARCHAR' THEN json_extract_string(p, '$.transaction_id') END AS transaction_id,
       CASE WHEN k_acc = 'VARCHAR' THEN json_extract_string(p, '$.account_id') END AS account_id,
       CASE WHEN k_rec = 'VARCHAR' THEN json_extract_string(p, '$.recipient_id') END AS recipient_id,
       CASE WHEN k_amount = 'NAN' THEN CAST('NaN' AS DOUBLE)
            WHEN k_amount IN {_NUMERIC} THEN CAST(s_amount AS DOUBLE) END AS amount,
       iso_time AS event_time,
       CASE WHEN k_type = 'VARCHAR' THEN json_extract_string(p, '$.transaction_type') END AS transaction_type
FROM verdict"""
