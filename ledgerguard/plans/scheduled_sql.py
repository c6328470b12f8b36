"""Reference SQL (DuckDB dialect) for the scheduled scoring runs: what becomes of each day's messages."""

from ledgerguard.plans.events_sql import VALIDATE_EVENTS_SQL

SCHEDULED_SCORING_SQL = f"""
SELECT CAST(ingest_time AS DATE) AS day, count(*) AS messages, count(*) FILTER (NOT is_valid) AS rejected,
       count(*) FILTER (is_valid) AS scored
FROM ({VALIDATE_EVENTS_SQL}) v JOIN payment_events USING (offset_id) GROUP BY ALL"""
