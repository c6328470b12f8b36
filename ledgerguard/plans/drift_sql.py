"""Reference SQL (DuckDB dialect) for the drift reports."""

from ledgerguard.plans.transactions_sql import TRANSACTIONS_CTE

_PROBS = ", ".join(str(i / 10) for i in range(11))


def baseline_sql(values: str, column_name: str) -> str:
    """Fit one baseline from ``values`` (a query with one DOUBLE column ``value``)."""
    return f"""(
WITH v AS (SELECT value FROM ({values}) WHERE value IS NOT NULL AND NOT isnan(value)),
e AS (SELECT list_sort(list_distinct(quantile_cont(value, [{_PROBS}]))) AS edges, count(*) AS n FROM v),
b AS (SELECT least(len(list_filter(edges, lambda x: x <= value)), len(edges) - 1) - 1 AS bin FROM v, e),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
idx AS (SELECT unnest(range(0, len(edges) - 1)) AS bin FROM e),
shares AS (SELECT list(greatest(coalesce(c.cnt, 0) / (SELECT n FROM e), 1e-6) ORDER BY idx.bin) AS pct
           FROM idx LEFT JOIN c USING (bin))
SELECT '{column_name}' AS column_name, edges AS breakpoints,
       coalesce((SELECT pct FROM shares), []) AS reference_pct,
       CAST(len(edges) - 1 AS INTEGER) AS n_bins
FROM e)"""


DRIFT_BASELINE_SQL = f"""WITH {TRANSACTIONS_CTE}
SELECT * FROM {baseline_sql("SELECT amount AS value FROM transactions", "amount")}"""

DRIFT_BASELINES_SQL = f"""
SELECT * FROM {baseline_sql("SELECT amount AS value FROM score_log", "amount")}
UNION ALL
SELECT * FROM {baseline_sql("SELECT fraud_probability AS value FROM score_log", "fraud_probability")}"""


def bins_sql(current: str, columns: list[str], baselines: str, groups: list[str], scale: str = "1.0") -> str:
    """Per (groups, baseline): rows, in-bin rows, and one row per bin with its floored shares.

    ``current`` is a query over the current rows with the ``groups`` columns,
    ``baselines`` a query with model_version, column_name, breakpoints and
    reference_pct.
    """
    g = "".join(f"{x}, " for x in groups)
    vals = " UNION ALL ".join(
        f"SELECT {g}'{c}' AS column_name, CAST({c} AS DOUBLE) * {scale if c == 'amount' else '1.0'} AS value FROM cur"
        for c in columns
    )
    using = ", ".join(groups + ["model_version", "column_name"])
    return f"""
cur AS ({current}),
b AS (SELECT DISTINCT ON (model_version, column_name) model_version, column_name, breakpoints, reference_pct
      FROM ({baselines}) WHERE column_name IN ({", ".join(f"'{c}'" for c in columns)})),
v AS ({vals}),
n AS (SELECT {g}count(*) AS rows FROM cur {"GROUP BY ALL" if groups else ""}),
binned AS (
  SELECT {"".join(f"v.{x}, " for x in groups)}b.model_version, b.column_name,
         CASE WHEN value IS NULL OR isnan(value) OR len(breakpoints) < 2 OR value < breakpoints[1]
                   OR value > breakpoints[len(breakpoints)] THEN NULL
              ELSE least(len(list_filter(breakpoints, lambda x: x <= value)), len(breakpoints) - 1) - 1 END AS bin
  FROM b JOIN v USING (column_name)),
c AS (SELECT {g}model_version, column_name, bin, count(*) AS cnt FROM binned WHERE bin IS NOT NULL GROUP BY ALL),
base AS (SELECT {g}b.*, n.rows FROM b CROSS JOIN n),
idx AS (SELECT {g}model_version, column_name, reference_pct, rows, unnest(range(0, len(breakpoints) - 1)) AS bin FROM base),
terms AS (
  SELECT {g}model_version, column_name, greatest(coalesce(cnt, 0) / rows, 1e-6) AS c,
         greatest(reference_pct[bin + 1], 1e-6) AS r
  FROM idx LEFT JOIN c USING ({using}, bin)),
sums AS (SELECT {g}model_version, column_name, sum((c - r) * ln(c / r)) AS psi, sum(c * ln(c / r)) AS kl
         FROM terms GROUP BY ALL),
inb AS (SELECT {g}model_version, column_name, sum(cnt) AS in_bins FROM c GROUP BY ALL),
result AS (
  SELECT {"".join(f"base.{x}, " for x in groups)}base.model_version, base.column_name,
         CAST(len(base.breakpoints) - 1 AS INTEGER) AS n_bins, base.rows,
         coalesce(inb.in_bins, 0) AS in_bins, coalesce(sums.psi, 0.0) AS psi, coalesce(sums.kl, 0.0) AS kl
  FROM base LEFT JOIN sums USING ({using}) LEFT JOIN inb USING ({using}))"""


STATUS_EXPR = "CASE WHEN psi >= 0.25 THEN 'alert' WHEN psi >= 0.1 THEN 'moderate' ELSE 'stable' END"
PRODUCTION_BASELINES = """SELECT d.* FROM drift_baselines d JOIN model_runs m USING (model_version)
WHERE m.role = 'production'"""
SCORE_LOG_COLUMNS = ["amount", "fraud_probability"]

PSI_SQL = f"""WITH {bins_sql("SELECT * FROM score_log", SCORE_LOG_COLUMNS, "SELECT * FROM drift_baselines", [])}
SELECT model_version, column_name, n_bins, rows, in_bins, psi FROM result"""

KL_DIVERGENCE_SQL = f"""WITH {bins_sql("SELECT * FROM score_log", SCORE_LOG_COLUMNS, "SELECT * FROM drift_baselines", [])}
SELECT model_version, column_name, kl FROM result"""

DRIFT_REPORT_SQL = f"""WITH {bins_sql("SELECT * FROM score_log", SCORE_LOG_COLUMNS, PRODUCTION_BASELINES, [])}
SELECT column_name, n_bins, psi, {STATUS_EXPR} AS status FROM result"""

DRIFT_ALERTS_SQL = f"""WITH {bins_sql("SELECT * FROM score_log", SCORE_LOG_COLUMNS, PRODUCTION_BASELINES, [])}
SELECT column_name, psi FROM result WHERE psi >= 0.25"""

_DAILY = "SELECT *, CAST(timezone('UTC', scored_at) AS DATE) AS day FROM score_log"

ROLLING_PSI_SQL = f"""WITH {bins_sql(_DAILY, SCORE_LOG_COLUMNS, PRODUCTION_BASELINES, ["day"])}
SELECT day, column_name, rows, psi, {STATUS_EXPR} AS status FROM result"""

DRIFT_LEAD_TIME_SQL = f"""WITH {bins_sql(_DAILY, SCORE_LOG_COLUMNS, PRODUCTION_BASELINES, ["day"])},
r AS (SELECT day, column_name, {STATUS_EXPR} AS status FROM result),
f AS (SELECT column_name, min(day) FILTER (WHERE CAST(day AS TIMESTAMP) >= TIMESTAMP '2024-01-21 00:00:00'
                                             AND status = 'alert') AS first_alert_day
      FROM r GROUP BY column_name)
SELECT column_name, first_alert_day,
       (epoch_us(CAST(first_alert_day AS TIMESTAMP) + INTERVAL 24 HOUR) - epoch_us(TIMESTAMP '2024-01-21 00:00:00'))
         / 3600000000.0 AS lead_time_hours
FROM f"""

DRIFT_STRESS_TEST_SQL = f"""WITH {bins_sql("SELECT * FROM score_log", ["amount"], PRODUCTION_BASELINES, [])},
after AS (
  WITH {bins_sql("SELECT * FROM score_log", ["amount"], PRODUCTION_BASELINES, [], scale="8.0")}
  SELECT column_name, psi FROM result
)
SELECT result.column_name, result.psi AS psi_before, after.psi AS psi_after,
       CASE WHEN after.psi >= 0.25 THEN 'alert' WHEN after.psi >= 0.1 THEN 'moderate' ELSE 'stable' END AS status_after
FROM result JOIN after USING (column_name)"""

PSI_STATUS_SQL = f"""
SELECT timezone('UTC', checked_at) AS checked_at, column_name, psi, {STATUS_EXPR} AS derived_status,
       {STATUS_EXPR} = status AS agrees
FROM drift_checks"""

LATEST_DRIFT_STATUS_SQL = """
SELECT column_name, timezone('UTC', newest.checked_at) AS checked_at, newest.psi AS psi, newest.status AS status, checks
FROM (SELECT column_name, max({'checked_at': checked_at, 'psi': psi, 'status': status}) AS newest, count(*) AS checks
      FROM drift_checks GROUP BY column_name)"""

DRIFT_BASELINE_ROUNDTRIP_SQL = """
SELECT model_version, column_name, breakpoints, reference_pct FROM drift_baselines"""
