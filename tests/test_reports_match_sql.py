"""Every report with reference SQL returns what the SQL states, on small and odd tables."""

import importlib

import pytest

from compare import assert_same
from compare import data_dir, duck

REPORTS = {
    "transactions": [
        "csv_scan", "canonical_transactions", "transaction_ids", "high_amount_flag", "type_flags", "step_vector",
        "rules_score", "block_threshold", "sender_velocity", "recipient_velocity", "sequence_features",
        "feature_table", "trailing_aggregates", "feature_profile", "time_split", "split_summary",
        "time_ordered_export", "build_dataset", "calibration_profile", "ledger_quality",
    ],
    "evaluation": ["pr_curve", "precision_at_recall", "roc_auc", "average_precision", "evaluation_report"],
    "monitoring": [
        "cost_decision", "top_contributions", "decision_counts", "decision_mix", "score_histogram", "latency_percentiles",
        "labels_as_of", "label_snapshot_join", "rolling_precision_recall", "expected_cost", "shadow_review", "audit_log",
        "cutoff_policies", "label_maturity",
    ],
    "drift": [
        "drift_baseline", "drift_baselines", "psi", "psi_status", "drift_report", "drift_alerts",
        "latest_drift_status", "kl_divergence", "rolling_psi", "drift_lead_time", "drift_stress_test",
        "drift_baseline_roundtrip",
    ],
    "events": ["read_event_stream", "validate_events"],
    "streams": ["stream_flags", "stream_velocity", "stream_sequence", "parity_audit", "stream_monitoring",
                "stream_velocity_bounded", "online_store", "training_snapshots", "live_dashboard", "ledger_parity", "decision_trace"],
    "training": ["evaluation_gate"],
}

CASES = [(m, n) for m, names in REPORTS.items() for n in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_report_matches_sql(spark, scale, module, name):
    tables = data_dir(scale)
    jobs = importlib.import_module(f"ledgerguard.plans.{module}")
    sql = importlib.import_module(f"ledgerguard.plans.{module}_sql")
    df = getattr(jobs, f"{name}_job")(spark, tables)
    assert_same(df, duck(tables), getattr(sql, f"{name.upper()}_SQL"))
