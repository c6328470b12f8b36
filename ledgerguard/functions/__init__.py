"""Column builders: the per-row rules of the engine as JVM-side expressions."""

from ledgerguard.functions.rules import (
    block_threshold,
    cost_decision,
    entity_key,
    event_micros,
    high_amount,
    is_cash_out,
    is_transfer,
    log_amount,
    psi_status,
    rules_score,
    step_vector,
)
