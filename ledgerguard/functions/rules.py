"""Per-row fraud rules as Spark ``Column`` expressions.

All of them stay inside whole-stage code generation; none needs Python on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerguard import defaults as D


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def high_amount(amount="amount", threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> Column:
    """True when the amount is at or above the threshold; null and NaN give false.

    Spark orders NaN above every number, so NaN is excluded explicitly.
    """
    a = _col(amount)
    return F.coalesce((a >= F.lit(float(threshold))) & ~F.isnan(a), F.lit(False))


def is_transfer(tx_type="transaction_type") -> Column:
    """Exact, case-sensitive match on TRANSFER; a null type gives false."""
    return _col(tx_type).eqNullSafe(F.lit("TRANSFER"))


def is_cash_out(tx_type="transaction_type") -> Column:
    """Exact, case-sensitive match on CASH_OUT; a null type gives false."""
    return _col(tx_type).eqNullSafe(F.lit("CASH_OUT"))


def log_amount(amount="amount") -> Column:
    """ln(1 + amount); null for null, NaN or amounts at or below -1."""
    a = _col(amount)
    return F.when((a > F.lit(-1.0)) & ~F.isnan(a), F.log1p(a))


def step_vector(amount="amount", tx_type="transaction_type", threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> Column:
    """The four-value step of a sender's history: log amount and three 0/1 flags."""
    return F.array(
        log_amount(amount),
        high_amount(amount, threshold).cast("double"),
        is_transfer(tx_type).cast("double"),
        is_cash_out(tx_type).cast("double"),
    )


def rules_score(amount="amount", tx_type="transaction_type", threshold: float = D.HIGH_AMOUNT_THRESHOLD) -> Column:
    """1.0 for a high transfer or cash-out, otherwise 0.0; never null."""
    hit = high_amount(amount, threshold) & (is_transfer(tx_type) | is_cash_out(tx_type))
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def block_threshold(amount="amount", false_positive_cost: float = D.FALSE_POSITIVE_COST) -> Column:
    """Cost-based block cutoff c / (c + amount).

    Blocking is worth it when p * amount >= (1 - p) * c, i.e. p >= c / (c + amount).
    Null when the amount is null or the denominator is 0; NaN stays NaN.
    """
    c = F.lit(float(false_positive_cost))
    return F.try_divide(c, c + _col(amount))


def cost_decision(score="fraud_probability", cutoff="threshold_used", review_band: float = D.REVIEW_BAND) -> Column:
    """'block' at or above the cutoff, 'review' at or above band x cutoff, else 'allow'.

    A null or NaN score has no decision.
    """
    p = _col(score)
    c = _col(cutoff)
    return (
        F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
        .when(p >= c, F.lit("block"))
        .when(p >= c * F.lit(float(review_band)), F.lit("review"))
        .otherwise(F.lit("allow"))
    )


def psi_status(psi="psi", moderate: float = D.PSI_MODERATE, alert: float = D.PSI_ALERT) -> Column:
    """'alert' at or above the alert bound, 'moderate' at or above the lower one, else 'stable'."""
    v = _col(psi)
    return (
        F.when(v >= F.lit(float(alert)), F.lit("alert"))
        .when(v >= F.lit(float(moderate)), F.lit("moderate"))
        .otherwise(F.lit("stable"))
    )


def entity_key(c) -> Column:
    """A never-null grouping key that keeps every id distinct and puts all nulls in one group.

    Joins and windows on it need no null-safe comparison, so they keep the
    hash partitioning of the column itself.
    """
    v = _col(c).cast("string")
    return F.when(v.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("="), v))


def event_micros(ts="timestamp") -> Column:
    """Event time as microseconds since the Unix epoch (exact, zone-free)."""
    return F.unix_micros(_col(ts).cast("timestamp"))
