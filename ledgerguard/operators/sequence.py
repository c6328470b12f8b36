"""The sender's previous transactions as sequence features.

Each row gets the step vectors of the up to ``length`` rows just before it in
its sender's (timestamp, transaction_id) order, oldest first; missing slots are
zero vectors.  There is no age limit, so a predecessor can be far back.

All rows are put in (sender, timestamp, transaction_id) order and cut into even
ranges, each of which takes over the last rows of the ranges before it.  A
predecessor counts if it has the same sender.  A sender with a large share of
all rows, even of one instant, is thus spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import event_micros, step_vector
from ledgerguard.operators.ordering import previous_values


def sequence_columns(length: int = D.SEQUENCE_LENGTH) -> list[str]:
    return [f"seq{i}_{f}" for i in range(length) for f in D.STEP_FIELDS]


def sequence_features(
    df: DataFrame,
    length: int = D.SEQUENCE_LENGTH,
    key: str = "account_id",
    ts: str = "timestamp",
    order_id: str = "transaction_id",
    vector: Column | None = None,
    threshold: float = D.HIGH_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Add the ``seq{i}_{field}`` columns (20 for the default length of 5)."""
    vec = vector if vector is not None else step_vector("amount", "transaction_type", threshold)
    step = F.struct(F.col(key).alias("sender"), vec.alias("vector"))
    steps = previous_values(df, [key, event_micros(ts), order_id], step, length, "_step")

    def value(slot: int, field: int) -> Column:
        earlier = F.col(f"_step{length - slot}")
        return F.when(earlier.isNotNull() & earlier["sender"].eqNullSafe(F.col(key)), earlier["vector"][field]).otherwise(0.0)

    values = [value(i, j).alias(f"seq{i}_{f}") for i in range(length) for j, f in enumerate(D.STEP_FIELDS)]
    return steps.select(*df.columns, *values)
