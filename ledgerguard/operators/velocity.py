"""Trailing-window counts and sums per entity (sender or recipient velocity).

For every transaction at time t the measures are summed over the same
entity's transactions with time in [t - window, t): the lower bound is
inclusive and the upper exclusive, so transactions at the same instant never
see each other.

Counts come from one running sum (see ``velocity``), as they can be added and
subtracted exactly.  Sums of other measures follow a plan designed for entities
that hold a large share of all rows:

1. Rows are reduced to one row per (entity, instant) with the measures
   summed; the aggregate combines map-side, so a hot entity on an hourly clock
   costs a few hundred rows.
2. Time is cut into narrow buckets that divide the window, so a window is the
   end of its first bucket, some whole buckets, and the start of its last.
3. The start and the end come from running sums partitioned by (entity,
   bucket), the whole buckets from a table with one row per (entity, bucket).
   No task holds more than one narrow bucket of one entity, however hot.
4. The parts are added, never subtracted, so very large, tiny and infinite
   amounts affect only the windows that hold them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerguard import defaults as D
from ledgerguard.functions.rules import entity_key, event_micros
from ledgerguard.operators.ordering import running_sums


def trailing_sums(
    df: DataFrame,
    key: str,
    ts: str,
    window_micros: int,
    measures: Mapping[str, Column],
    bucket_micros: int = D.MICROS_PER_HOUR,
) -> DataFrame:
    """Add, per row, the sum of each measure over the entity's rows in [t - window, t).

    Output columns are named like the measures; an empty window gives null.
    A null entity id is one entity of its own.  ``bucket_micros`` sets about how
    finely a hot entity's history is cut; it changes the plan, not the result.
    """
    w = int(window_micros)
    pieces = max(1, w // int(bucket_micros))
    while w % pieces:
        pieces -= 1
    b = w // pieces
    inner = {n: f"_m{i}" for i, n in enumerate(measures)}

    def bucket(t: Column) -> Column:
        return t - F.pmod(t, F.lit(b))

    per_instant = (
        df.select(entity_key(key).alias("_k"), event_micros(ts).alias("_t"), *[c.alias(inner[n]) for n, c in measures.items()])
        .groupBy("_k", "_t")
        .agg(*[F.sum(m).alias(m) for m in inner.values()])
    )
    # Each instant is a data point at t and asks, at t - w, for what follows in that bucket.
    points = per_instant.select(
        "*",
        F.explode(
            F.array(
                F.struct(F.col("_t").alias("x"), F.lit(True).alias("data")),
                F.struct((F.col("_t") - F.lit(w)).alias("x"), F.lit(False).alias("data")),
            )
        ).alias("_p"),
    ).withColumn("_b", bucket(F.col("_p.x")))
    in_bucket = Window.partitionBy("_k", "_b")
    earlier = in_bucket.orderBy("_p.x").rowsBetween(Window.unboundedPreceding, -1)
    onwards = in_bucket.orderBy(F.desc("_p.x"), F.desc("_p.data")).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def edge(m: str) -> Column:
        value = F.when(F.col("_p.data"), F.col(m))
        return F.when(F.col("_p.data"), F.sum(value).over(earlier)).otherwise(F.sum(value).over(onwards))

    edges = points.select("_k", "_b", "_t", F.col("_p.data").alias("_data"), *[edge(m).alias(m) for m in inner.values()])
    between = Window.partitionBy("_k").orderBy("_b").rangeBetween(1 - w, -1)
    whole = (
        per_instant.groupBy("_k", bucket(F.col("_t")).alias("_b"))
        .agg(*[F.sum(m).alias(m) for m in inner.values()])
        .select("_k", "_b", F.lit(True).alias("_data"), *[F.sum(m).over(between).alias(f"{m}_whole") for m in inner.values()])
    )

    def total(m: str) -> Column:
        return F.coalesce(F.col(m) + F.col(f"{m}_whole"), F.col(m), F.col(f"{m}_whole"))

    sums = (
        edges.join(whole, ["_k", "_b", "_data"], "left")
        .groupBy("_k", "_t")
        .agg(*[F.sum(total(m)).alias(n) for n, m in inner.items()])
    )
    keyed = df.withColumn("_k", entity_key(key)).withColumn("_t", event_micros(ts))
    return keyed.join(sums, ["_k", "_t"], "left").drop("_k", "_t")


def velocity(
    df: DataFrame,
    key: str,
    out: str,
    window_minutes: int,
    ts: str = "timestamp",
) -> DataFrame:
    """Count of the entity's other transactions in the window before each row.

    Each transaction enters its entity's count just after its instant and
    leaves it just after the window's length has passed, so the count at a row
    is one running sum over rows, arrivals and departures in (entity, time)
    order.  An entity's changes add up to 0, so the sum runs on over all
    entities and no entity or instant, however hot, has to lie in one task.
    """
    w = F.lit(int(window_minutes) * D.MICROS_PER_MINUTE)
    t = event_micros(ts)

    def entry(x: Column, change: int) -> Column:
        return F.struct(x.alias("_x"), F.lit(change != 0).alias("_is_change"), F.lit(change).cast("long").alias("_change"))

    entries = F.when(t.isNull(), F.array(entry(t, 0))).otherwise(F.array(entry(t, 0), entry(t, 1), entry(t + w, -1)))
    spread = df.select("*", F.col(key).alias("_entity"), F.explode(entries).alias("_e")).select(
        *[F.when(~F.col("_e._is_change"), F.col(c)).alias(c) for c in df.columns], "_entity", "_e.*")
    # At one instant the rows come before the changes, so that they count neither each other nor themselves.
    counted = running_sums(spread, ["_entity", "_x", "_is_change"], ["_change"])
    return counted.where(F.col("_change") == 0).select(*df.columns, F.col("cum__change").alias(out))


def sender_velocity(df: DataFrame, window_minutes: int = D.SENDER_WINDOW_MINUTES, ts: str = "timestamp") -> DataFrame:
    """Add ``sender_txn_count_recent``: the sender's transactions in the 7 days before."""
    return velocity(df, "account_id", "sender_txn_count_recent", window_minutes, ts)


def recipient_velocity(
    df: DataFrame, window_minutes: int = D.RECIPIENT_WINDOW_MINUTES, ts: str = "timestamp"
) -> DataFrame:
    """Add ``recipient_txn_count_recent``: the recipient's incoming transactions in the day before."""
    return velocity(df, "recipient_id", "recipient_txn_count_recent", window_minutes, ts)


def trailing_amounts(df: DataFrame, window_minutes: int = D.SENDER_WINDOW_MINUTES, ts: str = "timestamp") -> DataFrame:
    """Add the sender's 7-day trailing amount total and mean, and the hour of day.

    Only non-null, non-NaN amounts enter the total and mean; a sender with none
    in the window gets total 0 and a null mean.
    """
    valid = F.col("amount").isNotNull() & ~F.isnan("amount")
    sums = trailing_sums(
        df,
        "account_id",
        ts,
        window_minutes * D.MICROS_PER_MINUTE,
        {
            "_amount_sum": F.when(valid, F.col("amount")).otherwise(F.lit(0.0)),
            "_amount_n": F.when(valid, F.lit(1)).otherwise(F.lit(0)).cast("long"),
        },
    )
    n = F.coalesce(F.col("_amount_n"), F.lit(0))
    return (
        sums.withColumn("sender_amount_sum_7d", F.coalesce(F.col("_amount_sum"), F.lit(0.0)))
        .withColumn("sender_amount_mean_7d", F.when(n > 0, F.col("_amount_sum") / n))
        .withColumn("hour_of_day", F.hour(F.col(ts)).cast("int"))
        .drop("_amount_sum", "_amount_n")
    )
