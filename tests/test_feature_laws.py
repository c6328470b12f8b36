"""Laws of the point-in-time feature table."""

import math

from pyspark.sql import functions as F

from compare import data_dir
from ledgerguard.plans.features import build_feature_table, feature_columns
from ledgerguard.plans.transactions import load_transactions


def _same(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _rows(df):
    cols = feature_columns()
    return {r["transaction_id"]: tuple(_same(r[c]) for c in cols) for r in df.select(*cols).collect()}


def test_future_rows_never_change_past_features(spark):
    tx = load_transactions(spark, data_dir("odd"))
    cut = "2024-01-15 00:00:00"
    whole = _rows(build_feature_table(tx).filter(F.col("timestamp") < F.lit(cut).cast("timestamp")))
    past = _rows(build_feature_table(tx.filter(F.col("timestamp") < F.lit(cut).cast("timestamp"))))
    assert whole.keys() == past.keys()
    assert whole == past


def test_repartitioning_changes_no_feature(spark):
    tx = load_transactions(spark, data_dir("sf0.001"))
    a = _rows(build_feature_table(tx))
    b = _rows(build_feature_table(tx.repartition(7, "amount")))
    assert a == b


def test_feature_plan_stays_in_the_jvm(spark):
    tx = load_transactions(spark, data_dir("sf0.001"))
    plan = build_feature_table(tx)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_velocity_does_not_depend_on_the_bucket_width(spark):
    from ledgerguard import defaults as D
    from ledgerguard.operators.velocity import trailing_sums

    tx = load_transactions(spark, data_dir("odd")).select("transaction_id", "recipient_id", "timestamp", "amount")
    measures = {"n": F.lit(1).cast("long"), "s": F.when(F.isnan("amount"), None).otherwise(F.col("amount"))}
    results = []
    for width in (D.MICROS_PER_MINUTE, D.MICROS_PER_HOUR, 30 * D.MICROS_PER_DAY):
        out = trailing_sums(tx, "recipient_id", "timestamp", D.MICROS_PER_DAY, measures, bucket_micros=width)
        results.append({r["transaction_id"]: (r["n"], None if r["s"] is None else round(r["s"], 4)) for r in out.collect()})
    assert results[0] == results[1] == results[2]
