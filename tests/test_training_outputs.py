"""The baselines a training run saves: the feature rows are exact."""

from pyspark.sql import functions as F

from compare import assert_same
from compare import data_dir, duck
from ledgerguard.plans import training, training_sql


def test_training_feature_baselines_match_sql(spark):
    tables = data_dir("sf0.001")
    out = training.training_outputs_job(spark, tables)
    assert sorted(r[0] for r in out.select("column_name").collect()) == [
        "amount", "fraud_probability", "recipient_txn_count_recent", "sender_txn_count_recent",
    ]
    assert out.select("model_version").distinct().count() == 1
    features = out.filter(F.col("column_name") != "fraud_probability").select("column_name", "breakpoints", "reference_pct")
    sql = f"SELECT column_name, breakpoints, reference_pct FROM ({training_sql.TRAINING_FEATURE_BASELINES_SQL})"
    assert_same(features, duck(tables), sql)
