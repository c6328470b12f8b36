"""Jobs that train on the ledger: the parts of their output that do not depend on a model are exact."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from compare import assert_same
from compare import data_dir, duck
from ledgerguard.plans import evaluation_sql, training


def test_rules_row_of_the_comparison_is_exact(spark):
    tables = data_dir("sf0.001")
    out = training.model_comparison_job(spark, tables)
    assert sorted(r[0] for r in out.select("model").collect()) == ["rules", "sequence", "trees"]
    assert out.select("rows").distinct().count() == 1
    sql = f"SELECT * FROM ({evaluation_sql.EVALUATION_REPORT_SQL}) WHERE model = 'rules'"
    assert_same(out.filter(F.col("model") == "rules"), duck(tables), sql)


def test_backtest_counts_the_labels_not_yet_known(spark):
    tables = data_dir("sf0.001")
    out = {r["side"]: r for r in training.label_delay_backtest_job(spark, tables).collect()}
    features = training.written_features(spark, tables).select("transaction_id", "timestamp").collect()
    last = max(r["timestamp"] for r in features)

    def known(r):
        u = int(hashlib.md5(f"0:{r['transaction_id']}".encode()).hexdigest()[:8], 16) / 2**32
        micros = round((3.0 + 11.0 * u) * 86_400_000_000)
        return r["timestamp"] + dt.timedelta(microseconds=micros) <= last

    kept = sum(1 for r in features if known(r))
    assert out["all_labels"]["rows_used"] == len(features) and out["all_labels"]["labels_missing"] == 0
    assert out["known_labels"]["rows_used"] == kept
    assert out["known_labels"]["labels_missing"] == len(features) - kept
    for side in out.values():
        assert side["train_rows"] + side["test_rows"] == side["rows_used"]
