"""Filter audits against SQL that looks at every document.  All texts are made up for the tests."""

from importlib.resources import files

import duckdb
import pytest
from compare import assert_same, data_dir, duck

from ledgerguard.llm.filter_audit import audit_filters, filter_audit_job

SQL = files("ledgerguard.llm").joinpath("filter_audit.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, scale):
    con = duck(data_dir(scale))
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir(scale)}/{name}.parquet')")
    assert_same(filter_audit_job(spark, data_dir(scale)), con, SQL)


def test_odd_rows(spark):
    words = " ".join(f"w{i}" for i in range(120))
    rows = [(1, None, None), (2, "", "x"), (3, words, "x"), (4, words, None), (5, "É" * 5 + "A", "x"), (6, "a a\ta\n| b", "x"), (7, words.upper(), "x"), (8, words, "x")]
    labels = [(3, 1, 0), (8, 1, 1), (6, 0, 1), (6, None, None), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    con.execute("CREATE TABLE labels AS SELECT * FROM (VALUES (3, 1, 0), (8, 1, 1), (6, 0, 1), (99, 1, 1)) t(doc_id, quality, toxic)")
    found = audit_filters(spark, docs.selectExpr("*", "'clash' AS part", "1 AS fails", "'z' AS digest"), marks)
    assert_same(found, con, SQL)
    assert audit_filters(spark, docs.limit(0), marks).count() == 0


def test_rows_without_own_id_count(spark):
    docs = spark.createDataFrame([(None, "a", "x"), (None, "a", "x"), (3, "b", "x"), (3, "b", "x")], "doc_id long, text string, lang string")
    found = audit_filters(spark, docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    last = found.where("filter_order = 'EABCD' and step = 1").first()
    assert (last.kept, last.removed) == (2, 2)
