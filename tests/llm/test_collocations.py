"""Collocations against SQL that counts every phrase.  All texts are made up for the tests."""

import random
from importlib.resources import files

import duckdb
import pytest
from compare import assert_same, data_dir

from ledgerguard.llm.collocations import collocations_job, mine_collocations

SQL = files("ledgerguard.llm").joinpath("collocations.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_collocations_match_sql(spark, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(scale)}/documents.parquet')")
    assert_same(collocations_job(spark, data_dir(scale)), con, SQL)


def test_odd_texts(spark):
    rng = random.Random(5)
    vocabulary = ["New", "york", "é日", "a", "b", "c", "the", "x\x00y", "#"]
    texts = [None, "", " \t", "...", "a " * 500, "New York;" * 150, "new\tyork  is big! " * 120]
    texts += ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t", ", ", "\n"]) for _ in range(rng.randrange(3000))) for _ in range(12)]
    rows = [(i, t, rng.choice(["x", "und", None]), "clash", 7) for i, t in enumerate(texts * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, n int")
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", [r[:3] for r in rows])
    found = mine_collocations(spark, docs).withColumnRenamed("part", "lang")
    assert found.count() > 10
    assert_same(found, con, SQL)
    assert mine_collocations(spark, docs.limit(0)).count() == 0
