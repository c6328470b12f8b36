"""Languages on held-out documents; secrets against plain patterns and made-up strings."""

import hashlib
import os

from pyspark.sql import functions as F

from ledgerguard.llm.language_id import MAX_SAMPLES, draw_samples, language_job, learn_languages, predict_languages
from ledgerguard.llm.secret_scan import find_secrets, labelled_strings, learn_ratios, secrets_job


def folder(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(folder("sf0.01"), "documents.parquet"))
    found = language_job(spark, folder("sf0.01"))
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert found.count() == docs.count()
    assert right > 0.95


def test_rare_languages_are_learned(spark, documents):
    common = spark.range(40_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 3 = 0, 'de', 'en')").alias("lang"), F.expr(
        "concat(if(id % 3 = 0, 'der Hund und die Katze ', 'the cat and the dog '), id)").alias("text"))
    rare = spark.createDataFrame([(50_000 + i, "fi", f"kissa ja koira {i}") for i in range(4)], common.schema)
    docs = common.unionByName(rare)
    drawn = {r.lang: r["count"] for r in draw_samples(docs).groupBy("lang").count().collect()}
    assert drawn == {"fi": 4, "de": (MAX_SAMPLES - 4) // 2, "en": (MAX_SAMPLES - 4) // 2}
    model = learn_languages(docs.join(draw_samples(docs), ["doc_id", "lang"], "left_semi"))
    rows = predict_languages(documents(["koira ja kissa", "the dog and the cat", "die Katze und der Hund"]), model).collect()
    assert [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)] == ["fi", "en", "de"]


def test_odd_texts_have_a_language(spark, documents):
    samples = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20, "text string, lang string")
    rows = predict_languages(documents([None, "", "12 !", "the dog", "die Katze und der Hund", "the " * 50_000]), learn_languages(samples)).collect()
    found = [r.lang_pred for r in sorted(rows, key=lambda r: r.doc_id)]
    assert found == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in rows)
    assert predict_languages(documents(["a"]), learn_languages(samples.limit(0))).first().lang_pred == "und"


def test_secrets(spark, documents):
    # All credentials here are made up for the test.
    samples = spark.createDataFrame(
        [(hashlib.sha256(bytes([i])).hexdigest()[:30] + "Zq9X", True) for i in range(200)] + [("configuration_of_the_service", False)] * 200, "token string, is_random boolean")
    texts = [None, "", 'é Token = "abc-123"', "token=abc", "AKIA" + "A1" * 8, "AKIA" + "B" * 15, "x " + "0a" * 12, "0a" * 9,
             "id 8f3a9Zq9Xc41d07be2Zq9Xa6 end", "configuration_of_the_service_of_the", "secret: " + "ab" * 15]
    rows = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents(texts), learn_ratios(samples)).collect()}
    assert [rows[i] for i in range(len(texts))] == [
        [], [], [("assign", 2, 18)], [], [("access", 0, 20)], [], [("hex", 2, 26)], [], [("random", 3, 27)], [],
        [("assign", 0, 38), ("hex", 8, 38)]]
    assert secrets_job(spark, folder("odd")).count() == 1000


def test_keywords_and_words_are_not_samples_of_random_strings(spark, documents):
    # All credentials here are made up for the test.
    texts = ["the password=letmeinplease2024 is old", "set api_key = 'kD83jf02Kd9x1Lq' here", "AKIA" + "Q1Z9" * 4, None, "", "plain words"]
    rows = labelled_strings(documents(texts)).collect()
    assert {r.token for r in rows if r.is_random} == {"kD83jf02Kd9x1Lq", "AKIA" + "Q1Z9" * 4}
    assert {r.token for r in rows if not r.is_random} == {"password", "api_key", "here", "plain", "words"}
    assert labelled_strings(documents(["one", "two words", "three more words"]), 2).count() == 1
