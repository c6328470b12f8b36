"""Exact deduplication against a plain grouping, and the perfect hash on its own."""

import hashlib
import re

import numpy as np

from ledgerguard.llm.exact_dedup import exact_duplicates, perfect_hash, remove_exact_duplicates, slots
from ledgerguard.llm.near_dedup import remove_near_duplicates


def test_perfect_hash_is_minimal_and_rejects_strangers():
    rng = np.random.default_rng(1)
    for n in (0, 1, *[2, 3, 4, 5] * 50, 5000):
        known = rng.integers(0, 1 << 63, (n, 4)).astype(np.uint64)
        sizes, taken, slot = perfect_hash(known)
        assert sorted(slot) == list(range(n))
        assert (slots(known, sizes, taken) == slot).all()
        strangers = rng.integers(0, 1 << 63, (100, 4)).astype(np.uint64)
        at = slots(strangers, sizes, taken)
        assert ((at >= -1) & (at < max(n, 1))).all()


def test_smallest_id_of_equal_texts_stays(spark, documents):
    texts = ["a b", None, "a\n\t b", "", "c", "a b ", " ", "c", "é" * 5000, "a b", "c", "A b", None, "x" * 200_000]
    texts += ["hot"] * 40
    rows = {r.doc_id: r for r in exact_duplicates(spark, documents(texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, t in enumerate(plain):
        r = rows[i]
        assert (r.keep_id, r.group_size, r.kept) == (plain.index(t), plain.count(t), plain.index(t) == i)
        assert r.text_sha256 == hashlib.sha256(t.encode()).hexdigest()


def test_null_and_repeated_ids(spark):
    rows = [(None, "only here"), (None, "shared"), (7, "shared"), (3, "twice"), (3, "twice"), (9, "one"), (9, "other"), (None, "pair"), (None, "pair")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted([("None", "only here"), ("7", "shared"), ("3", "twice"), ("9", "one"), ("9", "other"), ("None", "pair")])
    found = exact_duplicates(spark, docs)
    assert found.count() == len(rows) and found.where("kept").count() == len(expected)
    for remove in (remove_exact_duplicates, remove_near_duplicates):
        assert sorted((str(r.doc_id), r.text) for r in remove(spark, docs).collect()) == expected


def test_empty_table(spark, documents):
    assert exact_duplicates(spark, documents([])).count() == 0
