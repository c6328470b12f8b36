"""The lexicon's automaton against edit distances, and scores on held-out labels."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerguard.llm.toxicity import QUOTED, TERMS_PER_AUTOMATON, THRESHOLD, build_lexicon, context_weight, find_terms, learn_lexicon
from ledgerguard.llm.toxicity import remove_toxic, toxicity_job, toxicity_scores


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, last[j + 1] + 1, last[j] + (x != y)))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms = ["abcab", "abcba", "éabcd", "bad", "aabbcc"]
    lexicon, rng = build_lexicon(terms), random.Random(4)
    words = terms + ["".join(rng.choice("abcdéx") for _ in range(rng.randint(1, 8))) for _ in range(3000)]
    words += [t[:i] + c + t[j:] for t in terms for i in range(len(t) + 1) for j in (i, i + 1) for c in ("", "a", "z")]
    words = [w for w in words if w]
    text = " ".join(words)
    characters = np.frombuffer(text.upper().encode("utf-32-le"), np.uint32)
    starts, ends, found, distances = find_terms(characters, np.array([0, len(text)]), lexicon)
    got = {(text[a:b]): d for a, b, d in zip(starts, ends, distances)}
    near = {w: min((edits(w, t) for t in terms if len(t) >= 5 or w == t), default=9) for w in words}
    assert got == {w: d for w, d in near.items() if d <= 1}
    assert all(edits(text[a:b], terms[t]) == d for a, b, t, d in zip(starts, ends, found, distances))


def test_quotation_weighs_less_than_address():
    assert context_weight('he said "what a ', '" to them') == QUOTED
    assert context_weight("you ", ", go") > context_weight("a ", " thing") > QUOTED


def test_quoting_is_clean_and_abuse_is_toxic(spark, documents):
    # Made-up words stand for abusive ones.
    samples = spark.createDataFrame([(f"word{i} grobian flegel", 1) for i in range(200)] + [(f"word{i} other", 0) for i in range(800)], "text string, toxic int")
    lexicon = learn_lexicon(samples)
    assert lexicon.weights[:, 0].min() > 0.99
    texts = ['They said "what a grobian" and left.', 'One wrote "grobian", another wrote "flegel", and a third said "grobian" again.',
             "You are a grobian.", "What a grobian!", 'They said "hello" to everyone there. You grobian, go away.',
             '"Good day", they said, you grobian, "and goodbye".']
    rows = toxicity_scores(documents(texts), lexicon).collect()
    assert [r.score >= THRESHOLD for r in sorted(rows, key=lambda r: r.doc_id)] == [False, False, True, True, True, True]
    assert sorted(r.doc_id for r in remove_toxic(documents(texts), lexicon).collect()) == [0, 1]


def test_every_term_with_evidence_is_kept(spark, documents):
    # Made-up words stand for abusive ones.
    terms = ["".join(random.Random(i).choices("abcdefghij", k=9)) for i in range(TERMS_PER_AUTOMATON + 20)]
    samples = spark.createDataFrame([(" ".join(terms), 1)] * 30 + [("other", 0)] * 70, "text string, toxic int")
    lexicon = learn_lexicon(samples)
    assert sorted(lexicon.terms) == sorted(terms)
    rows = toxicity_scores(documents([f"x {t[:4]}z{t[5:]} y" for t in terms] + terms), lexicon).collect()
    assert all(r.score >= THRESHOLD and r.n_terms == 1 for r in rows)


def test_odd_texts_have_a_score(spark, documents):
    # Made-up words stand for abusive ones.
    samples = spark.createDataFrame([(f"word{i} grobian other", 1) for i in range(20)] + [(f"word{i} other", 0) for i in range(80)], "text string, toxic int")
    lexicon = learn_lexicon(samples)
    assert lexicon.terms == ["grobian"]
    rows = toxicity_scores(documents([None, "", "GROBIAN!", "you groban", "other", "x" * 100_000, "𝔊 grobian"]), lexicon).collect()
    scores = [r.score for r in sorted(rows, key=lambda r: r.doc_id)]
    assert [s >= 0.3 for s in scores] == [False, False, True, True, False, False, True]
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity_scores(documents(["a"]), learn_lexicon(samples.where("toxic = 0"))).first().score == 0


@pytest.mark.parametrize("scale, least", [("sf0.1", 0.9)])
def test_held_out_labels(spark, scale, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity_job(spark, folder).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) >= least
    assert n[1, 1] / (n[1, 1] + n.get((0, 1), 0)) >= least
