"""Removed passages against a plain scan over all windows."""

import random
import re

from ledgerguard.llm.substring_dedup import remove_repeats


def plain(texts, window):
    seen, out = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def test_equals_a_plain_scan(spark, documents):
    rng = random.Random(8)
    for vocabulary in (["a", "b"], [f"w{i}" for i in range(9)], [f"w{i}" for i in range(3000)]):
        some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
        passages = [some(n) for n in (19, 20, 20, 21, 22, 25, 40, 60, 200)] + [["a"] * 30, ["a"] * 19 + ["b"], ["x"] + ["a", "a"] * 9 + ["y"]]
        texts = [None, "", "a", " ".join(["a"] * 70)]
        for _ in range(120):
            parts = [rng.choice([rng.choice(passages), some(rng.randint(0, 12))]) for _ in range(rng.randint(1, 5))]
            texts.append(" \n".join(w for p in parts for w in p))
        texts += [texts[-1]] * 3
        rows = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(spark, documents(texts)).collect()}
        assert [rows[i] for i in range(len(texts))] == plain(texts, 20)


def test_empty_table(spark, documents):
    assert remove_repeats(spark, documents([])).count() == 0
