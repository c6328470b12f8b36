"""Near-duplicate groups against all pairs compared by brute force."""

import random
import re

import pytest

from ledgerguard.llm import near_dedup
from ledgerguard.llm.components import connected_components
from ledgerguard.llm.near_dedup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def reachable(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b):
                x, y = group[a], group[b]
                group = [min(x, y) if g in (x, y) else g for g in group]
    return group


@pytest.mark.parametrize("members", [1000, 3])
def test_groups_equal_brute_force(spark, documents, monkeypatch, members):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", members)
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [rng.choice(vocabulary) for _ in range(40)]
    texts = [None, "", "  \n", "a b", "A  b", "a b c", "Ähm x", "x " * 20_000]
    for _ in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 200]))]
        for edits in (0, 0, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [rng.choice(vocabulary) for _ in range(30)]) for _ in range(30)]
    rng.shuffle(texts)
    sets = [shingles(t) for t in texts]
    expected = reachable(len(texts), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[a])
    rows = {r.doc_id: r for r in near_duplicates(spark, documents(texts)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, s in enumerate(sets):
        assert (rows[i].n_shingles, rows[i].component_id, rows[i].kept) == (len(s), expected[i], expected[i] == i)


def test_components_of_chains_and_hubs(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    expected = reachable(400, lambda a, b: (a, b) in pairs or (b, a) in pairs)
    found = connected_components(spark, spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    label = {r.node: r.component for r in found}
    assert [label.get(i, i) for i in range(400)] == expected


def test_empty_table(spark, documents):
    assert near_duplicates(spark, documents([])).count() == 0
