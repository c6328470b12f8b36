"""Test windows found through suffix arrays against a plain search."""

import random
import re

import pytest

from ledgerguard.llm import decontaminate
from ledgerguard.llm.decontaminate import find_matches, remove_contaminated


def plain(text, items, size):
    """Hit words and items of one text, by comparing every position with every window."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        m = min(size, len(own))
        for k in range(len(own) - m + 1 if m else 0):
            for i in range(len(words) - m + 1):
                if words[i : i + m] == own[k : k + m]:
                    hit.update(range(i, i + m))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def longest(text, items, size):
    """Most consecutive words that a text shares with one item, if they hold a window of it."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, most = split(text), 0
    for own in (split(t) for _, t in items):
        row = [0] * (len(own) + 1)
        for word in words:
            row = [0] + [row[k] + 1 if word == w else 0 for k, w in enumerate(own)]
            if own and max(row) >= min(size, len(own)):
                most = max(most, max(row))
    return most


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_matches_equal_a_plain_search(spark, documents, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["a", "b", "Ä", "c1", "D"]) for _ in range(n))
    items = [(i, some(n)) for i, n in enumerate([3, 5, 6, 7, 12, 4, 20])] + [(7, None), (8, ""), (9, "..."), (10, "zz")]
    texts = [None, "", "zz", "ZZ-zz", "?"] + [some(rng.randint(1, 60)) for _ in range(60)]
    texts += [items[6][1], "", items[6][1] + ", x " + items[4][1], "a " * 30_000]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = {r.doc_id: r for r in find_matches(documents(texts), benchmark, 5).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, t in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_hit, sorted(r["items"])) == plain(t, items, 5), t
        assert sum(b - a for a, b in zip(r.match_starts, r.match_ends)) == r.n_hit
        assert all(b < a for b, a in zip(r.match_ends, r.match_starts[1:]))
        assert r.longest_match == longest(t, items, 5), t


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_neighbouring_items_are_matches_of_their_own(spark, documents, monkeypatch, part_bytes):
    monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
    items = [(k, " ".join(f"w{k}x{i}" for i in range(20))) for k in range(6)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    row = find_matches(documents([" ".join(t for _, t in items)]), benchmark).first()
    assert (row.longest_match, row.n_hit, row.match_starts, row.match_ends) == (20, 120, [0], [120])


def test_affected_documents_go(spark, documents):
    benchmark = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id long, text string")
    docs = documents(["x One, two three four five six seven eight nine TEN.", "one two three four", None])
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    assert remove_contaminated(docs, benchmark.limit(0)).count() == 3
    assert remove_contaminated(documents([]), benchmark).count() == 0


def test_rows_go_by_their_text_and_not_by_their_id(spark):
    item = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([(1, item), (1, "x " + item), (None, "eleven")], "item_id long, text string")
    docs = spark.createDataFrame([(None, item), (None, "fine"), (4, item), (4, "good"), (4, "Eleven!")], "doc_id long, text string")
    assert sorted(r.text for r in remove_contaminated(docs, benchmark).collect()) == ["fine", "good"]
    found = {(r.doc_id, r.n_words): (r.n_hit, r["items"]) for r in find_matches(docs, benchmark).where("n_hit > 0").collect()}
    assert found == {(None, 10): (10, ["1"]), (4, 10): (10, ["1"]), (4, 1): (1, [])}


def test_a_prompt_that_many_items_and_documents_share(spark, documents):
    prompt = " ".join(f"p{i}" for i in range(15))
    benchmark = spark.createDataFrame([(k, f"{prompt} q{k}") for k in range(2000)], "item_id long, text string")
    texts = [f"t{i} {prompt} q{i} t{i} {prompt}" for i in range(300)]
    rows = find_matches(documents(texts), benchmark).collect()
    assert all((r.n_hit, len(r["items"]), r.longest_match) == (31, 2000, 16) for r in rows) and len(rows) == 300
