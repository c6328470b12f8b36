"""Repeated byte strings against a plain search.  All texts are made up for the tests."""

import hashlib
import random

from ledgerguard.llm.repeated_bytes import COVER, PERIOD, remove_repeated_bytes


def plain_search(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i : i + length]] = seen.get(d[i : i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((len(d), edges[::2], edges[1::2], bytes(b for b, g in zip(d, gone) if not g)))
    return out


def noise(rng, n):
    return "".join(rng.choice("abcdefgh ijklé日\n") for _ in range(n))


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_match_a_plain_search(spark, documents):
    rng = random.Random(3)
    passage, long = noise(rng, 700), noise(rng, 1500)
    texts = [None, "", "x", "ab" * 900, "z" * 399, "z" * 400, "z" * 401, long, long, long[:1000] + "!" + long[1001:]]
    # The passage at any offset, whole or in part, next to other text or at an edge.
    for n in (0, 1, 5, 100, 306, 307, 700):
        texts += [noise(rng, n) + passage[rng.randrange(200) :] + noise(rng, n), noise(rng, n) + passage[: 300 + n]]
    texts += [passage[100:460], passage[:420] + passage[50:], noise(rng, 3000)] + [noise(rng, 50) + passage[150:600]] * 3
    found = sorted(remove_repeated_bytes(spark, documents(texts)).collect(), key=lambda r: r.doc_id)
    assert len(found) == len(texts)
    for r, text, (n, starts, ends, kept) in zip(found, texts, plain_search(texts, 400)):
        whole = (text or "").encode()
        assert (r.n_bytes, r.starts, r.ends) == (n, starts, ends), r.doc_id
        assert (whole if r.kept is None else bytes(r.kept)) == kept
        assert r.text_sha256 == hashlib.sha256(whole).hexdigest()


def test_null_and_repeated_ids_and_no_rows(spark, documents):
    text = noise(random.Random(1), 500)
    rows = spark.createDataFrame([(None, text), (4, text), (4, text), (None, "short"), (5, None)], "doc_id long, text string")
    found = remove_repeated_bytes(spark, rows).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.starts) for r in found) == sorted(
        [("None", len(text.encode()), [0]), ("4", len(text.encode()), [0]), ("4", len(text.encode()), [0]), ("None", 5, []), ("5", 0, [])])
    assert remove_repeated_bytes(spark, documents([])).count() == 0
