"""Sampled encodings: exact round trips, repeatable draws, and the right distribution."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerguard.llm.subwords import _encode, decode_ids, decode_texts, default_model, encode_block, encode_texts, load_pieces
from ledgerguard.llm.words import blocks, mix


@pytest.fixture(scope="module")
def pieces():
    with open(default_model(), "rb") as file:
        return load_pieces(file.read())


def test_round_trip_of_odd_texts(spark, documents, pieces):
    rng = random.Random(1)
    alphabet = ["a", "the", " ", "  ", "▁", "\n", "é", "語", "😀", "\x00", "▁▁", "ing", "́", "Z"]
    texts = [None, "", " ", "▁", "   x", "y   ", "a" * 5000, "語" * 300] + ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(400)]
    docs = documents(texts)
    encoded = encode_texts(docs, pieces)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].n_tokens for i in (0, 1)] == [0, 0]
    assert {r.doc_id: r.text for r in decode_texts(encoded, pieces).collect()} == {i: t or "" for i, t in enumerate(texts)}
    again = {r.doc_id: r.token_ids for r in encode_texts(docs.repartition(7), pieces).collect()}
    assert again == {i: r.token_ids for i, r in rows.items()}
    assert encode_texts(documents([]), pieces).count() == 0


def test_segmentations_follow_their_weights(pieces):
    word, n = "then", 20_000
    weight = {i: w for i, w in zip(pieces.ids.tolist(), np.exp(pieces.weights)) if i >= 0}
    text_of = lambda i: pieces.data[pieces.offsets[i] : pieces.offsets[i + 1]].tobytes().decode()
    by_text = {text_of(i): i for i in weight}
    expected = {}
    for cuts in itertools.product([0, 1], repeat=len(word)):
        parts, last = [], 0
        for k, cut in enumerate([*cuts, 1], 1):
            if cut:
                parts.append((" " + word)[last:k])
                last = k
        if all(p in by_text for p in parts):
            expected[tuple(by_text[p] for p in parts)] = np.prod([weight[by_text[p]] for p in parts])
    total = sum(expected.values())
    block = next(blocks(pa.array([word] * n)))
    ids, first = encode_block(block, mix(np.arange(n, dtype=np.uint64)), pieces)
    drawn = [tuple(ids[a:b].tolist()) for a, b in zip(first[:-1], first[1:])]
    for path, w in expected.items():
        p = w / total
        assert abs(drawn.count(path) / n - p) < 5 * (p * (1 - p) / n) ** 0.5 + 1e-3
    assert decode_ids(ids, first, pieces)[0].tobytes() == (word * n).encode()


def test_memory_does_not_grow_with_a_batch(pieces):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(2000)) for _ in range(160)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    tracemalloc.start()
    assert sum(b.num_rows for b in _encode(iter([batch]), pieces, 0)) == len(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
