"""Sampled subword encoding over a piece lattice, and lossless decoding.

A SentencePiece vocabulary defines a lattice over each text: every piece that
matches somewhere is an edge.  Forward filtering sums the weight of all paths to
each character; backward sampling then draws one path from the end.  Random
numbers depend on the row's key and the place in the text alone, so a row is cut
the same way wherever and whenever it is encoded.

Pieces never join the end of a word with the space after it, so the lattice of a
text falls apart into stretches: some spaces and the word after them.  Equal
stretches of a block share one forward pass, and all are sampled side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.words import blocks, bound_batches, mix, read_texts

SPACE = 0x2581
"""The vocabulary writes a space as this character; the character itself is encoded as bytes."""
LONGEST_STRETCH = 128
"""Unbroken text is cut every so many characters, which bounds the steps of a pass."""
SHARPNESS = 2.0
"""Power on piece weights: higher keeps closer to the likeliest segmentation, 0 draws all alike."""
BYTE_WEIGHT = 1e-9
BLOCK_BYTES = 1 << 19
"""Text encoded at once.  A pass takes some hundred times the memory of its text, in each task that runs."""

_STEP, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)


@dataclass
class Pieces:
    """A vocabulary: all endings of its pieces, sorted by name, and the bytes each id decodes to.

    An ending that is a piece itself has that piece's id and log-weight; the others have id -1.
    """

    names: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int
    byte_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def _lengthen(names: np.ndarray, characters: np.ndarray, length: int) -> np.ndarray:
    """Sums that name runs of ``length`` characters, from those of their last ``length - 1`` and the first character."""
    return names + (characters + np.uint64(1)) * np.uint64(pow(int(_BASE), length, 1 << 64))


def load_pieces(model: bytes, sharpness: float = SHARPNESS) -> Pieces:
    """Read a SentencePiece model.

    Merge-based models score a piece by its rank alone, so weights follow Zipf's
    law: a piece of rank r weighs 1 / (r + 1), to the power ``sharpness``.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    endings: dict[int, int] = {}
    longest, texts, byte_ids = 1, [], np.zeros(256, np.int32)
    powers = [pow(int(_BASE), k, 1 << 64) for k in range(max(len(processor.id_to_piece(i)) for i in range(processor.get_piece_size())) + 1)]
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i):
            texts.append(b"")
        else:
            name = 0
            for length, character in enumerate(reversed(piece), 1):
                name = (name + (ord(character) + 1) * powers[length]) % (1 << 64)
                endings.setdefault(name, -1)
            endings[name] = i
            longest = max(longest, len(piece))
            texts.append(piece.replace(chr(SPACE), " ").encode())
    names = np.array(sorted(endings), np.uint64)
    ids = np.array([endings[n] for n in names.tolist()], np.int32)
    weights = np.where(ids >= 0, -sharpness * np.log(ids + 1.0, where=ids >= 0, out=np.zeros(len(ids))), -np.inf)
    return Pieces(
        names, ids, weights, longest, byte_ids,
        np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])),
    )


def _stretches(characters: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each stretch: it begins where a space follows a word or a text begins."""
    n = len(characters)
    space = characters == SPACE
    begins = np.zeros(n + 1, bool)
    begins[1:n] = space[1:] & ~space[:-1]
    begins[first] = True
    starts = np.flatnonzero(begins[:n])
    lengths = np.diff(np.append(starts, n))
    parts = -(-lengths // LONGEST_STRETCH)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + part * LONGEST_STRETCH
    return starts, np.diff(np.append(starts, n))


def _filter_forward(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """For each end position of the given stretches: chances of each last piece length (cumulated) and the piece ids.

    Row ``at + k`` is about the first k + 1 characters of the stretch whose rows start at ``at``.
    Where no piece covers a character, its bytes do; their id is -1.
    """
    at = np.cumsum(lengths) - lengths
    total = int(lengths.sum())
    inside = np.arange(total) - np.repeat(at, lengths)
    where = np.repeat(starts, lengths) + inside
    matches, rows, names = [], np.arange(total), np.zeros(total, np.uint64)
    while len(rows):
        length = len(matches) + 1
        names = _lengthen(names, text[where[rows] - length + 1], length)
        found = np.minimum(np.searchsorted(pieces.names, names), len(pieces.names) - 1)
        known = pieces.names[found] == names
        piece = known & (pieces.ids[found] >= 0)
        matches.append((rows[piece], found[piece]))
        # Where no piece ends like this, no longer one does.
        on = known & (inside[rows] >= length)
        rows, names = rows[on], names[on]
    while len(matches) > 1 and not len(matches[-1][0]):
        matches.pop()
    ids = np.full((total, len(matches)), -1, np.int32)
    weights = np.full((total, len(matches)), -np.inf, np.float32)
    weights[:, 0] = np.log(BYTE_WEIGHT) * SHARPNESS
    for k, (rows, found) in enumerate(matches):
        ids[rows, k] = pieces.ids[found]
        weights[rows, k] = pieces.weights[found]
    # One entry of 0 before each stretch stands for the empty path.
    sums = np.zeros(total + len(starts), np.float32)
    before = at + np.arange(len(starts))
    order = np.argsort(-lengths, kind="stable")
    for k in range(int(lengths.max(initial=0))):
        order = order[: np.searchsorted(-lengths[order], -k, "left")]
        own, earlier = weights[at[order] + k], before[order] + k
        for length in range(min(len(matches), k + 1)):
            own[:, length] += sums[earlier - length]
        top = own.max(axis=1)
        own -= top[:, None]
        np.exp(own, out=own)
        np.cumsum(own, axis=1, out=own)
        sums[earlier + 1] = top + np.log(own[:, -1])
        own /= own[:, -1:]
        weights[at[order] + k] = own
    return weights, ids


def encode_block(block, keys: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all texts of a block, end to end, and where each text's begin.

    A text starts with one added space, as the vocabulary expects; an empty text has no pieces.
    """
    decoded = np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.offsets]
    full = np.diff(first) > 0
    text = np.insert(decoded, first[:-1][full], 0x20)
    first = first + np.append(0, np.cumsum(full))
    literal = text == SPACE
    text = np.where(text == 0x20, np.uint32(SPACE), text)
    text[literal] = 0x110000  # no character: no piece matches it
    if len(text) == 0:
        return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
    wide = text.astype(np.uint64)
    starts, lengths = _stretches(text, first)
    power = np.cumsum(mix(np.arange(LONGEST_STRETCH, dtype=np.uint64) + _STEP))
    within = np.arange(len(text)) - np.repeat(starts, lengths)
    names = np.add.reduceat(mix(wide * _STEP + power[within]), starts)
    _, one, which = np.unique(names, return_index=True, return_inverse=True)
    chances, ids = _filter_forward(wide, starts[one], lengths[one], pieces)
    at = (np.cumsum(lengths[one]) - lengths[one])[which]

    owner = np.searchsorted(first, starts, "right") - 1
    seeds = mix(keys[owner] + (starts - first[owner]).astype(np.uint64) * _STEP)
    left, active, places, drawn = lengths.copy(), np.arange(len(starts)), [], []
    while len(active):
        rows = at[active] + left[active] - 1
        random = (mix(seeds[active] + left[active].astype(np.uint64) * _BASE) >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
        length = (chances[rows] <= random[:, None]).sum(axis=1)
        left[active] -= length + 1
        places.append(starts[active] + left[active])
        drawn.append(ids[rows, length])
        active = active[left[active] > 0]
    # A piece stands at its first character; reading those in order gives the sequence.
    result = np.full(len(text), -2, np.int32)
    result[np.concatenate(places)] = np.concatenate(drawn)
    place = np.flatnonzero(result != -2)
    return _with_bytes(result[place], np.where(literal, SPACE, text)[place], np.searchsorted(place, first), pieces)


def _with_bytes(ids: np.ndarray, characters: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of a character's bytes where no piece stands for it."""
    bare = np.flatnonzero(ids == -1)
    if len(bare) == 0:
        return ids, first
    values = characters[bare]
    size = 1 + (values > 0x7F) + (values > 0x7FF) + (values > 0xFFFF)
    data = np.frombuffer(values.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
    count = np.ones(len(ids), np.int64)
    count[bare] = size
    out = np.repeat(ids, count)
    out[np.repeat(ids == -1, count)] = pieces.byte_ids[data]
    return out, np.append(0, np.cumsum(count))[first]


def decode_ids(ids: np.ndarray, first: np.ndarray, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts that encoded ids stand for, end to end, and where each text's begin."""
    sizes = (pieces.offsets[1:] - pieces.offsets[:-1])[ids]
    ends = np.append(0, np.cumsum(sizes))
    source = np.repeat(pieces.offsets[ids] - ends[:-1], sizes) + np.arange(ends[-1])
    data, first = pieces.data[source], ends[first]
    full = np.diff(first) > 0
    return np.delete(data, first[:-1][full]), first - np.append(0, np.cumsum(full))


def _encode(batches: Iterator[pa.RecordBatch], pieces: Pieces, seed: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            ids = batch.column("doc_id")[block.rows].cast(pa.int64())
            keys = mix(ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64) * _BASE + np.uint64(seed))
            tokens, first = encode_block(block, keys, pieces)
            data, offsets = decode_ids(tokens, first, pieces)
            same = len(data) == len(block.data) and (offsets == block.offsets).all() and (data == block.data).all()
            if not same:
                raise ValueError("decoding does not give back the text; the vocabulary lacks some bytes")
            yield pa.RecordBatch.from_arrays(
                [ids, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(tokens)), pa.array(np.diff(first))],
                names=["doc_id", "token_ids", "n_tokens"])


def _decode(batches: Iterator[pa.RecordBatch], pieces: Pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("token_ids").cast(pa.large_list(pa.int32())).fill_null([])
        first = lists.offsets.to_numpy().astype(np.int64)
        data, offsets = decode_ids(lists.values.to_numpy()[first[0] : first[-1]], first - first[0], pieces)
        texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data.tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts.cast(pa.string())], names=["doc_id", "text"])


def read_model(spark: SparkSession, path: str) -> Pieces:
    """Load a vocabulary file from any storage that Spark reads, or from the driver's disk."""
    import os

    if os.path.exists(path):
        with open(path, "rb") as file:
            return load_pieces(file.read())
    return load_pieces(bytes(spark.read.format("binaryFile").load(path).first().content))


def encode_texts(docs: DataFrame, pieces: Pieces, seed: int = 0) -> DataFrame:
    """Encode each document by a segmentation drawn for its doc_id: doc_id, token_ids, n_tokens.

    Every text is decoded again on the spot and must come back byte for byte.
    Null and empty texts have no tokens.  Equal texts of different rows may be
    cut differently; the same row and ``seed`` never are.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, pieces, seed), "doc_id bigint, token_ids array<int>, n_tokens bigint")


def decode_texts(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Turn token_ids back into texts: doc_id, text."""
    bound_batches(encoded.sparkSession)
    return encoded.select("doc_id", "token_ids").mapInArrow(lambda batches: _decode(batches, pieces), "doc_id bigint, text string")


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def subword_job(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Token ids of every document, sampled by its id."""
    return encode_texts(read_texts(spark, tables_dir, "documents"), read_model(spark, model or default_model()))
