"""Words of whole text columns as NumPy arrays.

Texts arrive in Arrow batches, whose UTF-8 bytes lie end to end in one buffer.
The functions here find the words of all texts of a block at once and give each
word a 64-bit name that depends on its bytes alone, so equal words carry equal
names on every executor.  Blocks are bounded in bytes and hold whole texts; a
text longer than the bound is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.session import prepare, table_path

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_texts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a text table and keep the Arrow batches sent to Python small in bytes."""
    bound_batches(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def bound_batches(spark: SparkSession) -> None:
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def ascii_separators(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 bytes: True where the byte belongs to a word.

    Bytes of 128 and above, the parts of non-ASCII characters, always do.
    """
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


SPACED = ascii_separators((0x09, 0x0D), (0x20, 0x20))
ALPHANUMERIC = ascii_separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def _byte_names(lower: bool) -> np.ndarray:
    names = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        names[65:91] = names[97:123]
    return names


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n - 1 at least of the base and of its inverse modulo 2^64; kept for later blocks."""
    if len(_POWERS[0]) < n + 1:
        for k, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            power = np.full(n + 1, base, np.uint64)
            power[0] = 1
            _POWERS[k] = np.multiply.accumulate(power)
    return _POWERS[0], _POWERS[1]


_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
_NAMES = {True: _byte_names(True), False: _byte_names(False)}


@dataclass
class Block:
    """Some whole texts: ``rows`` of the batch, their bytes, and where each starts (one more entry than texts)."""

    rows: slice
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a block in reading order; ``first[i]:first[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``limit`` bytes.  Null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(slice(at, to), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def find_words(block: Block, in_word: np.ndarray, lower: bool) -> Words:
    """Find maximal runs of word bytes inside each text and name them.

    ``lower`` makes A-Z count as a-z.  A name comes from the sum of byte codes times
    powers of an odd number, divided by the power of the word's start.
    """
    data, n = block.data, len(block.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = in_word[data]
    breaks = np.zeros(n + 1, bool)
    breaks[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    power, inverse = _powers(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_NAMES[lower][data] * power[:n], out=total[1:])
    names = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    first = np.searchsorted(starts, block.offsets)
    return Words(starts, ends, names, first)


def byte_totals(block: Block, seed: int) -> np.ndarray:
    """Running sums that ``range_names`` takes; names of different seeds are independent."""
    n = len(block.data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(256 * seed + 1, 256 * seed + 257, dtype=np.uint64) * _BASE)[block.data] * _powers(n)[0][:n], out=total[1:])
    return total


def range_names(totals: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Name byte ranges of a block by their bytes alone, in constant time for each."""
    return mix((totals[end] - totals[start]) * _powers(len(totals))[1][start])


def phrase_names(names: np.ndarray, length: int) -> np.ndarray:
    """Name every run of ``length`` consecutive words of a sequence (also across texts; callers drop those)."""
    n = len(names) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= _BASE
        out += names[k : k + n]
    return mix(out)
