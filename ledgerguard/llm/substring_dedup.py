"""Passages that repeat within or across documents, removed after their first occurrence.

One level of recompression picks positions that depend on content alone: runs of two
equal words become one symbol, then pairs of neighbouring symbols do, chosen by a bit of
each symbol's name.  Equal passages get the same symbols everywhere except near their ends.

Each start of a symbol is named by a hash of the eight words from there, and of the starts
in any stretch only the one with the least name is kept, so that every window of ``WINDOW``
words still holds one.  Spark counts these names; only around shared ones can a window
repeat.  Those windows alone are then named by a hash of all their words and matched, and
each goes unless it is the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.words import SPACED, Words, blocks, bound_batches, find_words, mix, phrase_names, read_texts
from ledgerguard.session import cut_lineage

WINDOW = 20
PHRASE = 8
"""Words that name an anchor."""
EDGE = 3
"""Words at either end of a passage whose symbols may depend on what surrounds it: one of a run and two of a pair."""


def symbol_starts(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """First words of the symbols left after naming runs of two equal words and then pairs.

    ``text`` tells which text each word is in; symbols never cross texts.
    """
    n = len(names)
    same = np.zeros(n + 1, bool)
    same[1:n] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    run = np.flatnonzero(same[1:] & ~same[:-1] & ~np.append(same[2:], False)[:n])
    starts = np.ones(n, bool)
    starts[run + 1] = False
    starts = np.flatnonzero(starts)
    symbols = names[starts].copy()
    symbols[np.searchsorted(starts, run)] = mix(names[run] + np.uint64(2))
    left = (symbols >> np.uint64(17)) & np.uint64(1) == 1
    joined = np.flatnonzero(left[:-1] & ~left[1:] & (text[starts[1:]] == text[starts[:-1]])) + 1
    return np.delete(starts, joined)


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions and names: of the symbol starts in any stretch of words, the one with the least name."""
    n = len(words.names)
    stretch = window - PHRASE - EDGE + 1
    if n < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    phrases = phrase_names(words.names, PHRASE)
    ends = words.first[1:][text]
    starts = symbol_starts(words.names, text)
    starts = starts[starts + PHRASE <= ends[starts]]
    value = np.full(n, np.iinfo(np.uint64).max)
    value[starts] = phrases[starts]
    least = np.lib.stride_tricks.sliding_window_view(value, stretch).min(axis=1) if n >= stretch else value[:0]
    # A start is kept if it is the least of some stretch that holds it.
    most = np.full(n, 0, np.uint64)
    padded = np.concatenate([np.zeros(stretch - 1, np.uint64), least, np.zeros(stretch - 1, np.uint64)])
    most[:] = np.lib.stride_tricks.sliding_window_view(padded, stretch).max(axis=1)[:n]
    kept = starts[value[starts] <= most[starts]]
    return kept, phrases[kept]


def _rows(ids: pa.Array, words: Words, at: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
    text = np.searchsorted(words.first, at, "right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(names.view(np.int64)), ids.take(pa.array(text)), pa.array((at - words.first[text]).astype(np.int32))],
        names=["name", "doc_id", "start"])


def _anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, SPACED, lower=False)
            yield _rows(batch.column("doc_id")[block.rows].cast(pa.int64()), words, *anchors(words, window))


def _positions(lists: pa.Array, words: Words) -> np.ndarray:
    """Positions in the block of word positions given for each text."""
    lists = lists.cast(pa.list_(pa.int64())).fill_null([])
    return lists.flatten().to_numpy() + np.repeat(words.first[:-1], lists.value_lengths().to_numpy())


def _covered(at: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Positions from ``before`` in front of any given one to ``after`` behind it (excluded)."""
    change = np.bincount(np.maximum(at - before, 0), minlength=n + 1) - np.bincount(np.minimum(at + after, n), minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Windows that hold a shared anchor or three equal words in a row, where symbols are not reliable."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, SPACED, lower=False)
            n, names = len(words.names), words.names
            if n < window:
                continue
            shared = _positions(batch.column("starts")[block.rows], words)
            triple = np.flatnonzero((names[2:] == names[1:-1]) & (names[1:-1] == names[:-2]))
            near = _covered(shared, window - PHRASE, 1, n) | _covered(triple, window - 3, 1, n)
            ends = np.repeat(words.first[1:], words.counts)
            at = np.flatnonzero(near & (np.arange(n) + window <= ends))
            yield _rows(batch.column("doc_id")[block.rows].cast(pa.int64()), words, at, phrase_names(names, window)[at])


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, SPACED, lower=False)
            n = len(words.names)
            gone = _covered(_positions(batch.column("starts")[block.rows], words), 0, window, n)
            data, texts = block.data.tobytes(), []
            for a, b in zip(words.first[:-1], words.first[1:]):
                kept = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join(data[s:e] for s, e in zip(words.starts[kept].tolist(), words.ends[kept].tolist())).decode())
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[block.rows].cast(pa.int64()), pa.array(words.counts.astype(np.int64)),
                 pa.array(removed.astype(np.int64)), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])


def _with_starts(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Add the word positions that ``places`` has for each document; at most one for each of its words."""
    return docs.join(places.groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "doc_id", "left")


def remove_repeats(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one.  Windows are judged on the input.  ``docs`` has unique doc_id and text;
    words are runs of non-white-space.  Returns doc_id, n_words, n_removed, text
    (the kept words, joined by one space).  Null and empty texts have no words
    and give an empty text; texts shorter than a window stay whole.
    """
    if window < 2 * EDGE + PHRASE + 4:
        raise ValueError("windows this short may hold no anchor")
    bound_batches(spark)
    docs = docs.select("doc_id", "text")
    places = "name bigint, doc_id bigint, start int"
    found = docs.mapInArrow(lambda batches: _anchors(batches, window), places)
    shared = found.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    shared = cut_lineage(found.join(shared, "name").select("doc_id", "start"), spark, "anchors")
    windows = cut_lineage(_with_starts(docs, shared).mapInArrow(lambda batches: _windows(batches, window), places), spark, "windows")
    first = windows.groupBy("name").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(first.select("name", "first"), "name").where(F.struct("doc_id", "start") > F.col("first"))
    later = cut_lineage(later.select("doc_id", "start"), spark, "repeats")
    return _with_starts(docs, later).mapInArrow(
        lambda batches: _remove(batches, window), "doc_id bigint, n_words bigint, n_removed bigint, text string")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more that occur earlier are removed."""
    kept = remove_repeats(spark, read_texts(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
