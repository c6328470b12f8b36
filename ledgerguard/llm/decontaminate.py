"""Benchmark decontamination with suffix arrays over the training documents.

Each task cuts its documents into shards of bounded size.  A shard's suffix
array lists the word positions whose next words may occur in a test item,
sorted by those words; suffixes that begin with a word no test item has are left
out, as no test suffix can match them.  Every test suffix is then
binary-searched in every shard.  The range it finds gives all its verbatim
occurrences; those of consecutive windows of one item join into its longest match.

Documents are read once and never shuffled.  The test set is a query set: it
goes to the executors in parts of at most ``PART_BYTES`` of text, each run
against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.exact_dedup import ROW, number_rows
from ledgerguard.llm.words import ALPHANUMERIC, Words, blocks, bound_batches, find_words, read_texts
from ledgerguard.session import cut_lineage

WINDOW = 10
PART_BYTES = 32 << 20

_MATCHES = (
    f"{ROW} bigint, doc_id bigint, n_words bigint, n_hit bigint, items array<string>, longest_match int, "
    "match_starts array<int>, match_ends array<int>"
)


class TestSuffixes:
    """All windows of a part of the test set, sorted once by their words.

    A window is ``size`` consecutive words of an item, or the whole item if it is
    shorter.  ``words`` holds the words of all items end to end, as numbers in the
    test set's own vocabulary from 1 on; 0 stands for any other word.  Windows of m words
    are ``groups[m]``: their first words in sorted order, where each distinct window begins
    there, and the distinct windows' leading words as one number.
    """

    __test__ = False

    def __init__(self, item_ids: list, texts: list[str | None], size: int):
        self.item_ids = [None if i is None else str(i) for i in item_ids]
        parts = []
        for block in blocks(pa.array(texts, pa.string())):
            words = find_words(block, ALPHANUMERIC, lower=True)
            parts += [words.names[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        names = np.concatenate([np.zeros(0, np.uint64), *parts])
        self.vocabulary, numbers = np.unique(names, return_inverse=True)
        self.words = (numbers + 1).astype(np.int32)
        counts = np.array([len(p) for p in parts], np.int64)
        self.first = np.append(0, np.cumsum(counts))
        item = np.repeat(np.arange(len(parts)), counts)
        length = np.minimum(counts, size)[item]
        whole = np.arange(len(names)) + length <= self.first[1:][item]
        self.groups = {}
        for m in np.unique(length).tolist():
            starts = np.flatnonzero(whole & (length == m))
            keys = _ordered_keys(self.words, starts, np.zeros((0, m), np.int32))[0]
            order = np.argsort(keys, kind="stable")
            opens = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
            starts = starts[order]
            self.groups[m] = starts.astype(np.int32), np.append(opens, len(starts)).astype(np.int32), self.leading(self.words, starts[opens], m)

    def leading(self, words: np.ndarray, at: np.ndarray, m: int) -> np.ndarray:
        """The first two words from each place (one for windows of one word) as one number."""
        first = words[at].astype(np.int64)
        return first * (len(self.vocabulary) + 1) + words[at + 1] if m > 1 else first

    def numbers(self, names: np.ndarray) -> np.ndarray:
        """The vocabulary's number of each word, 0 for words that no item has."""
        at = np.searchsorted(self.vocabulary, names)
        at[at == len(self.vocabulary)] = 0
        return np.where(self.vocabulary[at] == names, at + 1, 0) if len(self.vocabulary) else np.zeros(len(names), int)


def _ordered_keys(shard: np.ndarray, at: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that sort suffixes (of the shard, at ``at``) and windows alike by their first m words.

    Words are taken in from the first on, as many at a time as fit 64 bits; the
    ranks so far are the leading part of the next key.
    """
    m = windows.shape[1]
    bits = int(max(shard.max(initial=0), windows.max(initial=0))).bit_length()
    rank = np.zeros(len(at) + len(windows), np.uint64)
    used = 0
    for k in range(m):
        if used + bits > 64:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
            used = len(rank).bit_length()
        rank = (rank << np.uint64(bits)) | np.concatenate([shard[at + k], windows[:, k]]).astype(np.uint64)
        used += bits
    return rank[: len(at)], rank[len(at) :]


def _stretches(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, end to end."""
    return np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())


def search_shard(words: Words, tests: TestSuffixes) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Occurrences of the test windows in a shard: for each window length, first words in order and distinct windows."""
    shard = tests.numbers(words.names)
    text_end = np.repeat(words.first[1:], words.counts)
    stop = np.flatnonzero(shard == 0)
    # The end of the stretch of known words at each position, inside its text.
    bound = np.append(stop, len(shard))[np.searchsorted(stop, np.arange(len(shard)))]
    reach = np.minimum(bound, text_end) - np.arange(len(shard))
    found = {}
    for m, (starts, opens, leading) in tests.groups.items():
        suffixes = np.flatnonzero(reach >= m)
        # Suffixes and windows whose leading words the other side lacks cannot match.
        key = tests.leading(shard, suffixes, m)
        low, high = np.searchsorted(leading, key, "left"), np.searchsorted(leading, key, "right")
        suffixes, low, high = (x[high > low] for x in (suffixes, low, high))
        low, place = np.unique(low, return_index=True)
        wanted = _stretches(low, high[place] - low)
        windows = tests.words[starts[opens[wanted]][:, None] + np.arange(m)]
        keys, wanted_keys = _ordered_keys(shard, suffixes, windows)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = suffixes[order], keys[order]
        low, high = np.searchsorted(keys, wanted_keys, "left"), np.searchsorted(keys, wanted_keys, "right")
        first, window = suffix_array[_stretches(low, high - low)], np.repeat(wanted, high - low)
        order = np.argsort(first)
        found[m] = first[order], window[order]
    return found


def _owners(window: np.ndarray, m: int, tests: TestSuffixes) -> tuple[set[int], int]:
    """The items that have any of some consecutive windows, and the most consecutive words that one of them shares."""
    starts, opens, _ = tests.groups[m]
    count = (opens[window + 1] - opens[window]).astype(np.int64)
    at = starts[_stretches(opens[window].astype(np.int64), count)].astype(np.int64)
    item = np.searchsorted(tests.first, at, "right") - 1
    nth = np.repeat(np.arange(len(window)), count)
    order = np.lexsort((nth, at - nth))
    # Windows of one item that follow each other there as well as here.
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff((at - nth)[order]) != 0) | (np.diff(nth[order]) != 1) | (np.diff(item[order]) != 0)
    return set(np.unique(item).tolist()), int(np.diff(np.flatnonzero(new)).max()) + m - 1


def _items(words: Words, found: dict[int, tuple[np.ndarray, np.ndarray]], tests: TestSuffixes) -> tuple[dict[int, set[int]], np.ndarray]:
    """For each text, its items and longest match.  A passage that many texts have is looked up once."""
    items, longest, known = {}, np.zeros(len(words.counts), np.int32), {}
    for m, (first, window) in found.items():
        text = np.searchsorted(words.first, first, "right") - 1
        breaks = np.flatnonzero((np.diff(first) != 1) | (np.diff(text) != 0)) + 1
        for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(first)]):
            if start < end:
                passage = (m, window[start:end].tobytes())
                if passage not in known:
                    known[passage] = _owners(window[start:end], m, tests)
                owners, size = known[passage]
                items.setdefault(int(text[start]), set()).update(owners)
                longest[text[start]] = max(longest[text[start]], size)
    return items, longest


def _spread(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in any of the given stretches."""
    change = np.bincount(first, minlength=n + 1) - np.bincount(first + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _hits(words: Words, found: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which words lie in any occurrence."""
    return np.logical_or.reduce([np.zeros(len(words.names), bool), *(_spread(first, m, len(words.names)) for m, (first, _) in found.items())])


def _find(batches: Iterator[pa.RecordBatch], tests: TestSuffixes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, ALPHANUMERIC, lower=True)
            found = search_shard(words, tests)
            n, texts = len(words.names), len(words.counts)
            covered = np.append(_hits(words, found), False)
            before = np.append(False, covered[:-1])
            # A text that ends covered and a next one that starts so hold two matches.
            opens = np.zeros(n + 1, bool)
            opens[words.first] = True
            edge_starts = np.flatnonzero(covered & (~before | opens))
            edge_ends = np.flatnonzero(before & (~covered | opens))
            # Empty texts share their start with the next one; the last of equal starts holds the words.
            text = np.searchsorted(words.first, edge_starts, "right") - 1
            hit = np.diff(np.append(0, np.cumsum(covered))[words.first])
            items, longest = _items(words, found, tests)
            names = [sorted({tests.item_ids[i] for i in items.get(t, ())} - {None}) for t in range(texts)]
            spans = np.searchsorted(text, np.arange(texts + 1)).astype(np.int32)
            listed = lambda ends: pa.ListArray.from_arrays(pa.array(spans), pa.array((ends - words.first[text]).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(ROW)[block.rows], batch.column("doc_id")[block.rows].cast(pa.int64()), pa.array(words.counts.astype(np.int64)),
                    pa.array(hit.astype(np.int64)), pa.array(names, pa.list_(pa.string())), pa.array(longest), listed(edge_starts), listed(edge_ends),
                ],
                names=[ROW, "doc_id", "n_words", "n_hit", "items", "longest_match", "match_starts", "match_ends"],
            )


def _keep_clean(batches: Iterator[pa.RecordBatch], tests: TestSuffixes) -> Iterator[pa.RecordBatch]:
    """The rows in whose texts no window occurs."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, ALPHANUMERIC, lower=True)
            hit = np.append(0, np.cumsum(_hits(words, search_shard(words, tests))))[words.first]
            yield batch.slice(block.rows.start, block.rows.stop - block.rows.start).filter(pa.array(np.diff(hit) == 0))


def _test_parts(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The test set in parts of bounded size."""
    benchmark = benchmark.select("item_id", "text")
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // PART_BYTES) or 1
    for part in range(parts):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield TestSuffixes([r.item_id for r in own], [r.text for r in own], window)


def find_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Find every test window in every document.

    ``docs`` has doc_id and text, ``benchmark`` has item_id and text.  Words are
    runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z.  Returns
    per document: doc_id, n_words, n_hit (words inside any occurrence), items
    (ids, distinct and sorted), longest_match (most consecutive words of one item), and the
    word positions where stretches inside occurrences start and end.  Null and empty texts have no
    words and match nothing; so do items without words.  Items that share an id count as one,
    and items without id hit words but are not listed.  An empty test set
    leaves every document with no match.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    docs = number_rows(spark, docs.select("doc_id", "text"))
    results = []
    for tests in _test_parts(benchmark, window):
        if results:  # written, so that no part stays here while the next is collected
            results[-1] = cut_lineage(results[-1], spark, "benchmark-matches")
        results.append(docs.mapInArrow(lambda batches, tests=tests: _find(batches, tests), _MATCHES))
    return (results[0] if len(results) == 1 else _joined(reduce(DataFrame.unionByName, results))).drop(ROW)


def _joined(parts: DataFrame) -> DataFrame:
    """Join the matches that the parts of a large test set have in each document."""
    covered = F.array_distinct(F.flatten(F.collect_list(F.flatten(F.transform(
        F.arrays_zip("match_starts", "match_ends"), lambda s: F.sequence(s["match_starts"], s["match_ends"] - 1))))))
    joined = parts.groupBy(ROW).agg(
        F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), covered.alias("covered"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.max("longest_match").alias("longest_match"),
    )
    after = F.transform("covered", lambda p: p + 1)
    return joined.select(
        ROW, "doc_id", "n_words", F.size("covered").cast("long").alias("n_hit"), "items", "longest_match",
        F.array_sort(F.array_except("covered", after)).alias("match_starts"), F.array_sort(F.array_except(after, "covered")).alias("match_ends"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the rows in whose texts no test window occurs, with all their columns, whatever their ids."""
    bound_batches(docs.sparkSession)
    for tests in _test_parts(benchmark, window):
        docs = docs.mapInArrow(lambda batches, tests=tests: _keep_clean(batches, tests), docs.schema)
    return docs


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which items."""
    found = find_matches(read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match", "match_starts", "match_ends",
    )
