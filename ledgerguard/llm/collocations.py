"""Phrases whose words occur together far more often than apart.

Texts are parsed without a fixed grid: a word whose name fits a pattern opens a new
chunk, so equal passages fall into equal chunks wherever they stand.  Each chunk also
holds the first words of the next one, as many as a phrase that begins in it can need.
Distinct chunks form a dictionary with their frequencies, and phrases are counted
there, weighted, each in the chunk that owns its first word.

Only frequent phrases matter, and those have frequent parts.  Frequent words, then
pairs, then triples are marked in a table of bits whose size is fixed; a phrase with a part
that is not marked is not counted.  A full table marks too much and never too little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.llm.words import Block, Words, ascii_separators, blocks, bound_batches, find_words, mix, phrase_names, read_texts
from ledgerguard.session import cut_lineage, temporary_tables

LONGEST = 5
LEAST_COUNT = 100
ABSORBED = 100
"""A phrase goes if a longer one that contains it has at least this share of its count, in hundredths."""
REPORTED = 2000
CHUNK_WORDS = 32
"""Words of a chunk, on average."""
MARKS = 1 << 27
SPARE_BITS = np.uint64(24)
"""Left out of the names that are sent to find frequent phrases; two phrases of one name mark too much, never too little."""
BLOCK_BYTES = 4 << 20
HELD_ROWS = 1 << 20
"""Phrase counts that a task adds up before it sends them."""

IN_WORD = ascii_separators((0x09, 0x0D), (0x20, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
ENDS_PIECE = ~ascii_separators((0x0A, 0x0D), (0x21, 0x21), (0x2C, 0x2C), (0x2E, 0x2E), (0x3A, 0x3B), (0x3F, 0x3F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _piece_ends(block: Block, words: Words) -> np.ndarray:
    """For each word, the word after the last one of its piece."""
    n = len(words.names)
    marks = np.append(0, np.cumsum(ENDS_PIECE[block.data]))
    last = np.zeros(n, bool)
    last[:-1] = marks[words.starts[1:]] > marks[words.ends[:-1]]
    last[words.first[1:][words.counts > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends[np.searchsorted(ends, np.arange(n), "right")] if n else ends


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of each text, and how many words each owns."""
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            words = find_words(block, IN_WORD, lower=True)
            opens = words.names % np.uint64(CHUNK_WORDS) == 0
            opens[words.first[:-1][words.counts > 0]] = True
            first = np.flatnonzero(opens)
            after = np.append(first[1:], len(opens))[: len(first)]
            end = np.minimum(after + LONGEST - 1, _piece_ends(block, words)[after - 1])
            data = _LOWER[block.data].tobytes()
            chunks = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[end - 1].tolist())]
            text = np.searchsorted(words.first, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("part")[block.rows].take(pa.array(text)), pa.array(chunks, pa.binary()).cast(pa.string()),
                 pa.array((after - first).astype(np.int32))], names=["part", "text", "own"])


class _Phrases:
    """Phrases of the chunks of a block, counted as often as their chunks occur."""

    def __init__(self, batch: pa.RecordBatch, block: Block):
        self.words = words = find_words(block, IN_WORD, lower=False)
        self.text = np.repeat(np.arange(len(words.counts)), words.counts)
        self.left = _piece_ends(block, words) - np.arange(len(words.names))
        own, self.weight, self.key = (batch.column(c)[block.rows].to_numpy()[self.text] for c in ("own", "n", "key"))
        self.owned = np.arange(len(words.names)) - words.first[self.text] < own

    def names(self, length: int) -> np.ndarray:
        """Names of the phrases that begin at each word; meaningless where the piece ends before."""
        names = np.zeros(len(self.left), np.uint64)
        found = phrase_names(self.words.names, length)
        names[: len(found)] = found
        return mix(names ^ self.key.view(np.uint64))

    def marked(self, length: int, marks: list[np.ndarray]) -> np.ndarray:
        """First words of phrases whose shorter parts are all marked, as far as those are known."""
        good = self.left >= length
        for size, table in enumerate(marks, 1):
            slots = (self.names(size) >> SPARE_BITS) % np.uint64(MARKS)
            known = (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
            for k in range(length - size + 1):
                good[: len(good) - k] &= known[k:]
        return np.flatnonzero(good & self.owned)

    def counted(self, length: int, marks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct names, an occurrence of each, and their counts."""
        at = self.marked(length, marks)
        names, first, which = np.unique(self.names(length)[at], return_index=True, return_inverse=True)
        counts = np.zeros(len(names), np.int64)
        np.add.at(counts, which, self.weight[at])
        return names, at[first], counts


def _count_names(batches: Iterator[pa.RecordBatch], length: int, marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            names, _, counts = _Phrases(batch, block).counted(length, marks)
            yield pa.RecordBatch.from_arrays([pa.array((names >> SPARE_BITS).view(np.int64)), pa.array(counts)], names=["name", "n"])


def _phrase_counts(batches: Iterator[pa.RecordBatch], marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            phrases, data = _Phrases(batch, block), block.data.tobytes()
            starts, ends = phrases.words.starts.tolist(), phrases.words.ends.tolist()
            for length in range(1, LONGEST + 1):
                _, at, counts = phrases.counted(length, marks[:length])
                texts = [b" ".join([data[starts[i] : ends[i]] for i in range(a, a + length)]) for a in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part")[block.rows].take(pa.array(phrases.text[at])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts)],
                    names=["part", "phrase", "n"])


def _count_phrases(batches: Iterator[pa.RecordBatch], marks: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of a whole task, added up in a table of some ``HELD_ROWS`` rows that is sent whenever adding up no longer halves it."""
    held, rows = [], 0
    for counts in _phrase_counts(batches, marks):
        held.append(counts)
        rows += len(counts)
        if rows >= HELD_ROWS:
            held = _added_up(held)
            rows = sum(map(len, held))
            if rows > HELD_ROWS // 2:
                yield from held
                held, rows = [], 0
    if held:
        yield from _added_up(held)


def _added_up(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    total = pa.Table.from_batches(counts).group_by(["part", "phrase"]).aggregate([("n", "sum")])
    return total.select(["part", "phrase", "n_sum"]).rename_columns(["part", "phrase", "n"]).to_batches(max_chunksize=1 << 16)


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of each part of the corpus: text, own (words that only this chunk counts) and n (how often it occurs)."""
    chunks = docs.mapInArrow(_parse, "part string, text string, own int")
    return chunks.groupBy("part", "text", "own").agg(F.count("*").alias("n")).withColumn("key", F.xxhash64("part"))


def _mark_frequent(chunks: DataFrame, length: int, marks: list[np.ndarray], least: int) -> np.ndarray:
    """A bit for each phrase of ``length`` words that occurs ``least`` times, in a table of ``MARKS`` bits."""
    counts = chunks.mapInArrow(lambda b: _count_names(b, length, marks), "name bigint, n bigint").groupBy("name").agg(F.sum("n").alias("n"))
    slot = F.col("name").bitwiseAND(MARKS - 1) + 1
    bits = counts.where(F.col("n") >= least).select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros(MARKS // 8, np.uint8)
    for row in bits.collect():
        part = np.frombuffer(row.bits, np.uint8)
        table[(row.bucket - 1) * len(part) : row.bucket * len(part)] = part
    return table


def _parts(phrase: Column, test) -> Column:
    """The shorter phrases inside a phrase whose first and last word ``test`` accepts, given the phrase's length."""
    words = F.split(phrase, " ")
    size = F.size(words)
    spans = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda i: F.transform(F.sequence(i, size), lambda j: F.struct(i.alias("i"), j.alias("j")))))
    return F.transform(F.filter(spans, lambda s: test(s["i"], s["j"], size)), lambda s: F.array_join(F.slice(words, s["i"], s["j"] - s["i"] + 1), " "))


def mine_collocations(
    spark: SparkSession, docs: DataFrame, part: str = "lang", least: int = LEAST_COUNT, absorbed: int = ABSORBED, top: int = REPORTED
) -> DataFrame:
    """Rank phrases of two to five words of each part of the corpus by how much they exceed chance.

    ``docs`` has text and the column that ``part`` names (null: ``und``); other columns
    are ignored.  Words are runs of characters between spaces, tabs, line breaks and ``.,;:!?``, with A-Z as
    a-z; phrases do not cross the latter two.  A phrase that occurs ``a >= least`` times among n words and
    splits into parts that occur l and r times scores ``1000 a n / (l r)``, rounded down, at its
    weakest split.  Phrases inside a longer one with ``absorbed`` hundredths of their count are left out.
    Returns the ``top`` of each part: part, rank, phrase, a, l, r, n, score.  Null and empty texts
    have no words; an empty table gives no rows.
    """
    bound_batches(spark)
    with temporary_tables(spark):
        texts = docs.select(F.coalesce(part, F.lit("und")).alias("part"), "text")
        chunks = cut_lineage(chunk_dictionary(texts), spark, "chunks")
        marks: list[np.ndarray] = []
        for length in (1, 2, 3):
            marks.append(_mark_frequent(chunks, length, marks, least))
        counts = chunks.mapInArrow(lambda b: _count_phrases(b, marks), "part string, phrase string, n bigint")
        counts = counts.groupBy("part", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
        counts = cut_lineage(counts.withColumn("words", F.size(F.split("phrase", " "))), spark, "phrase-counts")
        totals = chunks.groupBy("part").agg(F.sum(F.col("own") * F.col("n")).alias("n"))
        result = _ranked(_scored(counts, totals), counts, absorbed, top)
        return cut_lineage(result, spark, "collocations", outlives=True)


def _scored(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest split."""
    halves = lambda name, count: counts.select("part", F.col("phrase").alias(name), F.col("a").alias(count))
    words = F.split("phrase", " ")
    cuts = counts.where("words > 1").select("part", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("left", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ")).withColumn(
        "right", F.array_join(F.slice(words, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    cuts = cuts.join(halves("left", "l"), ["part", "left"]).join(halves("right", "r"), ["part", "right"]).join(totals, "part")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("over", (exact["a"] * exact["n"] * 1000).cast("decimal(38,0)")).withColumn("under", (exact["l"] * exact["r"]).cast("decimal(38,0)"))
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("m")
    return cuts.groupBy("part", "phrase", "a", "n").agg(weakest).select("part", "phrase", "a", "m.l", "m.r", "n", "m.score")


def _ranked(scored: DataFrame, counts: DataFrame, absorbed: int, top: int) -> DataFrame:
    inner = _parts(F.col("phrase"), lambda i, j, size: (j > i) & (j - i + 1 < size))
    longer = counts.where("words > 2").select("part", F.explode(inner).alias("phrase"), F.col("a").alias("b"))
    longer = longer.groupBy("part", "phrase").agg(F.max("b").alias("b"))
    left = scored.join(longer, ["part", "phrase"], "left").where(f"b is null or 100 * b < {absorbed} * a")
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each of many shares come first, so that no part's phrases are sorted whole in one task.
    share = Window.partitionBy("part", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    left = left.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("part").orderBy(*order)).cast("long"))
    return left.where(F.col("rank") <= top).select("part", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words most exceed chance together."""
    return mine_collocations(spark, read_texts(spark, tables_dir, "documents")).withColumnRenamed("part", "lang")
