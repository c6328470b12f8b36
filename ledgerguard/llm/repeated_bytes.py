"""Byte strings that occur more than once, removed wherever they occur.

The suffixes of all texts are compared through a difference cover: a few
positions of every period of ``PERIOD`` bytes, chosen so that two equal strings
always have a sampled position at the same place, wherever they start.

1. Sampled suffixes are sorted by the name of their first bytes and compared with
   their neighbours.  Only around equal ones can a string of ``LENGTH`` bytes repeat.
2. Ranges of suffixes around those samples are named by the bytes that all their
   strings share and by all the bytes they span, and sorted again.  Most ranges are
   settled there: nothing repeats, or everything does.
3. The suffixes of the ranges still open are sorted by their first ``LENGTH`` bytes.

Names come from the bytes alone, and every sort is a shuffle by name.  Rows of one
block that carry the same name are known to repeat: one of them goes to the other
blocks' rows of that name and the rest anywhere, so a passage in a third of all
texts does not meet in one task.  Equal texts count as one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.exact_dedup import ROW, number_rows
from ledgerguard.llm.words import Block, blocks, bound_batches, byte_totals, mix, range_names, read_texts
from ledgerguard.session import cut_lineage, temporary_tables

LENGTH = 400
PERIOD = 307
COVER = (0, 1, 7, 56, 67, 77, 85, 90, 107, 121, 171, 209, 234, 246, 262, 266, 281, 305)
"""A perfect difference set: every number below PERIOD is the difference of two of these, modulo PERIOD."""
RANGES = 4
"""Ranges of suffixes in front of a sampled one."""
BLOCK_BYTES = 2 << 20

_SAMPLE = "name bigint, copies int, row bigint, start int"
_STRING = "name bigint, check bigint, copies int, row bigint, start int"
_RANGE = "name bigint, full bigint, check bigint, copies int, row bigint, start int"


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Block]]:
    for batch in batches:
        for block in blocks(batch.column("text"), BLOCK_BYTES):
            yield batch, block


def _copies(names: list[np.ndarray]) -> np.ndarray:
    """0 for a row that shares its names with no other, 1 for the first of several rows that do, 2 for the others."""
    order = np.lexsort(names[::-1])
    same = np.ones(max(len(order) - 1, 0), bool)
    for name in names:
        same &= name[order][1:] == name[order][:-1]
    copies = np.zeros(len(order), np.int32)
    copies[order[:-1][same]] = 1
    copies[order[1:][same]] = 2
    return copies


def _rows(batch: pa.RecordBatch, block: Block, text: np.ndarray, at: np.ndarray, **names: np.ndarray) -> pa.RecordBatch:
    """One row for each string: its names, the text it is in and its start there (which may lie before the text)."""
    columns = {k: pa.array(v.view(np.int64)) for k, v in names.items()}
    return pa.RecordBatch.from_pydict(columns | {
        "copies": pa.array(_copies(list(names.values()))), "row": batch.column(ROW)[block.rows].take(pa.array(text)),
        "start": pa.array((at - block.offsets[text]).astype(np.int32))})


def _samples(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sampled suffixes, named by the bytes that a string of ``length`` holds from its first common sample on."""
    sampled = np.zeros(PERIOD, bool)
    sampled[list(COVER)] = True
    least = length - PERIOD + 1
    for batch, block in _texts(batches):
        sizes = np.diff(block.offsets)
        text = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(text)) - block.offsets[text]
        at = np.flatnonzero(sampled[place % PERIOD] & (place + least <= sizes[text]) & (sizes[text] >= length))
        name = range_names(byte_totals(block, 0), at, at + least)
        yield _rows(batch, block, text[at], at, name=name)


def _ranges(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The ranges of strings that hold a shared sample.

    ``name`` stands for the bytes common to all strings of a range.  ``full`` and
    ``check`` stand for all its bytes; a range that the text cuts off has its place there.
    """
    size = -(-PERIOD // RANGES)
    for batch, block in _texts(batches):
        lists = batch.column("starts")[block.rows].cast(pa.list_(pa.int64()))
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        sample = lists.flatten().to_numpy() + block.offsets[text]
        last = np.concatenate([sample - k * size for k in range(RANGES)])
        text = np.tile(text, RANGES)
        first, begin, end = last - size + 1, block.offsets[text], block.offsets[text + 1]
        inside = np.flatnonzero((last >= begin) & (np.maximum(first, begin) + length <= end))
        # Two samples may open the same range.
        inside = inside[np.unique((text[inside] << 40) + first[inside] - begin[inside], return_index=True)[1]]
        first, last, begin, end, text = (x[inside] for x in (first, last, begin, end, text))
        totals = [byte_totals(block, k) for k in range(2)]
        whole = (first >= begin) & (last + length <= end)
        spans = [range_names(t, np.where(whole, first, begin), np.where(whole, last + length, begin)) for t in totals]
        rows = batch.column(ROW)[block.rows].take(pa.array(text)).to_numpy().view(np.uint64)
        yield _rows(batch, block, text, first, name=range_names(totals[0], last, first + length),
                    full=np.where(whole, spans[0], rows), check=np.where(whole, spans[1], (first - begin).astype(np.uint64)))


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every string of the ranges that ``starts`` lists."""
    size = -(-PERIOD // RANGES)
    for batch, block in _texts(batches):
        at = np.flatnonzero(_covered(block, batch.column("starts")[block.rows], size, length))
        text = np.searchsorted(block.offsets, at, "right") - 1
        name, check = (range_names(byte_totals(block, k), at, at + length) for k in range(2))
        yield _rows(batch, block, text, at, name=name, check=check)


def _covered(block: Block, lists: pa.Array, size: int, length: int) -> np.ndarray:
    """Positions in stretches of ``size`` that the listed starts open and where a string of ``length`` fits."""
    n = len(block.data)
    lists = lists.cast(pa.list_(pa.int64())).fill_null([])
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    first = lists.flatten().to_numpy() + block.offsets[text]
    last = np.minimum(first + size, block.offsets[text + 1] - length + 1)
    first = np.minimum(np.maximum(first, block.offsets[text]), last)
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(last, minlength=n + 1))[:n] > 0


def _whole_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that hold all rows of each of their names; a name has at most one row per block."""
    held = []
    for batch in batches:
        if batch.num_rows:
            names = batch.column("name").to_numpy()
            cut = int(np.searchsorted(names, names[-1]))
            if cut or (held and held[-1].column("name")[-1].as_py() != names[-1]):
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
                held = []
            held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _changes(table: pa.Table, *columns: str) -> np.ndarray:
    """Where a new value begins in sorted rows; one more entry than rows, true at both ends."""
    new = np.zeros(len(table) + 1, bool)
    new[0] = new[-1] = True
    for column in columns:
        values = table[column].to_numpy()
        new[1:-1] |= values[1:] != values[:-1]
    return new


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of strings that another place has too."""
    for table in _whole_names(batches):
        new = _changes(table, *(c for c in ("name", "check") if c in table.column_names))
        shared = (table["copies"].to_numpy() > 0) | ~(new[:-1] & new[1:])
        yield from table.select(["row", "start"]).filter(pa.array(shared)).to_batches()


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges whose strings all repeat, and those whose strings have to be listed.

    Where ranges with common bytes differ, the strings of each are compared one by one;
    of equal ranges one does.
    """
    for table in _whole_names(batches):
        new, new_name = _changes(table, "name", "full", "check"), _changes(table, "name")
        whole = (table["copies"].to_numpy() > 0) | ~(new[:-1] & new[1:])
        owner = np.cumsum(new_name[:-1]) - 1
        several = np.add.reduceat(new[:-1].astype(int), np.flatnonzero(new_name[:-1]))[owner] > 1
        table = table.select(["row", "start"]).append_column("whole", pa.array(whole)).append_column("listed", pa.array(several & new[:-1]))
        yield from table.filter(pa.array(whole | (several & new[:-1]))).to_batches()


def _by_name(rows: DataFrame) -> DataFrame:
    """Bring rows of equal names together; those that need not meet others are dealt out by their place."""
    keys = [c for c in ("name", "full", "check") if c in rows.columns]
    return rows.repartition(F.when(F.col("copies") < 2, F.col("name")).otherwise(F.xxhash64("row", "start"))).sortWithinPartitions(*keys)


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the listed strings and whole ranges."""
    size = -(-PERIOD // RANGES)
    for batch, block in _texts(batches):
        n, change = len(block.data), np.zeros(len(block.data) + 1, np.int64)
        for column, span in (("starts", length), ("ranges", size - 1 + length)):
            lists = batch.column(column)[block.rows].cast(pa.list_(pa.int64())).fill_null([])
            text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            first = lists.flatten().to_numpy() + block.offsets[text]
            change += np.bincount(first, minlength=n + 1) - np.bincount(first + span, minlength=n + 1)
        gone = np.cumsum(change)[:n] > 0
        opens = np.zeros(n + 1, bool)
        opens[block.offsets] = True
        before, after = np.append(False, gone), np.append(gone, False)
        starts, ends = np.flatnonzero(after & (~before | opens)), np.flatnonzero(before & (~after | opens))
        spans = np.searchsorted(starts, block.offsets).astype(np.int32)
        text = np.searchsorted(block.offsets, starts, "right") - 1
        listed = lambda edges: pa.ListArray.from_arrays(pa.array(spans), pa.array((edges - block.offsets[text]).astype(np.int32)))
        kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column(ROW)[block.rows], listed(starts), listed(ends), pa.array(kept, pa.binary())], names=[ROW, "starts", "ends", "kept"])


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which also starts anywhere else.

    Texts are taken as UTF-8; strings lie within one text, may overlap, and are judged on
    the input.  Returns per document: doc_id, n_bytes, starts and ends (of the stretches
    removed, in bytes), kept (the bytes left; null where nothing is removed) and text_sha256 (of the
    whole text).  Null and empty texts have no bytes.  Ids may be null or repeat.  Other columns are ignored.
    """
    if length < PERIOD + 1:
        raise ValueError(f"strings must be longer than {PERIOD} bytes")
    bound_batches(spark)
    with temporary_tables(spark):
        docs = number_rows(spark, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
        size = F.octet_length("text").cast("long")
        known = cut_lineage(docs.select(ROW, "doc_id", size.alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest")), spark, "texts")
        copied = known.where(F.col("n_bytes") >= length).groupBy("digest").agg(F.min(ROW).alias("first"), F.count("*").alias("n")).where("n > 1")
        copied = cut_lineage(known.join(copied, "digest").select(ROW, (F.col(ROW) != F.col("first")).alias("later")), spark, "copies")
        texts = docs.where(size >= length).join(copied.where("later").select(ROW), ROW, "left_anti").select(ROW, "text")

        samples = _by_name(texts.mapInArrow(lambda b: _samples(b, length), _SAMPLE)).mapInArrow(_repeated, "row bigint, start int")
        near = _with_lists(texts, cut_lineage(samples, spark, "samples"), "starts", "inner")
        near = cut_lineage(near, spark, "near-repeats")
        ranges = _by_name(near.mapInArrow(lambda b: _ranges(b, length), _RANGE))
        ranges = cut_lineage(ranges.mapInArrow(_settled, "row bigint, start int, whole boolean, listed boolean"), spark, "ranges")
        near = near.drop("starts")
        strings = _with_lists(near, ranges.where("listed"), "starts", "inner").mapInArrow(lambda b: _strings(b, length), _STRING)
        strings = cut_lineage(_by_name(strings).mapInArrow(_repeated, "row bigint, start int"), spark, "strings")
        found = _with_lists(_with_lists(near, strings, "starts", "left"), ranges.where("whole"), "ranges", "left")
        found = found.where("starts is not null or ranges is not null").join(copied.select(ROW), ROW, "left_anti")
        cut = found.mapInArrow(lambda b: _cut(b, length), f"{ROW} bigint, starts array<int>, ends array<int>, kept binary")
        gone = known.join(copied, ROW).select(
            ROW, F.array(F.lit(0)).alias("starts"), F.array(F.col("n_bytes").cast("int")).alias("ends"), F.lit(b"").alias("kept"))
        result = known.join(cut.unionByName(gone), ROW, "left").select(
            "doc_id", "n_bytes", F.coalesce("starts", F.array().cast("array<int>")).alias("starts"),
            F.coalesce("ends", F.array().cast("array<int>")).alias("ends"), "kept", F.lower(F.hex("digest")).alias("text_sha256"))
        return cut_lineage(result, spark, "without-repeats", outlives=True)


def _with_lists(texts: DataFrame, places: DataFrame, name: str, how: str) -> DataFrame:
    """Add to each text the starts that ``places`` has for it; at most one for each of its bytes."""
    lists = places.groupBy(F.col("row").alias(ROW)).agg(F.collect_list("start").alias(name))
    return texts.join(lists, ROW, how)


def repeated_bytes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without byte strings of 400 and more that occur elsewhere."""
    found = remove_repeated_bytes(spark, read_texts(spark, tables_dir, "documents"))
    removed = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, s: n + s["ends"] - s["starts"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"),
        F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))
