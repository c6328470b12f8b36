"""How quality filters interact: what each one removes, depending on those before it.

Every filter has a posting list of the documents that fail it, sorted by id and cut
into id ranges; each part of the corpus (a language) has its own.  What a filter
removes after others is the size of a difference: its list without the union of
theirs.  Unions grow filter by filter, by merging sorted lists.  Only sizes leave a
range, and they add up over ranges, so no list is ever whole in one place.

Five filters in any order make 120 orders but only 32 unions: the sizes of those
tell the outcome of every step of every order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.llm.exact_dedup import ROW, number_rows
from ledgerguard.llm.words import SPACED, blocks, bound_batches, find_words, read_texts
from ledgerguard.session import cut_lineage, temporary_tables

FILTERS = "ABCDE"
"""Short, repetitive, capitals, markup, copy."""
LEAST_WORDS = 100
LEAST_DISTINCT = 80
MOST_CAPITALS = 10
MARKUP = b"#$%&*|"

_FAILS = f"{ROW} bigint, part string, digest binary, fails int"
_LISTS = "part string, n bigint, failing array<array<bigint>>, good array<bigint>, toxic array<bigint>"
_SIZES = "part string, filters int, n bigint, failed bigint, good bigint, toxic bigint"


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters that one text decides, as bits."""
    capital, markup = np.zeros(256, np.int64), np.zeros(256, np.int64)
    capital[65:91], markup[list(MARKUP)] = 1, 1
    starts_character = np.ones(256, np.int64)
    starts_character[0x80:0xC0] = 0
    for batch in batches:
        for block in blocks(batch.column("text")):
            words = find_words(block, SPACED, lower=False)
            text = np.repeat(np.arange(len(words.counts)), words.counts)
            order = np.lexsort((words.names, text))
            names, owner = words.names[order], text[order]
            new = np.ones(len(names), bool)
            new[1:] = (names[1:] != names[:-1]) | (owner[1:] != owner[:-1])
            distinct = np.bincount(owner[new], minlength=len(words.counts))
            count = lambda table: np.diff(np.append(0, np.cumsum(table[block.data]))[block.offsets])
            fails = (
                (words.counts < LEAST_WORDS) * 1 | (100 * distinct < LEAST_DISTINCT * words.counts) * 2
                | (100 * count(capital) > MOST_CAPITALS * count(starts_character)) * 4 | (count(markup) > 0) * 8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c)[block.rows] for c in (ROW, "part", "digest")] + [pa.array(fails.astype(np.int32))],
                names=[ROW, "part", "digest", "fails"])


def failed_filters(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The filters that each document fails: its key, part, and one bit per filter in the order of ``FILTERS``.

    A document fails the last one if an equal text has a smaller key.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    checked = cut_lineage(docs.select(ROW, "part", "text", digest).mapInArrow(_check, _FAILS), spark, "checked")
    copies = checked.groupBy("digest").agg(F.min(ROW).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    copies = cut_lineage(copies, spark, "copies")
    later = F.when(F.col(ROW) > F.col("first"), 16).otherwise(0)
    return checked.join(copies, "digest", "left").select(ROW, "part", (F.col("fails") + later).cast("int").alias("fails"))


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The posting lists of the id range that each batch of sorted rows is."""
    for batch in batches:
        ids, fails, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in (ROW, "fails", "good", "toxic"))
        parts, part = np.unique(batch.column("part").to_numpy(zero_copy_only=False), return_inverse=True)
        yield pa.RecordBatch.from_pylist([
            {"part": name, "n": int((part == k).sum()), "failing": [ids[(part == k) & (fails >> f & 1 == 1)] for f in range(len(FILTERS))],
             "good": ids[(part == k) & good], "toxic": ids[(part == k) & toxic]}
            for k, name in enumerate(parts)], schema=_LISTS_ARROW)


_LISTS_ARROW = pa.schema([
    ("part", pa.string()), ("n", pa.int64()), ("failing", pa.list_(pa.list_(pa.int64()))), ("good", pa.list_(pa.int64())), ("toxic", pa.list_(pa.int64()))])


def posting_lists(spark: SparkSession, failed: DataFrame, labels: DataFrame) -> DataFrame:
    """Sorted ids for each part and id range: those that fail each filter, and those labelled good or toxic.

    A document with several labels has the higher of each.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias(ROW)).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = failed.join(marks, ROW, "left").select(
        ROW, "part", "fails", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    rows = cut_lineage(rows, spark, "failed").repartitionByRange(ROW).sortWithinPartitions(ROW)
    return rows.mapInArrow(_list_ids, _LISTS)


def found_in(ids: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which sorted ids another sorted list has; each search leaps over the part of it in between."""
    at = np.searchsorted(other, ids)
    return (at < len(other)) & (np.append(other, 0)[at] == ids)


def union(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Merge two sorted lists by placing the shorter one's new ids in the longer."""
    long, short = (one, two) if len(one) >= len(two) else (two, one)
    new = short[~found_in(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def _union_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every choice of filters: how many documents, and good and toxic ones, fail any of them."""
    for batch in batches:
        for row in range(batch.num_rows):
            failing = [np.array(x, np.int64) for x in batch.column("failing")[row].as_py()]
            marked = [batch.column(c)[row].values.to_numpy() for c in ("good", "toxic")]
            unions, sizes = [np.zeros(0, np.int64)], []
            for chosen in range(1 << len(failing)):
                if chosen:
                    top = chosen.bit_length() - 1
                    unions.append(union(unions[chosen ^ (1 << top)], failing[top]))
                sizes.append([len(unions[-1]), *(int(found_in(ids, unions[-1]).sum()) for ids in marked)])
            failed, good, toxic = zip(*sizes)
            yield pa.RecordBatch.from_pydict({
                "part": [batch.column("part")[row].as_py()] * len(sizes), "filters": pa.array(range(len(sizes)), pa.int32()),
                "n": [batch.column("n")[row].as_py()] * len(sizes), "failed": failed, "good": good, "toxic": toxic})


def _steps() -> list[dict]:
    """The steps of all orders: which filters came before, and which have run after it, as bits."""
    every, steps = (1 << len(FILTERS)) - 1, []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            steps.append({"filter_order": "".join(FILTERS[i] for i in order), "step": step, "before": before, "after": before | 1 << k,
                          "own": 1 << k, "others": every ^ 1 << k, "every": every})
            before |= 1 << k
    return steps


def audit_filters(spark: SparkSession, docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """What each filter does at each step of every order of the filters, for each part of the corpus.

    ``docs`` has doc_id, text and the column that ``part`` names (null: empty); ``labels``
    has doc_id, quality and toxic.  Returns part, filter_order, step and the numbers of
    documents: kept, removed, redundant (failing, but removed before), unique_fails
    (failing this filter only), good_lost and toxic_lost (removed, with that label), and
    shapley (removed by the filter over all orders).  Null texts are empty.  Ids may
    repeat or be null; labels reach documents by unique ids only.  An empty table gives no rows.
    """
    bound_batches(spark)
    with temporary_tables(spark):
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(part, F.lit("")).alias("part"))
        lists = posting_lists(spark, failed_filters(spark, number_rows(spark, texts)), labels)
        sizes = lists.mapInArrow(_union_sizes, _SIZES).groupBy("part", "filters").agg(*[F.sum(c).alias(c) for c in ("n", "failed", "good", "toxic")])
        known = F.map_from_entries(F.collect_list(F.struct("filters", F.struct("n", "failed", "good", "toxic"))))
        sizes = cut_lineage(sizes.groupBy("part").agg(known.alias("sizes")), spark, "filter-sizes", outlives=True)
    steps = F.from_json(F.lit(json.dumps(_steps())), "array<struct<filter_order:string,step:int,before:int,after:int,own:int,others:int,every:int>>")
    size = lambda chosen, column="failed": F.col("sizes")[F.col(f"s.{chosen}")][column]
    lost = lambda column: size("after", column) - size("before", column)
    table = sizes.select("part", "sizes", F.explode(steps).alias("s")).select(
        "part", "s.filter_order", "s.step", "s.own", (size("after", "n") - size("after")).alias("kept"), lost("failed").alias("removed"),
        (size("own") - lost("failed")).alias("redundant"), (size("every") - size("others")).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"))
    return table.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(spark, read_texts(spark, tables_dir, "documents"), read_texts(spark, tables_dir, "labels"))
