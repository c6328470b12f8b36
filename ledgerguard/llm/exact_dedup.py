"""Exact deduplication against a history of already seen texts.

The distinct digests of the history are kept in a table of minimal perfect
hashes, one per bucket of digests: n digests fill slots 0 to n - 1, and a slot
holds the full digest and the locator of the row that stays.  A lookup goes
straight to one slot and compares all 32 bytes there, so an unknown text is
never taken for a known one.  Texts that the history lacks are grouped among
themselves.

Copies are counted before anything is shuffled by digest, so a text that makes
up a third of the corpus is one row per task.  Buckets are split evenly because
digests are; their number follows the larger of history and new texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.words import mix, read_texts
from ledgerguard.session import cut_lineage, temporary_tables

DIGESTS_PER_BUCKET = 50_000
ROOM = 2
ROW = "_row"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_INDEX = "bucket int, levels array<int>, taken binary, digests binary, winners array<bigint>, sizes array<bigint>"
_FOUND = "digest binary, keep_id bigint, group_size bigint"


def normalised_digest(text):
    """SHA-256 of a text (null: empty) with each run of white space made one space, as lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of ``size`` places puts digests (rows of four 64-bit numbers)."""
    return mix(digests[:, 1] ^ mix(digests[:, 2] + np.uint64(level))) % np.uint64(size)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Build a minimal perfect hash of distinct digests, level by level.

    Each level gives every remaining digest a place; those alone in theirs keep
    it and the others go on to the next level.  Returns the levels' sizes, the
    taken places of all levels, and the digests' slots: the rank of each place
    among those taken.
    """
    left, sizes, taken = np.arange(len(digests)), [], []
    place = np.zeros(len(digests), np.int64)
    while len(left):
        size = ROOM * len(left)
        at = _places(digests[left], len(sizes), size).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        place[left[alone[at]]] = sum(sizes) + at[alone[at]]
        left = left[~alone[at]]
        sizes.append(size)
        taken.append(alone)
    taken = np.concatenate(taken) if taken else np.zeros(0, bool)
    return sizes, taken, (np.cumsum(taken) - 1)[place] if len(digests) else place


def slots(digests: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot to compare for each digest, or -1 where no level has one."""
    rank, slot, start = np.cumsum(taken) - 1, np.full(len(digests), -1, np.int64), 0
    left = np.arange(len(digests))
    for level, size in enumerate(sizes):
        at = start + _places(digests[left], level, size).astype(np.int64)
        hit = taken[at]
        slot[left[hit]] = rank[at[hit]]
        left, start = left[~hit], start + size
    return slot


def _numbers(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _build(table: pa.Table) -> pa.Table:
    digests = _numbers(table["digest"])
    sizes, taken, slot = perfect_hash(digests)
    order = np.argsort(slot)
    return pa.table({
        "bucket": pa.array([table["bucket"][0].as_py()], pa.int32()),
        "levels": pa.array([sizes], pa.list_(pa.int32())),
        "taken": pa.array([np.packbits(taken).tobytes()], pa.binary()),
        "digests": pa.array([digests[order].tobytes()], pa.binary()),
        "winners": pa.array([table["keep_id"].to_numpy()[order]], pa.list_(pa.int64())),
        "sizes": pa.array([table["group_size"].to_numpy()[order]], pa.list_(pa.int64())),
    })


def _look_up(new: pa.Table, index: pa.Table) -> pa.Table:
    """Distinct new digests of one bucket against its index: those known, with winner and size in the history."""
    winner, size = np.full(len(new), -1, np.int64), np.zeros(len(new), np.int64)
    found = np.zeros(len(new), bool)
    if len(new) and len(index):
        row = index.to_pylist()[0]
        digests, known = _numbers(new["digest"]), np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        taken = np.unpackbits(np.frombuffer(row["taken"], np.uint8), count=sum(row["levels"])).astype(bool)
        slot = slots(digests, row["levels"], taken)
        found = (slot >= 0) & (known[slot] == digests).all(axis=1)
        winner[found] = np.array(row["winners"], np.int64)[slot[found]]
        size[found] = np.array(row["sizes"], np.int64)[slot[found]]
    return pa.table({
        "digest": new["digest"].cast(pa.binary()),
        "keep_id": pa.array(winner, mask=~found),
        "group_size": pa.array(size),
    })


def digest_groups(digests: DataFrame) -> DataFrame:
    """One row per distinct digest: the smallest id and the number of rows."""
    return digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _bucket(count: int):
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(count)).cast("int")


def build_index(spark: SparkSession, groups: DataFrame, lookups: int = 0) -> tuple[DataFrame, int]:
    """Write the history's perfect-hash table.  Returns it with its number of buckets, which lookups need.

    ``lookups`` digests are expected, so that they too spread over enough buckets.
    """
    buckets = max(1, -(-max(groups.count(), lookups) // DIGESTS_PER_BUCKET))
    index = groups.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(_build, _INDEX)
    return cut_lineage(index, spark, "digest-index"), buckets


def match_history(groups: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Give groups of new texts the winner and size that the history has for them.

    Members take the history's winner; the others keep their own.
    """
    new = groups.withColumn("bucket", _bucket(buckets))
    # The rows of new digests follow their index bucket: both sides are dealt by bucket alone.
    found = new.select("bucket", "digest").groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_look_up, _FOUND)
    found = found.select("digest", F.col("keep_id").alias("known_id"), F.col("group_size").alias("known_size"))
    return groups.join(found, "digest").select(
        "digest",
        F.coalesce("known_id", "keep_id").alias("keep_id"),
        (F.col("group_size") + F.col("known_size")).alias("group_size"),
    )


def exact_duplicates(spark: SparkSession, docs: DataFrame, history_share: float = 0.5) -> DataFrame:
    """Find the row that stays for every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  The
    documents with the lowest ids (``history_share`` of them, about) are the
    history and the rest is matched against it, so the smallest id of equal
    texts stays.  Returns one row per document: doc_id, keep_id, group_size,
    kept, text_sha256.  Null and empty texts are equal.  Of rows that repeat an id
    and text one is kept; a row without id is kept only if no equal text has one,
    and keep_id is then null.  An empty table gives an empty result.
    """
    return _mark(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), history_share).drop(ROW)


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Give each row a key of its own in column ``ROW``: its doc_id, or a new number where that is null or repeats.

    Only rows with new numbers are written, so that they keep them; ``docs`` is read several times.
    """
    docs = docs.withColumn(ROW, F.col("doc_id").cast("long"))
    repeated = cut_lineage(docs.groupBy(ROW).agg(F.count("*").alias("n")).where(f"n > 1 or {ROW} is null").select(ROW), spark, "repeated-ids")
    if repeated.isEmpty():
        return docs
    highest = docs.agg(F.max(ROW)).first()[0] or 0
    if highest > 1 << 62:  # no room above: all rows get new numbers
        return cut_lineage(docs.withColumn(ROW, F.monotonically_increasing_id()), spark, "rows")
    others = docs.where(f"{ROW} is null").unionByName(docs.join(repeated, ROW, "left_semi"))
    others = cut_lineage(others.withColumn(ROW, F.monotonically_increasing_id() + F.lit(max(highest, 0) + 1)), spark, "rows")
    return docs.where(f"{ROW} is not null").join(repeated, ROW, "left_anti").unionByName(others)


def first_row():
    """Aggregates the key of the row with the smallest doc_id, rows without one last."""
    return F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", ROW))[ROW]


def _mark(spark: SparkSession, docs: DataFrame, history_share: float = 0.5) -> DataFrame:
    """``exact_duplicates`` of rows that have a key, with that key."""
    digests = docs.select(ROW, "doc_id", F.unhex(normalised_digest(F.col("text"))).alias("digest"))
    digests = cut_lineage(digests, spark, "digests")
    split = digests.agg(F.percentile_approx("doc_id", history_share)).first()[0] or 0
    history = cut_lineage(digest_groups(digests.where(F.col("doc_id") <= split)), spark, "digest-groups")
    new = digests.where((F.col("doc_id") > split) | F.col("doc_id").isNull())
    index, buckets = build_index(spark, history, new.count())
    matched = match_history(digest_groups(new), index, buckets)
    # Groups of the history grow by the new copies; a group is in either part once.
    groups = history.unionByName(matched).groupBy("digest").agg(
        F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"))
    groups = groups.join(digests.groupBy("digest").agg(first_row().alias("keep_row")), "digest")
    return digests.join(groups, "digest").select(
        ROW, "doc_id", "keep_id", "group_size", (F.col(ROW) == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest doc_id, with all its columns."""
    rows = number_rows(spark, docs)
    with temporary_tables(spark):
        dropped = cut_lineage(_mark(spark, rows).where("not kept").select(ROW), spark, "copies", outlives=True)
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents, white space aside: which row of each group stays."""
    return exact_duplicates(spark, read_texts(spark, tables_dir, "documents"))
