"""Near-duplicate documents by min-max hashing.

A document is its set of distinct five-word shingles.  Every permutation of the
shingle names gives two signature values, the smallest and the largest, so half
the permutations do.  Bands of signature values pick candidates, and links are
confirmed on the full sets.

Copies and near copies come in groups of any size, so pairs are never listed
within a group.  Documents with equal sets count as one from the start.  Each
bucket then compares its members with a few of them, chosen at random, and
linked documents merge into components.  This repeats while components merge and
many pairs are open.  Only members of one bucket that are still in different
components are compared with each other at the end: those are the pairs whose
link could still matter.  That happens inside blocks of bounded size, which give
out the links that join components and no other pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.components import connected_components
from ledgerguard.llm.exact_dedup import ROW, first_row, number_rows
from ledgerguard.llm.words import SPACED, Words, blocks, bound_batches, find_words, mix, phrase_names, read_texts
from ledgerguard.session import cut_lineage, temporary_tables

SHINGLE_WORDS = 5
SIMILARITY = 75
BAND_VALUES = 9
PERMUTATIONS = 450
"""Two values each make 100 bands of 9.  A pair at 0.75 is missed with probability 4e-4, one at 0.8 with 6e-7.
Long bands keep documents apart that share a passage only."""
ESTIMATE_SLACK = 5
"""Pairs estimated this many hundredths below the threshold (three and a half standard errors) are not fetched."""
BLOCK_MEMBERS = 1_000
"""Members of a bucket that one task compares with as many others; larger buckets are split into pairs of blocks."""
BLOCK_SHINGLES = 1 << 22
"""Shingles of those members, about; long documents make for smaller blocks."""

CENTRES = 4
"""Bucket members that each document is compared with before components are formed again."""
OPEN_PAIRS = 2
"""Remaining pairs for each distinct set up to which all are compared at once; above, another turn comes first."""

_SIGNED = "doc_id bigint, n_shingles bigint, set_name binary, signature binary, bands array<bigint>"
_DEALT = ["bucket", "node", "component", "own", "one", "two"]
_KEYS = mix(np.arange(1, 2 * PERMUTATIONS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_XOR, _TIMES = _KEYS[::2], _KEYS[1::2] | np.uint64(1)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text of a block, sorted, and where each text's begin.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    counts = words.counts
    shingles = phrase_names(words.names, size)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = np.arange(len(words.names)) + size <= np.repeat(words.first[1:], counts)
    at = np.flatnonzero(inside)
    names, owners = shingles[at], text[at]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        whole = phrase_names(words.names[words.first[i] : words.first[i + 1]], int(counts[i]))
        names, owners = np.append(names, mix(whole + np.uint64(counts[i]))), np.append(owners, i)
    order = np.lexsort((names, owners))
    names, owners = names[order], owners[order]
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (owners[1:] != owners[:-1])
    names, owners = names[new], owners[new]
    return names, np.searchsorted(owners, np.arange(len(counts) + 1))


def signatures(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Min-max signatures of non-empty sets that lie end to end: one row per set, minima then maxima."""
    out = np.empty((len(first), 2 * PERMUTATIONS), np.uint64)
    for k in range(PERMUTATIONS):
        permuted = (names ^ _XOR[k]) * _TIMES[k]
        out[:, k] = np.minimum.reduceat(permuted, first)
        out[:, PERMUTATIONS + k] = np.maximum.reduceat(permuted, first)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), 1 << 19):
            names, first = shingle_sets(find_words(block, SPACED, lower=True))
            sizes, full = np.diff(first), np.flatnonzero(np.diff(first))
            set_names, signed, bands = ([None] * len(sizes) for _ in range(3))
            if len(full):
                starts = first[full]
                totals = np.stack([np.add.reduceat(mix(names + np.uint64(k)), starts) for k in (1, 2)], 1)
                values = signatures(names, starts)
                keys = mix(phrase_bands(values))
                low = values.astype(np.uint8) ^ (values >> np.uint64(56)).astype(np.uint8)
                for k, i in enumerate(full):
                    set_names[i], signed[i], bands[i] = totals[k].tobytes(), low[k].tobytes(), keys[k].view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[block.rows].cast(pa.int64()), pa.array(sizes.astype(np.int64)),
                pa.array(set_names, pa.binary()), pa.array(signed, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set_name", "signature", "bands"])


def phrase_bands(values: np.ndarray) -> np.ndarray:
    """One key for each band of each signature; it depends on the band's place as well as its values."""
    bands = values.reshape(len(values), -1, BAND_VALUES)
    keys = np.arange(bands.shape[1], dtype=np.uint64)[None, :].repeat(len(values), 0)
    for k in range(BAND_VALUES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return keys


def _likely(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree often enough."""
    for batch in batches:
        if batch.num_rows:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                        for c in ("signature_a", "signature_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == two).mean(axis=1) >= least))


def _alike(block: pa.Table, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each member of a block's first part, and those of the second in other components whose signatures agree often enough."""
    node, component, own = (block[c].to_numpy() for c in ("node", "component", "own"))
    signed = np.frombuffer(b"".join(block["signature"].to_pylist()), np.uint8).reshape(len(node), -1)
    one, two = block["one"][0].as_py(), block["two"][0].as_py()
    right = np.flatnonzero(own == two)
    for i in np.flatnonzero(own == one):
        other = right[(component[right] != component[i]) & ((node[right] > node[i]) | (one != two))]
        yield i, other[(signed[other] == signed[i]).mean(axis=1) >= least]


def _open_members(block: pa.Table, least: float) -> pa.Table:
    """The members of a block that look like one of another component."""
    near = np.zeros(block.num_rows, bool)
    for i, others in _alike(block, least):
        near[i] |= len(others) > 0
        near[others] = True
    return block.select(_DEALT).filter(pa.array(near))


def _joining_links(block: pa.Table, least: float, similarity: int) -> pa.Table:
    """Links between the components of a block, without those that close a circle: fewer than the block has members."""
    node, component, sets = block["node"].to_numpy(), block["component"].to_numpy().copy(), block["shingles"].to_pylist()
    links = [np.zeros((0, 2), np.int64)]
    for i, others in _alike(block, least):
        for j in others:
            if component[i] != component[j] and _similar(sets[i], sets[j], similarity):
                links.append(np.sort(node[[i, j]])[None, :])
                component[component == component[j]] = component[i]
    pairs = np.concatenate(links)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            names, first = shingle_sets(find_words(block, SPACED, lower=True))
            sets = [names[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[block.rows].cast(pa.int64()), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _similar(one: bytes, two: bytes, similarity: int) -> bool:
    both = np.concatenate([np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= similarity * (len(both) - common)


def _linked(batches: Iterator[pa.RecordBatch], similarity: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        sets = zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist())
        yield batch.select(["a", "b"]).filter(pa.array([_similar(one, two, similarity) for one, two in sets], pa.bool_()))


class _Links:
    """Candidate pairs of set representatives, confirmed on demand, and the components they form so far."""

    def __init__(self, spark: SparkSession, docs: DataFrame, signed: DataFrame, members: DataFrame, similarity: int):
        self.spark, self.similarity, self.members = spark, similarity, members
        candidates = members.select(F.col("node").alias("doc_id")).distinct()
        self.signatures = signed.join(candidates, "doc_id", "left_semi").select("doc_id", "signature")
        sets = docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi")
        self.sets = cut_lineage(sets.mapInArrow(_shingles, "doc_id bigint, shingles binary"), spark, "shingles")
        self.components = spark.createDataFrame([], "node bigint, component bigint")

    def labelled(self) -> DataFrame:
        """Bucket members with the component they are in."""
        return self.members.join(self.components, "node", "left").withColumn("component", F.coalesce("component", "node"))

    def stars(self, turns: range) -> DataFrame:
        """Pair each bucket member with one member of another component for each turn.

        A bucket's centre is drawn by hash.  Of the centres met in all its
        buckets, a document takes the one it shares most buckets with.
        """
        labelled = self.labelled()
        order = lambda turn: F.struct(F.xxhash64("node", F.lit(turn)).alias("r"), F.col("node").alias("b"), F.col("component").alias("c"))
        centres = labelled.groupBy("bucket").agg(F.array(*[F.min(order(turn)) for turn in turns]).alias("m"))
        met = labelled.join(centres, "bucket").select("node", "component", F.posexplode("m").alias("turn", "m"))
        met = met.where("component <> m.c").groupBy(F.col("node").alias("a"), "turn", F.col("m.b").alias("b")).agg(F.count("*").alias("n"))
        return met.groupBy("a", "turn").agg(F.max(F.struct("n", "b")).alias("m")).select("a", F.col("m.b").alias("b")).distinct()

    def open_pairs(self) -> int:
        """How many pairs share a bucket but no component, counted once per bucket."""
        sizes = self.labelled().groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
        pairs = sizes.groupBy("bucket").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
        return pairs.agg(F.sum("pairs")).first()[0] or 0

    def links_across(self) -> DataFrame:
        """Links between members of one bucket that are still in different components.

        Large buckets are dealt out as pairs of blocks.  Signatures tell which
        members have a likely partner; only their full sets are then compared,
        again inside blocks, so that only links leave a task.
        """
        least, similarity, labelled = (self.similarity - ESTIMATE_SLACK) / 100, self.similarity, self.labelled()
        sizes = labelled.groupBy("bucket").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        parts = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES)).cast("int")
        own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
        dealt = labelled.join(sizes.select("bucket", parts.alias("parts")), "bucket").withColumn("own", own)
        dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        dealt = dealt.withColumn("one", F.least("own", "other")).withColumn("two", F.greatest("own", "other")).select(_DEALT)
        signatures, sets = (table.withColumnRenamed("doc_id", "node") for table in (self.signatures, self.sets))
        near = dealt.join(signatures, "node").groupBy("bucket", "one", "two").applyInArrow(
            lambda block: _open_members(block, least), dealt.schema)
        near = cut_lineage(near, self.spark, "open")
        return near.join(signatures, "node").join(sets, "node").groupBy("bucket", "one", "two").applyInArrow(
            lambda block: _joining_links(block, least, similarity), "a bigint, b bigint")

    def _with(self, pairs: DataFrame, table: DataFrame, column: str, name: str) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc_id").alias(end), F.col(column).alias(f"{name}_{end}")), end)
        return pairs.select("a", "b", f"{name}_a", f"{name}_b")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs that are links."""
        least, similarity = (self.similarity - ESTIMATE_SLACK) / 100, self.similarity
        likely = self._with(pairs, self.signatures, "signature", "signature").mapInArrow(
            lambda batches: _likely(batches, least), "a bigint, b bigint")
        return self._with(likely, self.sets, "shingles", "set").mapInArrow(
            lambda batches: _linked(batches, similarity), "a bigint, b bigint")

    def merge(self, links: DataFrame) -> None:
        """Merge the components that links join."""
        links = cut_lineage(links, self.spark, "confirmed")
        if not links.isEmpty():
            known = self.components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            self.components = connected_components(self.spark, links.unionByName(known))


def near_duplicates(spark: SparkSession, docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents that links of at least ``similarity`` percent (Jaccard) connect.

    ``docs`` has unique doc_id and text; other columns are ignored.  Words are
    runs of non-white-space, A-Z as a-z.  Returns per document: doc_id,
    n_shingles, component_id (the smallest doc_id reachable) and kept (whether
    that is its own).  Null, empty and blank texts have no shingles and stay
    alone.  An empty table gives an empty result.
    """
    bound_batches(spark)
    with temporary_tables(spark):
        signed = cut_lineage(docs.select("doc_id", "text").mapInArrow(_sign, _SIGNED), spark, "signatures")
        sets = signed.where("n_shingles > 0").groupBy("set_name").agg(F.min("doc_id").alias("node"))
        sets = cut_lineage(sets, spark, "sets")
        banded = signed.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").select(
            F.col("doc_id").alias("node"), "n_shingles", F.explode("bands").alias("bucket"))
        shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
        members = cut_lineage(banded.join(shared, "bucket"), spark, "buckets")

        links, turn = _Links(spark, docs, signed, members, similarity), 0
        before, pairs, enough = float("inf"), links.open_pairs(), OPEN_PAIRS * sets.count()
        # Turns help as long as they close many pairs; what then stays open are pairs without a link.
        while pairs and (turn == 0 or enough < pairs < before / 2):
            links.merge(links.confirmed(links.stars(range(turn, turn + CENTRES))))
            turn, before, pairs = turn + CENTRES, pairs, links.open_pairs()
        links.merge(links.links_across())

        known = sets.join(links.components, "node", "left").select("set_name", F.coalesce("component", "node").alias("component_id"))
        groups = signed.join(known, "set_name", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
            (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
        return cut_lineage(groups, spark, "near-duplicates", outlives=True)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Ids may be null or repeat; a row without id stays only if no other of its group has one.
    """
    rows = number_rows(spark, docs)
    groups = near_duplicates(spark, rows.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    kept = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first_row().alias(ROW)).select(ROW)
    dropped = cut_lineage(groups.select(ROW).join(kept, ROW, "left_anti"), spark, "near-copies")
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over the whole corpus, and the one of each that stays."""
    return near_duplicates(spark, read_texts(spark, tables_dir, "documents"))
