"""Prepare a text corpus for language-model training.

Toxic documents go first, then copies, near copies and documents that repeat
benchmark items; what is left is encoded as subword ids.  Every stage takes the
documents that the one before kept, with the columns of ``documents``; the last
returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerguard.llm import decontaminate, exact_dedup, near_dedup, subwords, toxicity
from ledgerguard.llm.words import read_texts
from ledgerguard.session import cut_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels finds toxic."""
    samples = toxicity.labelled_samples(docs, read_texts(spark, tables_dir, "labels"))
    return toxicity.remove_toxic(docs, toxicity.learn_lexicon(samples))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of equal texts, white space aside."""
    return exact_dedup.remove_exact_duplicates(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return near_dedup.remove_near_duplicates(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of a benchmark item, or all of a shorter one."""
    return decontaminate.remove_contaminated(docs, read_texts(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn each text into sampled subword ids that decode to it exactly."""
    return subwords.encode_texts(docs, subwords.read_model(spark, subwords.default_model()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("subwords", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table.  Each stage's result is written before the next reads it."""
    docs = read_texts(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), spark, f"corpus-{name}")
    return docs
