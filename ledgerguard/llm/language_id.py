"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed character sequences; a linear
softmax turns the mean into chances.  Both are fitted together by stochastic
gradient descent on a bounded sample.  Samples kept aside set the temperature
that makes the chances honest and the level below which a prediction is doubtful.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerguard.llm.words import blocks, bound_batches, mix, read_texts

MAX_SAMPLES = 2_000
"""Labelled documents that the model is fitted on, at most, unless there are more languages."""
BUCKETS, DIMENSIONS, LENGTHS = 1 << 13, 12, (2, 3, 4)
EPOCHS, RATE, BATCH = 30, 1.0, 64
DOUBTFUL_SHARE = 0.01
UNKNOWN = "und"

_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``scores`` holds, for each bucket, what one sequence adds to every language's logit."""

    languages: list[str]
    scores: np.ndarray
    doubtful: float


def sequences(block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all character sequences of a block and the texts they are in, one length at a time.

    A-Z count as a-z; ASCII signs and digits as spaces, and a
    sequence does not begin with two of those.
    """
    data = _FOLD[block.data].astype(np.uint64)
    text = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
    for length in LENGTHS:
        n = len(data) - length + 1
        if n > 0:
            value = np.full(n, length, np.uint64)
            for k in range(length):
                value = (value << np.uint64(8)) | data[k : k + n]
            inside = (text[:n] == text[length - 1 :]) & ((data[:n] != 32) | (data[1 : n + 1] != 32))
            yield (mix(value[inside]) % np.uint64(BUCKETS)).astype(np.int64), text[:n][inside]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = len(block.offsets) - 1
            total = [np.stack([t, b]) for b, t in sequences(block)]
            pairs, n = np.unique(np.concatenate([x[0] * BUCKETS + x[1] for x in total] or [np.zeros(0, np.int64)]), return_counts=True)
            first = np.searchsorted(pairs, np.arange(rows + 1) * BUCKETS).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("lang")[block.rows], pa.ListArray.from_arrays(pa.array(first), pa.array((pairs % BUCKETS).astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(first), pa.array(n.astype(np.int32))),
            ], names=["lang", "buckets", "counts"])


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(features: np.ndarray, labels: np.ndarray, classes: int, seed: int = 0) -> np.ndarray:
    """Fit embeddings and output weights on rows of sequence shares; returns their product."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, classes)).astype(np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        order = rng.permutation(len(labels))
        for rows in np.split(order, range(BATCH, len(order), BATCH)):
            x = features[rows] * 100  # shares are small; this scales the steps
            hidden = x @ embedding
            error = _softmax(hidden @ output)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            step = x.T @ (error @ output.T)
            output -= rate * np.clip(hidden.T @ error, -1, 1)
            embedding -= rate * np.clip(step, -1, 1)
    return embedding @ output * 100


def learn_languages(samples: DataFrame) -> LanguageModel:
    """Learn from ``samples``: text and lang.  Without samples every text is unknown."""
    bound_batches(samples.sparkSession)
    rows = samples.select("text", "lang").mapInArrow(_features, "lang string, buckets array<int>, counts array<int>").toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), 0.0)
    features = np.zeros((len(rows), BUCKETS), np.float32)
    for i, (b, n) in enumerate(zip(rows["buckets"].to_pylist(), rows["counts"].to_pylist())):
        features[i, b] = np.array(n, np.float32) / max(1, sum(n))
    labels = np.array([names.index(x) for x in rows["lang"].to_pylist()])
    # Every fifth row of each language is kept aside, so rare ones are fitted too.
    order = np.argsort(labels, kind="stable")
    aside = np.zeros(len(labels), bool)
    aside[order] = (np.arange(len(labels)) - np.searchsorted(labels[order], labels[order])) % 5 == 4
    scores = fit(features[~aside], labels[~aside], len(names))
    logits, truth = features[aside] @ scores, labels[aside]
    doubtful = 0.0
    if len(truth):
        loss = lambda t: -np.log(_softmax(logits * t)[np.arange(len(truth)), truth] + 1e-9).mean()
        sharpness = min(np.geomspace(0.05, 5, 40), key=loss)
        scores, chances = scores * sharpness, _softmax(logits * sharpness)
        right = chances.argmax(axis=1) == truth
        doubtful = float(np.quantile(chances.max(axis=1)[right], DOUBTFUL_SHARE)) if right.any() else 1.0
    return LanguageModel(names, scores.astype(np.float32), doubtful)


def draw_samples(labelled: DataFrame, most: int = MAX_SAMPLES) -> DataFrame:
    """The ids and languages of about ``most`` documents, as evenly over languages as their rows allow.

    ``labelled`` has doc_id and lang.  Every language is drawn, in an order that hashing its ids gives.
    """
    spark, left, languages = labelled.sparkSession, most, []
    counts = sorted((r["count"], r.lang) for r in labelled.groupBy("lang").count().collect())
    for k, (count, lang) in enumerate(counts):
        share = min(count, max(1, left // (len(counts) - k)))
        left -= share
        # Twice the share and some more pass the hash, so that ranking sees few rows of a large language.
        languages.append((lang, share, min(1.0, (2 * share + 50) / count)))
    shares = spark.createDataFrame(languages, "lang string, share int, passing double")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    few = labelled.select("doc_id", "lang").join(F.broadcast(shares), "lang").where(chance < F.col("passing"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id"))
    return few.withColumn("rank", rank).where("rank <= share").select("doc_id", "lang")


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), 1 << 20):
            rows = len(block.offsets) - 1
            logits, count = np.zeros((rows, len(model.languages))), np.zeros(rows)
            for buckets, text in sequences(block):
                count += np.bincount(text, minlength=rows)
                for k in range(len(model.languages)):
                    logits[:, k] += np.bincount(text, model.scores[buckets, k], rows)
            chances = _softmax(logits / np.maximum(count, 1)[:, None])
            best = chances.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[block.rows].cast(pa.int64()), pa.array(model.languages).take(pa.array(best)),
                 pa.array(chances.max(axis=1).astype(float))], names=["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score, doubtful.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if the model knows no language.
    """
    bound_batches(docs.sparkSession)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    blank = docs.where(~lettered).select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = docs.where(lettered).select("doc_id", "text").mapInArrow(
        lambda batches: _predict(batches, model), "doc_id bigint, lang_pred string, score double")
    return found.unionByName(blank).withColumn("doubtful", F.col("score") < model.doubtful)


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages that are not held out."""
    docs = read_texts(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    usable = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    model = learn_languages(usable.join(F.broadcast(draw_samples(usable)), ["doc_id", "lang"], "left_semi"))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "doubtful")
