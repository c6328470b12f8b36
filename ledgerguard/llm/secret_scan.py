"""Secrets in texts: known patterns, and strings that look random.

Two Markov models over characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples.  A string whose log-likelihood
ratio speaks for the random model is reported beside the pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.words import bound_batches, read_texts

KINDS = ("assign", "access", "hex", "random")
MAX_SAMPLES = 5_000
"""Documents that give labelled samples, at most."""
LEAST_LENGTH, LEAST_RATIO = 20, 12.0
"""Length of a random-looking string, and the log-likelihood ratio it needs."""
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(rf"[{re.escape(ALPHABET)}]{{{LEAST_LENGTH},}}")
_MIXED = re.compile(r"[0-9].*[A-Za-z]")
"""Holds for strings with a letter after a digit, which words with a number at their end do not have."""
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (its place in ``KINDS``) and end of each pattern match."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])


def learn_ratios(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, from ``samples``: token and is_random.

    Counts start at one, so a model without samples treats all pairs alike.
    """
    pairs = F.explode(F.transform(F.sequence(F.lit(1), F.length("token") - 1), lambda i: F.substring("token", i, F.lit(2))))
    counts = np.ones((2, len(ALPHABET), len(ALPHABET)))
    known = samples.where(F.length("token") > 1).select("is_random", pairs.alias("pair"))
    known = known.where(F.col("pair").rlike(rf"^[{re.escape(ALPHABET)}]{{2}}$"))
    for r in known.groupBy("is_random", "pair").count().collect():
        counts[int(r.is_random), ALPHABET.index(r.pair[0]), ALPHABET.index(r.pair[1])] += r["count"]
    chances = np.log(counts / counts.sum(axis=2, keepdims=True))
    return chances[1] - chances[0]


def _places() -> np.ndarray:
    places = np.zeros(128, np.int64)
    places[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
    return places


def ratio(token: str, ratios: np.ndarray) -> float:
    """How much likelier the random model makes a string, as a logarithm."""
    at = _PLACES[np.frombuffer(token.encode("ascii"), np.uint8)]
    return float(ratios[at[:-1], at[1:]].sum())


_PLACES = _places()


def _scan(batches: Iterator[pa.RecordBatch], ratios: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = []
        for text in batch.column("text").to_pylist():
            spans = pattern_spans(text or "")
            known = list(spans)
            for m in _STRING.finditer(text or ""):
                if ratio(m[0], ratios) >= LEAST_RATIO and not any(s < m.end() and m.start() < e for s, _, e in known):
                    spans.append((m.start(), 3, m.end()))
            rows.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans)])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(rows, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """Find secrets in every whole text: doc_id and spans (kind, start, end in code points) by start.

    Null and empty texts have none.  Random-looking strings are reported only
    where no pattern matches.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _scan(batches, ratios), f"doc_id bigint, spans {_SPANS}")


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, random = [], []
        for text in batch.column("text").to_pylist():
            end = 0
            for start, kind, stop in [*pattern_spans(text), (len(text), None, len(text))]:
                # The keyword of an assignment is an ordinary word; only the value may be random.
                value = _ASSIGN.match(text, start).start(2) if kind == 0 else start
                words = re.findall(r"[A-Za-z_]{4,}", text[end:value])
                secret = [t for t in re.findall(r"[A-Za-z0-9+/_=-]{12,}", text[max(value, end):stop]) if _MIXED.search(t)]
                tokens += words + secret
                random += [False] * len(words) + [True] * len(secret)
                end = max(end, stop)
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string()), pa.array(random, pa.bool_())], names=["token", "is_random"])


def labelled_strings(docs: DataFrame, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Strings of up to ``max_samples`` documents, half of them with secrets: random ones and ordinary ones.

    Values in pattern matches count as random, unless they are plainly words.  Only
    the ids of the sample are gathered; its texts are read where they lie.
    """
    likely = F.col("text").rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    known = docs.where("text is not null and doc_id is not null").select("doc_id", likely.alias("likely"))
    ids = [known.where(c).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples // 2) for c in ("likely", "not likely")]
    sample = docs.where("text is not null").join(F.broadcast(ids[0].unionByName(ids[1])), "doc_id", "left_semi")
    return sample.select("text").mapInArrow(_samples, "token string, is_random boolean")


def _listed(spans):
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the pattern matches, and all spans."""
    docs = read_texts(spark, tables_dir, "documents")
    found = find_secrets(docs, learn_ratios(labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS], F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"))
