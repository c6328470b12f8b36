"""Toxic documents, found by a lexicon that tolerates misspelling.

The lexicon is learned from labelled documents: words that toxic documents have
and clean ones lack.  Its trie is intersected with Levenshtein automata, which
gives one table-driven automaton that accepts every word within one edit of a
term.  All words of a block run through it at once, a character at a time, and
most stop after two or three.

A hit counts by how reliably its term, spelled exactly or not, marks toxic
documents, and by the words around it: quoting or reporting a term weighs less
than addressing someone with it.  Of a document's quoted hits only the heaviest
counts, so a text that does no more than quote is not toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.words import blocks, bound_batches, read_texts
from ledgerguard.session import cut_lineage

THRESHOLD = 0.3
MAX_SAMPLES = 20_000
"""Labelled documents that the lexicon is learned from, at most."""
TERMS_PER_AUTOMATON = 300
"""Further terms go to further automata, as the size of one grows faster than its terms."""
EXACT_BELOW = 5
"""Shorter terms must be spelled exactly."""
LEAST_EVIDENCE = 20.0
"""Log-likelihood ratio that a word's use in toxic documents must reach to become a term."""
UNSEEN_FORM = 0.5
CONTEXT_CHARACTERS = 60
QUOTED, ADDRESSED = 0.25, 1.2
"""Factors of a hit's weight.  Weights are below 1, so a quoted term alone stays below the threshold."""

# A straight quotation mark opens after a space or bracket and closes before one.
_QUOTE_BEFORE = re.compile(r"(?:(?<![\w.,;!?])\"|[“„«])[^\"”“»]*$|\b(?:said|says|called|wrote|quoted?|dijo|sagte|disait)\b", re.I)
_QUOTE_AFTER = re.compile(r"^[^\"“„«]*[\"”“»](?!\w)")
_ADDRESSED = re.compile(r"\b(?:you|your|u|du|ihr|tu|vous|usted|eres)\b", re.I)

_HITS = "toxic int, term int, distance int"


@dataclass
class Automaton:
    """Finds some terms of a lexicon; ``longest`` is the length of the longest."""

    longest: int
    classes: np.ndarray
    steps: np.ndarray
    term: np.ndarray
    distance: np.ndarray


@dataclass
class Lexicon:
    """Terms with their weights by distance, and the automata that find them."""

    terms: list[str]
    weights: np.ndarray
    automata: list[Automaton]


def _character_classes(alphabet: list[str]) -> np.ndarray:
    """Class of each character up to U+FFFF: 0 outside words, 1 for letters no term has, else the letter's own.

    Capital letters share the class of their small ones.
    """
    table = np.array([chr(c).isalnum() for c in range(1 << 16)]).astype(np.int32)
    for k, letter in enumerate(alphabet):
        for form in {letter, letter.upper(), letter.lower()}:
            if len(form) == 1 and ord(form) < 1 << 16:
                table[ord(form)] = k + 2
    return table


def build_lexicon(terms: list[str], weights: np.ndarray | None = None) -> Lexicon:
    """Build automata for all ``terms``, each for at most ``TERMS_PER_AUTOMATON`` of them."""
    starts = range(0, max(1, len(terms)), TERMS_PER_AUTOMATON)
    automata = [_build_automaton(terms[k : k + TERMS_PER_AUTOMATON], k) for k in starts]
    return Lexicon(terms, np.ones((len(terms), 2)) if weights is None else weights, automata)


def _build_automaton(terms: list[str], offset: int) -> Automaton:
    """Intersect the trie of ``terms``, numbered from ``offset``, with automata for one edit.

    A state is a set of trie nodes, each with the fewest edits that lead there;
    state 0 accepts nothing any more.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for k, term in enumerate(terms):
        node = 0
        for letter in term:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
            node = children[node][letter]
        ends.setdefault(node, k)
    alphabet = sorted({c for t in terms for c in t})

    def closed(nodes: dict[int, int]) -> frozenset:
        """Add what a missing letter leads to."""
        for node, edits in list(nodes.items()):
            if edits == 0:
                for child in children[node].values():
                    nodes.setdefault(child, 1)
        return frozenset(nodes.items())

    def step(state: frozenset, letter: str | None) -> frozenset:
        nodes: dict[int, int] = {}
        for node, edits in state:
            reached = [(children[node][letter], edits)] if letter in children[node] else []
            if edits == 0:
                reached += [(node, 1), *((child, 1) for child in children[node].values())]
            for to, cost in reached:
                nodes[to] = min(cost, nodes.get(to, 2))
        return closed(nodes)

    def accepted(state: frozenset) -> tuple[int, int]:
        found = [(e, ends[n]) for n, e in state if n in ends and (e == 0 or len(terms[ends[n]]) >= EXACT_BELOW)]
        edits, term = min(found, default=(0, -1))
        return term, edits

    states, order = {frozenset(): 0, (start := closed({0: 0})): 1}, [frozenset(), start]
    rows = []
    for state in order:
        row = [0]
        for letter in [None, *alphabet]:
            to = step(state, letter)
            if to not in states:
                states[to] = len(order)
                order.append(to)
            row.append(states[to])
        rows.append(row)
    found = np.array([accepted(s) for s in order], np.int32)
    term = np.where(found[:, 0] >= 0, found[:, 0] + offset, -1)
    return Automaton(max(map(len, terms), default=0), _character_classes(alphabet), np.array(rows, np.int32), term, found[:, 1])


def find_terms(characters: np.ndarray, breaks: np.ndarray, lexicon: Lexicon) -> tuple[np.ndarray, ...]:
    """Words (start, end) of texts that lie end to end which are terms or one edit away, with term and distance."""
    found = [np.stack(_run(characters, breaks, automaton)) for automaton in lexicon.automata]
    starts, ends, terms, distances = np.concatenate(found, axis=1)
    # Of several automata's terms for a word, the closest counts.
    order = np.lexsort((terms, distances, starts))
    order = order[np.diff(starts[order], prepend=-1) > 0]
    return starts[order], ends[order], terms[order], distances[order]


def _run(characters: np.ndarray, breaks: np.ndarray, automaton: Automaton) -> tuple[np.ndarray, ...]:
    """The words that one automaton accepts, as ``find_terms`` gives them."""
    n = len(characters)
    classes = automaton.classes[np.minimum(characters, 0xFFFF)]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = classes > 0
    edge = np.zeros(n + 1, bool)
    edge[breaks] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    lengths = np.flatnonzero(inside[:-1] & (~inside[1:] | edge)) - starts
    alive = np.flatnonzero(lengths <= automaton.longest + 1)
    state, hits, states = np.ones(len(alive), np.int32), [], []
    for k in range(automaton.longest + 2):
        over = lengths[alive] == k
        accepts = over & (automaton.term[state] >= 0)
        hits.append(alive[accepts])
        states.append(state[accepts])
        alive, state = alive[~over], state[~over]
        state = automaton.steps[state, classes[starts[alive] + k]]
        alive, state = alive[state > 0], state[state > 0]
    hits, states = np.concatenate(hits), np.concatenate(states)
    return starts[hits], starts[hits] + lengths[hits], automaton.term[states], automaton.distance[states]


def _characters(block) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a block's texts and where each text starts."""
    first = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    return np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), first[block.offsets]


def context_weight(before: str, after: str) -> float:
    """How much a term counts between these words."""
    if _QUOTE_BEFORE.search(before) and _QUOTE_AFTER.search(after):
        return QUOTED
    return ADDRESSED if _ADDRESSED.search(before) or _ADDRESSED.search(after) else 1.0


def _score_texts(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of counted terms of each text."""
    scores, counts = [np.zeros(0)], [np.zeros(0, np.int64)]
    for block in blocks(texts):
        characters, first = _characters(block)
        starts, ends, terms, distances = find_terms(characters, first, lexicon)
        owners = np.searchsorted(first, starts, "right") - 1
        clean, hits, quoted = np.ones(len(first) - 1), np.zeros(len(first) - 1, np.int64), np.zeros(len(first) - 1)
        for text, start, end, weight in zip(owners, starts, ends, lexicon.weights[terms, distances]):
            if weight > 0:
                low, high = max(first[text], start - CONTEXT_CHARACTERS), min(first[text + 1], end + CONTEXT_CHARACTERS)
                before, after = (characters[a:b].tobytes().decode("utf-32-le") for a, b in ((low, start), (end, high)))
                factor = context_weight(before, after)
                if factor == QUOTED:
                    quoted[text] = max(quoted[text], weight * factor)
                else:
                    clean[text] *= 1 - min(0.99, weight * factor)
                hits[text] += 1
        scores.append(1 - clean * (1 - quoted))
        counts.append(hits)
    return np.concatenate(scores), np.concatenate(counts)


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, counts = _score_texts(batch.column("text"), lexicon)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array(counts)], names=["doc_id", "score", "n_terms"])


def _keep_clean(batches: Iterator[pa.RecordBatch], lexicon: Lexicon, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(_score_texts(batch.column("text"), lexicon)[0] < threshold))


def _forms(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Each form of a term that a labelled document has, once."""
    for batch in batches:
        labels = batch.column("toxic").to_numpy()
        for block in blocks(batch.column("text")):
            characters, first = _characters(block)
            starts, _, terms, distances = find_terms(characters, first, lexicon)
            texts = np.searchsorted(first, starts, "right") - 1
            found = np.unique(np.stack([texts, terms, distances], 1), axis=0).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(labels[block.rows][found[:, 0]].astype(np.int32)), pa.array(found[:, 1]), pa.array(found[:, 2])],
                names=["toxic", "term", "distance"])


def learn_lexicon(samples: DataFrame) -> Lexicon:
    """Learn terms and weights from ``samples``: text and toxic (0 or 1).

    Words are compared by the number of documents that have them, and all with enough evidence become terms.  Without toxic
    samples the lexicon is empty and every text scores 0.
    """
    toxic, every = samples.agg(F.sum("toxic"), F.count("*")).first()
    if not toxic or toxic == every:
        return build_lexicon([])
    share = toxic / every
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
    counts = samples.select("toxic", words.alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum("toxic").alias("t"), F.count("*").alias("n"))
    surprise = lambda part, expected: F.when(part > 0, part * F.log(part / expected)).otherwise(0.0)
    evidence = 2 * (surprise(F.col("t"), F.col("n") * share) + surprise(F.col("n") - F.col("t"), F.col("n") * (1 - share)))
    ranked = counts.where(F.col("t") > 0.8 * F.col("n")).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    terms = [r.word for r in ranked.orderBy(F.desc("evidence"), "word").collect()]
    lexicon = build_lexicon(terms)
    forms = samples.select("text", "toxic").mapInArrow(lambda batches: _forms(batches, lexicon), _HITS)
    weights = np.full((len(terms), 2), UNSEEN_FORM)
    for r in forms.groupBy("term", "distance").agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).collect():
        precision = (r.t + share) / (r.n + 1)
        weights[r.term, r.distance] = precision if precision > 0.5 else 0.0
    return build_lexicon(terms, weights)


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score every document from its whole text: doc_id, score (0 to 1), n_terms.

    Null and empty texts score 0.  Each hit leaves the document clean with the
    probability that its weight lacks to 1; quoted hits count as one.
    """
    bound_batches(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, lexicon), "doc_id bigint, score double, n_terms bigint")


def remove_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score below ``threshold``, with all their columns."""
    bound_batches(docs.sparkSession)
    return docs.mapInArrow(lambda batches: _keep_clean(batches, lexicon, threshold), docs.schema)


def is_held_out(doc_id) -> F.Column:
    """Whether a document's label is kept for measuring, never for learning."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def labelled_samples(docs: DataFrame, labels: DataFrame, max_samples: int = MAX_SAMPLES) -> DataFrame:
    """Up to ``max_samples`` documents with a label for learning, in an order that hashing their ids gives."""
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_samples)
    # At most max_samples ids go to the texts; the samples are written, as learning reads them several times.
    samples = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    return cut_lineage(samples, docs.sparkSession, "toxicity-samples")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, scored by a lexicon learned from the labels that are not held out."""
    docs = read_texts(spark, tables_dir, "documents")
    lexicon = learn_lexicon(labelled_samples(docs, read_texts(spark, tables_dir, "labels")))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_terms",
    )
