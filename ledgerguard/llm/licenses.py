"""Licences of files, from their own texts or from the directories above.

The texts of files and templates are compared by the cosine of sparse TF-IDF
vectors.  A whole file and its header are compared with full licence texts.
Around every word that speaks of a licence, stretches as long as a statement are
compared with titles and customary statements, wherever they stand in a line or
across lines.  A file without either takes the licence of the nearest directory
above it that has a licence file.

The templates are constants of this package, so their vectors are literals in the
plan and the comparison needs no shuffle.  Directories are resolved once each,
however many files they hold.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from importlib.resources import files as package_files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerguard.session import cut_lineage

STATEMENTS = {
    # Titles, and customary statements by which a file names its licence.
    "Apache-2.0": ["Apache License", "Apache License, Version 2.0", "Licensed under the Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "Redistribution and use in source and binary forms, BSD 3-Clause License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International", "Licensed under CC BY 4.0", "Licensed under CC BY 4.0, Creative Commons Attribution"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International", "Licensed under CC BY-NC 4.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Dedicated to the public domain under CC0 1.0"],
    "GPL-2.0": ["GNU General Public License, version 2",
                "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "GPL-3.0": ["GNU General Public License", "GNU General Public License, version 3", "This work is licensed under the GNU General Public License, version 3",
                "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1",
                 "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-3.0": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "Licensed under the GNU Lesser General Public License, version 3",
                 "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MIT": ["MIT License", "Released under the MIT License", "publish, distribute, sublicense, and/or sell copies of the Software"],
    "MPL-2.0": ["Mozilla Public License", "Mozilla Public License, version 2.0", "Subject to the terms of the Mozilla Public License, v. 2.0",
                "Subject to the terms of the Mozilla Public License, version 2.0"],
}
SIMILARITY = 0.6
HEADER_WORDS = 250
"""Licences short enough to stand in the header of a file have fewer words."""
LICENSE_FILES = ("LICENSE", "LICENCE", "COPYING", "LICENSE.txt", "LICENSE.md")
_SPEAKS = r"(?i)licen[cs]e|redistribution|public\s+domain|\bCC0\b|creative\s+commons"
_CUE = r"licen[cs]e|^redistribution$|^domain$|^cc0$|^commons$"
_SEPARATORS = r"[^a-z0-9.]+|\.(?![0-9])"


def _split(text: str) -> list[str]:
    return [w for w in re.split(_SEPARATORS, text.lower()) if w]


@dataclass
class Templates:
    """Licence names and texts, at most 63; a word's weight follows from the number of texts that have it."""

    names: list[str]
    texts: list[list[str]]

    def closest(self, words, least: float = 0.0, among=None):
        """The closest template of a word array as a struct of similarity, matched (weight in common) and license.

        Repeated words count once.  ``among`` has the bits of the templates to compare, all by default.
        Null if too few words are known for a similarity of ``least``.
        """
        spread = Counter(w for own in self.texts for w in set(own))
        squares = [(math.log((1 + len(self.texts)) / (1 + n)) + 1) ** 2 for n in range(len(self.texts) + 1)]
        bits = {w: sum(1 << k for k, own in enumerate(self.texts) if w in own) for w in sorted(spread)}
        masks = F.str_to_map(F.lit(" ".join(f"{w}:{b}" for w, b in bits.items())), F.lit(" "), F.lit(":"))
        weight = lambda mask: F.array(*map(F.lit, squares))[F.bit_count(mask)]
        templates = F.array(*[
            F.struct(F.lit(1 << k).cast("long").alias("bit"), F.lit(sum(squares[spread[w]] for w in set(own))).alias("norm"), F.lit(name).alias("license"))
            for k, (name, own) in enumerate(zip(self.names, self.texts))])

        def compare(known, others):
            total = F.aggregate(known, F.lit(0.0), lambda s, m: s + weight(m)) + others * squares[0]
            common = lambda t: F.aggregate(known, F.lit(0.0), lambda s, m: s + F.when(m.bitwiseAND(t["bit"]) != 0, weight(m)).otherwise(0.0))
            chosen = templates if among is None else F.filter(templates, lambda t: t["bit"].bitwiseAND(among) != 0)
            return _let(total, lambda total: F.array_max(F.transform(chosen, lambda t: _let(common(t), lambda dot: F.struct(
                F.round(dot / F.sqrt(total * t["norm"]), 6).alias("similarity"), F.round(dot, 6).alias("matched"), t["license"].alias("license"))))))

        def weigh(own):
            known = F.array_intersect(own, F.split(F.lit(" ".join(bits)), " "))
            # Unknown words weigh most, so the share of known ones bounds the squared similarity.
            return _let(known, lambda known: F.when((F.size(known) > 0) & (F.size(known) >= least**2 * F.size(own)), _let(
                F.transform(known, lambda w: F.try_element_at(masks, w).cast("long")), lambda m: compare(m, F.size(own) - F.size(known)))))

        return _let(F.array_distinct(words), weigh)


def _let(value, body):
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def full_texts() -> Templates:
    folder = package_files("ledgerguard.llm") / "license_texts"
    return Templates(list(STATEMENTS), [_split((folder / f"{name}.txt").read_text("utf-8")) for name in STATEMENTS])


def statements() -> Templates:
    every = [(name, _split(text)) for name, texts in STATEMENTS.items() for text in [*texts, f"SPDX-License-Identifier: {name}"]]
    return Templates([name for name, _ in every], [words for _, words in every])


def best_license(text, similarity: float = SIMILARITY):
    """The licence of a text as a struct of similarity, matched and license; null below ``similarity``.

    Full licence texts go before statements, as they name other licences.  Of equally similar
    templates the one with more in common counts, so a title with its version goes before the bare title.
    """
    texts, short = full_texts(), statements()
    cues = [max(k for k, w in enumerate(own) if re.search(_CUE, w)) for own in short.texts]
    around: dict[tuple[int, int], int] = {}
    for bit, (k, own) in enumerate(zip(cues, short.texts)):
        around[k, len(own) - k] = around.get((k, len(own) - k), 0) | 1 << bit
    enough = lambda found: F.filter(found, lambda x: x["similarity"] >= similarity)

    def stated(words):
        at = F.filter(F.transform(words, lambda w, i: F.when(w.rlike(_CUE), i + 1)), lambda i: i.isNotNull())
        spans = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("rest"), F.lit(bits).cast("long").alias("bits")) for (a, b), bits in around.items()])
        stretch = lambda i, s: F.slice(words, F.greatest(i - s["before"], F.lit(1)), F.least(i - 1, s["before"]) + s["rest"])
        return F.array_max(F.transform(at, lambda i: F.array_max(F.transform(spans, lambda s: short.closest(stretch(i, s), similarity, s["bits"])))))

    def find(words):
        whole = F.array_max(F.transform(F.array(F.slice(words, 1, HEADER_WORDS), words), lambda part: texts.closest(part, similarity)))
        return F.coalesce(F.get(enough(F.array(whole)), F.lit(0)), F.get(enough(F.array(stated(words))), F.lit(0)))

    return F.when(text.rlike(_SPEAKS), _let(F.filter(F.split(F.lower(text), _SEPARATORS), lambda w: w != ""), find))


def scan_licenses(files: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Find each file's licence: doc_id, path, similarity, own_license, license, inherited_from.

    ``files`` has doc_id, path (parts separated by /) and text; whole texts are
    read.  own_license is the closest of at least ``similarity`` (see
    ``best_license``).  license is that, or the one of the nearest
    directory whose licence file has one (of several such files, the best
    match); inherited_from is that directory.  All are null where nothing is
    found, as for null and empty texts; a null path inherits nothing.
    """
    scanned = files.select("doc_id", "path", best_license(F.col("text"), similarity).alias("best"))
    # Written once, as files, licence files and folders are all taken from it.
    scanned = cut_lineage(scanned.withColumn("folder", F.regexp_extract("path", "^(.*)/", 1)), files.sparkSession, "licenses")

    licensed = scanned.where(F.col("best").isNotNull() & F.substring_index("path", "/", -1).isin(*LICENSE_FILES))
    licensed = licensed.groupBy(F.col("folder").alias("above")).agg(F.max("best").alias("given"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.concat_ws("/", F.slice(parts, F.lit(1), n)))
    folders = scanned.where("best is null and folder is not null").select("folder").distinct()
    nearest = folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("above")).join(licensed, "above")
    nearest = nearest.groupBy("folder").agg(F.max(F.struct(F.length("above").alias("n"), "above", "given.license")).alias("near"))
    joined = scanned.join(nearest, "folder", "left")
    inherits = F.col("best").isNull()
    return joined.select(
        "doc_id", "path", F.col("best.similarity").alias("similarity"), F.col("best.license").alias("own_license"),
        F.coalesce("best.license", "near.license").alias("license"), F.when(inherits, F.col("near.above")).alias("inherited_from"))
