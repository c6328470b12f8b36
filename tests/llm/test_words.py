"""Words found in Arrow buffers equal those of regular expressions, and names follow the word alone."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerguard.llm.words import ALPHANUMERIC, SPACED, blocks, find_words

TEXTS = st.lists(st.none() | st.text(alphabet="abzAB09 \t\n.-_é　語", max_size=30), max_size=12)


@settings(max_examples=60, deadline=None)
@given(TEXTS, st.sampled_from([1, 16, 1 << 20]))
def test_words_match_patterns(texts, limit):
    names = {}
    for table, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        for block in blocks(pa.array(texts, pa.string()), limit):
            words = find_words(block, table, lower=True)
            for i, text in enumerate(texts[block.rows]):
                lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                found = re.findall(pattern, lowered)
                own = words.names[words.first[i] : words.first[i + 1]]
                assert len(found) == len(own)
                assert all(names.setdefault(w, n) == n for w, n in zip(found, own))
    assert len(np.unique(list(names.values()) or [0])) == max(1, len(names))
