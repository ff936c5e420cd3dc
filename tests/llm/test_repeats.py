"""Removal of repeated passages and strings, against counting every window."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from locusqc.llm.block_repeats import remove_repeated_passages
from locusqc.llm.suffix_repeats import remove_repeated_strings
from tests.llm.corpora import corpus, frame


def words_left(rows, length):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen = Counter(tuple(w[p : p + length]) for w in split.values() for p in range(len(w) - length + 1))
    out = {}
    for i, w in split.items():
        gone = {p + k for p in range(len(w) - length + 1) if seen[tuple(w[p : p + length])] > 1 for k in range(length)}
        out[i] = (len(w), len(gone), sum(p - 1 not in gone for p in gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def bytes_left(rows, length):
    seen, out = set(), {}
    for i, t in sorted(rows):
        b, gone = (t or "").encode(), set()
        for p in range(len(b) - length + 1):
            if b[p : p + length] in seen:
                gone.update(range(p, p + length))
            seen.add(b[p : p + length])
        out[i] = (len(b), len(gone), sum(p - 1 not in gone for p in gone), bytes(x for k, x in enumerate(b) if k not in gone))
    return out


@pytest.mark.parametrize("frequent", [10_000, 2])
@pytest.mark.parametrize(
    ("remove", "left", "length"), [(remove_repeated_passages, words_left, 35), (remove_repeated_strings, bytes_left, 100)]
)
def test_equals_counting_every_window(spark, remove, left, length, frequent):
    rows = corpus()
    got = {r.doc_id: (r.n_units, r.n_removed, r.n_spans, r.kept if isinstance(r.kept, str) else bytes(r.kept))
           for r in remove(frame(spark, rows), length, frequent).collect()}
    want = left(rows, length)
    assert sum(n for _, n, _, _ in want.values()) > 1000
    assert got == want


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_strings])
def test_rows_without_an_id_or_with_a_repeated_one(spark, remove):
    text = " ".join(f"word{i}" for i in range(60))
    rows = remove(frame(spark, [(None, text), (None, text), (7, text), (7, text)])).collect()
    assert len(rows) == 4 and all(r.n_removed == 0 for r in rows)
    assert remove(frame(spark, [])).collect() == []
