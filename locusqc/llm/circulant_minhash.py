"""Find near-duplicate documents by circulant MinHash, banding and exact comparison.

A set's n-grams are places on a circle of 2**32. One permutation scatters them, and a second
one numbers the places of the circle. Each coordinate of the signature is the smallest number that
the set meets, and the next coordinate has the second permutation shifted by one place,
so two permutations do for all coordinates. Sets that agree in a band of coordinates meet.

Those that meet are compared in full, by an index from n-grams to sets. The most typical set is
looked up first, as it links most of a group of copies; then only sets outside the
largest group still need to be.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.llm.set_groups import set_groups
from locusqc.llm.text import mixed

#: Sets of 85 % similarity agree in no band once in 100 million times.
BANDS = 32
#: Coordinates of a band.
ROWS = 5


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored. Documents are linked
    when the ``n``-word shingles they share are at least ``percent`` hundredths of those that either
    has. kept is true for the document with the smallest id of each group. `set_groups` says how words
    are told, and what becomes of odd rows; documents without an id are kept.

    Below 80 % similarity the bands miss more than one pair in a million.
    """
    groups = set_groups(docs, n, percent, band_keys, partial(join_by_index, percent=percent))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """``size`` coordinates for each set of n-gram hashes; no set is empty."""
    places = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    places *= np.uint32(0x9E3779B1)  # the first permutation
    places ^= places >> np.uint32(16)
    firsts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((size, len(sets)), np.uint32)
    numbers, half = np.empty_like(places), np.empty_like(places)
    for shift in range(size):
        np.add(places, np.uint32(shift), out=numbers)
        for factor in (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)):  # the second one
            numbers *= factor
            np.right_shift(numbers, np.uint32(15), out=half)
            numbers ^= half
        np.minimum.reduceat(numbers, firsts, out=out[shift])
    return out


def band_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(set, hash) of each band of each set."""
    filled = np.flatnonzero([len(s) > 0 for s in sets])
    if not len(filled):
        return filled, np.zeros(0, np.uint64)
    rows = signatures([sets[i] for i in filled], BANDS * ROWS).reshape(BANDS, ROWS, -1)
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(filled), axis=1)
    for row in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, row])
    return np.tile(filled, BANDS), keys.ravel()


def join_by_index(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one of its group: groups are joined by links of ``percent`` similarity or more."""
    sizes = np.array([len(s) for s in sets])
    _, gram, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    held_by = np.repeat(np.arange(len(sets)), sizes)[np.argsort(gram, kind="stable")]
    begins, bounds = np.cumsum(holders) - holders, np.cumsum(sizes) - sizes
    typical = np.add.reduceat(holders[gram], bounds) / sizes  # below 0 once looked up
    root = np.arange(len(sets))
    i = int(typical.argmax())
    while True:
        own = gram[bounds[i] : bounds[i] + sizes[i]]
        counts = holders[own]
        at = np.repeat(begins[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(held_by[at], minlength=len(sets))
        linked = np.zeros(len(sets), bool)
        linked[root[100 * shared >= percent * (sizes + sizes[i] - shared)]] = True
        linked = linked[root]
        root[linked] = root[linked].min()
        typical[i] = -1
        left = typical >= 0
        if not left.any():
            return root.tolist()
        # Links within the largest group change nothing.
        outside = left & (root != np.bincount(root[left]).argmax())
        if not outside.any():
            return root.tolist()
        i = int(np.where(outside, typical, -1).argmax())
