"""Near-duplicate groups, against comparing every pair."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from locusqc.llm.circulant_minhash import join_by_index, near_duplicates, signatures
from locusqc.operators.components import connected_components
from locusqc.llm.ngram_join import join_sets, part_hashes, similar_groups
from locusqc.llm.set_groups import possible_links, shingle_sets, sketch
from tests.llm.corpora import corpus, frame


def grouped(sets: dict, percent: int = 90) -> dict:
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return set(zip(w, w[1:], w[2:], strict=False)) if len(w) > 2 else {tuple(w)} if w else set()


@pytest.mark.parametrize("block", [4000, 2])
def test_groups_equal_those_of_all_pairs(spark, block):
    rows = corpus(2)
    sets = {i: shingles(t) for i, t in rows}
    want = {i: (len(sets[i]), c) for i, c in grouped(sets).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame(spark, rows), block=block).collect()}
    assert got == want and any(i != c for i, (_, c) in want.items())


def test_minhash_groups_equal_those_of_all_pairs(spark):
    rows = corpus(7)
    sets = {i: shingles(t) for i, t in rows}
    want = {i: (len(sets[i]), c, i == c) for i, c in grouped(sets, 85).items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame(spark, rows), 3, 85).collect()}
    assert got == want and any(not kept for _, _, kept in want.values())
    odd = near_duplicates(frame(spark, [(None, "a b c"), (4, None), (5, ""), (5, "")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in odd) == [(0, 0, True), (4, 4, True), (5, 5, True), (5, 5, True)]
    assert near_duplicates(frame(spark, [])).collect() == []


def test_shares_of_equal_coordinates_follow_similarity():
    rng = np.random.default_rng(4)
    for same in (0.3, 0.6, 0.85):
        grams = rng.integers(0, 1 << 63, 1000, dtype=np.uint64) * np.uint64(2)
        part = int((1 - same) / 2 * 1000)
        a, b = signatures([grams[part:], grams[: len(grams) - part]], 600).T
        assert abs((a == b).mean() - same) < 0.08


@pytest.mark.parametrize("join_sets", [join_sets, join_by_index])
def test_clusters_are_joined_by_every_link(join_sets):
    rng = random.Random(5)
    for _ in range(100):
        bases = [rng.sample(range(300), rng.randint(4, 60)) for _ in range(3)]
        sets = {}
        for i in range(20):
            sets[i] = set(rng.choice(bases))
            for _ in range(rng.choice([0, 1, 3, 6])):
                sets[i] ^= {rng.randrange(300)}
            sets[i] |= {rng.randrange(300)}
        got = join_sets([np.array(sorted(s), np.uint64) for s in sets.values()], 90)
        assert got == list(grouped(sets).values())


def test_odd_rows(spark):
    rows = similar_groups(frame(spark, [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, None)])).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in rows) == [(0, 2, 0), (1, 2, 1), (1, 2, 1), (2, 0, 2)]
    assert similar_groups(frame(spark, [])).collect() == []


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 40)] + [(90, 80), (80, 90), (3, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 5 for i in range(5, 41)}, 80: 80, 90: 80}


def test_similar_sets_share_a_part_and_unrelated_ones_do_not():
    rng = np.random.default_rng(1)
    for n in range(20, 300):
        own, other = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for _ in range(2))
        owner, parts = part_hashes([own, own[n // 5 :], other], 80)
        first, cut, unrelated = (set(parts[owner == i].tolist()) for i in range(3))
        assert first & cut and not first & unrelated


def test_sketches_rule_out_texts_that_only_share_a_passage():
    rng = np.random.default_rng(2)
    for n in (6, 60, 600, 6000):
        own, other = (np.unique(rng.integers(0, 1 << 63, n, dtype=np.uint64)) for _ in range(2))
        quote = np.unique(np.append(other[n // 3 :], own[: n // 3]))
        cut = own[n // 10 :]
        sets = [own, quote, cut]
        assert possible_links(np.array([len(s) for s in sets]), [sketch(s) for s in sets], 80) == [(0, 2)]
    # Of a set that no sketch fits, nothing is ruled out.
    assert possible_links(np.array([3, 9]), [sketch(own), b""], 80) == [(0, 1)]


def test_hashing_a_slice_takes_little_more_room_than_its_words():
    data = np.frombuffer(b"".join(b"word%d " % i for i in range(100_000)), np.uint8)
    tracemalloc.start()
    try:
        (found,) = shingle_sets(data, np.array([0, len(data)]), 5)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == 99_996
    assert most < 12 * len(data)
