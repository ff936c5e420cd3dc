"""Group near-duplicate documents by the Jaccard similarity of their word n-grams, with prefix trees.

Documents that can be similar enough are brought together first, without loss: two
sets that differ in at most d n-grams agree in at least k of d + k parts that all n-grams
are dealt to by their hash. Each document is known by a hash of each part but its k - 1
smallest: the largest part that two sets agree in is never among those, and small parts
would bring together texts that share a phrase or nothing. The parts depend on the size
class, and similar documents are in the same class or neighbouring ones.

Sets that meet form clusters (see `set_groups`). In a cluster the n-grams are ordered by
how many sets hold them, and the sets are stored in a prefix tree in that order. Each new
set walks the tree: overlap found on a shared path counts for all sets below it, and a
subtree is left out when even its best case is too little overlap, or when all its sets
are already in the group of the new one.
"""

from __future__ import annotations

import bisect
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from locusqc.llm.set_groups import BLOCK, set_groups
from locusqc.llm.text import mixed


def size_classes(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """Least size of each class, and the most n-grams that two similar sets differ in if the smaller is in it."""
    least, differ = [1], []
    while least[-1] <= largest:
        least.append(least[-1] * 100 // percent + 1)
        n = least[-1] - 1
        differ.append((n + n * 100 // percent) * (100 - percent) // (100 + percent))
    return np.array(least), np.array(differ)


def part_hashes(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(set, hash) of each part that similar sets may agree in."""
    sizes = np.array([len(s) for s in sets], np.int64)
    least, differ = size_classes(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(least, sizes, "right") - 1
    grams = np.concatenate([np.zeros(0, np.uint64), *sets])
    spread = mixed(grams)
    of_set, found = [], []
    for level in (own, own - 1):
        d = np.where((level >= 0) & (sizes > 0), differ[np.maximum(level, 0)], 0)
        spare = d // 4 + 1
        parts = np.where(d > 0, d + spare + 1, 0)  # sets that may not differ are equal: they need no parts
        first = np.cumsum(parts) - parts
        several = np.repeat(parts, sizes) > 0
        part = np.repeat(first, sizes)[several] + (grams[several] % np.repeat(parts, sizes)[several].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(parts.sum(), np.uint64)
        np.add.at(sums, part, spread[several])
        held = np.bincount(part, minlength=len(sums))
        owner = np.repeat(np.arange(len(sets)), parts)
        place = np.arange(len(sums)) - np.repeat(first, parts)
        # The order of equal parts must be the same in all sets.
        order = np.lexsort((place, sums, held, owner))
        use = np.zeros(len(sums), bool)
        use[order] = place >= spare[owner]
        salt = mixed((np.maximum(level, 0)[owner] * (1 << 32) + place).astype(np.uint64) + np.uint64(1))
        of_set.append(owner[use])
        found.append(mixed(sums[use] ^ salt[use]))
    return np.concatenate(of_set), np.concatenate(found)


def similar_groups(docs: DataFrame, n: int = 3, percent: int = 90, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored. Two documents
    are linked when the n-grams they share are at least ``percent`` hundredths of those that
    either has. `set_groups` says how words are told, and what becomes of odd rows.
    """
    return set_groups(docs, n, percent, partial(part_hashes, percent=percent), partial(join_sets, percent=percent), block)


class _Node:
    """A stretch of n-grams that all sets below share, and what is needed to leave the subtree out."""

    __slots__ = ("grams", "children", "sets", "member", "united", "least", "deepest")

    def __init__(self, grams: list[int], member: int, size: int):
        self.grams, self.children, self.sets = grams, {}, []
        self.member, self.united = member, True  # a set below; whether all of them are in its group
        self.least = size  # size of the smallest set below
        self.deepest = size  # and of the largest


def join_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one of its group: groups are joined by links of ``percent`` similarity or more."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.empty(len(count), np.int64)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count))
    place = order[place]
    bounds = np.cumsum([0, *map(len, sets)]).tolist()
    top = _Node([], 0, len(sets[0]))
    top.least = 1 << 60
    for i in range(len(sets)):
        grams = np.sort(place[bounds[i] : bounds[i + 1]]).tolist()
        own, size = set(grams), len(grams)
        walk = [(top, 0, 0)]
        while walk:
            node, depth, overlap = walk.pop()
            if node.united and i and find(node.member) == find(i):
                continue
            overlap += len(own.intersection(node.grams))
            depth += len(node.grams)
            rest = size - bisect.bisect_right(grams, node.grams[-1]) if node.grams else size
            best = overlap + min(rest, node.deepest - depth)
            # Of two sets of a and b n-grams, similar ones share percent * (a + b) / (100 + percent).
            if best * (100 + percent) < percent * (size + node.least):
                continue
            for other in node.sets:
                if 100 * overlap >= percent * (size + depth - overlap):
                    a, b = sorted((find(i), find(other)))
                    root[b] = a
            walk += [(child, depth, overlap) for child in node.children.values()]
        _insert(top, grams, i, find)
    return [find(i) for i in range(len(sets))]


def _insert(node: _Node, grams: list[int], i: int, find) -> None:
    size, at = len(grams), 0
    while True:
        node.united = node.united and find(node.member) == find(i)
        node.least, node.deepest = min(node.least, size), max(node.deepest, size)
        if at == size:
            node.sets.append(i)
            return
        child = node.children.get(grams[at])
        if child is None:
            leaf = _Node(grams[at:], i, size)
            leaf.sets.append(i)
            node.children[grams[at]] = leaf
            return
        stretch, same = child.grams, 1
        longest = min(len(stretch), size - at)
        if stretch[:longest] == grams[at : at + longest]:
            same = longest
        else:
            while stretch[same] == grams[at + same]:
                same += 1
        if same < len(stretch):  # part the stretch where the new set leaves it
            upper = _Node(stretch[:same], child.member, child.least)
            upper.united, upper.deepest = child.united, child.deepest
            child.grams = stretch[same:]
            upper.children[child.grams[0]] = child
            node.children[grams[at]] = child = upper
        node, at = child, at + same
