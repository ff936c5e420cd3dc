"""Remove repeated byte strings, found with suffix arrays.

Texts are compared in shards of strings that share a sampled gram (see `repeats`).
Each shard gets a suffix array by Larsson and Sadakane's refinement (groups of equal
prefixes are sorted by the rank of what follows, doubling the prefix each time, and
suffixes alone in their group are left out) and common prefixes by Kasai's method.
Suffixes next to each other with a long enough common prefix are repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from locusqc.llm import repeats
from locusqc.llm.text import run_bounds

#: Bytes of the shortest string that counts as a repeat.
STRING_BYTES = 100


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES, frequent: int = repeats.FREQUENT) -> DataFrame:
    """Each document without the bytes of strings that occurred earlier in the corpus.

    ``docs`` has doc_id and text; other columns are ignored. Every string of ``length``
    UTF-8 bytes that also starts earlier (in a document with a smaller id, or before it in
    the same document) goes; its first occurrence stays. Returns doc_id, n_units (bytes),
    n_removed, n_spans (maximal removed runs) and kept (the remaining bytes, which need not
    be whole characters).

    A null text is empty. Documents without an id are returned whole. Rows that share an id
    count as one document. An empty table gives an empty result.
    """
    spec = repeats.Windows(length, max(1, length // 4), words=False, keep_first=True)
    found = repeats.repeated_windows(docs, spec, suffix_matches(spec), frequent)
    return repeats.without_spans(docs, found, _cut, "binary")


def suffix_matches(spec: repeats.Windows) -> repeats.Settle:
    """Compare contexts by their suffix array and common prefixes."""

    def settle(data, offsets, keys, docs, starts):
        order = suffix_array(data, spec.length)
        common = common_prefixes(data, order, offsets, spec.length)
        classes = np.cumsum(common < spec.length)
        context = np.searchsorted(offsets, order, "right") - 1
        within = order < len(data)
        context = np.minimum(context, len(docs) - 1)
        window = within & (order + spec.length <= offsets[context + 1])
        alone = np.bincount(classes[window], minlength=len(order) + 1)[classes] < 2
        chosen = np.flatnonzero(window & ~alone)
        context = context[chosen]
        return repeats.repeats_in_classes(
            classes[chosen], docs[context], starts[context] + order[chosen] - offsets[context], spec.keep_first
        )

    return settle


def suffix_array(data: np.ndarray, zeros: int) -> np.ndarray:
    """Positions of ``data``, with so many zeros appended, in the order of the text from there on."""
    text = np.concatenate([data, np.zeros(zeros, np.uint8)])
    n = len(text)
    bits = int(n + 1).bit_length()
    width = min(5, (64 - bits) // 8)
    head = np.zeros(n, np.uint64)
    padded = np.concatenate([text, np.zeros(width, np.uint8)])
    for i in range(width):
        head = (head << np.uint64(8)) | padded[i : i + n]
    order, group = _sorted_by(head, np.arange(n, dtype=np.uint64), bits, 8 * width)
    rank = np.zeros(n + 1, np.uint64)
    new = np.append(True, group[1:] != group[:-1])
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, n))
    rank[order] = np.repeat(begin, size) + 1
    places = np.flatnonzero(np.repeat(size > 1, size))
    while width < n and len(places):
        suffix = order[places]
        follow = rank[np.minimum(suffix + width, n)]
        pair = (rank[suffix] << np.uint64(bits)) | follow
        suffix, pair = _sorted_by(pair, suffix.astype(np.uint64), bits, 2 * bits)
        order[places] = suffix
        begin = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        size = np.diff(np.append(begin, len(places)))
        rank[suffix] = np.repeat(places[begin], size) + 1
        places = places[np.repeat(size > 1, size)]
        width *= 2
    return order


def _sorted_by(key: np.ndarray, item: np.ndarray, bits: int, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Items and keys in the order of the keys. Packed into one number where they fit, which sorts fastest."""
    if key_bits + bits <= 64:
        packed = np.sort((key << np.uint64(bits)) | item)
        return (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
    order = np.argsort(key, kind="stable")
    return item[order].astype(np.int64), key[order]


def common_prefixes(data: np.ndarray, order: np.ndarray, offsets: np.ndarray, limit: int) -> np.ndarray:
    """Length, up to ``limit``, of the prefix that each suffix of the array shares with the one before it.

    Kasai's method: along a text the length falls by one at most from a position to the
    next, so comparison goes on where it stopped. All texts advance together.
    """
    n = len(order)
    text = np.concatenate([data, np.zeros(n - len(data) + limit + 1, np.uint8)])
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    common = np.zeros(n, np.int64)
    # The appended zeros are the last text.
    begins = np.append(offsets[:-1], len(data))
    sizes = np.append(np.diff(offsets), n - len(data))
    longest_first = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[longest_first], sizes[longest_first]
    shared = np.zeros(len(begins), np.int64)
    for step in range(int(sizes[0])):
        live = int(np.searchsorted(-sizes, -step, "left"))
        here = begins[:live] + step
        other = before[here]
        length = np.maximum(shared[:live] - 1, 0)
        length[other < 0] = 0
        going = np.flatnonzero(other >= 0)
        while len(going):
            at = length[going]
            same = (at < limit) & (text[here[going] + at] == text[other[going] + at])
            going = going[same]
            length[going] += 1
        shared[:live] = length
        common[here] = length
    return common[order]


def _cut(text: bytes, spans: list | None) -> tuple[int, int, int, bytes]:
    if not spans:
        return len(text), 0, 0, text
    gone = repeats.covered(len(text), spans)
    return len(text), int(gone.sum()), len(run_bounds(gone)[0]), np.frombuffer(text, np.uint8)[~gone].tobytes()
