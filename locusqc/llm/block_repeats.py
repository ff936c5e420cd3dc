"""Remove repeated word passages, found by fixed-block anchors.

Texts are compared in groups that share a sampled phrase (see `repeats`). In each
group, non-overlapping blocks of half a passage's length are indexed, and every
rolling window of that length is looked up in the index: any passage long enough to
count holds a whole block of its other occurrence. Hits are extended over the words on
both sides to full passages, and touching passages join to maximal exact repeats.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from locusqc.llm import repeats
from locusqc.llm.text import mixed, prefix_sums, rolling_hashes, run_bounds, span_hashes

#: Words of the shortest passage that counts as a repeat.
PASSAGE_WORDS = 35


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS, frequent: int = repeats.FREQUENT) -> DataFrame:
    """Each document without the words of passages that also occur elsewhere in the corpus.

    ``docs`` has doc_id and text; other columns are ignored. A passage is ``length``
    consecutive words of one document; all its occurrences go, in the same document too.
    Words are parted by spaces and the characters 9 to 13, and compared exactly.
    Returns doc_id, n_units (words), n_removed, n_spans (maximal removed runs) and kept
    (the remaining words joined by a space).

    Null texts have no words. Documents without an id are returned whole. Rows that share
    an id count as one document, so they don't repeat each other. An empty table gives an
    empty result.
    """
    spec = repeats.Windows(length, max(1, length // 4), words=True, keep_first=False)
    found = repeats.repeated_windows(docs, spec, block_matches(spec), frequent)
    return repeats.without_spans(docs, found, _cut, "string")


def block_matches(spec: repeats.Windows) -> repeats.Settle:
    """Compare contexts by an index of non-overlapping blocks, probed by every rolling window."""
    block = (spec.length + 1) // 2

    def settle(data, offsets, keys, docs, starts):
        units = repeats.Units.of(data, offsets, words=True)
        context = np.repeat(np.arange(len(docs)), np.diff(units.firsts))
        place = np.arange(len(context)) - units.firsts[context]
        room = units.firsts[context + 1] - np.arange(len(context))
        rolling = rolling_hashes(units.codes, block)
        inside = room[: len(rolling)] >= block
        index = np.unique(rolling[inside & (place[: len(rolling)] % block == 0)])
        probes = np.flatnonzero(inside)
        slot = np.searchsorted(index, rolling[probes])
        in_index = slot < len(index)
        in_index[in_index] = index[slot[in_index]] == rolling[probes[in_index]]
        probes, slot = probes[in_index], slot[in_index]
        several = np.bincount(slot, minlength=len(index))[slot] > 1
        probes, slot = probes[several], slot[several]
        if not len(probes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Extend: equal passages have their first hit at the same offset, so those with the same block
        # there are equal if the words before and after it are.
        passages = np.flatnonzero(room >= spec.length)
        hit = np.minimum(np.searchsorted(probes, passages), len(probes) - 1)
        holds = (probes[hit] >= passages) & (probes[hit] + block <= passages + spec.length)
        passages, hit = passages[holds], hit[holds]
        begin = probes[hit]
        sums = prefix_sums(units.codes)
        same = mixed(span_hashes(sums, passages, begin) + (begin - passages).astype(np.uint64))
        same = mixed(same + span_hashes(sums, begin + block, passages + spec.length))
        same = mixed(same + index[slot[hit]])
        return repeats.repeats_in_classes(
            same, docs[context[passages]], starts[context[passages]] + place[passages], spec.keep_first
        )

    return settle


def _cut(text: bytes, spans: list | None) -> tuple[int, int, int, bytes]:
    words = text.split()  # bytes are split at exactly the characters 32 and 9 to 13
    if not spans:
        return len(words), 0, 0, b" ".join(words)
    gone = repeats.covered(len(words), spans)
    return len(words), int(gone.sum()), len(run_bounds(gone)[0]), b" ".join(compress(words, (~gone).tolist()))
