"""Find licence notices in texts by patience alignment with templates.

Where a text has a telling word of a template, the stretch around it is aligned: words that
occur once in both the stretch and the template are anchors, the longest run of anchors in
the order of both is kept, and the gaps between them are aligned in the same way. The share
of template words that find a partner is the coverage. The words that tell a licence from its
neighbours, such as a version number, have to be among them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.llm.license_templates import Template, common_templates

#: Least coverage of a notice.
COVERAGE = 0.8

_WORD = re.compile(r"[^\W_]+")


class _Pattern(NamedTuple):
    license: str
    words: list[str]
    counts: Counter[str]
    needed: frozenset[str]
    telling: frozenset[str]  # a notice has one of these
    least: int  # words that make up the coverage


def license_notices(docs: DataFrame, templates: Sequence[Template] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """A row for each notice found: doc_id, license, start, end (characters of the text) and coverage.

    ``docs`` has doc_id and text; other columns are ignored. Case and punctuation don't matter.
    Where notices of several templates overlap, the one with more matched words counts, then the
    one with more coverage, and of equal ones the first template. Texts without a notice, null and
    empty ones give no row; repeated rows and rows without an id are searched each for itself.
    """
    known = patterns(common_templates() if templates is None else templates, coverage)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word = _by_telling_word(known)
        for batch in batches:
            out = [
                (doc_id.as_py(), *found)
                for doc_id, text in zip(batch.column(0), batch.column(1), strict=True)
                if text.is_valid
                for found in notices(text.as_py(), known, by_word)
            ]
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "license", "start", "end", "coverage"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, license string, start int, end int, coverage double"
    )


def patterns(templates: Sequence[Template], coverage: float) -> list[_Pattern]:
    """The templates as words, with what a text must have before it is aligned."""
    split = [(t.license, _words(t.text), _words(t.needed)) for t in templates]
    everywhere = Counter(w for _, words, _ in split for w in set(words))
    found = []
    for name, words, needed in split:
        if not words:
            continue
        least = max(1, ceil(coverage * len(words) - 1e-9))
        names = [w for w in needed if not w.isdigit()]
        # A notice with enough coverage has one of any template words that make up more than the rest.
        rare = sorted(words, key=lambda w: (len(w) < 5, everywhere[w], -len(w), w))
        telling = names[:1] or rare[: len(words) - least + 1]
        found.append(_Pattern(name, words, Counter(words), frozenset(needed), frozenset(telling), least))
    return found


def _by_telling_word(known: list[_Pattern]) -> dict[str, list[int]]:
    found: dict[str, list[int]] = {}
    for i, pattern in enumerate(known):
        for word in pattern.telling:
            found.setdefault(word, []).append(i)
    return found


def _words(text: str) -> list[str]:
    return [w.lower() for w in _WORD.findall(text)]


def notices(text: str, known: list[_Pattern], by_word: dict[str, list[int]]) -> list[tuple[str, int, int, float]]:
    """(license, start, end, coverage) of the notices in a text, in order."""
    words = _words(text)
    present = set(words)
    found = []
    for order in sorted({i for w in by_word.keys() & present for i in by_word[w]}):
        pattern = known[order]
        if len(words) < pattern.least or not pattern.needed <= present:
            continue
        if sum(n for w, n in pattern.counts.items() if w in present) >= pattern.least:
            for pairs in _matches(words, pattern):
                a, b = pairs[0][0], pairs[-1][0] + 1
                found.append((-len(pairs), -len(pairs) / len(pattern.words), b - a, order, a, b))
    if not found:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    taken: list[tuple[int, int]] = []
    out = []
    for _, share, _, order, a, b in sorted(found):
        if all(b <= x or y <= a for x, y in taken):
            taken.append((a, b))
            out.append((known[order].license, places[a][0], places[b - 1][1], -share))
    return sorted(out, key=lambda x: x[1:3])


def _matches(words: list[str], pattern: _Pattern) -> Iterator[list[tuple[int, int]]]:
    """The stretches of a text that a template covers, as pairs of places in the text and the template."""
    size = len(pattern.words)
    reach, step = size * 5 // 4, size // 4
    done = tried = 0
    for at in [i for i, w in enumerate(words) if w in pattern.telling]:
        if at < max(done, tried):
            continue
        # The telling word can be any of the template, and some words may have come between. The
        # stretch also reaches around the telling words of the next step, which needn't be tried again.
        once = pattern.counts[words[at]] == 1
        first, end = max(done, at - reach), at + reach + 1 + (0 if once else step)
        held = Counter(words[first:end])
        if sum(min(n, held[w]) for w, n in pattern.counts.items()) >= pattern.least:
            pairs = _around(words, first, at, end, pattern.words) if once else [
                (first + i, j) for i, j in aligned(words[first:end], pattern.words)
            ]
            if len(pairs) >= pattern.least and pattern.needed <= _close(pairs, pattern.words):
                done = pairs[-1][0] + 1
                yield pairs
                continue
        tried = at + 1 if once else at + step


def _around(words: list[str], first: int, at: int, end: int, template: list[str]) -> list[tuple[int, int]]:
    """Pairs with the word at ``at`` matched; the None keeps words at the far ends from being preferred."""
    j = template.index(words[at])
    before = aligned([None, *words[first:at]], ["", *template[:j]])
    after = aligned([*words[at + 1 : end], None], [*template[j + 1 :], ""])
    return [*((first + i - 1, k - 1) for i, k in before), (at, j), *((at + 1 + i, j + 1 + k) for i, k in after)]


def _close(pairs: list[tuple[int, int]], template: list[str]) -> set[str]:
    """The matched words that follow the matched word before them with one other word between at most."""
    return {template[j] for (last, _), (i, j) in zip([pairs[0], *pairs], pairs, strict=False) if i - last <= 2}


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words (place in text, place in template), rising in both, by patience alignment."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        where = {w: j for j, w in enumerate(template[c:d], c) if in_template[w] == 1}
        anchors = _longest_rising([(i, where[w]) for i, w in enumerate(text[a:b], a) if in_text[w] == 1 and w in where])
        pairs += anchors
        if anchors:
            corners = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(corners, corners[1:], strict=False)]
    return sorted(pairs)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, which rise in the first number, that rises in the second too."""
    tops: list[int] = []
    last: list[int] = []
    back: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        tops[pile : pile + 1] = [j]
        last[pile : pile + 1] = [k]
        back.append(last[pile - 1] if pile else -1)
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]
