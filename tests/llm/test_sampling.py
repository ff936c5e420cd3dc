"""Importance resampling and the radix sort, against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from locusqc.llm import importance_sampling
from locusqc.llm.importance_sampling import resampled, run_buckets
from locusqc.llm.radix_sort import ranked
from tests.llm.corpora import corpus, frame


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(rows, target, percent):
    def bucket(run):
        return zlib.crc32(run.encode()) % 10_000

    s, t = (Counter(bucket(r) for x in texts for r in runs(x)[1]) for texts in ([x for _, x in rows], target))
    all_s, all_t = s.total() + 10_000, t.total() + 10_000
    out, able = {}, []
    for i, text in rows:
        words, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in map(bucket, found))
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(words), len(found), weight, score, None]
        able += [(-score, i)] if len(words) >= 20 else []
    for rank, (_, i) in enumerate(sorted(able)[: len(able) * percent // 100], 1):
        out[i][4] = rank
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("piece", [1 << 20, 50])
def test_scores_and_draws_equal_plain_python(spark, piece):
    rows = corpus(6)
    target = [rows[3][1], "Some New-words, in THE target 42", None]
    want = expected(rows, target, 30)
    assert all(sum(n for n, _ in run_buckets((t or "").encode(), piece)) == want[i][0] for i, t in rows)
    assert all(
        sorted(b for _, part in run_buckets((t or "").encode(), piece) for b in part.tolist())
        == sorted(zlib.crc32(r.encode()) % importance_sampling.BUCKETS for r in runs(t)[1])
        for i, t in rows
    )
    items = spark.createDataFrame([(t, "x") for t in target], "text string, doc_id string")
    got = {r.doc_id: tuple(r)[1:] for r in resampled(frame(spark, rows), items, percent=30).collect()}
    assert got == want and sum(r[4] is not None for r in want.values()) > 5


def test_odd_rows(spark):
    text = "word " * 30
    rows = [(None, text), (None, None), (1, text), (1, text), (2, "")]
    got = resampled(frame(spark, rows), frame(spark, []), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 5
    assert all((r.weight, r["rank"]) == (0, None) for r in got if not r.n_words)
    assert resampled(frame(spark, []), frame(spark, rows)).collect() == []


def test_ranks_follow_every_key(spark):
    rng = random.Random(3)
    numbers = [0, -1, 1, 5000, -5000, (1 << 63) - 1, -1 << 63, None]
    rows = [(rng.choice(numbers), rng.randrange(-9000, 9000), i) for i in range(3000)]
    got = ranked(spark.createDataFrame(rows, "a long, b long, i long"), [("a", True), ("b", False)]).collect()
    got.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3001)) and {r.i for r in got} == set(range(3000))
    assert [(r.a, r.b) for r in got] == sorted(((a, b) for a, b, _ in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [r["rank"] for r in ranked(spark.createDataFrame([(7,)] * 3, "a long"), [("a", True)]).collect()] == [1, 2, 3]
