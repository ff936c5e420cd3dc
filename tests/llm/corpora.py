"""Small corpora made up for the tests, with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"
VOCABULARY = [a + b + c for a in ("ka", "ro", "mi", "tu", "é") for b in ("ne", "la", "so", "pi") for c in ("", "th", "r", "ßen")]


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


def corpus(seed: int = 1) -> list[tuple[int | None, str | None]]:
    rng = random.Random(seed)
    shared, line = words(rng, 60), " ".join(words(rng, 37))
    texts: list[str | None] = []
    for i in range(60):
        own = words(rng, rng.choice([1, 2, 3, 9, 40, 120, 300]))
        if i % 4 == 0:
            own[len(own) // 2 : len(own) // 2] = shared[rng.randrange(10) :]
        if i % 5 == 0:
            own = [line + "\n", *own, "\n" + line]
        texts.append(" ".join(own))
    for i in range(0, 60, 6):
        copy = texts[i].split(" ")
        texts.append(" ".join(copy))
        copy[len(copy) // 3] = "changed"
        texts.append(" ".join(copy))
    texts += [None, "", " \n\t ", "a", "a", "word " * 400, "aaaa" * 200, "nul\0byte " * 30, "x" * 99, "x" * 100, " lead\x0btrail\x0c "]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


def frame(spark, rows):
    """Documents with more columns, one of them named like a column of a result."""
    return spark.createDataFrame([(i, t, "xx", "made up", None, "other") for i, t in rows], SCHEMA)
