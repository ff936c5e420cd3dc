"""Hard negatives, against scoring every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from locusqc.llm import hard_negatives as module
from locusqc.llm.hard_negatives import MultiIndex, codebook, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, rank string"


def expected(rows, every):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, query in rows:
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), i, other) for i, other, v in rows)
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:5]:
            fits = [r for r in ranked if r[2] != label and -50 * p <= -100 * r[0] <= -95 * p][:3]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [1 << 14, 100])
def test_negatives_equal_those_of_scoring_every_row(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_ROWS", shard)
    monkeypatch.setattr(module, "ANCHORS", max(10, shard // 10))
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 7))
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(4)] * 0.3 + rng.normal(size=7) * 0.1).tolist()) for i in range(600)]
    rows += [(600 + i, i % 3, rows[5][2]) for i in range(60)]  # equal vectors, so equal scores
    want = expected(rows, 20)
    odd = [(None, 1, [1.0] * 7), (1000, None, [1.0] * 7), (1020, 1, None), (1040, 1, [None] + [1.0] * 6), (1060, 1, [math.nan] * 7),
           (1080, 1, [math.inf] * 7), (0, *rows[0][1:])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 20 == 0).collect())) == want and len(want) > 300


def test_few_or_no_rows(spark):
    rows = [(0, 1, [1.0, 1.0], ""), (1, 1, [1.0], ""), (2, 2, [0.75], ""), (3, 2, [], "")]
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert list(map(tuple, got)) == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_cells_come_by_falling_bounds_that_hold():
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(500, 9)) * 100)
    index = MultiIndex(x, [codebook(x[:, :4]), codebook(x[:, 4:])])
    bounds, seen = [], 0
    for bound, cell in index.cells(x[0]):
        assert (x[index.order][cell] @ x[0]).max() <= bound
        bounds.append(bound)
        seen += cell.stop - cell.start
    assert seen == len(x) and bounds == sorted(bounds, reverse=True)
