"""Mine hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Rows are dealt to shards, and each shard has an inverted multi-index. Two codebooks, one for each half of the
vectors, part its rows into cells. How high a row of a cell can score is bounded by the scores of
its two codes and the radii around them, so a heap visits the cells of an anchor from the highest
bound down and stops once no cell that is left can change the result. The best of all shards are
merged, so the result is that of comparing every row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from locusqc.llm.tables import stored

#: Codes in the codebook of each half.
CODES = 8
#: Rows that the codebooks are fitted on, about. Any codebook gives the same result; a good one gives it sooner.
SAMPLE = 10_000
#: Rows of a shard, and anchors that are looked up in it at a time.
SHARD_ROWS = 1 << 13
ANCHORS = 1 << 13

_SCORED = "anchor_id long, positive_id long, positive_score long"


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id (a whole number), label and embedding; other columns are ignored.
    Components are multiplied by ``scale`` and rounded down, and a row's score is its inner product
    with the anchor. Higher scores come first, then smaller ids. Anchors are the rows where ``anchor`` is
    true. The positives of an anchor are its first rows of the same label. For each of them, the first rows of other
    labels are returned that score between ``least`` and ``most`` hundredths of it.

    Rows with a null id, label or embedding, or with a null or infinite component or NaN, take no part. Of rows that
    share an id, the one with the smallest label and vector counts. Shorter vectors are filled up with zeros.
    Scores are exact below 2**53. An anchor without positives, or a positive without negatives, gives no rows.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound).withColumn("anchor", F.coalesce(anchor, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("string").alias("label"), whole.alias("vector"), "anchor")).alias("row")
    )
    rows = stored(rows.select("vec_id", "row.*"), "vectors")
    n, anchors, width = rows.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    books = _codebooks(rows, n, width)
    shards = n // SHARD_ROWS + 1
    blocks = anchors // ANCHORS + 1
    sharded = rows.select(
        "vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
        F.explode(_numbers(blocks)).alias("block"),
    )
    asked = stored(
        rows.where("anchor").select("vec_id", "label", "vector", F.pmod(F.hash("vec_id"), F.lit(blocks)).cast("long").alias("block")),
        "anchors",
    )

    def looked_up(queries: DataFrame, search, schema: str) -> DataFrame:
        queries = queries.withColumn("shard", F.explode(_numbers(shards)))
        return queries.groupBy("shard", "block").cogroup(sharded.groupBy("shard", "block")).applyInArrow(search, schema)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = stored(
        looked_up(asked, _positives(books, positives), _SCORED).withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives),
        "positives",
    )
    pairs = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        looked_up(asked.join(pairs, "vec_id"), _negatives(books, negatives, least, most), f"{_SCORED}, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def _codebooks(rows: DataFrame, n: int, width: int) -> list[np.ndarray]:
    """A codebook for each half of the vectors, fitted on a sample of bounded size."""
    share = F.pmod(F.xxhash64("vec_id", F.lit("codes")), F.lit(1 << 40)) / (1 << 40)
    sample = rows.where(share < SAMPLE / max(n, 1)).select("vec_id", "vector").toArrow().sort_by("vec_id")
    x = _matrix(sample["vector"], width)
    return [codebook(half) for half in (x[:, : width // 2], x[:, width // 2 :])]


def codebook(x: np.ndarray, codes: int = CODES) -> np.ndarray:
    """The centres of a few rounds of k-means, started from rows far from each other."""
    if not len(x):
        return np.zeros((1, x.shape[1]))
    centres = x[:1]
    for _ in range(codes - 1):
        gap = _gaps(x, centres).min(axis=1)
        if gap.max() > 0:
            centres = np.append(centres, x[[np.random.default_rng(len(centres)).choice(len(x), p=gap / gap.sum())]], axis=0)
    for _ in range(10):
        code = _gaps(x, centres).argmin(axis=1)
        centres = np.stack([x[code == c].mean(axis=0) if (code == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _gaps(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre."""
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy() if len(column) else np.zeros(0)
    return flat.astype(np.float64).reshape(len(column), width)


class MultiIndex:
    """Rows of a shard in cells, one for each pair of a code of the first half and one of the second."""

    def __init__(self, x: np.ndarray, books: list[np.ndarray]):
        self.books, self.half = books, books[0].shape[1]
        gaps = [_gaps(part, book) for part, book in zip((x[:, : self.half], x[:, self.half :]), books, strict=True)]
        codes = [gap.argmin(axis=1) for gap in gaps]
        self.radii = [np.zeros(len(book)) for book in books]
        for radii, gap, code in zip(self.radii, gaps, codes, strict=True):
            np.maximum.at(radii, code, np.sqrt(gap[np.arange(len(x)), code]))
        cell = codes[0] * len(books[1]) + codes[1]
        #: The rows in order of their cells.
        self.order = np.argsort(cell, kind="stable")
        self.begins = np.searchsorted(cell[self.order], np.arange(len(books[0]) * len(books[1]) + 1)).tolist()

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, slice]]:
        """(bound, place in ``order``) of each cell that holds rows, from the highest bound of their scores down."""
        halves = []
        for part, book, radii in zip((query[: self.half], query[self.half :]), self.books, self.radii, strict=True):
            bound = (book @ part + np.sqrt(part @ part) * radii) * 1.0
            bound += 0.01 + 1e-9 * np.abs(bound)  # for rounding
            order = np.argsort(-bound)
            halves.append((bound[order].tolist(), order.tolist()))
        (a, first), (b, second) = halves
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
            cell = first[i] * len(b) + second[j]
            if self.begins[cell] < self.begins[cell + 1]:
                yield -bound, slice(self.begins[cell], self.begins[cell + 1])


class _Best:
    """The first ``size`` of the scored rows seen so far, and what score a further row needs."""

    def __init__(self, size: int, need: float = -np.inf):
        self.size, self.need, self.rows = size, need, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        self.rows = sorted(self.rows + list(zip((-scores).tolist(), ids.tolist(), strict=True)))[: self.size]
        if len(self.rows) == self.size:
            self.need = -self.rows[-1][0]


def _shard(anchors: pa.Table, rows: pa.Table, books: list[np.ndarray]):
    """The index of a shard, its rows in the order of the index, and the anchors that look in it."""
    width = sum(book.shape[1] for book in books)
    x = _matrix(rows["vector"], width)
    index = MultiIndex(x, books)
    labels = pa.concat_arrays([*anchors["label"].chunks, *rows["label"].chunks]).dictionary_encode().indices.to_numpy()
    return (
        index, x[index.order], rows["vec_id"].to_numpy()[index.order], labels[len(anchors) :][index.order],
        zip(anchors["vec_id"].to_pylist(), _matrix(anchors["vector"], width), labels, strict=False),
    )


def _positives(books: list[np.ndarray], size: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            index, x, ids, labels, asked = _shard(anchors, rows, books)
            for anchor, query, label in asked:
                best = _Best(size)
                for bound, cell in index.cells(query):
                    if bound < best.need:
                        break
                    scores = x[cell] @ query
                    good = np.flatnonzero((scores >= best.need) & (labels[cell] == label) & (ids[cell] != anchor))
                    if len(good):
                        best.add(scores[good], ids[cell][good])
                out += [(anchor, i, int(-score)) for score, i in best.rows]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(books: list[np.ndarray], size: int, least: int, most: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            index, x, ids, labels, asked = _shard(anchors, rows, books)
            for (anchor, query, label), positives in zip(asked, anchors["positives"].to_pylist(), strict=True):
                # Positives with the same score have the same window.
                windows = {p["positive_score"]: _Best(size, -(-least * p["positive_score"] // 100)) for p in positives}
                windows = {score: best for score, best in windows.items() if best.need <= most * score // 100}
                highest = max((most * score // 100 for score in windows), default=0)
                for bound, cell in index.cells(query):
                    need = min((best.need for best in windows.values()), default=np.inf)
                    if bound < need:
                        break
                    scores = x[cell] @ query
                    good = np.flatnonzero((scores >= need) & (scores <= highest) & (labels[cell] != label))
                    if len(good):
                        scores, found = scores[good], ids[cell][good]
                        for score, best in windows.items():
                            fits = (scores >= best.need) & (scores <= most * score // 100)
                            if fits.any():
                                best.add(scores[fits], found[fits])
                for p in positives:
                    if best := windows.get(p["positive_score"]):
                        out += [(anchor, p["positive_id"], p["positive_score"], i, int(-score)) for score, i in best.rows]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})
