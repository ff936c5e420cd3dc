"""Draw the documents that look most like a target corpus, in proportion to their importance.

Texts are described by their runs of one to three words, each run hashed to a bucket. A bucket's
gain says how much more often the target has it than the corpus; a document's weight is the
sum over its runs. With Gumbel noise added to the weights, the documents with the highest
scores are a draw without replacement in proportion to importance. The noise comes from a
hash of the document's id, so a draw can be repeated. A radix sort ranks the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.llm.benchmark_leaks import FORM
from locusqc.llm.radix_sort import ranked
from locusqc.llm.tables import stored

BUCKETS = 10_000
#: Words in the longest run.
LONGEST_RUN = 3
#: Bytes of text whose runs are counted at a time.
PIECE = 1 << 20


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score and rank; rank is null unless it's drawn.

    ``docs`` has doc_id (a whole number) and text, ``target`` text; other columns are ignored.
    Words are ASCII letters and digits (A-Z count as a-z) and all characters beyond ASCII. Of the
    documents with at least ``least_words`` words, ``percent`` hundredths are drawn.

    Null and empty texts have no words and weight 0. A document without an id has the noise of an
    empty one, and loses ties. Repeated rows are documents of their own. An empty table gives an
    empty result; with an empty target, gains tell only how rare runs are in the corpus.
    """
    corpus, wanted = bucket_counts(docs), bucket_counts(target)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(corpus, wanted))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _weights(gains), "doc_id long, n_words long, n_features long, weight long"
    )
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = stored(
        weighed.withColumns({"score": F.col("weight") + noise, "row": F.monotonically_increasing_id()}), "scored-documents"
    )
    able = scored.where(F.col("n_words") >= least_words)
    drawn = ranked(able.select("row", "doc_id", "score"), [("score", True), ("doc_id", False)])
    drawn = drawn.where(F.col("rank") <= able.count() * percent // 100).select("row", "rank")
    return scored.join(drawn, "row", "left").select("doc_id", "n_words", "n_features", "weight", "score", "rank")


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts are in each bucket. Each task sends a row for each bucket."""
    counts = texts.select("text").mapInArrow(_counts, "bucket int, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    out = np.zeros(BUCKETS, np.int64)
    for bucket, runs in counts.collect():
        out[bucket] = runs
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how many times more often the target has each bucket, with one run added to each."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
        for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
    ], np.int64)


def run_buckets(text: bytes, piece: int = PIECE) -> Iterator[tuple[int, np.ndarray]]:
    """(number of words, buckets of the runs that end in them) of each piece of a text."""
    text = text.translate(FORM)
    at, before = 0, []
    while at < len(text):
        end = text.find(b" ", at + piece)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words, at = before + new, end
        spaced = [b" " + word for word in words]
        sums = list(map(crc32, words))
        found = sums[len(before) :]
        for n in range(1, LONGEST_RUN):  # the checksum of a longer run goes on from that of the shorter one
            sums = list(map(crc32, spaced[n:], sums))
            found += sums[max(0, len(before) - n) :]
        yield len(new), np.array(found, np.int64) % BUCKETS
        before = words[1 - LONGEST_RUN :]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                for _, buckets in run_buckets(text.as_buffer().to_pybytes()):
                    total += np.bincount(buckets, minlength=BUCKETS)
    filled = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(total[filled])], ["bucket", "runs"])


def _weights(gains):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            out = np.zeros((len(batch), 3), np.int64)
            for row, text in zip(out, batch.column(1), strict=True):
                if text.is_valid:
                    for n_words, buckets in run_buckets(text.as_buffer().to_pybytes()):
                        row += n_words, len(buckets), gain[buckets].sum()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, out.T.copy())], ["doc_id", "n_words", "n_features", "weight"]
            )

    return rows
