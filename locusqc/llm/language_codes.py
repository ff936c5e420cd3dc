"""Identify the language of texts with error-correcting output codes.

Each language gets a codeword; a binary classifier over byte n-grams predicts each bit.
The language whose codeword loses least against the predicted margins wins, so a wrong
bit is made up for by the others. Close calls are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from locusqc.llm.text import slices

#: Slots that byte n-grams are hashed to.
SLOTS = 4096
#: Texts whose slots are counted at a time; each takes SLOTS numbers.
TEXTS = 256
#: Labelled texts that the classifiers are fitted on, about.
SAMPLE = 4_000
#: A best score that leads the next by less is ambiguous.
LEAD = 0.2
#: Different n-grams that a text needs before it can be told to be in no known language.
ENOUGH = 100

_LETTERS = np.full(256, 32, np.uint8)
for _b in range(256):
    if _b > 127 or chr(_b).isalpha():
        _LETTERS[_b] = _b | 32 if _b < 128 else _b


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # slots x bits
    bias: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Share of each slot among the letter pairs and triples of each text."""
    letters = np.concatenate([_LETTERS[data], np.full(2, 32, np.uint8)]).astype(np.uint32)
    a, b, c = letters[:-2], letters[1:-1], letters[2:]
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint32), np.diff(offsets)) * np.uint32(SLOTS)
    counts = np.zeros((len(offsets) - 1) * SLOTS)
    for gram, used in ((a * 256 + b, (a != 32) | (b != 32)), ((a * 256 + b) * 256 + c, b != 32)):
        slot = (gram * np.uint32(2_654_435_761)) >> np.uint32(20)
        counts += np.bincount((text + slot)[used], minlength=len(counts))
    counts = np.sqrt(counts.reshape(-1, SLOTS))
    return (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """A code for n languages: every way to split a few, else random splits with the largest least distance."""
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 1)) if n > 1 else np.array([1])
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(n)))
    tries = [rng.choice([-1, 1], (n, bits)) for _ in range(50)]
    return max(tries, key=lambda c: (bits - (c @ c.T)[np.triu_indices(n, 1)]).min())


def fit(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on about ``sample`` rows of ``labelled`` (doc_id, text, lang), chosen by the hash of their ids.

    Each language has an equal part in the sample, or all its rows if they are fewer, so a rare
    language is learned from a table of any size. The sample is the only part of a corpus that the
    fitting reads in full; rows without a text or a language are ignored.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    counts = rows.groupBy("lang").count().toArrow()
    shares = labelled.sparkSession.createDataFrame(
        sample_shares(dict(zip(counts["lang"].to_pylist(), counts["count"].to_pylist(), strict=True)), sample), "lang string, share double"
    )
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    chosen = rows.join(F.broadcast(shares), "lang").where(place < F.col("share"))
    found = chosen.select("lang", "text").mapInArrow(_feature_rows, "lang string, slots binary, shares binary").toArrow()
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((SLOTS, 1), np.float32), np.zeros(1, np.float32))
    x = np.zeros((len(names), SLOTS), np.float32)
    for row, slots, shares in zip(x, found["slots"], found["shares"], strict=True):
        row[np.frombuffer(slots.as_buffer(), np.uint16)] = np.frombuffer(shares.as_buffer(), np.float16)
    del found
    codes = codewords(len(languages))
    label = np.array([languages.index(name) for name in names])
    y = codes[label].astype(np.float32)
    # Each language weighs the same. Logistic regression by gradient steps with momentum.
    weight = (1 / np.bincount(label)[label] / len(languages)).astype(np.float32)[:, None]
    w, b = np.zeros((SLOTS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    pull_w, pull_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(150):
        slope = -y * weight / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30)))
        pull_w = 0.9 * pull_w + x.T @ slope + 1e-5 * w
        pull_b = 0.9 * pull_b + slope.sum(axis=0)
        w -= 4 * pull_w
        b -= 4 * pull_b
    return LanguageModel(languages, codes, w, b)


def sample_shares(counts: dict[str, int], sample: int) -> list[tuple[str, float]]:
    """The share of each language's rows that gives every language the same number, ``sample`` in all.

    What a language with fewer rows leaves goes to the others.
    """
    shares, left = [], float(sample)
    for i, (lang, count) in enumerate(sorted(counts.items(), key=lambda item: (item[1], item[0]))):
        taken = min(count, left / (len(counts) - i))
        left -= taken
        shares.append((lang, taken / count))
    return shares


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots that each text fills, and their shares; most slots of a text are empty."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1), rows=TEXTS):
            rows = features(data, offsets).astype(np.float16)
            filled = [np.flatnonzero(row).astype(np.uint16) for row in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[first:end],
                pa.array([slots.tobytes() for slots in filled], pa.binary()),
                pa.array([row[slots].tobytes() for row, slots in zip(rows, filled, strict=True)], pa.binary()),
            ], ["lang", "slots", "shares"])


def language_column(model: LanguageModel, spark: SparkSession, text: str = "text") -> Column:
    """The language found in a text column: a struct of language, score (0 to 1), ambiguous and known.

    A null text, or one without a letter, is `und` with score 0, and so is every text when nothing
    was learned. These texts are not ``known``, nor are those far from every learned language; but
    a text with letters is when nothing was learned, or when it is too short to tell.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("language string, score double, ambiguous boolean, known boolean")
    def found(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        out = []
        for first, end, data, offsets in slices(texts, rows=TEXTS):
            letters = np.array([has_letter(t) for t in texts[first:end]])
            best, score, lead, far = decode(features(data, offsets), model)
            best = np.where(letters, best, -1)
            out.append(pa.StructArray.from_arrays([
                pa.array(names[best], pa.string()), pa.array(np.where(best < 0, 0.0, score)), pa.array((best < 0) | (lead < LEAD)),
                pa.array(letters & ~far),
            ], ["language", "score", "ambiguous", "known"]))
        return pa.concat_arrays(out)

    return found(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, language, score and ambiguous, from the text alone (see `language_column`).

    Every row of ``docs`` gives one row, repeated ids and rows without an id too; other columns are
    ignored.
    """
    return docs.select("doc_id", language_column(model, docs.sparkSession).alias("found")).select(
        "doc_id", "found.language", "found.score", "found.ambiguous"
    )


def decode(x: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best language of each row, its score, its lead over the next, and whether it is far from all. Loss-weighted decoding.

    A bit that nothing is known of loses log 2. A text in equal parts of two languages loses that
    where their codewords differ; one that loses clearly more is far from every language. Fewer
    than three languages have too few bits to tell.
    """
    if not model.languages:
        return np.full(len(x), -1), np.zeros(len(x)), np.zeros(len(x)), np.zeros(len(x), bool)
    margins = np.clip(x @ model.weights + model.bias, -30, 30)
    loss = np.log1p(np.exp(-margins[:, None, :] * model.codes[None])).sum(axis=2)
    bits = model.codes.shape[1]
    differ = (bits - (model.codes @ model.codes.T).min()) / 2
    far = (loss.min(axis=1) > np.log(2) * (differ + bits / 10)) & (np.count_nonzero(x, axis=1) >= ENOUGH) & (len(model.languages) > 2)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    lead = ranked[:, -1] - ranked[:, -2] if ranked.shape[1] > 1 else ranked[:, -1]
    return likely.argmax(axis=1), ranked[:, -1], lead, far


def has_letter(text: pa.Scalar) -> bool:
    if not text.is_valid:
        return False
    text = text.as_py()
    return any(map(str.isalpha, text))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2
