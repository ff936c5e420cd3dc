"""Find passages of benchmark questions and answers in documents, with one Aho-Corasick automaton.

Items and documents are reduced to the same form: A-Z count as a-z, and every run of
other ASCII characters than letters and digits parts words. The automaton holds every
passage of an item; a document is scanned once, and hits are mapped back to its text.

An automaton takes some 350 times the size of its items in the memory of each Python worker.
Items that one automaton can't hold are therefore searched for in turns: each turn sends one
automaton's passages to the executors, scans the documents and stores its hits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from locusqc.llm.repeats import covered
from locusqc.llm.tables import stored
from locusqc.llm.text import run_bounds

#: Words of a passage. A shorter item is one passage.
PASSAGE_WORDS = 10
#: Bytes of item text that one automaton holds, about: some 350 MB of memory. More items take more scans.
AUTOMATON_BYTES = 1 << 20

#: What each byte counts as: letters and digits as themselves (A-Z as a-z), other ASCII as a space.
FORM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

HITS = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:int,end:int>>"
_HITS = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, window: int = PASSAGE_WORDS, limit: int = AUTOMATON_BYTES
) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside item passages), item_ids and spans.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    item_ids are the items with passages in the document, sorted as strings. spans are the
    [start, end) character positions in the original text of each hit run of words.

    Null texts have no words. An item without an id is searched for but not listed. Items
    that share an id count as one. Every row of ``docs`` gives one row, repeated ids and rows
    without an id too.
    """
    parts = _item_parts(items, limit)
    if len(parts) == 1:
        found = docs.select("doc_id", _scan(_sent(parts[0], window))("text").alias("found"))
    else:
        hits = _hits_in_turns(docs, parts, window).groupBy("blob").agg(F.collect_list("found").alias("parts"))
        texts = docs.select("doc_id", "text", F.sha2("text", 256).alias("blob"))
        found = texts.join(hits, "blob", "left").select("doc_id", F.arrow_udf(_joined, HITS)("text", "parts").alias("found"))
    return found.select("doc_id", "found.*")


def without_leaks(docs: DataFrame, items: DataFrame, window: int = PASSAGE_WORDS, limit: int = AUTOMATON_BYTES) -> DataFrame:
    """The rows of ``docs`` whose text holds no passage of an item, with all their columns."""
    parts = _item_parts(items, limit)
    if len(parts) == 1:
        return docs.where(_scan(_sent(parts[0], window))("text")["n_hit"] == 0)
    hits = _hits_in_turns(docs, parts, window).select(F.col("blob").alias("_blob")).distinct()
    return docs.join(hits, F.sha2("text", 256) == F.col("_blob"), "left_anti")


def _item_parts(items: DataFrame, limit: int) -> list[DataFrame]:
    """The different items with a text, dealt to parts of about ``limit`` bytes."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    n = int(items.agg(F.ceil(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) / limit)).first()[0]) or 1
    return [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == part) for part in range(n)]


def _sent(items: DataFrame, window: int) -> Broadcast:
    """The passages of one part of the items, on every executor."""
    return items.sparkSession.sparkContext.broadcast(item_passages([(r.item_id, r.text) for r in items.collect()], window))


def _hits_in_turns(docs: DataFrame, parts: list[DataFrame], window: int) -> DataFrame:
    """(blob, found): what each part of the items hits in each different text that it hits, by the text's hash."""
    turns = []
    for part in parts:
        passages = _sent(part, window)
        scanned = docs.select(F.sha2("text", 256).alias("blob"), _scan(passages)("text").alias("found"))
        turns.append(stored(scanned.where("found.n_hit > 0").dropDuplicates(["blob"]), "benchmark-hits"))
        passages.destroy()
    return reduce(DataFrame.union, turns)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(FORM).split()


def item_passages(items: list[tuple[str | None, str]], window: int) -> dict[str, tuple[int, list[str]]]:
    """Every passage, between spaces, with its number of words and the ids of its items."""
    found: dict[str, tuple[int, set[str]]] = defaultdict(lambda: (0, set()))
    for item_id, text in items:
        words = normal_words(text.encode())
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            passage = (b" " + b" ".join(words[i : i + n]) + b" ").decode("latin-1")
            ids = found[passage][1]
            if item_id is not None:
                ids.add(item_id)
            found[passage] = (n, ids)
    return {passage: (n, sorted(ids)) for passage, (n, ids) in found.items()}


def _scan(passages: Broadcast):
    @F.arrow_udf(HITS)
    def hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for passage, value in passages.value.items():
            automaton.add_word(passage, value)
        automaton.make_automaton()
        search = automaton.iter if len(automaton) else lambda _: ()
        for texts in batches:
            yield _structs([_hits(text.as_buffer().to_pybytes() if text.is_valid else b"", search) for text in texts])

    return hits


def _structs(rows: list[tuple]) -> pa.Array:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _HITS, strict=True)], fields=list(_HITS))


def _hits(text: bytes, search) -> tuple[int, int, list[str], list[dict]]:
    words = normal_words(text)
    line = b" " + b" ".join(words) + b" "
    found = [(at, n, ids) for at, (n, ids) in search(line.decode("latin-1"))]
    if not found:
        return len(words), 0, [], []
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(spaces, [at for at, _, _ in found])
    hit = covered(len(words), [{"start": int(e) - n, "end": int(e)} for e, (_, n, _) in zip(ends, found, strict=True)])
    return len(words), int(hit.sum()), sorted({i for _, _, ids in found for i in ids}), _original_spans(text, hit)


def _original_spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Character positions in the original text of the runs of hit words."""
    data = np.frombuffer(text, np.uint8)
    starts, ends = run_bounds(np.frombuffer(text.translate(FORM), np.uint8) != 32)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return [
        {"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])} for a, b in zip(*run_bounds(hit), strict=True)
    ]


def _joined(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Join the hits of several automata: a word counts once."""
    rows = []
    for text, parts in zip(texts, found.to_pylist(), strict=True):
        text, parts = text.as_buffer().to_pybytes() if text.is_valid else b"", parts or []
        data = np.frombuffer(text, np.uint8)
        starts, _ = run_bounds(np.frombuffer(text.translate(FORM), np.uint8) != 32)
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
        hit = covered(int(characters[-1]) + 1, [span for part in parts for span in part["spans"]])[characters[starts]]
        rows.append((len(starts), int(hit.sum()), sorted({i for part in parts for i in part["item_ids"]}), _original_spans(text, hit)))
    return _structs(rows)
