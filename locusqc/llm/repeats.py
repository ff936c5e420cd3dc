"""Find passages of a fixed length that occur at more than one place of a corpus.

The work common to word and byte repeats, laid out so that texts stay where they
are and only small parts of them meet:

1. Each text is sampled at *anchors*: of every window of ``length`` units, the
   position whose ``gram`` following units hash lowest. Equal windows have their
   anchor at the same offset, so a repeated window has a repeated anchor. The text that
   the windows of an anchor cover is its *context*.
2. Anchors meet by their hash, each with a hash of its context. Where a whole context
   occurred before, all its windows are repeats. What is left to settle is the first
   occurrence of each context whose anchor also has other contexts: the ends of repeats.
3. These contexts go to the shard of their anchor's hash. A `settle` function compares
   the contexts of a shard and returns the window starts that repeat.

No group grows with the number of copies. Each slice of text sends one row for equal
contexts. An anchor that has several contexts in a slice (as the end of a common line
has) is known to need settling, so those rows are dealt by their context and one row
tells the other slices. Contexts of a very frequent anchor are cut into single windows,
dealt out by their own content.

Windows are located by (document id, start). Documents without an id take no part,
and rows that share an id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusqc.llm.tables import stored
from locusqc.llm.text import (
    BYTE_CODES,
    mixed,
    prefix_sums,
    rolling_hashes,
    slices,
    sliding_min,
    span_hashes,
    word_bounds,
    word_hashes,
)

#: An anchor with more occurrences than this has its contexts cut into single windows.
FREQUENT = 10_000

_PLACES = 22  # bits for a position within a slice, in packed minima


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` words or bytes, sampled by grams of ``gram`` of them."""

    length: int
    gram: int
    words: bool
    keep_first: bool  # the earliest of equal windows isn't a repeat


@dataclass
class Units:
    """The units of a slice of texts: where they lie in the bytes, and their hashes."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # per text, the number of units before it

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, words: bool) -> Units:
        if not words:
            places = np.arange(len(data) + 1)
            return cls(BYTE_CODES[data], places[:-1], places[1:], offsets)
        starts, ends, firsts = word_bounds(data, offsets)
        return cls(word_hashes(data, starts, ends), starts, ends, firsts)


def anchor_runs(units: Units, spec: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, end window, anchor hash) of each run of windows with one anchor."""
    n = len(units.codes)
    if n < spec.length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    grams = rolling_hashes(units.codes, spec.gram)
    bits = np.uint64(max(_PLACES, int(n).bit_length()))
    packed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    lowest = sliding_min(packed, spec.length - spec.gram + 1)
    anchors = (lowest & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    # Windows that reach into the next text don't count.
    text = np.repeat(np.arange(len(units.firsts) - 1), np.diff(units.firsts))[: len(anchors)]
    valid = np.arange(len(anchors)) + spec.length <= units.firsts[text + 1]
    change = np.ones(len(anchors), bool)
    change[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(anchors))
    keep = valid[begins]
    begins, ends = begins[keep], ends[keep]
    return text[begins], begins, ends, grams[anchors[begins]]


_ANCHORS = "route long, context long, doc_id long, start long, width int, n int, key long"


def _anchor_rows(spec: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows to meet by route: first contexts of a slice, notes of anchors with several, and settled repeats (no context)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in slices(batch.column(1)):
                units = Units.of(data, offsets, spec.words)
                text, begins, ends, keys = anchor_runs(units, spec)
                contexts = span_hashes(prefix_sums(units.codes), begins, ends + spec.length - 1)
                docs, starts, width = ids[first:end][text].astype(np.int64), begins - units.firsts[text], ends - begins
                order = np.lexsort((starts, docs, contexts, keys))
                keys, contexts, docs, starts, width = (x[order] for x in (keys, contexts, docs, starts, width))
                new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
                new = new_key | np.append(True, contexts[1:] != contexts[:-1])[: len(keys)]
                head = np.flatnonzero(new)
                of = head[np.cumsum(new) - 1] if len(head) else head
                later = (docs != docs[of]) | (starts != starts[of])
                copies = np.add.reduceat(later, head) if len(head) else head
                # Anchors with several contexts here.
                key_of = np.cumsum(new_key[head]) - 1
                kinds = np.bincount(key_of)[key_of] if len(head) else head
                several = kinds > 1
                noted = head[new_key[head] & several]
                route = np.where(several, mixed(keys[head] ^ contexts[head]), keys[head])
                done = _joined_runs(docs[later], starts[later], width[later])
                none = np.zeros(len(noted), np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([route, keys[noted], mixed((done[0] ^ (done[1] << 20)).astype(np.uint64))]).view(np.int64)),
                    pa.array(np.concatenate([contexts[head].view(np.int64), none, done[0]]), mask=_last(len(head) + len(noted), len(done[0]))),
                    pa.array(np.concatenate([docs[head], none, done[0]]), mask=_middle(len(head), len(noted), len(done[0]))),
                    pa.array(np.concatenate([starts[head], none, done[1]])),
                    pa.array(np.concatenate([width[head], none, done[2]]).astype(np.int32)),
                    pa.array(np.concatenate([np.minimum(copies, 1) + 1, kinds[several & new_key[head]], done[2] * 0]).astype(np.int32)),
                    pa.array(np.concatenate([keys[head].view(np.int64), none, done[0]]), mask=~np.concatenate([several, _middle(0, 0, len(noted) + len(done[0]))])),
                ], [name.split()[0] for name in _ANCHORS.split(", ")])

    return rows


def _last(before: int, n: int) -> np.ndarray:
    return np.repeat([False, True], [before, n])


def _middle(before: int, n: int, after: int) -> np.ndarray:
    return np.repeat([False, True, False], [before, n, after])


def _joined_runs(docs: np.ndarray, starts: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that follow on each other, joined."""
    order = np.lexsort((starts, docs))
    docs, starts, width = docs[order], starts[order], width[order]
    new = np.append(True, (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + width[:-1]))[: len(docs)]
    return docs[new], starts[new], np.add.reduceat(width, np.flatnonzero(new)) if len(docs) else width


def _context_rows(spec: Windows) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = {name: batch.column(name) for name in ("usual", "frequent")}
            for first, end, data, offsets in slices(batch.column(1)):
                units = Units.of(data, offsets, spec.words)
                text, begins, ends, keys = anchor_runs(units, spec)
                wanted = {}
                for name, column in lists.items():
                    part = column[first:end]
                    sizes = np.diff(part.offsets.to_numpy())
                    wanted[name] = np.isin(begins, part.flatten().to_numpy() + np.repeat(units.firsts[:-1], sizes))
                frequent, usual = wanted["frequent"], wanted["usual"]
                # A frequent anchor's windows go one by one, by their own content.
                many = (ends - begins)[frequent]
                single = np.repeat(begins[frequent] - np.cumsum(many) + many, many) + np.arange(many.sum())
                own = rolling_hashes(units.codes, spec.length)[single] if len(single) else np.zeros(0, np.uint64)
                yield _first_of_equal(
                    data, units, spec, ids[first:end],
                    np.concatenate([text[usual], np.repeat(text[frequent], many)]),
                    np.concatenate([begins[usual], single]), np.concatenate([ends[usual], single + 1]),
                    np.concatenate([keys[usual], own]),
                )

    return rows


def _first_of_equal(data, units, spec, ids, text, begins, ends, keys) -> pa.RecordBatch:
    """Contexts to compare elsewhere, and repeats already settled here (those have no context)."""
    raw = data.tobytes()
    starts = begins - units.firsts[text]
    docs = ids[text]
    order = np.lexsort((starts, docs))
    seen: dict[bytes, int] = {}
    settled: set[int] = set()
    contexts: list[bytes | None] = [None] * len(order)
    lo, hi = units.starts[begins].tolist(), units.ends[ends + spec.length - 2].tolist()
    place = list(zip(docs.tolist(), starts.tolist(), strict=True))
    for i in order.tolist():
        context = raw[lo[i] : hi[i]]
        earlier = seen.setdefault(context, i)
        if earlier == i:
            contexts[i] = context
        elif place[i] != place[earlier]:
            settled.add(i)
            if not spec.keep_first:
                settled.add(earlier)
    sent = [i for i, context in enumerate(contexts) if context is not None]
    done = sorted(settled)
    rows = np.array(sent + done, np.int64)
    spread = np.concatenate([keys[sent] if sent else keys[:0], mixed(keys[done] + docs[done].astype(np.uint64)) if done else keys[:0]])
    return pa.RecordBatch.from_arrays([
        pa.array(spread.view(np.int64)), pa.array(docs[rows].astype(np.int64)), pa.array(starts[rows].astype(np.int64)),
        pa.array((ends - begins)[rows].astype(np.int32)),
        pa.array([contexts[i] for i in sent] + [None] * len(done), pa.binary()),
    ], ["key", "doc_id", "start", "n", "context"])


#: Takes the contexts of a shard, ordered by key: bytes, their offsets, keys, document ids and
#: first window starts. Returns (document id, window start) arrays of the windows that repeat.
Settle = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def repeated_windows(docs: DataFrame, spec: Windows, settle: Settle, frequent: int = FREQUENT) -> DataFrame:
    """(doc_id, spans) of documents with repeated windows; spans are [start, end) in units and may overlap.

    ``docs`` has the columns doc_id (a whole number) and text. Null and short texts have no windows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    route, context = Window.partitionBy("route"), Window.partitionBy("route", "context")
    place = F.struct("doc_id", "start")
    met = (
        docs.mapInArrow(_anchor_rows(spec), _ANCHORS)
        .withColumns({
            "total": F.sum("n").over(route),
            "contested": (F.min("context").over(route) != F.max("context").over(route)) | F.col("key").isNotNull(),
        })
        # An anchor that occurs once has nothing to settle.
        .where(f"(doc_id is not null and (total > 1 or context is null or key is not null)) or total > {frequent}")
        .withColumns({"first": F.min(place).over(context), "last": F.max(place).over(context)})
    )
    again = place != F.col("first")
    if not spec.keep_first:
        again = (F.col("first") != F.col("last")) | (F.col("n") > 1)
    met = stored(
        met.select(
            "doc_id", "start", "width", "total", F.coalesce("key", "route").alias("key"),
            (F.isnull("context") | again).alias("settled"),
            (F.col("context").isNotNull() & F.col("contested") & (place == F.col("first"))).alias("open"),
        ).where(f"settled or open or total > {frequent}"),
        "met-anchors",
    )
    often = met.where(F.col("total") > frequent).select("key").distinct().withColumn("often", F.lit(True))
    shared = (
        met.where("open and doc_id is not null")
        .join(often, "key", "left")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(F.isnull("often"), F.col("start"))).alias("usual"),
            F.collect_list(F.when(F.col("often"), F.col("start"))).alias("frequent"),
        )
    )
    contexts = (
        docs.join(shared, "doc_id")
        .select("doc_id", "text", "usual", "frequent")
        .mapInArrow(_context_rows(spec), "key long, doc_id long, start long, n int, context binary")
    )
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        open_rows = table.filter(table["context"].is_valid()).sort_by("key")
        known = table.filter(table["context"].is_null())
        ids, starts = [], []
        keys = open_rows["key"].to_numpy()
        docs_, begins = open_rows["doc_id"].to_numpy(), open_rows["start"].to_numpy()
        for first, end, data, offsets in _whole_keys(open_rows["context"], keys):
            found = settle(data, offsets, keys[first:end], docs_[first:end], begins[first:end])
            ids.append(found[0])
            starts.append(found[1])
        ids, starts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (ids, starts))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1)
        begin = np.flatnonzero(new)
        last = np.append(begin[1:], len(ids)) - 1 if len(ids) else begin
        more = known["start"].to_numpy()
        return pa.table({
            "doc_id": np.concatenate([ids[begin], known["doc_id"].to_numpy()]),
            "start": np.concatenate([starts[begin], more]),
            "end": np.concatenate([starts[last] + spec.length, more + known["n"].to_numpy() + spec.length - 1]),
        })

    found = (
        contexts.withColumn("shard", F.pmod(F.hash("key"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(compare, "doc_id long, start long, end long")
    )
    settled = met.where("settled and doc_id is not null").select("doc_id", "start", (F.col("start") + F.col("width") + spec.length - 1).alias("end"))
    return found.union(settled).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _whole_keys(contexts: pa.ChunkedArray, keys: np.ndarray, size: int = 1 << 20):
    """Slices of sorted contexts, of about ``size`` bytes, that don't part the contexts of a key."""
    column = contexts.combine_chunks() if isinstance(contexts, pa.ChunkedArray) else contexts
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    groups = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
    first = 0
    while first < len(keys):
        k = np.searchsorted(offsets[groups], offsets[first] + size, "right") - 1
        end = int(groups[k]) if groups[k] > first else int(groups[np.searchsorted(groups, first, "right")])
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def covered(n: int, spans) -> np.ndarray:
    """True at each of n units that a span covers."""
    edges = np.zeros(n + 1, np.int32)
    for span in spans or ():
        edges[min(span["start"], n)] += 1
        edges[min(span["end"], n)] -= 1
    return np.cumsum(edges[:-1]) > 0



def repeats_in_classes(
    classes: np.ndarray, docs: np.ndarray, starts: np.ndarray, keep_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """(document id, window start) of the windows whose class of equal windows holds another place.

    With ``keep_first`` the earliest place of a class stays.
    """
    order = np.lexsort((starts, docs, classes))
    classes, docs, starts = classes[order], docs[order], starts[order]
    new = np.append(True, classes[1:] != classes[:-1])[: len(classes)]
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(classes)))
    first = np.repeat(begin, size)
    other = (docs != docs[first]) | (starts != starts[first])
    if not keep_first:
        other = np.repeat(np.logical_or.reduceat(other, begin), size) if len(begin) else other
    return docs[other], starts[other]


def without_spans(docs: DataFrame, found: DataFrame, cut, kept: str) -> DataFrame:
    """Each document with what is left of it: doc_id, n_units, n_removed, n_spans and kept (of type ``kept``).

    ``cut`` takes a text's bytes and the spans to remove and returns these four values.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spans = batch.columns
            # A few hundred texts at a time, so that what is kept of them takes little memory.
            for first in range(0, len(ids), 500):
                part = [
                    cut(text or b"", None if span is None else span.as_py())
                    for text, span in zip(
                        texts[first : first + 500].cast(pa.binary()).to_pylist(), spans[first : first + 500], strict=True
                    )
                ]
                out = list(zip(*part, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [ids[first : first + 500], *(pa.array(x, pa.int64()) for x in out[:3]),
                     pa.array(out[3], pa.binary()).cast(pa.string() if kept == "string" else pa.binary())],
                    ["doc_id", "n_units", "n_removed", "n_spans", "kept"],
                )

    both = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(found, "doc_id", "left")
    return both.select("doc_id", "text", "spans").mapInArrow(
        rows, f"doc_id long, n_units long, n_removed long, n_spans long, kept {kept}"
    )
