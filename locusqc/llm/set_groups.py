"""Group documents whose sets of word n-grams are similar, whatever brings candidates together.

A method names the keys at which similar sets meet, and how the sets of a cluster are joined. The
steps common to all methods are here. Equal sets count once, under their smallest id. Sets that
meet are compared by sketches, which count the n-grams in each slot of a hash. Two sets have no
more in common than the smaller count of each slot adds up to, so pairs that this rules out are left out
without loss, and texts that only quote the same passage don't run together. The sets that are
left form clusters, in which the whole sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from locusqc.operators.components import connected_components
from locusqc.llm.tables import stored
from locusqc.llm.text import mixed, rolling_hashes, slices, word_bounds, word_hashes

#: Gives (set, hash) of each key at which the sets of a slice of text meet others.
Keys = Callable[[list[np.ndarray]], tuple[np.ndarray, np.ndarray]]
#: For each set of a cluster the first one of its group.
Join = Callable[[list[np.ndarray]], list[int]]

#: Sets of a cluster that are compared in one task; a larger cluster is compared block by block.
BLOCK = 4_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """The distinct n-gram hashes of each text, in order; a text of fewer words has its whole sequence as one."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    words = word_hashes(data, starts, ends)
    rolling = rolling_hashes(words, n)
    bounds = firsts.tolist()
    out = []
    for first, end in zip(bounds, bounds[1:], strict=False):
        if end - first >= n:
            out.append(np.unique(rolling[first : end - n + 1]))
        else:
            out.append(rolling_hashes(words[first:end], end - first) if end > first else words[:0])
    return out


def sketch(grams: np.ndarray) -> bytes:
    """The number of n-grams in each slot, one byte each; slots of half the number are sums of these.

    Empty for a set with more than 255 n-grams in a slot, of which nothing can be ruled out.
    """
    slots = 16
    while slots < 512 and slots * 4 < len(grams) or slots * 64 < len(grams):
        slots *= 2
    counts = np.bincount((grams >> np.uint64(20)).astype(np.int64) & (slots - 1), minlength=slots)
    return counts.astype(np.uint8).tobytes() if counts.max() < 256 else b""


def _profiles(n: int):
    """The number of n-grams of each text, two numbers by which equal sets are known, and the sketch."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, n)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:end],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mixed(~s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([sketch(s) if len(s) else None for s in sets], pa.binary()),
                ], ["doc_id", "n_shingles", "one", "two", "sketch"])

    return rows


def _keys(n: int, keys: Keys):
    """The keys of each text. Of equal sets in a slice only the first has any, which is enough to meet others."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, end, data, offsets in slices(batch.column(1)):
                new: dict[bytes, tuple[int, np.ndarray]] = {}
                for doc_id, grams in zip(ids[first:end].tolist(), shingle_sets(data, offsets, n), strict=True):
                    new.setdefault(sha256(grams).digest(), (doc_id, grams))
                owner, found = keys([grams for _, grams in new.values()])
                docs = np.array([doc_id for doc_id, _ in new.values()], np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(docs[owner]), pa.array(found.view(np.int64))], ["doc_id", "part"])

    return rows


def set_groups(docs: DataFrame, n: int, percent: int, keys: Keys, join: Join, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document of ``docs`` (doc_id, text).

    Words are parted by spaces and the characters 9 to 13; A-Z count as a-z. A text of fewer
    than ``n`` words has its whole sequence as its one n-gram. component_id is the smallest id
    reachable by links, the own id included.

    Texts without words, and null texts, are linked with nothing. Documents without an id are
    returned with a null component. Rows that share an id are linked with each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(
        docs.where("doc_id is not null").mapInArrow(
            _profiles(n), "doc_id long, n_shingles long, one long, two long, sketch binary"
        ),
        "shingle-profiles",
    )
    # Equal sets count once, under their smallest id.
    copied = stored(
        profiles.where("n_shingles > 0").groupBy("one", "two").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .where("copies > 1").drop("copies"),
        "copied-sets",
    )
    members = stored(
        profiles.select("doc_id", "n_shingles", "one", "two").join(copied, ["one", "two"], "left")
        .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")),
        "equal-sets",
    )
    # The keys are worked out from the texts, as storing them would take as much room as the texts.
    parts = docs.where("doc_id is not null").mapInArrow(_keys(n, keys), "doc_id long, part long")
    shards = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    clusters = connected_components(stored(_possible_links(parts, members, profiles, percent, block, shards), "possible-links"))
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    clusters = clusters.join(blocks, "component").select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"), "blocks")
    sets = (
        docs.join(clusters.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text", "cluster", "blocks")
        .mapInArrow(_sets(n), "doc_id long, cluster long, blocks int, grams binary")
    )
    links = _in_blocks(sets, shards).applyInArrow(_join_clusters(join), "a long, b long")
    # Rows that share an id but not their text.
    same = members.groupBy("doc_id").agg(F.min("first_id").alias("a"), F.max("first_id").alias("b")).where("a != b").select("a", "b")
    groups = connected_components(stored(links.union(same), "similar-sets"))
    found = members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    nameless = docs.where("doc_id is null").mapInArrow(_profiles(n), profiles.schema)
    return found.union(nameless.select(F.lit(None).cast("long"), "n_shingles", F.lit(None).cast("long")))


def _possible_links(parts: DataFrame, members: DataFrame, profiles: DataFrame, percent: int, block: int, shards: int) -> DataFrame:
    """Links (a, b) that join all sets which share a part and whose sketches allow that they are similar.

    ``parts`` has doc_id and part. Parts that bring the same sets together count once.
    """
    held = Window.partitionBy("part")
    spread = F.xxhash64("doc_id")
    met = (
        parts.withColumns({
            "least": F.min("doc_id").over(held), "most": F.max("doc_id").over(held), "low": F.min(spread).over(held),
            "high": F.max(spread).over(held), "blocks": F.ceil(F.count("*").over(held) / block).cast("int"),
        })
        .where("least != most")
        .select("doc_id", F.xxhash64("least", "most", "low", "high", "blocks").alias("cluster"), "blocks")
        .distinct()
    )
    met = met.join(members.select("doc_id", "first_id"), "doc_id").select(F.col("first_id").alias("doc_id"), "cluster", "blocks").distinct()
    sets = met.join(profiles.where("n_shingles > 0").select("doc_id", "n_shingles", "sketch"), "doc_id")
    return _in_blocks(sets, shards).applyInArrow(_join_sketches(percent), "a long, b long").distinct()


def _in_blocks(sets: DataFrame, shards: int):
    """Deal the clusters of ``sets`` to shards; of a cluster of several blocks, every two blocks meet."""
    own = F.pmod(F.hash("doc_id"), "blocks")
    return (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("pair", F.least(own, "other") * F.col("blocks") + F.greatest(own, "other"))
        .withColumn("shard", F.pmod(F.hash("cluster", "pair"), F.lit(shards)))
        .groupBy("shard")
    )


def _clusters(table: pa.Table) -> tuple[pa.Table, list[int]]:
    """The rows of a shard in order of cluster and pair of blocks, and where each begins."""
    table = table.sort_by([("cluster", "ascending"), ("pair", "ascending"), ("doc_id", "ascending")]).combine_chunks()
    group = np.stack([table["cluster"].to_numpy(), table["pair"].to_numpy()])
    return table, np.flatnonzero(np.concatenate([[True], (group[:, 1:] != group[:, :-1]).any(axis=0), [True]])).tolist()


def _join_sketches(percent: int):
    def run(table: pa.Table) -> pa.Table:
        table, bounds = _clusters(table)
        docs, sizes, sketches = table["doc_id"].to_numpy(), table["n_shingles"].to_numpy(), table["sketch"].to_pylist()
        links: list[np.ndarray] = []
        for first, end in zip(bounds, bounds[1:], strict=False):
            found = possible_links(sizes[first:end], sketches[first:end], percent)
            links += [docs[first + np.array(found, np.int64)]] if found else []
        a, b = np.concatenate([np.zeros((0, 2), np.int64), *links]).T
        return pa.table({"a": a, "b": b})

    return run


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> list[tuple[int, int]]:
    """Links that join every two sets which may have ``percent`` similarity, as far as their sketches tell."""
    if not all(sketches):
        return [(0, i) for i in range(1, len(sketches))]
    slots = min(map(len, sketches))
    counts = np.stack([np.frombuffer(s, np.uint8).reshape(-1, slots).sum(axis=0, dtype=np.int32) for s in sketches])
    left, links = np.arange(len(sizes)), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            most = np.minimum(counts[left], counts[i]).sum(axis=1)
            near = most * (100 + percent) >= percent * (sizes[left] + sizes[i])
            links += [(i, int(j)) for j in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def _sets(n: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                part = batch.slice(first, end - first)
                grams = pa.array([s.tobytes() for s in shingle_sets(data, offsets, n)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), part.column(3), grams], ["doc_id", "cluster", "blocks", "grams"])

    return rows


def _join_clusters(join: Join):
    def run(table: pa.Table) -> pa.Table:
        table, bounds = _clusters(table)
        docs, grams = table["doc_id"].to_pylist(), table["grams"].combine_chunks()
        roots: list[int] = []
        for first, end in zip(bounds, bounds[1:], strict=False):
            sets = [np.frombuffer(grams[i].as_buffer(), np.uint64) for i in range(first, end)]
            roots += [docs[first + i] for i in join(sets)]
        return pa.table({"a": pa.array(docs, pa.int64()), "b": pa.array(roots, pa.int64())})

    return run
