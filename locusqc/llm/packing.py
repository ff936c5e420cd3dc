"""Pack tokenised documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows. What is left is dealt to
shards, and each shard packs its pieces, longest first, into the open window with the
least room that still holds the piece. A segment tree over the remaining room finds it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from locusqc.llm.tables import stored
from locusqc.llm.text import slices

#: Tokens of a window.
WINDOW = 4096
#: Bytes of text whose words are looked up together, about.
TOGETHER = 8 << 20
#: Distinct words that a task remembers, about.
REMEMBERED = 1_000_000
#: Words that are tokenised as one text.
AT_ONCE = 10_000
#: Latin letters that stay letters in lower case, and the punctuation after them. An apostrophe can belong to what follows.
LETTERS_AND_REST = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ɏ]+)(?P<rest>[!-&(-/:-@\[-`{-~]*)$"
#: Pieces that a task packs, about.
SHARD_PIECES = 50_000


def packed(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text; other columns are ignored. ``tokenizer`` is the path of a
    tokenizer file that every executor can read, whose tokens don't reach over white space.
    A document is its token ids and ``end_id``. A piece is ``length`` ids from ``start`` on,
    and lies at ``offset`` of its sequence; sequences hold ``window`` ids at most.
    ids_crc32 is the checksum of the piece's ids as little-endian 32-bit numbers.

    Null and empty texts are documents of ``end_id`` alone. Repeated rows are packed each for
    itself. An empty table gives an empty result.
    """
    pieces = stored(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
            _pieces(tokenizer, window, end_id), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
        ),
        "pieces",
    )
    # A task's share stays the same however large the table is.
    shards = pieces.count() // SHARD_PIECES + 1

    def pack(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        table = table.drop_columns("shard").sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")]
        )
        places = best_fit(table["length"].to_pylist(), window)
        return table.append_column("sequence_id", pa.array([(shard << 40) + s for s, _ in places], pa.int64())).append_column(
            "offset", pa.array([at for _, at in places], pa.int64())
        )

    # Copies of an id are dealt by their content and place, so no shard gets more than its share.
    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)))
        .groupBy("shard")
        .applyInArrow(pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    )


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each piece; pieces come in order of falling length."""
    leaves = 1 << window.bit_length()  # a leaf for each number of free tokens
    open_with: list[list[int]] = [[] for _ in range(window + 1)]
    count = [0] * (2 * leaves)  # open sequences below each node of the tree

    def change(room: int, by: int) -> None:
        node = room + leaves
        while node:
            count[node] += by
            node >>= 1

    def least_room(length: int) -> int | None:
        node = length + leaves
        if count[node]:
            return length
        while node > 1:  # up until a branch with more room holds something, then down its smallest
            if not node & 1 and count[node + 1]:
                node += 1
                while node < leaves:
                    node = 2 * node if count[2 * node] else 2 * node + 1
                return node - leaves
            node >>= 1
        return None

    places, opened = [], 0
    for length in lengths:
        room = least_room(length)
        if room is None:
            room, sequence = window, opened
            opened += 1
        else:
            sequence = open_with[room].pop()
            change(room, -1)
        places.append((sequence, window - room))
        if room > length:
            open_with[room - length].append(sequence)
            change(room - length, 1)
    return places


class WordIds:
    """The token ids of many words at once.

    Distinct words are tokenised together as one text, and each id goes to the word that it lies in.
    Where the tokenizer takes letters and the punctuation after them apart and ignores case, as it's
    asked here, a word is looked up by its letters, so that "The", "the" and "the," are tokenised once.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.plain = self.encoded("Word,!?") == self.encoded("word") + self.encoded(",!?")
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = WhitespaceSplit()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # Whether lower-case letters reach the model as they are, and their last token shows.
        words = pa.array(["a", "word", "unbelievableness", "qzxj"])
        self.direct = all(map(np.array_equal, self._modelled(words), self._tokenised(words)))
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def encoded(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in turn, as little-endian 32-bit numbers, and how many of them each word has."""
        words = words.dictionary_encode()
        distinct = words.dictionary
        if self.plain:
            parts = pc.extract_regex(distinct, LETTERS_AND_REST)
            letters = pc.coalesce(pc.utf8_lower(pc.struct_field(parts, "letters")), distinct)
            rest = pc.fill_null(pc.struct_field(parts, "rest"), "")
            parts = pa.concat_arrays([letters, rest]).dictionary_encode()
            # The letters of a word, then its rest.
            pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
            ids, counts = _in_turn(*self._looked_up(parts.dictionary), pairs)
            counts = counts.reshape(-1, 2).sum(axis=1)
        else:
            ids, counts = self._looked_up(distinct)
        return _in_turn(ids, counts, words.indices.to_numpy())

    def _looked_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words and their counts; new words are tokenised and remembered."""
        if len(self.known) > REMEMBERED:
            self.known, self.ids, self.counts = self.known[:0], self.ids[:0], self.counts[:0]
        new = words.filter(pc.invert(pc.is_in(words, self.known)))
        letters = pc.match_substring_regex(new, "^[a-z]+$")
        known, ids, counts = [self.known], [self.ids], [self.counts]
        for some, tokenised in ((new.filter(letters), self._modelled if self.direct else self._tokenised), (new.filter(pc.invert(letters)), self._tokenised)):
            for first in range(0, len(some), AT_ONCE):
                known.append(some[first : first + AT_ONCE])
                found = tokenised(known[-1])
                ids.append(found[0])
                counts.append(found[1])
        self.known, self.ids, self.counts = pa.concat_arrays(known), np.concatenate(ids), np.concatenate(counts)
        return _in_turn(self.ids, self.counts, pc.index_in(words, self.known).to_numpy())

    def _tokenised(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(" ".join(words.to_pylist()), add_special_tokens=False)
        ends = np.cumsum(pc.utf8_length(words).to_numpy() + np.int64(1))
        places = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
        return np.array(found.ids, "<u4"), np.bincount(np.searchsorted(ends, places, "right"), minlength=len(words))

    def _modelled(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As `_tokenised`, straight from the model: words end where it puts its mark for that."""
        (found,) = self.model.encode_batch_fast([" ".join(words.to_pylist())], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        return ids, np.diff(np.flatnonzero(self.is_last[ids]), prepend=-1)


def _in_turn(ids: np.ndarray, counts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each of ``words`` in turn, and their counts, from the ids of all distinct words and their counts."""
    found = counts[words]
    shift = (np.cumsum(counts) - counts)[words] - (np.cumsum(found) - found)
    return ids[np.repeat(shift, found) + np.arange(found.sum())], found


def _pieces(path: str, window: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = WordIds(Tokenizer.from_file(path))
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for first, last, _, _ in slices(batch.column(1), TOGETHER):
                texts = pc.fill_null(batch.column(1)[first:last], "").cast(pa.string())
                words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
                ids, counts = word_ids(words.flatten())
                # Where the ids of each text end.
                ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(pc.list_value_length(words).to_numpy())]
                out: list[tuple[int | None, int, int, int, int]] = []
                at = 0
                for doc_id, until in zip(batch.column(0)[first:last].to_pylist(), ends.tolist(), strict=True):
                    text_ids = ids[at:until].tobytes() + end
                    at = until
                    for start in range(0, len(text_ids), 4 * window):
                        piece = text_ids[start : start + 4 * window]
                        out.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(text_ids) // 4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in zip(*out, strict=True)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pieces(batches)
        # The Python worker lives on for other tasks, which need the room that the words took.
        pa.default_memory_pool().release_unused()

    return rows
