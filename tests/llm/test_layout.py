"""Quality rules, balanced shards and packing into windows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from locusqc.llm.balanced_shards import balanced_shards
from locusqc.llm.packing import WordIds, best_fit, packed
from locusqc.llm.quality_rules import judged, text_statistics
from tests.llm.corpora import corpus, frame, words


def test_shards_are_even_and_gapless(spark):
    rows = [*corpus(3), (None, "no id"), (3, "again")]
    got = balanced_shards(frame(spark, rows), 4).collect()
    want = sorted((len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for _, t in rows)
    assert sorted((r["size"], r.text_crc32) for r in got) == want
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    assert balanced_shards(frame(spark, []), 4).collect() == []


def test_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = corpus(4)
    tokenizer, got = Tokenizer.from_file(path), packed(frame(spark, rows), path, window=64).collect()
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in pieces] == list(range(0, len(ids), 64)) and sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in pieces)
    for s in {r.sequence_id for r in got}:
        at = 0
        for r in sorted((r for r in got if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    assert packed(frame(spark, []), path).collect() == []


def test_words_have_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word_ids, rng = WordIds(tokenizer), random.Random(5)
    parts = [*"aBz'.,-<|>05 \t", "  ", "\u00c9", "e\u0301", "\u0130", "\u0958", "\u00df", "\u4e2d", "\u00a0", "\u0301", "'RE", "<|endoftext|>", "word", "The"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(50))
        ids, counts = word_ids(pa.array(text.split(" ")))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert counts.tolist() == [len(tokenizer.encode(w, add_special_tokens=False).ids) for w in text.split(" ")]


def test_many_different_words_are_tokenised_once():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    word_ids, tokenised = WordIds(tokenizer), []
    for name in ("_modelled", "_tokenised"):
        setattr(word_ids, name, lambda some, f=getattr(word_ids, name): tokenised.append(len(some)) or f(some))
    letters = "abcdefghijklmnopqrst"
    many = [a + b + c + d for a in letters for b in letters for c in letters for d in letters]  # 160,000
    first, again = word_ids(pa.array(many)), word_ids(pa.array([w.title() + "," for w in many]))
    assert again[1].tolist() == (first[1] + 1).tolist()
    assert sum(tokenised) == len(many) + 2 and len(tokenised) < 100  # an empty rest and a comma besides


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(8)
    lengths = sorted((rng.randint(1, 100) for _ in range(300)), reverse=True)
    room: list[int] = []
    for length, (sequence, offset) in zip(lengths, best_fit(lengths, 100), strict=True):
        fits = [r for r in room if r >= length]
        if sequence == len(room):
            assert not fits
            room.append(100)
        else:
            assert room[sequence] == min(fits)
        assert offset == 100 - room[sequence]
        room[sequence] -= length


def test_rules_tell_poor_texts_and_leave_good_ones(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        text = words(rng, 60)
        if i % 4 == 0:
            text = [w + "###" for w in text]
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 > 0) if i % 3 else None))
    rows += [(900, None), (901, ""), (902, "short text"), (903, "one two three four five six seven eight " * 4)]
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in judged(frame(spark, rows), marks).collect()}
    assert all(got[i].kept == (i % 4 > 0) for i in range(400)) and got[0].rule
    assert all(got[i].base_failed and not got[i].kept for i in range(900, 904))
    # Without labels only the fixed limits hold.
    assert all(r.kept != r.base_failed for r in judged(frame(spark, rows), marks.limit(0)).collect())


def test_statistics(spark):
    text = "a b\nA! #x b\n \na b\n" + "one two three four five six seven eight nine " * 2
    (row,) = text_statistics(frame(spark, [(1, text)])).collect()
    assert row.asDict() == {"doc_id": 1, "n_words": 25, "word_chars": 81, "n_symbols": 1, "n_loud": 2, "n_dup_lines": 1, "n_repeat_words": 18}
