"""Packed sequences hold every token of every document once. All rows are made up for the test."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm.packing import WordEncoder, pack_documents, pack_lengths

TEXTS = [None, "", " ", "Hello,  WORLD's\tend\n", "<|endoftext|> a<|startoftext|>b", "é" * 50, "漢字 and\x1cmore b", "a " * 100, "same", "same",
         *("word " * n for n in (7, 8, 9, 15, 16, 17, 33))]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(path: str, text: str | None) -> list[int]:
    return WordEncoder(path).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_whole_encoding(name):
    encoder = WordEncoder(tokenizer_path(name), memory=10)
    for _ in range(2):
        got = encoder.encode([t and t.encode() for t in TEXTS])
        assert [np.frombuffer(g, "<u4").tolist() for g in got] == [plain_ids(tokenizer_path(name), t) for t in TEXTS]


def test_new_words_are_encoded_together(monkeypatch):
    encoder, calls = WordEncoder(tokenizer_path()), []
    plain = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: calls.append(len(texts)) or plain(texts))
    texts = [" ".join(f"w{i}.\x1cé{j}" for j in range(i)) for i in range(40)]
    got = encoder.encode(pa.array([None, *texts]))
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == [[], *(plain_ids(tokenizer_path(), t) for t in texts)]
    assert calls == [1]


@pytest.mark.parametrize("size", [16, 2048])
def test_documents_can_be_read_back_from_sequences(spark, size):
    docs = spark.createDataFrame([(i if i else None, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)
    rows = pack_documents(docs, tokenizer_path(), size=size).collect()
    texts, sequences = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start not in texts[r.doc_id]
        texts[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        pieces = texts[i or None]
        assert [x for start in sorted(pieces) for x in pieces[start]] == [*plain_ids(tokenizer_path(), t), 1]
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= size
    assert sorted(sequences) == list(range(len(sequences)))
    total = sum(r.length for r in rows)
    assert len(sequences) <= total // size + 2
    assert pack_documents(docs.limit(0), tokenizer_path()).count() == 0


def test_a_third_of_all_pieces_with_one_length():
    rng = random.Random(2)
    counts = {n: rng.randint(1, 10**9) for n in range(1, 2049)} | {300: 10**12}
    packed = pack_lengths(counts, 2048)
    placed = defaultdict(int)
    for packs, pattern in packed:
        assert sum(pattern) <= 2048
        for length in pattern:
            placed[length] += packs
    assert placed == counts
    assert sum(n * k for n, k in counts.items()) > 0.85 * 2048 * sum(packs for packs, _ in packed)
    assert pack_lengths({}, 2048) == []
