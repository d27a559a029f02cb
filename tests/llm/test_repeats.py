"""Repeated passages and near duplicates against brute force, on rows made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm.jaccard_join import _rare_shingles, keep_one_of_each, near_duplicates
from feedlens.llm import repeats, substring_dedup, units
from feedlens.llm.rows import split_by_keys
from feedlens.llm.substring_dedup import digest_repeated_words
from feedlens.llm.suffix_dedup import digest_repeated_bytes, remove_repeated_bytes

SCHEMA = "doc_id long, text string, spans string, lm int"


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    long = [word() for _ in range(90)]
    passage = [word() for _ in range(60)]
    out = [None, "", "  \n", "one", "one", "a b c", "x" * 700, "x" * 700, "ab " * 300]
    for i in range(40):
        edited = [word() if rng.random() < 0.02 else w for w in long]
        out.append(" ".join(edited))
        out.append(" ".join([*(word() for _ in range(i)), *passage[:30 + i], *(word() for _ in range(9))]))
    return [*out, " ".join(long), " ".join(long).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(_texts())], SCHEMA).repartition(3)


def test_bytes_repeated_anywhere(docs):
    size, texts = 60, [(t or "").encode() for t in _texts()]
    seen = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    got = {r.doc_id: r for r in digest_repeated_bytes(docs, threshold=size).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        gone = [any(seen[t[a:a + size]] > 1 for a in range(max(0, p - size + 1), min(p, len(t) - size) + 1)) for p in range(len(t))]
        kept = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and (p == 0 or not gone[p - 1]) for p, g in enumerate(gone))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), sum(gone), runs)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_anchors_of_texts_longer_than_a_position(monkeypatch):
    """With few bits for positions, long texts have the same anchors up to their end."""
    grams = np.random.default_rng(4).integers(0, 1 << 63, 5000, dtype=np.uint64)
    bounds, window, k = np.array([0, 700, 5007]), 60, 8
    span = window - k + 1
    expected = sorted({a + int(grams[a:a + span].argmin()) for low, high in ((0, 700), (700, 5007)) for a in range(low, high - window + 1)})
    for bits in (24, 10, 6):
        monkeypatch.setattr(units, "POSITION_BITS", bits)
        assert units.anchors(grams, bounds, window, k).tolist() == expected


def test_anchors_are_compared_in_small_parts():
    anchor = np.random.default_rng(5).integers(0, 40, 500)
    anchor[:100] = 7
    parts = list(repeats._by_anchor(pa.table({"anchor": anchor, "row": np.arange(500)}), rows=30))
    assert sorted(row for part in parts for row in part["row"].to_pylist()) == list(range(500))
    held = [set(part["anchor"].to_pylist()) for part in parts]
    assert sum(map(len, held)) == len(set().union(*held)) == len(set(anchor.tolist()))
    assert all(part.num_rows <= 30 or kinds == {7} for part, kinds in zip(parts, held))
    assert not list(repeats._by_anchor(pa.table({"anchor": anchor[:0]})))


def test_removal_keeps_columns_and_untouched_texts(docs):
    left = {r.doc_id: r for r in remove_repeated_bytes(docs, threshold=60).collect()}
    assert left[0].text is None and left[1].text == "" and left[5].text == "a b c" and left[5].spans == "s"
    assert 6 not in left and 7 not in left


@pytest.mark.parametrize("task_rows", [20_000, 2])
def test_words_of_earlier_documents(docs, task_rows, monkeypatch):
    """With room for two surroundings per task, the distributed count gives the same result."""
    size, texts = 20, [(t or "").encode().split() for t in _texts()]
    whole = repeats.repeated_spans
    monkeypatch.setattr(substring_dedup, "repeated_spans", lambda *a, **k: whole(*a, **{**k, "task_rows": task_rows}))
    first: dict[tuple, int] = {}
    for i, t in enumerate(texts):
        for a in range(len(t) - size + 1):
            first.setdefault(tuple(t[a:a + size]), i)
    got = {r.doc_id: r for r in digest_repeated_words(docs, threshold=size).collect()}
    for i, t in enumerate(texts):
        gone = set()
        for a in range(len(t) - size + 1):
            if first[tuple(t[a:a + size])] < i:
                gone.update(range(a, a + size))
        kept = b" ".join(w for p, w in enumerate(t) if p not in gone)
        assert (got[i].n_words, got[i].n_removed) == (len(t), len(gone))
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_components(docs):
    sets = []
    for t in _texts():
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in keep_one_of_each(docs).collect()} == set(label)


def test_pages_of_one_template_are_not_compared(spark, tmp_path):
    """Sets that share 80 of 100 shingles cannot link; one that shares 90 with another can."""
    sets = [[*range(80), *range(1000 * i, 1000 * i + 20)] for i in range(1, 60)]
    sets.append([*sets[0][:90], *range(500, 510)])
    rows = spark.createDataFrame([(i, len(s), s) for i, s in enumerate(sets)], "set long, n long, shingles array<long>")
    assert {r.set for r in _rare_shingles(rows, str(tmp_path), 75).collect()} == {0, 59}


def test_one_row_of_each_component_stays(spark):
    """Repeated rows, copies without an id and ids that two texts share; all made up for the test."""
    copy, other, third, fourth = (" ".join(f"{c}{i}" for i in range(30)) for c in "abcd")
    rows = [(1, copy), (1, copy), (None, copy), (2, other), (3, other), (3, third), (None, fourth), (None, fourth),
            (4, copy.upper()), (5, ""), (5, ""), (None, None)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA).repartition(3)
    kept = Counter((r.doc_id, r.text) for r in keep_one_of_each(docs).collect())
    assert kept == Counter([(1, copy), (2, other), (3, third), (None, fourth), (5, ""), (5, ""), (None, None)])


def test_only_rows_that_may_have_a_key_are_set_apart(spark):
    docs = spark.range(20_000).selectExpr("if(id = 7, null, id) as id", "concat('text ', id % 10000) as text")
    wanted = spark.createDataFrame([(None, "text 7"), *((i, f"text {i}") for i in range(0, 9000, 9))], "id long, text string")
    likely, others = split_by_keys(docs, [F.col("id"), F.col("text")], wanted)
    first, rest = ({tuple(r) for r in part.collect()} for part in (likely, others))
    assert {tuple(r) for r in wanted.collect()} <= first
    assert not first & rest and len(first | rest) == 20_000
    assert len(first) < 1000 + 20_000 / 10
    likely, others = split_by_keys(docs, [F.col("id"), F.col("text")], wanted.limit(0))
    assert likely.count() == 0 and others.count() == 20_000


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert digest_repeated_bytes(none).count() == digest_repeated_words(none).count() == near_duplicates(none).count() == 0
