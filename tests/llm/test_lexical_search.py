"""Ranked search against scoring every document. All rows are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from feedlens.llm import lexical_search
from feedlens.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    out = []
    for item, text in set(items):
        found = []
        for i, counts in held:
            m, score = 75 + 25 * counts.total() * n // total, 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1)))
                score += w * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m))
            if score:
                found.append((-score, i is not None, i or 0))
        out += [(item, rank, i if known else None, -s) for rank, (s, known, i) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_bytes", [1 << 18, 100])
def test_search_equals_scoring_every_document(spark, monkeypatch, query_bytes):
    """Common, rare and repeated terms; equal texts, one of them in a third of all rows; very long and empty ones."""
    monkeypatch.setattr(lexical_search, "_QUERY_BYTES", query_bytes)
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 400}"
    docs = [(i, " ".join(word() for _ in range(rng.randint(1, 60)))) for i in range(400)]
    docs += [(1000 + i, "The same W1, w2! passage") for i in range(200)]
    docs += [(2000, " ".join(word() for _ in range(5000))), (2001, None), (2002, ""), (2003, "?!"), (None, "w3 Élan élan"), (7, "w3 w3 w3"), (7, "w3 w3 w3")]
    items = [(1, "w1 w2 w3 w3 passage"), (1, "w1 w2 w3 w3 passage"), (2, "Élan w399"), (3, None), (4, "absent"), (5, ""), (None, docs[5][1]), (6, docs[9][1])]
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, score int").repartition(4)
    q = spark.createDataFrame(items, "item_id long, text string")
    got = search_documents(d, q, k=6).collect()
    assert sorted(map(tuple, got), key=str) == plain_search(docs, items, 6)
    if query_bytes > 100:
        assert search_documents(d.limit(0), q).count() == search_documents(d, q.limit(0)).count() == 0
