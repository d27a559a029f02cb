"""Hashed headline features against a plain-Python Murmur3 model."""

from __future__ import annotations

import datetime as dt

import pytest

import model
from feedlens.plans import stream_jobs, topic_jobs


@pytest.fixture(scope="module")
def corpus(sf001):
    return model.titles(sf001)


def test_hashed_tf(spark, sf001, corpus):
    got = {(r.title, r.bucket): r["count"] for r in topic_jobs.hashed_tf(spark, sf001).collect()}
    assert got == model.hashed_counts(corpus)


def test_fit_idf(spark, sf001, corpus):
    got = {r.bucket: (r.df, round(r.idf, 9)) for r in topic_jobs.fit_idf(spark, sf001).collect()}
    assert got == {b: (d, round(i, 9)) for b, (d, i) in model.bucket_idf(corpus).items()}


def test_hashed_tfidf_and_vectors(spark, sf001, corpus):
    idf = model.bucket_idf(corpus)
    expected = {k: round(c * idf[k[1]][1], 9) for k, c in model.hashed_counts(corpus).items()}
    got = {(r.title, r.bucket): round(r.weight, 9) for r in topic_jobs.hashed_tfidf(spark, sf001).collect()}
    assert got == expected
    vectors = {r.title: (r.words, [round(x, 9) for x in r.features]) for r in topic_jobs.title_vectors(spark, sf001).collect()}
    assert set(vectors) == corpus
    for title, (words, feats) in vectors.items():
        assert words == model.title_words(title)
        dense = [0.0] * 20
        for (t, b), w in expected.items():
            if t == title:
                dense[b] = w
        assert feats == dense


def test_live_title_tfidf_equals_batch(spark, sf001):
    live = {(r.title, r.bucket): round(r.weight, 9) for r in stream_jobs.live_title_tfidf(spark, sf001).collect()}
    batch = {(r.title, r.bucket): round(r.weight, 9) for r in topic_jobs.hashed_tfidf(spark, sf001).collect()}
    assert live == batch


def test_score_titles_with_idf(spark, sf001):
    cut = dt.datetime(2026, 3, 8)
    fitted = model.titles(sf001, until=cut)
    later = model.titles(sf001, since=cut)
    idf = model.bucket_idf(fitted)
    expected = {k: round(c * idf[k[1]][1], 9) for k, c in model.hashed_counts(later).items()}
    got = {(r.title, r.bucket): round(r.weight, 9) for r in topic_jobs.score_titles_with_idf(spark, sf001).collect()}
    assert got == expected
