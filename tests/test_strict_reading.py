"""Inputs that are easy to accept or lose by mistake; all of them are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from feedlens.functions.payload import string_member, with_json
from feedlens.operators import tokens
from feedlens.plans import feed_jobs


def test_a_payload_is_one_object(spark):
    texts = {'{"title":"a"}': "a", ' {"title":"b"}\n': "b", '{"title":"a"}{"title":"b"}': None, '{"title":"a"} oops}': None,
             '{"title":"a"},{"title":"b"}': None, '{"title":"a"},0]{}': None, '{"title":"a"}\n,0]': None, "{'title':'a'}": None, '{"title":NaN}': None,
             '{"title":"n","n":' + "1" * 1500 + "}": "n", '{"title":"d","n":' + "[" * 1200 + "]" * 1200 + "}": "d", '{"title":"a"} //': None,
             '{"title":"a","title":"z"}': "z", "[1]": None, "": None, '{"title":"a"': None}
    rows = spark.createDataFrame([(t, bytearray(t.encode())) for t in texts], "text string, value binary")
    got = {r.text: r.title for r in with_json(rows).select("text", string_member(F.col("_obj"), "title").alias("title")).collect()}
    assert got == texts
    long = spark.range(1).select(F.encode(F.concat(F.lit('{"title":"'), F.repeat(F.lit("x"), 21_000_000), F.lit('"}')), "UTF-8").alias("value"))
    assert with_json(long).select(F.length(string_member(F.col("_obj"), "title"))).first()[0] == 21_000_000


def test_a_long_stop_word_list_keeps_emptied_items(spark, monkeypatch):
    now = datetime(2026, 3, 2)
    items = spark.createDataFrame([(0, 1, now, "these those", None), (0, 2, now, "these markets", "rise"), (0, 3, now, None, None)],
                                  "partition int, offset long, timestamp timestamp, description string, title string")
    stop = spark.createDataFrame([("these",), ("those",)], "word string")
    expected = {1: [], 2: ["markets", "rise"], 3: []}
    for limit in (200_000, 1):
        monkeypatch.setattr("feedlens.sources.stopwords.MAX_INLINE_STOPWORDS", limit)
        assert {r.offset: r.tokens for r in tokens.item_tokens(items, stop).collect()} == expected


def test_odd_encodings_end_no_feed_job(spark, tmp_path):
    """Bodies made up for the test: names of no character set, and UTF-16 cut inside a character."""
    page = '<?xml version="1.0" encoding="{}"?><rss><channel><title>t</title><item><title>a</title></item></channel></rss>'
    bodies = {name: page.format(name).encode() for name in ("hex", "rot13", "base64", "zlib", "no\0name", "", "undefined", "UTF-8")}
    bodies["UTF-16"] = page.format("UTF-16").encode("utf-16")[:-1]
    rows = [(i, 1, datetime(2026, 3, 2), bytearray(body)) for i, body in enumerate(bodies.values())]
    spark.createDataFrame(rows, "fetch_id long, entry_no long, fetched_at timestamp, body binary").write.parquet(f"{tmp_path}/fetches.parquet")
    documents = {r.fetch_id: r for r in feed_jobs.feed_documents(spark, str(tmp_path)).collect()}
    assert [r.well_formed for _, r in sorted(documents.items())] == [name == "UTF-8" for name in bodies]
    assert documents[0].charset == "hex" and documents[8].charset == "UTF-16"
    assert feed_jobs.feed_rejects(spark, str(tmp_path)).count() == len(bodies) - 1
    assert [r.fetch_id for r in feed_jobs.feed_items(spark, str(tmp_path)).collect()] == [7]
