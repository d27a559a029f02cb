"""Feed extraction against an ElementTree model and the worked example."""

from __future__ import annotations

import datetime as dt
import json

import model
from feedlens.plans import feed_jobs

# A made-up feed for the test: titled, empty, repeated and prefixed elements.
EXAMPLE = b"""<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/">
  <channel>
    <title>Daily Example</title>
    <item>
      <title>Markets rally</title>
      <pubDate>Mon, 01 Jan 2024 08:00:00 GMT</pubDate>
      <description><![CDATA[<p>Shares climb</p>]]></description>
      <creator>Desk</creator><author>Editor</author>
      <category domain="d">money</category><category/><category>money</category>
    </item>
    <item><title> First </title><title>Second</title><creator>Desk</creator></item>
    <item><title>Prefixed</title><dc:creator>Desk</dc:creator></item>
    <item><title/><creator>Desk</creator><author/></item>
    <item><description>No title</description></item>
  </channel>
</rss>"""

# Made-up documents for the edge cases.
CASES = {
    1: EXAMPLE,
    2: b"<rss><channel><title>A &amp; B</title><item><title>x & y</title></item></channel></rss>",
    3: b"<rss><channel><item><title>lost</title></item></channel><channel><title>Good</title>"
       b"<item><title>kept?</title></item></channel></rss>",
    4: b"<rss><channel><title>T</title><item><title>ok</title></item></channel></rss> junk",
    5: b'<?xml version="1.0" encoding="windows-1252"?><rss><channel><title>C</title>'
       b"<item><title>Caf\xe9 \x93quoted\x94</title></item></channel></rss>",
    6: b'<?xml version="1.0"?><!DOCTYPE rss [<!ENTITY e SYSTEM "file:///etc/hostname">]>'
       b"<rss><channel><title>&e;</title></channel></rss>",
    7: b"<feed xmlns='http://www.w3.org/2005/Atom'><title>atom</title></feed>",
    8: b"<rss><channel><title>T</title><item><title>a</title><description>pre<b>in</b>post</description></item>"
       b"</channel></rss>",
    9: b'<?xml version="1.0"?><!DOCTYPE rss [<!ENTITY who "Desk">]><rss><channel><title>T</title>'
       b"<item><title>by &who;</title></item></channel></rss>",
}


def _fetches(spark):
    ts = dt.datetime(2026, 3, 2)
    rows = [(i, 1, "https://news.example/feed", ts, 200, "text/xml", bytearray(b), None) for i, b in CASES.items()]
    rows.append((99, 1, "https://news.example/feed", ts, 304, None, bytearray(b""), None))
    return spark.createDataFrame(rows, "fetch_id BIGINT, entry_no BIGINT, url STRING, fetched_at TIMESTAMP, "
                                       "http_status INT, content_type STRING, body BINARY, error STRING")


def test_feed_items_match_elementtree_model(spark, sf001):
    got = {(r.fetch_id, r.channel_pos, r.item_pos, r.title, r.date, r.description, r.author,
            tuple(r.categories) if r.categories is not None else None)
           for r in feed_jobs.feed_items(spark, sf001).collect()}
    assert got == model.feed_items(sf001)


def test_feed_documents_and_channels_match_model(spark, sf001):
    docs = {r.fetch_id: (r.root, r.well_formed) for r in feed_jobs.feed_documents(spark, sf001).collect()}
    chans = {(r.fetch_id, r.channel_pos): (r.channel_title, r.accepted) for r in feed_jobs.feed_channels(spark, sf001).collect()}
    expected_docs, expected_chans = {}, {}
    for row in model.table_rows(sf001, "fetches"):
        if not row["body"]:
            continue
        ok, root, channels = model.parse_rss(row["body"])
        expected_docs[row["fetch_id"]] = (root if ok else None, ok)
        for ch in channels:
            expected_chans[(row["fetch_id"], ch["channel_pos"])] = (ch["title"], ch["accepted"])
    assert docs == expected_docs
    assert chans == expected_chans


def test_feed_health_counts(spark, sf001):
    health = {r.entry_no: r for r in feed_jobs.feed_health(spark, sf001).collect()}
    catalog = model.table_rows(sf001, "feed_catalog")
    assert set(health) == {r["entry_no"] for r in catalog}
    fetches = model.table_rows(sf001, "fetches")
    per_fetch = {}
    for item in model.feed_items(sf001):
        per_fetch[item[0]] = per_fetch.get(item[0], 0) + 1
    for entry in health.values():
        mine = [f for f in fetches if f["entry_no"] == entry.entry_no]
        assert entry.attempts == len(mine)
        assert entry.responses == sum(1 for f in mine if f["http_status"] == 200)
        assert entry.items == sum(per_fetch.get(f["fetch_id"], 0) for f in mine)


def test_merge_feed_items_counts_each_fetch_once(spark, sf001):
    store = {(r.entry_no, r.title, r.date, r.description, r.author,
              tuple(r.categories) if r.categories is not None else None): r.times_seen
             for r in feed_jobs.merge_feed_items(spark, sf001).collect()}
    entry_of = {f["fetch_id"]: f["entry_no"] for f in model.table_rows(sf001, "fetches")}
    fetch_sets = {}
    for item in model.feed_items(sf001):
        key = (entry_of[item[0]], *item[3:])
        fetch_sets.setdefault(key, set()).add(item[0])
    assert store == {k: len(v) for k, v in fetch_sets.items()}


def test_archive_to_topic_payloads(spark, sf001):
    """Every accepted item of every readable archive line is published, empty elements as null members."""
    expected = []
    for row in model.table_rows(sf001, "archive_lines"):
        try:
            text = json.loads(row["line"])
        except ValueError:
            continue
        if not isinstance(text, str) or any(c > "\xff" for c in text):
            continue
        for channel in model.parse_rss(text.encode("latin-1"))[2]:
            for item in channel["items"] if channel["accepted"] else []:
                if item["has_title"]:
                    present = {"title": True, "date": item["has_date"], "description": item["has_description"],
                               "author": item["has_author_or_creator"], "categories": item["categories"] is not None}
                    expected.append((row["line_no"], {name: item[name] for name, held in present.items() if held}))
    published = [(r.line_no, json.loads(r.value)) for r in feed_jobs.archive_to_topic(spark, sf001).collect()]
    assert published and sorted(map(str, published)) == sorted(map(str, expected))


# Made-up feeds for the topics test: one story fetched on two days and through two
# feeds of one publisher, an uncategorized story, empty and repeated categories, and
# an entry that the catalog does not list.
TOPIC_FEEDS = {
    "a": b"<rss><channel><title>A</title>"
         b"<item><title>Rates</title><category>money</category><category/><category>money</category>"
         b"<category>policy</category></item>"
         b"<item><title>Weather</title></item></channel></rss>",
    "b": b"<rss><channel><title>B</title>"
         b"<item><title>Rates</title><category>money</category><category/><category>money</category>"
         b"<category>policy</category></item>"
         b"<item><title>Cup final</title><category>sport</category></item></channel></rss>",
    "c": b"<rss><channel><title>C</title><item><title>Orphan</title><category>misc</category></item>"
         b"</channel></rss>",
}
