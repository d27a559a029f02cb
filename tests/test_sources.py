"""Catalog loading, feed downloads and the stop-word file."""

from __future__ import annotations

import os
import tempfile

from feedlens.sources import catalog, fetch, stopwords


def test_yaml_catalog_keeps_repeats_and_order(spark):
    folder = tempfile.mkdtemp(prefix="catalog-")
    path = os.path.join(folder, "catalog.yaml")
    with open(path, "w", encoding="utf-8") as out:
        # A made-up catalog: the same URL under two labels.
        out.write("- from: daily-example\n  category: Science & Tech\n  url: https://news.example.com/science.xml\n\n"
                  "- from: daily-example\n  category: Editor's pick\n  url: https://news.example.com/science.xml\n")
    rows = catalog.read_catalog_yaml(spark, path).orderBy("entry_no").collect()
    assert [(r.entry_no, r.publisher, r.category, r.url) for r in rows] == [
        (1, "daily-example", "Science & Tech", "https://news.example.com/science.xml"),
        (2, "daily-example", "Editor's pick", "https://news.example.com/science.xml"),
    ]
    targets = catalog.fetch_targets(catalog.read_catalog_yaml(spark, path)).collect()
    assert [(t.entry_nos, t.publishers) for t in targets] == [([1, 2], ["daily-example"])]


def test_fetch_feeds_reads_bytes_and_reports_failures(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    body = b'<?xml version="1.0" encoding="ISO-8859-1"?><rss><channel><title>\xe9</title></channel></rss>'
    with open(os.path.join(folder, "a.xml"), "wb") as out:
        out.write(body)
    urls = [f"file://{folder}/a.xml", f"file://{folder}/missing.xml", "ftp://feeds.example/x.xml"]
    targets = spark.createDataFrame([(u,) for u in urls], "url STRING")
    got = {r.url: r for r in fetch.fetch_feeds(targets, timeout=5, schemes=("file",)).collect()}
    assert bytes(got[urls[0]].body) == body and got[urls[0]].error is None
    assert got[urls[1]].body is None and got[urls[1]].error
    assert "not allowed" in got[urls[2]].error
    default = fetch.fetch_feeds(targets.limit(1), timeout=5).first()
    assert default.body is None and "not allowed" in default.error


def test_stopword_file_is_exact(spark):
    folder = tempfile.mkdtemp(prefix="stop-")
    path = os.path.join(folder, "stopword.txt")
    with open(path, "wb") as out:
        out.write(b"the\nthe\nThe\nspace \ncr\r\n\nis\n")
    words = sorted(r.word for r in stopwords.read_stopword_file(spark, path).collect())
    assert words == ["", "The", "cr\r", "is", "space ", "the"]
