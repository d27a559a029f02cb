"""Streaming jobs: micro-batch semantics, and stop/restart without loss or duplicates."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import model
from feedlens.operators import tfidf, tokens
from feedlens.plans import stream_jobs, topic_jobs
from feedlens.plans.stream_jobs import StreamRun
from feedlens.streaming import jobs

SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _write(folder: str, index: int, records: list[tuple]) -> None:
    """One topic file of made-up records (partition, offset, epoch second, payload)."""
    rows = {"key": [None] * len(records), "value": [r[3] for r in records], "topic": ["feed-items"] * len(records),
            "partition": [r[0] for r in records], "offset": [r[1] for r in records],
            "timestamp": [EPOCH + dt.timedelta(seconds=r[2]) for r in records], "timestampType": [0] * len(records)}
    path = os.path.join(folder, f"batch-{index:04d}.parquet")
    pq.write_table(pa.table(rows, schema=SCHEMA), path)
    os.utime(path, (1_000_000 + index, 1_000_000 + index))


def _item(title=None, description=None) -> bytes:
    obj = {}
    if title is not None:
        obj["title"] = title
    if description is not None:
        obj["description"] = description
    return json.dumps(obj).encode()


DRAIN = {"availableNow": True}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_window_word_counts_equal_a_record_by_record_watermark(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    run = StreamRun("file://" + tempfile.mkdtemp(prefix="run-"))
    got = {(r.window_start, r.word): r["count"] for r in stream_jobs.stream_window_word_counts(spark, folder, run).collect()}
    assert got == model.streamed_word_counts(folder)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_late_records_equal_a_record_by_record_watermark(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    got = {(r["partition"], r["offset"], r.timestamp, r.watermark) for r in topic_jobs.late_records(spark, folder).collect()}
    assert got == model.late_records(folder)


def _topic_files():
    # Made-up items: a replayed record, a rejected payload and a token-less item.
    return [
        [(0, 0, 10, _item("Markets rally", "Heavy rain with markets")), (1, 0, 11, _item("Storm warning")),
         (0, 1, 12, b"{oops")],
        [(1, 1, 13, _item("Quiet day")), (0, 2, 14, _item(None, "markets crash again")),
         (1, 0, 11, _item("Storm warning"))],
        [(0, 3, 15, _item("a b c")), (1, 2, 16, _item("Storm returns", "rain rain rain"))],
    ]


JOBS = {
    "tokens": (lambda s, r: jobs.item_tokens(s, ["with"], r.out, r.checkpoint, DRAIN), "tokens"),
    "items": (lambda s, r: jobs.items_to_table(s, r.out, r.checkpoint, DRAIN), "items"),
    "scores": (lambda s, r: jobs.running_tfidf(s, ["with"], r.out, r.state, r.checkpoint, DRAIN), "scores"),
}


def test_registry_log_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tfidf.RegistryStore, "COMPACT", 2)
    store = tfidf.RegistryStore(spark, str(tmp_path))
    for version in range(5):
        added = tfidf.Registry(spark.createDataFrame([("a", 1), (f"t{version}", 1)], "term string, df long"), 2)
        store.add(added, version)
        store.add(added, version)  # a retried batch
    assert sorted(p.name for p in (tmp_path / "whole").iterdir()) == ["version=0", "version=2", "version=4"]
    for version in range(5):
        held = store.read(version)
        assert held.n_docs == 2 * version + 2
        assert {r.term: r.df for r in held.terms.collect()} == {"a": version + 1} | {f"t{v}": 1 for v in range(version + 1)}


@pytest.fixture(scope="module")
def part_files(sf0001):
    """The topic and the archive as folders of three part files."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(sf0001):
        if name not in ("messages.parquet", "archive_lines.parquet"):
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
            continue
        table = pq.read_table(os.path.join(sf0001, name))
        os.mkdir(os.path.join(folder, name))
        size = -(-len(table) // 3)
        for part in range(3):
            pq.write_table(table.slice(part * size, size), os.path.join(folder, name, f"part-{part}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["topic_records", "stream_item_tokens", "stream_item_words", "stream_keyword_routes", "stream_keyword_matches",
                                  "stream_items_to_table", "stream_running_tfidf", "stream_corpus_registry", "stream_window_word_counts",
                                  "stream_window_title_counts", "live_title_tfidf", "live_headline_trends", "stream_archive_lines"])
def test_streams_read_tables_of_many_files(spark, sf0001, part_files, name):
    job = getattr(stream_jobs, name)
    one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (sf0001, part_files))
    assert one and one == many
