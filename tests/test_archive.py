"""Archive lines: exact byte round trips and the accept/reject rule."""

from __future__ import annotations

import json

import model
from feedlens.plans import feed_jobs


def _python_read(line: str):
    try:
        value = json.loads(line)
    except ValueError:
        return "reject"
    if not isinstance(value, str) or any(ord(c) > 0xFF for c in value):
        return "reject"
    return value.encode("latin-1")


def test_write_archive_round_trips_every_body(spark, sf001):
    lines = {r.fetch_id: r.line for r in feed_jobs.write_archive(spark, sf001).collect()}
    bodies = {f["fetch_id"]: f["body"] for f in model.table_rows(sf001, "fetches") if f["body"] is not None}
    assert set(lines) == set(bodies)
    for fetch_id, line in lines.items():
        assert "\n" not in line and "\r" not in line
        assert json.loads(line).encode("latin-1") == bodies[fetch_id]


def test_read_archive_table(spark, sf001):
    got = {r.line_no: bytes(r.body) for r in feed_jobs.read_archive(spark, sf001).collect()}
    rejected = {r.line_no for r in feed_jobs.archive_rejects(spark, sf001).collect()}
    for row in model.table_rows(sf001, "archive_lines"):
        value = _python_read(row["line"])
        if value == "reject":
            assert row["line_no"] in rejected
        elif value:
            assert got[row["line_no"]] == value
