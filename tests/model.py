"""A plain-Python model of the topic rules, used as a brute-force check of the jobs.

It reads the tables with pyarrow and applies the rules record by record, with no Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

ASCII_SPACE_RUN = re.compile(r"[ \t\n\x0b\f\r]+")


def table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def first_copies(folder: str) -> list[dict]:
    """Records in table order, each at the place of its first copy."""
    seen = set()
    out = []
    for row in table_rows(folder, "messages"):
        key = (row["partition"], row["offset"])
        if key not in seen:
            seen.add(key)
            out.append(row)
    return out


def decode(value: bytes | None) -> dict | None:
    """The payload as a dict when it is valid UTF-8 and one JSON object, else None."""
    if not value:
        return None
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def string_member(obj: dict, name: str) -> str | None:
    value = obj.get(name)
    return value if isinstance(value, str) else None


def utc(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def window_start(ts: dt.datetime, seconds: int = 5) -> dt.datetime:
    micros = int((utc(ts) - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    micros = round((utc(ts) - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    start = micros // (seconds * 1_000_000) * seconds * 1_000_000
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)


def raw_words(text: str) -> list[str]:
    return ASCII_SPACE_RUN.split(text)


def streamed_word_counts(folder: str, delay: int = 5, size: int = 5) -> dict:
    """Word counts as a 5-second watermark sees records one by one in table order."""
    counts: dict = {}
    latest = None
    for row in first_copies(folder):
        ts = utc(row["timestamp"])
        start = window_start(ts, size)
        end = start + dt.timedelta(seconds=size)
        late = latest is not None and end <= latest - dt.timedelta(seconds=delay)
        latest = ts if latest is None else max(latest, ts)
        if late:
            continue
        obj = decode(row["value"])
        desc = string_member(obj, "description") if obj is not None else None
        if desc is None:
            continue
        for word in raw_words(desc):
            counts[(start, word)] = counts.get((start, word), 0) + 1
    horizon = latest - dt.timedelta(seconds=delay)
    return {k: v for k, v in counts.items() if k[0] + dt.timedelta(seconds=size) <= horizon}


def late_records(folder: str, delay: int = 5, size: int = 5) -> set:
    out = set()
    latest = None
    for row in first_copies(folder):
        ts = utc(row["timestamp"])
        end = window_start(ts, size) + dt.timedelta(seconds=size)
        if latest is not None and end <= latest - dt.timedelta(seconds=delay):
            out.add((row["partition"], row["offset"], ts, latest - dt.timedelta(seconds=delay)))
        latest = ts if latest is None else max(latest, ts)
    return out


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86 32-bit as Spark's ``hash`` applies it to a string's UTF-8 bytes:
    4-byte little-endian blocks, then each tail byte sign-extended as a block of its own."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    mask = 0xFFFFFFFF

    def mix_k(k: int) -> int:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        return (k * c2) & mask

    def mix_h(h: int, k: int) -> int:
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        return (h * 5 + 0xE6546B64) & mask

    h = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i:i + 4], "little")))
    for i in range(aligned, len(data)):
        b = data[i] - 256 if data[i] >= 128 else data[i]
        h = mix_h(h, mix_k(b & mask))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(word: str, n: int = 20) -> int:
    return murmur3_32(word.encode("utf-8")) % n


def title_words(title: str) -> list[str]:
    parts = re.split(r"[ \t\n\x0b\f\r]", title.lower())
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def titles(folder: str, since=None, until=None) -> set[str]:
    out = set()
    for row in first_copies(folder):
        ts = utc(row["timestamp"])
        if since is not None and ts < since:
            continue
        if until is not None and ts >= until:
            continue
        obj = decode(row["value"])
        title = string_member(obj, "title") if obj is not None else None
        if title is not None:
            out.add(title)
    return out


def hashed_counts(corpus: set[str], n: int = 20) -> dict:
    out = {}
    for title in corpus:
        for word in title_words(title):
            key = (title, bucket(word, n))
            out[key] = out.get(key, 0) + 1
    return out


def bucket_idf(corpus: set[str], n: int = 20) -> dict:
    import math

    df = [0] * n
    for title in corpus:
        for b in {bucket(w, n) for w in title_words(title)}:
            df[b] += 1
    m = len(corpus)
    return {b: (df[b], math.log((m + 1) / (df[b] + 1))) for b in range(n)}


def _text(el) -> str | None:
    return el.text if el is not None and el.text else None


def parse_rss(body: bytes):
    """(well_formed, root, channels) with ElementTree; channels as plain dicts."""
    import xml.etree.ElementTree as ET

    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return False, None, []
    local = root.tag.rsplit("}", 1)[-1]
    if root.tag != "rss":
        return True, local, []
    channels = []
    bad_seen = False
    for pos, ch in enumerate(c for c in root if c.tag == "channel"):
        titles = [c for c in ch if c.tag == "title"]
        bad_seen = bad_seen or not titles
        items = []
        for ipos, it in enumerate(c for c in ch if c.tag == "item"):
            kids = list(it)

            def first(tag):
                found = [k for k in kids if k.tag == tag]
                return found

            authors, creators, cats = first("author"), first("creator"), first("category")
            items.append({
                "item_pos": ipos, "has_title": bool(first("title")),
                "title": _text(first("title")[0]) if first("title") else None,
                "date": _text(first("pubDate")[0]) if first("pubDate") else None,
                "description": _text(first("description")[0]) if first("description") else None,
                "author": (_text(authors[0]) if authors else (_text(creators[0]) if creators else None)),
                "categories": [_text(c) for c in cats] if cats else None,
                "has_date": bool(first("pubDate")), "has_description": bool(first("description")),
                "has_author_or_creator": bool(authors or creators),
            })
        channels.append({"channel_pos": pos, "title": _text(titles[0]) if titles else None,
                         "accepted": not bad_seen, "items": items})
    return True, local, channels


def feed_items(folder: str) -> set:
    out = set()
    for row in table_rows(folder, "fetches"):
        if not row["body"]:
            continue
        ok, _, channels = parse_rss(row["body"])
        for ch in channels:
            if not ch["accepted"]:
                continue
            for it in ch["items"]:
                if it["has_title"]:
                    cats = tuple(it["categories"]) if it["categories"] is not None else None
                    out.add((row["fetch_id"], ch["channel_pos"], it["item_pos"], it["title"], it["date"],
                             it["description"], it["author"], cats))
    return out
