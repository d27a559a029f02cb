"""Downloading feeds into fetch-log rows.

Each distinct URL of the catalog is fetched once per run by an executor task
(``mapInPandas``): network I/O has no Spark expression. URLs are hash-partitioned so no
task holds more than its share, every request has a timeout, only the allowed schemes
are opened (``http`` and ``https`` by default), and a failure becomes a row with
``error`` set instead of ending the run. Bodies are kept as raw bytes, undecoded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import ship_package

FETCH_SCHEMA = ("url STRING, fetched_at TIMESTAMP, http_status INT, content_type STRING, body BINARY, "
                "error STRING")


def _fetch_one(url: str, timeout: float, schemes: tuple[str, ...]) -> dict:
    import urllib.error
    import urllib.parse
    import urllib.request

    row = {"url": url, "fetched_at": dt.datetime.now(dt.timezone.utc), "http_status": None,
           "content_type": None, "body": None, "error": None}
    scheme = urllib.parse.urlsplit(url).scheme.lower()
    if scheme not in schemes:
        row["error"] = f"scheme not allowed: {scheme or '(none)'}"
        return row
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            row["body"] = response.read()
            row["http_status"] = getattr(response, "status", None) or 200
            row["content_type"] = response.headers.get("Content-Type") if response.headers else None
    except urllib.error.HTTPError as err:
        row["http_status"] = err.code
        row["body"] = err.read() or b""
        row["content_type"] = err.headers.get("Content-Type") if err.headers else None
    except (urllib.error.URLError, OSError, ValueError) as err:
        row["error"] = str(getattr(err, "reason", err))
    return row


def fetch_feeds(targets: DataFrame, timeout: float = 20.0, schemes: tuple[str, ...] = ("http", "https"),
                partitions: int | None = None) -> DataFrame:
    """Fetch every ``url`` of ``targets`` once: ``url, fetched_at, http_status,
    content_type, body, error``."""
    ship_package(targets.sparkSession)
    n = partitions or targets.sparkSession.sparkContext.defaultParallelism
    urls = targets.select("url").where(F.col("url").isNotNull()).distinct().repartition(n, F.xxhash64("url"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_fetch_one(u, timeout, schemes) for u in batch["url"]],
                               columns=["url", "fetched_at", "http_status", "content_type", "body", "error"])

    return urls.mapInPandas(run, FETCH_SCHEMA)
