"""The hand-edited feed catalog and the list of URLs to fetch."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import ship_package

CATALOG_SCHEMA = "entry_no BIGINT, publisher STRING, category STRING, url STRING"


def _yaml_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import yaml

    for batch in batches:
        rows = []
        for text in batch["value"]:
            for pos, entry in enumerate(yaml.safe_load(text) or [], start=1):
                entry = entry or {}
                rows.append({"entry_no": pos, "publisher": entry.get("from"),
                             "category": entry.get("category"), "url": entry.get("url")})
        yield pd.DataFrame(rows, columns=["entry_no", "publisher", "category", "url"])


def read_catalog_yaml(spark: SparkSession, path: str) -> DataFrame:
    """A YAML catalog (a list of ``from``, ``category``, ``url``) as catalog rows.

    Each file is one document read whole; ``from`` becomes ``publisher`` (it is a SQL
    keyword) and entries keep their file order as ``entry_no``. Repeats are kept.
    """
    ship_package(spark)
    return spark.read.text(path, wholetext=True).mapInPandas(_yaml_entries, CATALOG_SCHEMA)


def fetch_targets(catalog: DataFrame) -> DataFrame:
    """One row per distinct URL (exact comparison) with every catalog entry naming it."""
    return (
        catalog.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.sort_array(F.collect_list("entry_no")).alias("entry_nos"),
            F.min("entry_no").alias("first_entry_no"),
            F.sort_array(F.collect_set("publisher")).alias("publishers"),
        )
    )
