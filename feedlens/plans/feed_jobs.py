"""Batch jobs over the catalog, the fetch log and the response archive.

Every job takes ``(spark, folder)`` with the tables as ``<name>.parquet`` in ``folder``.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import changes, feeds, insights
from feedlens.plans.topic_jobs import written
from feedlens.session import run_folder
from feedlens.sources import archive, catalog
from feedlens.sources.tables import read_table

FETCH_KEY = ["fetch_id"]
LOG = logging.getLogger(__name__)


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetches")


def _parsed(fetches: DataFrame) -> DataFrame:
    return feeds.parse_bodies(fetches)


def catalog_fetch_targets(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.fetch_targets(read_table(spark, folder, "feed_catalog"))


def feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    fetches = _fetches(spark, folder)
    return feeds.documents(fetches, _parsed(fetches), FETCH_KEY).select("fetch_id", "charset", "root", "well_formed")


def feed_channels(spark: SparkSession, folder: str) -> DataFrame:
    fetches = _fetches(spark, folder)
    return feeds.channels(fetches, _parsed(fetches), FETCH_KEY)


def feed_items(spark: SparkSession, folder: str) -> DataFrame:
    fetches = _fetches(spark, folder)
    return feeds.items(fetches, _parsed(fetches), FETCH_KEY).select(
        "fetch_id", "channel_pos", "item_pos", *feeds.ITEM_COLUMNS
    )


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    fetches = _fetches(spark, folder)
    return feeds.rejects(fetches, _parsed(fetches), FETCH_KEY)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    fetches = _fetches(spark, folder)
    return feeds.feed_health(read_table(spark, folder, "feed_catalog"), fetches, _parsed(fetches))


def fetch_log_to_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every fetched response with feed and publisher; rejects stored apart."""
    fetches = _fetches(spark, folder)
    nodes = _parsed(fetches)
    publishers = read_table(spark, folder, "feed_catalog").select("entry_no", "publisher")
    found = feeds.items(fetches, nodes, FETCH_KEY, extra=("entry_no",)).join(publishers, "entry_no", "left")
    written(feeds.rejects(fetches, nodes, FETCH_KEY), "feed-rejects")
    table = found.select(
        "fetch_id", "entry_no", "publisher", "channel_pos", "item_pos", "channel_title", *feeds.ITEM_COLUMNS
    )
    return written(table, "feed-items")


def feed_item_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Per publisher and UTC day of first sighting, the categories of its feed items.

    Every fetched response is parsed; an item fetched many times, or through several
    feeds of one publisher, counts once.
    """
    fetches = _fetches(spark, folder)
    found = feeds.items(fetches, _parsed(fetches), FETCH_KEY, extra=("entry_no", "fetched_at"))
    return feeds.topics_per_day(found, read_table(spark, folder, "feed_catalog"))


def headline_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Who had each shared headline first, and how long other publishers took."""
    fetches = _fetches(spark, folder)
    found = feeds.items(fetches, _parsed(fetches), FETCH_KEY, extra=("entry_no", "fetched_at"))
    return insights.headline_spread(found, read_table(spark, folder, "feed_catalog"))


def refetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The next conditional request of every catalog URL."""
    return insights.refetch_requests(read_table(spark, folder, "feed_catalog"), read_table(spark, folder, "polls"))


def polling_review(spark: SparkSession, folder: str) -> DataFrame:
    """Polls of each feed that failed, were wasted or came too late to catch every item."""
    polls = read_table(spark, folder, "polls")
    return changes.polling_review(polls, _parsed(polls))


def feed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items that came or went between one response of a feed and the next.

    Added items are published, each as one JSON message, and responses that cannot be read are
    stored with a reason. The topic stand-in is a folder of records, as in ``archive_to_topic``.
    """
    polls = read_table(spark, folder, "polls")
    nodes = _parsed(polls)
    written(feeds.rejects(polls, nodes, ["poll_id", "url"]), "poll-rejects")
    changed = written(changes.item_changes(polls, nodes), "feed-changes")
    written(changed.where("change = 'added'").select("poll_id", "url", "value"), "topic-feed-items")
    return changed.drop("value")


def merge_feed_items(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upsert sightings of every fetched item into the item store under ``root`` (default: a new one)."""
    return ItemStore(spark, root or run_folder(spark, "item-store")).upsert(_fetches(spark, folder))


class ItemStore:
    """Distinct items per catalog entry with first and last sighting, kept on shared storage.

    Each upsert adds the sightings of fetches it has not seen (``items/version=V``) and then
    their ids (``fetches/version=V``), which marks the version complete. Reading merges the
    versions, so an upsert never rewrites what is stored, and the same fetches add nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _seen(self) -> DataFrame:
        try:
            return self.spark.read.parquet(f"{self.folder}/fetches")
        except AnalysisException:
            return self.spark.createDataFrame([], "fetch_id BIGINT, version INT")

    def version(self) -> int:
        """The newest complete version, 0 for a store without any."""
        return self._seen().agg(F.max("version")).first()[0] or 0

    def items(self) -> DataFrame:
        """All items of the store."""
        stored = self.spark.read.parquet(f"{self.folder}/items").where(F.col("version") <= self.version())
        return feeds.merged_sightings(stored)

    def upsert(self, fetches: DataFrame) -> DataFrame:
        """Absorb the fetches that are new to the store and return its items."""
        version = self.version() + 1
        fresh = fetches.join(self._seen(), "fetch_id", "left_anti")
        found = feeds.items(fresh, feeds.parse_bodies(fresh), FETCH_KEY, extra=("entry_no", "fetched_at"))
        feeds.sightings(found).write.mode("overwrite").parquet(f"{self.folder}/items/version={version}")
        # The ids are read before their own folder is written to: they come from ``fetches``.
        ids = fresh.select("fetch_id").checkpoint()
        ids.write.mode("overwrite").parquet(f"{self.folder}/fetches/version={version}")
        return self.items()


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    responses, rejects = archive.read_archive_lines(read_table(spark, folder, "archive_lines"))
    written(rejects, "archive-rejects")
    return responses


def archive_rejects(spark: SparkSession, folder: str) -> DataFrame:
    _, rejects = archive.read_archive_lines(read_table(spark, folder, "archive_lines"))
    return rejects


def write_archive(spark: SparkSession, folder: str) -> DataFrame:
    return archive.write_archive(_fetches(spark, folder), run_folder(spark, "archive"))


def archive_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Archive lines -> RSS items -> one JSON message each, published to a topic folder.

    The topic stand-in is a folder of records with the message-log columns (a Kafka
    sink takes the same ``value`` column). Logs the number of items published.
    """
    responses, _ = archive.read_archive_lines(read_table(spark, folder, "archive_lines"))
    nodes = feeds.parse_bodies(responses)
    keyed = feeds.with_body_id(responses).select("line_no", "body_id")
    messages = keyed.join(feeds.payloads(nodes), "body_id").select("line_no", "channel_pos", "item_pos", "value")
    published = written(messages, "topic-feed-items")
    LOG.info("published %d items", published.count())
    return published
