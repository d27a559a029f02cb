"""Streaming jobs run over a folder of tables until the backlog is drained.

Each function starts the job on the topic (or archive) table of ``folder`` with an
``availableNow`` trigger, waits for it, and returns the job's output table. The
checkpoint and output live in a fresh run folder under the shared state folder, so a
job can be stopped and started again on the same folders (see ``StreamRun``).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import features, windows
from feedlens.plans.topic_jobs import DEFAULT_KEYWORD
from feedlens.session import run_folder
from feedlens.sources.stopwords import stopword_list
from feedlens.sources.tables import read_table, stream_table, with_row_order
from feedlens.sources.topic import MESSAGE_SCHEMA
from feedlens.streaming import jobs

DRAIN = {"availableNow": True}


@dataclass
class StreamRun:
    """Folders of one streaming job: output, checkpoint and state."""

    root: str

    @property
    def out(self) -> str:
        return os.path.join(self.root, "out")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    @property
    def state(self) -> str:
        return os.path.join(self.root, "state")

    @staticmethod
    def new(spark: SparkSession, name: str) -> "StreamRun":
        return StreamRun(run_folder(spark, name))


def _messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, "messages", MESSAGE_SCHEMA, max_files_per_trigger)


def topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic table of ``folder`` as a stream, with its table row order."""
    return with_row_order(_messages(spark, folder, max_files_per_trigger))


def _stopwords(spark: SparkSession, folder: str) -> list[str] | DataFrame:
    """The stop words, as a list where they are few enough to be read only once."""
    table = read_table(spark, folder, "stopwords")
    words = stopword_list(table)
    return table if words is None else words


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def topic_records(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "topic-records")
    stream = _messages(spark, folder)
    _drain(jobs.topic_records(stream, run.out, run.checkpoint, DRAIN))
    return jobs.read_batches(spark, run.out, "records")


def stream_item_tokens(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "item-tokens")
    _drain(jobs.item_tokens(topic_stream(spark, folder), _stopwords(spark, folder), run.out, run.checkpoint, DRAIN))
    return jobs.read_batches(spark, run.out, "tokens")


def stream_item_words(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "item-words")
    _drain(jobs.item_tokens(topic_stream(spark, folder), _stopwords(spark, folder), run.out, run.checkpoint, DRAIN,
                            explode=True))
    return jobs.read_batches(spark, run.out, "words")


def stream_keyword_routes(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                          run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "keyword-routes")
    _drain(jobs.keyword_routes(topic_stream(spark, folder), _stopwords(spark, folder), keyword, run.out,
                               run.checkpoint, DRAIN))
    return jobs.read_batches(spark, run.out, "routes").select(
        "partition", "offset", "tokens", F.col("matched").cast("boolean").alias("matched")
    )


def stream_keyword_matches(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD,
                           run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "keyword-matches")
    _drain(jobs.keyword_routes(topic_stream(spark, folder), _stopwords(spark, folder), keyword, run.out,
                               run.checkpoint, DRAIN, merged=True))
    stored = jobs.read_batches(spark, run.out, "routes")
    return stored.where(F.col("matched").cast("boolean")).select("partition", "offset", "timestamp", "tokens")


def stream_window_word_counts(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    """Word counts of all closed windows; runs every 5 seconds until the backlog is done."""
    run = run or StreamRun.new(spark, "window-word-counts")
    query = jobs.window_word_counts(topic_stream(spark, folder), run.out, run.checkpoint)
    query.processAllAvailable()
    query.stop()
    return jobs.closed_windows(spark, run.out)


def stream_window_title_counts(spark: SparkSession, folder: str, table_name: str = "live_titles",
                               run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "window-title-counts")
    stream = _messages(spark, folder)
    _drain(jobs.window_title_counts(stream, table_name, run.out, run.checkpoint, DRAIN))
    return spark.sql(f"SELECT window_start, window_end, title, `count` FROM {table_name}")


def live_headline_trends(spark: SparkSession, folder: str, table_name: str = "headline_trends",
                         run: StreamRun | None = None) -> DataFrame:
    """Hourly headline counts and their change, as a live table."""
    run = run or StreamRun.new(spark, "headline-trends")
    stream = _messages(spark, folder)
    _drain(jobs.window_title_counts(stream, table_name, run.out, run.checkpoint, DRAIN, "1 hour", windows.headline_trends))
    return spark.sql(f"SELECT hour_start, title, `count`, previous, change FROM {table_name}")


def live_title_tfidf(spark: SparkSession, folder: str, table_name: str = "live_titles_tfidf") -> DataFrame:
    """Fit bucket IDF once on one version of the live headline table and apply it to that version."""
    # The table's versions are separate folders, so this one stays as it is.
    pinned = stream_window_title_counts(spark, folder, table_name)
    titles = features.stored_titles(windows.distinct_titles(pinned))
    tf, model = features.fit_on_titles(titles)
    weighted = model.transform(tf)
    return weighted.join(features.title_tokens(titles), "title").select("title", "words", "bucket", "weight")


def stream_running_tfidf(spark: SparkSession, folder: str, run: StreamRun | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "running-tfidf")
    stream = topic_stream(spark, folder, max_files_per_trigger)
    _drain(jobs.running_tfidf(stream, _stopwords(spark, folder), run.out, run.state, run.checkpoint, DRAIN))
    return jobs.read_batches(spark, run.out, "scores")


def stream_corpus_registry(spark: SparkSession, folder: str, run: StreamRun | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    from feedlens.operators.tfidf import RegistryStore

    run = run or StreamRun.new(spark, "corpus-registry")
    stream = _messages(spark, folder, max_files_per_trigger)
    _drain(jobs.corpus_registry(stream, _stopwords(spark, folder), run.state, run.checkpoint, DRAIN))
    store = RegistryStore(spark, run.state)
    versions = store.versions()
    return store.read(versions[-1]).as_table() if versions else store.latest_before(0).as_table()


def stream_items_to_table(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "items-to-table")
    stream = _messages(spark, folder)
    _drain(jobs.items_to_table(stream, run.out, run.checkpoint, DRAIN))
    return jobs.read_batches(spark, run.out, "items")


def stream_archive_lines(spark: SparkSession, folder: str, run: StreamRun | None = None) -> DataFrame:
    run = run or StreamRun.new(spark, "archive-lines")
    stream = stream_table(spark, folder, "archive_lines", "line_no BIGINT, line STRING")
    _drain(jobs.archive_lines(stream, run.out, run.checkpoint, DRAIN))
    return spark.read.parquet(run.out)
