"""Batch jobs over the item topic (``messages``) and the stop-word list.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs whose output is a table of record
(tokens, scores, routes) write it under a fresh run folder in the shared state folder
and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions.text import item_text, normalize_text, strip_tags
from feedlens.operators import clusters, features, insights, records, tfidf, tokens, windows
from feedlens.sources.stopwords import load_stopwords
from feedlens.sources.tables import read_table, shuffle_tasks
from feedlens.session import run_folder

# Keyword used by the routing jobs: the token of the topic's most common headline.
DEFAULT_KEYWORD = "markets"
# Cut-off between the stored history and newly arrived items.
DEFAULT_CUTOFF = dt.datetime(2026, 3, 8, 0, 0, 0, tzinfo=dt.timezone.utc)


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.records(read_table(spark, folder, "messages"))


def topic_items(spark: SparkSession, folder: str) -> DataFrame:
    return records.decode_items(topic_records(spark, folder))


def topic_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, timestamp, tokens`` for every item of the topic."""
    return tokens.item_tokens(topic_items(spark, folder), read_table(spark, folder, "stopwords"))


def written(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet under a new run folder and return the stored table."""
    path = run_folder(df.sparkSession, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- records and payloads -------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    recs = topic_records(spark, folder)
    written(records.quarantine(recs), "message-quarantine")
    return records.decode_items(recs)


def message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.message_rejects(topic_records(spark, folder))


def message_fields(spark: SparkSession, folder: str) -> DataFrame:
    return records.message_fields(topic_records(spark, folder))


def encode_items(spark: SparkSession, folder: str) -> DataFrame:
    return records.encode_items(topic_items(spark, folder))


def message_totals(spark: SparkSession, folder: str) -> DataFrame:
    return records.message_totals(read_table(spark, folder, "messages"))


def resent_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return records.resent_payloads(topic_records(spark, folder))


def load_stopwords_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_stopwords(read_table(spark, folder, "stopwords"))


def item_sequence(spark: SparkSession, folder: str) -> DataFrame:
    items = topic_items(spark, folder).select("partition", "offset", "timestamp")
    return tfidf.sequence_items(items).select("partition", "offset", "timestamp", "seq")


def preview_items(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` items in arrival order: a top-n by (timestamp, partition, offset)."""
    items = topic_items(spark, folder)
    first = items.orderBy("timestamp", "partition", "offset").limit(n)
    # At most n rows remain, so numbering them in one partition is fine.
    order = Window.orderBy("timestamp", "partition", "offset")
    return first.select(
        F.row_number().over(order).cast("bigint").alias("seq"), "partition", "offset", "title", "description",
    )


# --- text ------------------------------------------------------------------------------

def item_text_job(spark: SparkSession, folder: str) -> DataFrame:
    items = topic_items(spark, folder)
    return items.select("partition", "offset", item_text(F.col("description"), F.col("title")).alias("text"))


def strip_tags_job(spark: SparkSession, folder: str) -> DataFrame:
    items = topic_items(spark, folder)
    return items.select("partition", "offset", strip_tags(item_text(F.col("description"), F.col("title"))).alias("text"))


def normalize_text_job(spark: SparkSession, folder: str) -> DataFrame:
    items = topic_items(spark, folder)
    return items.select("partition", "offset", normalize_text(item_text(F.col("description"), F.col("title"))).alias("text"))


def clean_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return written(topic_tokens(spark, folder), "tokens")


def raw_words(spark: SparkSession, folder: str) -> DataFrame:
    from feedlens.functions.text import raw_words as split_words

    desc = records.item_descriptions(topic_records(spark, folder)).where(F.col("description").isNotNull())
    return desc.select(
        "partition", "offset", F.posexplode(split_words(F.col("description"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def title_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return features.title_tokens(distinct_titles(spark, folder))


# --- keyword routing -------------------------------------------------------------------

def route_by_keyword(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    routed = tokens.route_by_keyword(topic_tokens(spark, folder), keyword)
    stored = written(routed.select("partition", "offset", "tokens", "matched"), "routes", partition_by=["matched"])
    return stored.select("partition", "offset", F.col("matched").cast("boolean").alias("matched"))


def filter_by_keyword(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return tokens.filter_by_keyword(topic_tokens(spark, folder), keyword).select(
        "partition", "offset", "timestamp", "tokens"
    )


def merge_routes(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    route_a, route_b = tokens.keyword_routes(topic_tokens(spark, folder).select("partition", "offset", "tokens"), keyword)
    return tokens.merge_routes(route_a.withColumn("route", F.lit("A")), route_b.withColumn("route", F.lit("B")))


def duplicate_runs(spark: SparkSession, folder: str) -> DataFrame:
    return tokens.duplicate_runs_in_lists(topic_tokens(spark, folder))


# --- TF-IDF ----------------------------------------------------------------------------

def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf.term_frequency(topic_tokens(spark, folder))


def term_presence(spark: SparkSession, folder: str) -> DataFrame:
    return tfidf.term_presence(topic_tokens(spark, folder))


def running_doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    scored = tfidf.running_scores(tfidf.sequence_items(topic_tokens(spark, folder)))
    return scored.select("seq", "partition", "offset", "term", "df")


def running_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return written(tfidf.running_tfidf(topic_tokens(spark, folder)), "running-tfidf")


def align_with_registry(spark: SparkSession, folder: str) -> DataFrame:
    scored = tfidf.running_scores(tfidf.sequence_items(topic_tokens(spark, folder)))
    return scored.select("seq", "partition", "offset", "term", "tf", "df", F.col("seq").alias("n_docs"))


def top_terms_per_item(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    scored = tfidf.running_scores(tfidf.sequence_items(topic_tokens(spark, folder)))
    return tfidf.top_terms(scored, k)


def corpus_registry(spark: SparkSession, folder: str) -> DataFrame:
    registry = tfidf.build_registry(topic_tokens(spark, folder))
    store = tfidf.RegistryStore(spark, run_folder(spark, "registry"))
    return store.write(registry, 0).as_table()


def merge_registries(spark: SparkSession, folder: str) -> DataFrame:
    toks = topic_tokens(spark, folder)
    part_a = tfidf.build_registry(toks.where(F.col("partition") <= 2))
    part_b = tfidf.build_registry(toks.where(F.col("partition") > 2))
    return tfidf.merge_registries(part_a, part_b).as_table()


def score_against_registry(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    toks = topic_tokens(spark, folder)
    before = toks.where(F.col("timestamp") < F.lit(cutoff))
    after = toks.where(F.col("timestamp") >= F.lit(cutoff))
    return tfidf.score_against_registry(after, tfidf.build_registry(before))


def append_running_tfidf(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                         root: str | None = None) -> DataFrame:
    """Add the items at or after ``cutoff`` to the score table stored under ``root``.

    A table that holds nothing yet first takes the items before the cut-off. The new items
    are scored from the stored item count and registry; stored rows are not read again.
    """
    toks = topic_tokens(spark, folder)
    root = root or run_folder(spark, "running-tfidf")
    if not tfidf.ScoreTable(spark, root).version():
        tfidf.ScoreTable(spark, root).append(toks.where(F.col("timestamp") < F.lit(cutoff)))
    return tfidf.ScoreTable(spark, root).append(toks.where(F.col("timestamp") >= F.lit(cutoff)))


# --- windows and hours -----------------------------------------------------------------

def _word_tasks(spark: SparkSession, folder: str) -> int:
    """Partitions for counting words by window; counts take many times the room of the stored texts."""
    return shuffle_tasks(read_table(spark, folder, "messages"), per_split=16, rows=20_000)


def windowed_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    descriptions = records.item_descriptions(topic_records(spark, folder))
    return windows.windowed_word_counts(descriptions, parts=_word_tasks(spark, folder))


def windowed_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windows.windowed_title_counts(records.item_titles(topic_records(spark, folder)))


def distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return windows.distinct_titles(records.item_titles(topic_records(spark, folder)))


def top_words_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return windows.top_words_per_window(topic_tokens(spark, folder), k, parts=_word_tasks(spark, folder))


def keyword_window_counts(spark: SparkSession, folder: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    return windows.keyword_window_counts(topic_tokens(spark, folder), keyword)


def hourly_term_presence(spark: SparkSession, folder: str) -> DataFrame:
    return windows.hourly_term_presence(topic_tokens(spark, folder))


def trending_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The ten terms that break out in each hour, against the day before it."""
    return windows.trending_terms(topic_tokens(spark, folder))


def vocabulary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return windows.vocabulary_growth(topic_tokens(spark, folder))


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    return windows.approx_distinct_titles(records.item_titles(topic_records(spark, folder)))


def approx_distinct_words_per_window(spark: SparkSession, folder: str) -> DataFrame:
    return windows.approx_distinct_words_per_window(records.item_descriptions(topic_records(spark, folder)))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return windows.frequent_tokens(topic_tokens(spark, folder), 0.001)


# --- hashed headline features ----------------------------------------------------------

def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    return features.hashed_tf(distinct_titles(spark, folder))


def fit_idf(spark: SparkSession, folder: str) -> DataFrame:
    _, model = features.fit_on_titles(features.stored_titles(distinct_titles(spark, folder)))
    return model.buckets


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    tf, model = features.fit_on_titles(features.stored_titles(distinct_titles(spark, folder)))
    return model.transform(tf)


def title_vectors(spark: SparkSession, folder: str) -> DataFrame:
    titles = features.stored_titles(distinct_titles(spark, folder))
    tf, model = features.fit_on_titles(titles)
    return features.title_vectors(titles, tf, model)


def score_titles_with_idf(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Fit bucket IDF on titles before ``cutoff``, store it, and apply it to later titles."""
    titles = records.item_titles(topic_records(spark, folder))
    before = windows.distinct_titles(titles.where(F.col("timestamp") < F.lit(cutoff)))
    after = windows.distinct_titles(titles.where(F.col("timestamp") >= F.lit(cutoff)))
    _, model = features.fit_on_titles(features.stored_titles(before))
    path = run_folder(spark, "idf-model")
    model.save(path)
    stored = features.IdfModel.load(spark, path)
    return stored.transform(features.hashed_tf(after))


def cluster_headlines(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Group the distinct headlines into ``k`` themes; the fitted clusters are stored for later headlines."""
    titles = features.stored_titles(distinct_titles(spark, folder))
    path = run_folder(spark, "headline-clusters")
    clusters.fit_clusters(titles, k).save(path)
    return clusters.HeadlineClusters.load(spark, path).place(titles)


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    from feedlens.operators.lateness import first_arrivals, late_records as late
    from feedlens.sources.tables import with_row_order

    return late(first_arrivals(with_row_order(read_table(spark, folder, "messages"))))


# --- questions about items and producers --------------------------------------------------

def category_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 terms most typical of each category."""
    items = topic_items(spark, folder)
    return insights.category_terms(tokens.item_tokens(
        items, read_table(spark, folder, "stopwords"), keep=("partition", "offset", "categories")))


def search_items(spark: SparkSession, folder: str, words: tuple[str, ...] = ("storm", "flood"), k: int = 20) -> DataFrame:
    """The ``k`` items that match the search words best."""
    items = topic_items(spark, folder)
    return insights.search_items(tokens.item_tokens(
        items, read_table(spark, folder, "stopwords"), keep=("partition", "offset", "title")), list(words), k)


def item_ages(spark: SparkSession, folder: str) -> DataFrame:
    """How old each item was when it was sent."""
    return insights.item_ages(topic_items(spark, folder))


def producer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Late, malformed and unescaped records per producer."""
    return insights.producer_quality(topic_records(spark, folder), read_table(spark, folder, "deliveries"))
