"""Estimates within their bounds, and physical plans that scale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import model
from feedlens.operators import records, tfidf
from feedlens.plans import topic_jobs
from feedlens.sources.tables import shuffle_tasks


def _within(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_titles(spark, sf001):
    est = {r.hour_start: r.distinct_titles for r in topic_jobs.approx_distinct_titles(spark, sf001).collect()}
    exact = {}
    for row in model.first_copies(sf001):
        obj = model.decode(row["value"])
        title = model.string_member(obj, "title") if obj is not None else None
        if title is not None:
            hour = model.utc(row["timestamp"]).replace(minute=0, second=0, microsecond=0)
            exact.setdefault(hour, set()).add(title)
    _within(est, {h: len(t) for h, t in exact.items()})


def test_approx_distinct_words_per_window(spark, sf001):
    est = {r.window_start: r.distinct_words for r in topic_jobs.approx_distinct_words_per_window(spark, sf001).collect()}
    exact = {}
    for row in model.first_copies(sf001):
        obj = model.decode(row["value"])
        desc = model.string_member(obj, "description") if obj is not None else None
        if desc is not None:
            exact.setdefault(model.window_start(row["timestamp"]), set()).update(model.raw_words(desc))
    _within(est, {w: len(s) for w, s in exact.items()})


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_plans_stay_in_the_jvm_and_prune_columns(spark, sf001):
    tokens, titles = topic_jobs.topic_tokens(spark, sf001), topic_jobs.windowed_title_counts(spark, sf001)
    for plan in map(_plan, (tokens, titles, topic_jobs.term_frequency(spark, sf001))):
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert plan.count("from_json(") == 1  # each payload is parsed once
        assert "value:binary" in plan and "key:binary" not in plan and "timestampType" not in plan


def test_cutoff_filter_reaches_the_scan(spark, sf001):
    titles = topic_jobs.topic_records(spark, sf001).where(F.col("timestamp") >= F.lit(dt.datetime(2026, 3, 8)))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in _plan(titles)


def test_numbering_spreads_items_over_blocks(spark, sf001):
    numbered = tfidf.sequence_items(topic_jobs.topic_tokens(spark, sf001))
    sizes = [r["count"] for r in numbered.groupBy("seq_block").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 0.25 * sum(sizes)


def test_scoring_never_broadcasts_the_items(spark):
    items = spark.range(400).selectExpr("0 AS partition", "id AS offset", "array('rain', concat('w', id % 7)) AS tokens")
    scored = tfidf.score_against_registry(items, tfidf.build_registry(items.where("offset < 350")))
    assert len(scored.collect()) == 800
    assert "Broadcast" not in _plan(scored)


def test_word_counts_use_more_tasks_for_a_larger_topic(spark, tmp_path):
    tasks = []
    for files in (1, 8):
        rows = spark.range(0, 60 * files, 1, files).selectExpr(
            "CAST(0 AS INT) AS partition", "id AS offset", "timestamp_seconds(1772800000 + id) AS timestamp",
            """CAST('{"description": "rain and rain"}' AS BINARY) AS value""")
        rows.union(rows.where("offset = 7")).coalesce(files).write.parquet(f"{tmp_path}/{files}/messages.parquet")
        counts = topic_jobs.windowed_word_counts(spark, f"{tmp_path}/{files}")
        tasks.append(counts.rdd.getNumPartitions())
        totals = dict(counts.groupBy("word").agg(F.sum("count")).collect())
        assert totals == {"rain": 120 * files, "and": 60 * files}
    assert tasks[1] >= 2 * tasks[0] >= 32


def test_records_use_more_tasks_for_a_larger_topic(spark):
    rows = spark.range(0, 90, 1, 40).selectExpr("id % 2 AS partition", "id % 80 AS offset", "timestamp_seconds(id % 80) AS timestamp")
    kept = records.records(rows)
    assert kept.count() == 80 and kept.rdd.getNumPartitions() == 160


def test_records_of_large_splits_are_not_sorted_before_the_shuffle(spark):
    """However few splits a table has, its tasks follow its rows."""
    assert shuffle_tasks(spark.range(0, 1_000_000, 1, 1)) == 8
    for splits in (1, spark.sparkContext.defaultParallelism - 1):
        rows = spark.range(0, 80, 1, splits).selectExpr("0 as partition", "id as offset", "timestamp_seconds(id) as timestamp", "binary(string(id)) as value")
        plan = _plan(records.records(rows.union(rows).coalesce(splits)))
        assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange"):]


def test_feed_and_headline_jobs_reuse_stored_rows(spark, sf001):
    from feedlens.plans import feed_jobs

    # The parse runs once, into a checkpoint; the extraction plans only read its rows.
    for job in (feed_jobs.feed_items, feed_jobs.feed_rejects, feed_jobs.feed_item_topics):
        plan = _plan(job(spark, sf001))
        assert "MapInPandas" not in plan
        assert "ExistingRDD" in plan
    # Fitting and scoring read the stored distinct headlines, not the topic scan.
    plan = _plan(topic_jobs.hashed_tfidf(spark, sf001))
    assert "messages.parquet" not in plan
