"""Item dates, shared headlines, and stores that later runs continue."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

import oracle
from feedlens.operators import insights
from feedlens.plans import feed_jobs, topic_jobs
from feedlens.plans import topic_sql as sql
from feedlens.sources.tables import read_table


def test_published_at_reads_two_forms(spark):
    cases = {
        " Mon, 2 Mar 2026 10:00:00 +0130\n": dt.datetime(2026, 3, 2, 8, 30),
        "02 MAR 2026 10:00:00 gmt": dt.datetime(2026, 3, 2, 10),
        "2026-03-02T10:00:00z": dt.datetime(2026, 3, 2, 10),
        "2026-03-02t10:00:00-05:00": dt.datetime(2026, 3, 2, 15),
        "30 Feb 2026 10:00:00 GMT": None, "2026-03-02T25:00:00Z": None, "2026-03-02 10:00:00": None,
        "2/3/2026": None, "": None, "yesterday": None, None: None,
    }
    df = spark.createDataFrame([(d,) for d in cases], "date STRING")
    text = F.date_format(insights.published_at(F.col("date")), "yyyy-MM-dd HH:mm:ss")
    got = {r.date: r.at for r in df.select("date", text.alias("at")).collect()}
    assert got == {d: at and str(at) for d, at in cases.items()}


def test_headline_spread_ranks_publishers(spark):
    # Made-up sightings: two publishers tie for first, one follows; "solo" has one publisher.
    at = "TIMESTAMP '2026-03-02 10:00:00'"
    rows = spark.sql(f"""SELECT * FROM VALUES ('storm', 1, {at}), ('storm', 2, {at}), ('storm', 3, {at} + INTERVAL 90 SECONDS),
        ('storm', 1, {at} + INTERVAL 1 HOUR), ('storm', 9, {at}), ('solo', 1, {at}), (NULL, 1, {at}), (NULL, 2, {at})
        AS t(title, entry_no, fetched_at)""")
    catalog = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (9, None)], "entry_no INT, publisher STRING")
    got = {(r.title, r.publisher): (r.position, r.lag_seconds) for r in insights.headline_spread(rows, catalog).collect()}
    assert got == {("storm", "a"): (1, 0.0), ("storm", "b"): (1, 0.0), ("storm", "c"): (3, 90.0)}


def test_reopened_item_store_equals_one_upsert(spark, sf0001):
    fetches, root = read_table(spark, sf0001, "fetches"), tempfile.mkdtemp(prefix="store-")
    for part in (fetches.where("fetch_id % 2 = 0"), fetches, fetches):
        stored = feed_jobs.ItemStore(spark, root).upsert(part)
    assert oracle.normalize(stored.collect()) == oracle.normalize(feed_jobs.merge_feed_items(spark, sf0001).collect())


def test_reopened_score_table_equals_full_scores(spark, sf0001):
    from feedlens.operators.tfidf import ScoreTable

    root = tempfile.mkdtemp(prefix="scores-")
    topic_jobs.append_running_tfidf(spark, sf0001, root=root)
    columns = ["seq", "partition", "offset", "term", "tfidf"]
    full = sql.full_sql(f'SELECT seq, "partition", "offset", term, tfidf FROM ({sql.RUNNING_TFIDF})')
    assert topic_jobs.append_running_tfidf(spark, sf0001, root=root).count() == 0  # nothing is new
    oracle.assert_same(ScoreTable(spark, root).read().select(*columns), sf0001, full)
