"""Small exact cases for tokenizing, decoding, running TF-IDF and duplicate runs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from feedlens.functions import text
from feedlens.operators import records, tfidf, tokens

STOP = ["that", "with", "this", "from", "about", "doesn't"]


def _tokens(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t STRING")
    return [r.tokens for r in df.select(text.clean_tokens(F.col("t"), STOP).alias("tokens")).collect()]


def test_clean_tokens_cases(spark):
    cases = {
        "<p>Markets RALLY with oil</p> Markets 2018": ["markets", "rally", "markets", "2018"],
        "see https://example.com/story xhttpx": ["example", "story"],
        "doesn't snake_case covid-19": ["doesn", "snake", "case", "covid"],
        "économie Zürich café": ["conomie", "rich"],
        "one&nbsp;two&#8217;s": ["nbsp", "8217"],
        "alpha\\nbeta C:\\Temp": ["alpha", "beta"],
        "price < cost and gain > loss": ["price", "loss"],
        "  ": [],
        "İSTANBUL KELVIN": ["stanbul", "kelvin"],
    }
    assert _tokens(spark, list(cases)) == list(cases.values())


def test_raw_words_split_on_ascii_whitespace(spark):
    df = spark.createDataFrame([(" a  B ",), ("",), ("x\u00a0y",)], "t STRING")
    got = [r.w for r in df.select(text.raw_words(F.col("t")).alias("w")).collect()]
    assert got == [["", "a", "B", ""], [""], ["x\u00a0y"]]


def test_payload_decoding_cases(spark):
    # Made-up payloads: good objects, nulls, non-objects, malformed and bad UTF-8.
    values = [b'{"title":"Storm warning","description":"Heavy rain"}', b'{"title":"Storm","categories":["weather", 3, null]}',
              b'{"title":null}', b"{}", b"{oops", b"[1]", b'"text"', b"", None, b"\xff\xfe", b'{"a":1} trailing',
              b' {\n "title": "x"\n} ', b'{"title": 12}']
    df = spark.createDataFrame([(i, 0, dt.datetime(2026, 3, 2), bytearray(v) if v is not None else None)
                                for i, v in enumerate(values)], "offset BIGINT, partition INT, timestamp TIMESTAMP, value BINARY")
    items = {r.offset: (r.title, r.categories) for r in records.decode_items(df).collect()}
    assert items == {0: ("Storm warning", None), 1: ("Storm", ["weather", None, None]), 2: (None, None), 3: (None, None),
                     11: ("x", None), 12: (None, None)}
    rejected = {r.offset for r in records.message_rejects(df).collect()}
    assert rejected == {4, 5, 6, 7, 8, 9, 10}
    toks = {r.offset: r.tokens for r in tokens.item_tokens_from_list(records.decode_items(df), STOP).collect()}
    assert toks[0] == ["heavy", "rain", "storm", "warning"] and toks[1] == ["storm"] and toks[2] == []


def test_encode_items_round_trip(spark):
    df = spark.createDataFrame([(0, 1, dt.datetime(2026, 3, 2), bytearray(b'{"title":"T","link":"x","categories":["a",null]}'))],
                               "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY")
    items = records.decode_items(df)
    encoded = records.encode_items(items).withColumn("value", F.col("value").cast("binary"))
    back = records.decode_items(encoded.withColumn("timestamp", F.lit(dt.datetime(2026, 3, 2))))
    assert back.drop("timestamp").collect() == items.drop("timestamp").collect()
    assert "link" not in encoded.first().value.decode()


def test_running_tfidf_worked_example(spark):
    rows = [(1, ["market", "market", "rally"]), (2, ["market", "crash"]), (3, []),
            (4, ["rally", "crash", "crash", "crash", "storm"])]
    df = spark.createDataFrame([(0, s, dt.datetime(2026, 3, 2, 0, 0, s), t) for s, t in rows],
                               "partition INT, offset BIGINT, timestamp TIMESTAMP, tokens ARRAY<STRING>")
    scores = {(r.seq, r.term): round(r.tfidf, 6) for r in tfidf.running_tfidf(df).collect()}
    assert scores == {(1, "market"): 0.0, (1, "rally"): 0.0, (2, "market"): 0.0, (2, "crash"): 0.150515,
                      (4, "rally"): 0.060206, (4, "crash"): 0.180618, (4, "storm"): 0.120412}
    registry = tfidf.build_registry(df)
    assert registry.n_docs == 4
    assert {r.term: r.df for r in registry.terms.collect()} == {"market": 2, "rally": 2, "crash": 2, "storm": 1}
    # Appending item by item from a stored registry gives the same rows.
    base = tfidf.empty_registry(spark)
    appended = {}
    for s, _ in rows:
        part = df.where(F.col("offset") == s)
        out, added = tfidf.extend_scores(part, base)
        base = tfidf.merge_registries(base, added)
        appended.update({(r.seq, r.term): round(r.tfidf, 6) for r in out.collect()})
    assert appended == scores


def test_merge_registries_is_associative_with_empty_identity(spark):
    def reg(items):
        df = spark.createDataFrame([(0, i, t) for i, t in enumerate(items)], "partition INT, offset BIGINT, tokens ARRAY<STRING>")
        return tfidf.build_registry(df)

    a, b, c = reg([["x", "y"], []]), reg([["y"]]), reg([["z", "x"]])
    left = tfidf.merge_registries(tfidf.merge_registries(a, b), c)
    right = tfidf.merge_registries(a, tfidf.merge_registries(b, c))
    with_empty = tfidf.merge_registries(tfidf.empty_registry(spark), left)
    as_dict = lambda r: (r.n_docs, sorted((x.term, x.df) for x in r.terms.collect()))
    assert as_dict(left) == as_dict(right) == as_dict(with_empty) == (4, [("x", 2), ("y", 2), ("z", 1)])


def test_duplicate_runs_example(spark):
    df = spark.createDataFrame([(0, 0, "a a b c c c a d d".split())], "partition INT, offset BIGINT, tokens ARRAY<STRING>")
    got = [(r.term, r.start_pos, r.run_length) for r in tokens.duplicate_runs_in_lists(df).collect()]
    assert got == [("a", 0, 2), ("c", 3, 3)]
    words = tokens.explode_tokens(df)
    by_window = sorted((r.term, r.start_pos, r.run_length) for r in tokens.duplicate_runs(words, ["partition", "offset"]).collect())
    assert by_window == [("a", 0, 2), ("c", 3, 3)]
    final = sorted((r.term, r.start_pos, r.run_length)
                   for r in tokens.duplicate_runs_in_lists(df, final_runs=True).collect())
    assert final == [("a", 0, 2), ("c", 3, 3), ("d", 7, 2)]


def test_term_frequency_sums_to_one(spark, sf001):
    from feedlens.plans import topic_jobs

    sums = topic_jobs.term_frequency(spark, sf001).groupBy("partition", "offset").agg(F.sum("tf").alias("s"))
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums.collect())


def test_routes_cover_every_item_once(spark, sf001):
    from feedlens.plans import topic_jobs

    merged = topic_jobs.merge_routes(spark, sf001)
    assert merged.count() == merged.select("partition", "offset").distinct().count() == topic_jobs.topic_items(spark, sf001).count()


def test_duplicate_runs_on_topic_match_python(spark, sf001):
    from feedlens.plans import topic_jobs

    got = {(r.partition, r.offset, r.term, r.start_pos, r.run_length) for r in topic_jobs.duplicate_runs(spark, sf001).collect()}
    expected = set()
    for r in topic_jobs.topic_tokens(spark, sf001).collect():
        t = r.tokens
        i = 0
        while i < len(t):
            j = i
            while j + 1 < len(t) and t[j + 1] == t[i]:
                j += 1
            if j > i and j + 1 < len(t):
                expected.add((r.partition, r.offset, t[i], i, j - i + 1))
            i = j + 1
    assert got == expected


def test_both_replay_plans_keep_one_row_per_record(spark, data_dir):
    import os

    from feedlens.sources.tables import read_table

    for folder in (os.path.join(data_dir, "sf0.01"), os.path.join(data_dir, "odd")):
        messages = read_table(spark, folder, "messages")
        many = messages.repartition(4 * spark.sparkContext.defaultParallelism)
        assert many.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        expected = sorted((tuple(r) for r in messages.dropDuplicates(["partition", "offset"]).collect()), key=repr)
        assert sorted((tuple(r) for r in records.records(many).collect()), key=repr) == expected
        assert sorted((tuple(r) for r in records.records(messages.coalesce(1)).collect()), key=repr) == expected
