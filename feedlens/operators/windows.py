"""Event-time counts: 5-second tumbling windows and UTC hours.

Windows are epoch-aligned and half-open [start, end). Most of these are plain
``groupBy`` aggregations with map-side partial aggregation, so a hot headline or word is
combined inside each task before the shuffle. Words per window hardly repeat in a task, so
there the texts can be shuffled by window instead.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import raw_words
from feedlens.session import state_root

WINDOW = "5 seconds"


def _by_window(rows: DataFrame, size: str, parts: int | None, *columns: str) -> DataFrame:
    """``window_start, window_end`` and the columns, with each window in one of ``parts`` partitions.

    Texts are much smaller than their words with a window each, so they are what is shuffled;
    the words are then counted where they are. Without ``parts`` rows stay where they are.
    """
    w = F.window("timestamp", size)
    placed = rows.select(w.start.alias("window_start"), w.end.alias("window_end"), *columns)
    return placed.repartition(parts, "window_start") if parts else placed


def windowed_word_counts(descriptions: DataFrame, size: str = WINDOW, parts: int | None = None) -> DataFrame:
    """Raw description words per window: ``window_start, window_end, word, count``.

    ``parts`` partitions share the windows of a large topic, which bounds the words that one task holds.
    """
    texts = _by_window(descriptions.where(F.col("description").isNotNull()), size, parts, "description")
    words = texts.select("window_start", "window_end", F.explode(raw_words(F.col("description"))).alias("word"))
    return words.groupBy("window_start", "window_end", "word").count()


def windowed_title_counts(titles: DataFrame, size: str = WINDOW) -> DataFrame:
    """Identical titles per window, null titles as one group."""
    return (
        titles.groupBy(F.window("timestamp", size).alias("w"), "title")
        .count()
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "title", "count")
    )


def headline_trends(hourly: DataFrame) -> DataFrame:
    """Hourly title counts beside those of the hour before: is a headline rising or fading?"""
    by_hour = Window.partitionBy("title").orderBy("window_start")
    follows = F.lag("window_end").over(by_hour) == F.col("window_start")
    previous = F.when(follows, F.lag("count").over(by_hour)).otherwise(0)
    return (
        hourly.where("title IS NOT NULL")
        .select(F.col("window_start").alias("hour_start"), "title", "count", previous.alias("previous"))
        .withColumn("change", F.col("count") - F.col("previous"))
    )


def distinct_titles(titles: DataFrame) -> DataFrame:
    """Every distinct non-null title once, compared exactly."""
    return titles.where(F.col("title").isNotNull()).select("title").distinct()


def top_words_per_window(tokens: DataFrame, k: int = 10, size: str = WINDOW, parts: int | None = None) -> DataFrame:
    """The ``k`` most frequent tokens of each window; ties by token (code-point order).

    ``parts`` is as for ``windowed_word_counts``.
    """
    counts = (
        _by_window(tokens, size, parts, "tokens").select("window_start", F.explode("tokens").alias("token"))
        .groupBy("window_start", "token")
        .count()
    )
    rank = Window.partitionBy("window_start").orderBy(F.col("count").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(rank).cast("int"))
        .where(F.col("rank") <= k)
        .select("window_start", "token", "count", "rank")
    )


def keyword_window_counts(tokens: DataFrame, keyword: str, size: str = WINDOW) -> DataFrame:
    """Per window: items whose tokens contain the keyword, and its total occurrences."""
    hits = tokens.where(F.array_contains("tokens", F.lit(keyword))).select(
        "timestamp", F.size(F.filter("tokens", lambda t: t == F.lit(keyword))).alias("_n")
    )
    return (
        hits.groupBy(F.window("timestamp", size).alias("w"))
        .agg(F.count(F.lit(1)).alias("items"), F.sum("_n").cast("bigint").alias("occurrences"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "items", "occurrences")
    )


def hour_of(ts: str = "timestamp"):
    return F.date_trunc("hour", F.col(ts))


def hourly_term_presence(tokens: DataFrame) -> DataFrame:
    """Per UTC hour and term: items containing it and their share of the hour's items."""
    hourly = tokens.select(hour_of().alias("hour_start"), "tokens")
    per_hour = hourly.groupBy("hour_start").agg(F.count(F.lit(1)).alias("_hour_items"))
    presence = (
        hourly.select("hour_start", F.explode(F.array_distinct("tokens")).alias("term"))
        .groupBy("hour_start", "term")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return presence.join(per_hour, "hour_start").select(
        "hour_start", "term", "items", (F.col("items") / F.col("_hour_items")).alias("share")
    )


def trending_terms(tokens: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """The ``k`` terms of each UTC hour whose share of items rose most against the ``hours`` before.

    ``z`` is the two-proportion statistic of the hour's share and the earlier one. One
    aggregation counts items and terms together (a null term stands for all items), so what
    follows handles one small row per hour and term. Hours without earlier items have no row.
    """
    state_root(tokens.sparkSession)
    any_term = F.array(F.lit(None).cast("string"))
    counts = (
        tokens.select(hour_of().alias("hour_start"), F.explode(F.concat(F.array_distinct("tokens"), any_term)).alias("term"))
        .groupBy("hour_start", "term").agg(F.count(F.lit(1)).alias("items"))
    )
    earlier = Window.partitionBy("term").orderBy(F.unix_seconds("hour_start")).rangeBetween(-3600 * hours, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("items").over(earlier), F.lit(0))).checkpoint()
    totals = counts.where("term is null and before > 0").select("hour_start", F.col("items").alias("_n"), F.col("before").alias("_m"))
    a, b, n, m = (F.col(c) for c in ("items", "before", "_n", "_m"))
    exact = [c.cast("decimal(19,0)") for c in (a, b, n, m)]
    p = (a + b) / (n + m)
    z = (a / n - b / m) / F.sqrt(p * (1 - p) * (1 / n + 1 / m))
    rank = Window.partitionBy("hour_start").orderBy(F.col("z").desc(), "term")
    return (
        counts.where("term is not null").join(totals, "hour_start").where(exact[0] * exact[3] > exact[1] * exact[2])
        .select("hour_start", "term", "items", "before", z.alias("z"))
        .withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= k)
        .select("hour_start", "rank", "term", "items", "before", "z")
    )


def vocabulary_growth(tokens: DataFrame) -> DataFrame:
    """Per UTC hour from the first item's to the last's: items, new terms, vocabulary.

    A term is new in the hour of the earliest item containing it. The hour calendar has
    one row per hour of the time span, so its running sum is cheap.
    """
    hourly = tokens.select(hour_of().alias("hour_start"), "timestamp", "tokens")
    items = hourly.groupBy("hour_start").agg(F.count(F.lit(1)).alias("items"))
    first_seen = (
        hourly.select("timestamp", F.explode(F.array_distinct("tokens")).alias("term"))
        .groupBy("term")
        .agg(F.min("timestamp").alias("_first"))
        .groupBy(F.date_trunc("hour", "_first").alias("hour_start"))
        .agg(F.count(F.lit(1)).alias("new_terms"))
    )
    calendar = items.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(items, "hour_start", "left")
        .join(first_seen, "hour_start", "left")
        .select(
            "hour_start",
            F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
            F.coalesce("new_terms", F.lit(0)).cast("bigint").alias("new_terms"),
        )
        .withColumn("vocabulary", F.sum("new_terms").over(running).cast("bigint"))
    )


def approx_distinct_titles(titles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per UTC hour (HyperLogLog++, relative error ``rsd``)."""
    return (
        titles.where(F.col("title").isNotNull())
        .groupBy(hour_of().alias("hour_start"))
        .agg(F.approx_count_distinct("title", rsd).cast("bigint").alias("distinct_titles"))
    )


def approx_distinct_words_per_window(descriptions: DataFrame, rsd: float = 0.01, size: str = WINDOW) -> DataFrame:
    """Estimated distinct raw description words per window (HyperLogLog++)."""
    words = descriptions.where(F.col("description").isNotNull()).select(
        "timestamp", F.explode(raw_words(F.col("description"))).alias("word")
    )
    return words.groupBy(F.window("timestamp", size).start.alias("window_start")).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words")
    )


def frequent_tokens(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """Tokens making up at least ``support`` of all token occurrences, with counts.

    Counts are exact (a partial-aggregated ``groupBy``), which meets any error bound an
    estimate would be held to; only the total occurrence count comes back to the driver.
    """
    occurrences = tokens.select(F.explode("tokens").alias("token"))
    total = tokens.agg(F.sum(F.size("tokens"))).first()[0] or 0
    counts = occurrences.groupBy("token").agg(F.count(F.lit(1)).alias("count"))
    share = Fraction(str(support))
    # count >= support * total, in exact integer arithmetic.
    return counts.where(F.col("count") * F.lit(share.denominator) >= F.lit(share.numerator * int(total)))
