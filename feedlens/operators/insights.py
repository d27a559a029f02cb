"""Questions that editors and operators ask of the topic, the fetch log and the poll log.

All results are hash aggregates over narrow rows, combined inside each task first, so a
category, publisher, producer or URL with a large share of the rows stays spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.payload import with_json
from feedlens.session import state_root

MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"
_MAIL_DATE = (r"(?i)^\s*(?:(?:mon|tue|wed|thu|fri|sat|sun), )?(\d{1,2}) (" + "|".join(MONTHS[i:i + 3] for i in range(0, 36, 3))
              + r") (\d{4}) (\d\d:\d\d:\d\d) (gmt|utc|[+-]\d{4})\s*$")
_ISO_DATE = r"(?i)^\s*(\d{4}-\d\d-\d\d)t(\d\d:\d\d:\d\d)(z|[+-]\d\d:\d\d)\s*$"


def category_terms(tokens: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` terms that each category's items hold most beyond chance, by chi-squared.

    ``tokens`` has ``tokens`` and ``categories`` per item. One aggregation counts pairs, terms,
    categories and items together: a null term or category stands for "any".
    """
    state_root(tokens.sparkSession)
    none = F.array(F.lit(None).cast("string"))
    named = F.array_distinct(F.filter(F.coalesce("categories", F.array().cast("array<string>")), lambda c: c != ""))
    counts = (
        tokens.select(F.explode(F.concat(named, none)).alias("category"), F.array_distinct("tokens").alias("terms"))
        .select("category", F.explode(F.concat("terms", none)).alias("term"))
        .groupBy("category", "term").agg(F.count(F.lit(1)).alias("items")).checkpoint()
    )
    term, category = F.col("term"), F.col("category")
    per_term = counts.where(category.isNull() & term.isNotNull()).select("term", F.col("items").alias("_r"))
    per_category = counts.where(category.isNotNull() & term.isNull()).select("category", F.col("items").alias("_s"))
    everything = counts.where(category.isNull() & term.isNull()).select(F.col("items").alias("_n")).first()
    n, a, r, s = F.lit(everything["_n"] if everything else 0), F.col("items"), F.col("_r"), F.col("_s")
    exact = [c.cast("decimal(19,0)") for c in (a, n, r, s)]
    beyond = exact[0] * exact[1] - exact[2] * exact[3]
    spread = r.cast("double") * s * (n - r) * (n - s)
    chi2 = n * F.pow(beyond.cast("double"), F.lit(2.0)) / F.nullif(spread, F.lit(0.0))
    rank = Window.partitionBy("category").orderBy(F.col("chi2").desc(), "term")
    return (
        counts.where(category.isNotNull() & term.isNotNull()).join(per_term, "term").join(per_category, "category")
        .where(beyond > 0).select("category", "term", "items", chi2.alias("chi2"))
        .withColumn("rank", F.row_number().over(rank).cast("int")).where(F.col("rank") <= k)
    )


def search_items(tokens: DataFrame, words: list[str], k: int = 20) -> DataFrame:
    """The ``k`` items that match ``words`` best by TF-IDF; only those are numbered."""
    holds = {w: F.array_contains("tokens", F.lit(w)) for w in dict.fromkeys(words)}
    seen = tokens.agg(F.count(F.lit(1)).alias("n"), *(F.count_if(c).alias(f"df{i}") for i, c in enumerate(holds.values()))).first()
    score, found = F.lit(0.0), F.lit(False)
    for i, (word, held) in enumerate(holds.items()):
        if seen[f"df{i}"]:
            times = F.size("tokens") - F.size(F.array_remove("tokens", word))
            score = score + times / F.size("tokens") * F.log10(F.lit(seen["n"] / seen[f"df{i}"]))
            found = found | held
    best = [F.col("score").desc(), F.col("partition"), F.col("offset")]
    top = tokens.where(found).select("partition", "offset", "title", score.alias("score")).orderBy(*best).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*best)).cast("int").alias("rank"), "partition", "offset", "title", "score")


def published_at(date: Column) -> Column:
    """The time that a feed date names (mail or ISO form, with a zone), else null."""
    day, month, year, time, zone = (F.regexp_extract(date, _MAIL_DATE, i) for i in range(1, 6))
    number = ((F.instr(F.lit(MONTHS), F.lower(month)) + 2) / 3).cast("int").cast("string")
    offset = F.when(F.length(zone) == 5, F.concat(F.substring(zone, 1, 3), F.lit(":"), F.substring(zone, 4, 2))).otherwise("Z")
    mail = F.concat(year, F.lit("-"), F.lpad(number, 2, "0"), F.lit("-"), F.lpad(day, 2, "0"), F.lit("T"), time, offset)
    iso = F.concat(F.regexp_extract(date, _ISO_DATE, 1), F.lit("T"), F.regexp_extract(date, _ISO_DATE, 2),
                   F.upper(F.regexp_extract(date, _ISO_DATE, 3)))
    return F.when(date.rlike(_MAIL_DATE), mail.try_cast("timestamp")).when(date.rlike(_ISO_DATE), iso.try_cast("timestamp"))


def item_ages(items: DataFrame) -> DataFrame:
    """Each item's date as sent, as a timestamp, and its age in seconds when it was sent."""
    # Inside ``transform`` the date is taken from its payload once, not at each of its uses.
    published = F.get(F.transform(F.array("date"), published_at), 0)
    dated = items.select("partition", "offset", "timestamp", "date", published.alias("published_at"))
    age = (F.unix_micros("timestamp") - F.unix_micros("published_at")) / 1e6
    return dated.select("partition", "offset", "date", "published_at", age.alias("age_seconds"))


def delay_quantile(delays: DataFrame, percent: int = 99) -> DataFrame:
    """Per producer, the smallest ``delay`` (microseconds) that ``percent`` of its rows do not exceed.

    Exact: whole seconds are counted first, then only the second that holds the answer is
    looked into, so no task orders all delays of a large producer.
    """
    counts = delays.where("delay IS NOT NULL").groupBy("producer", "delay").agg(F.count(F.lit(1)).alias("c"))
    counts = counts.withColumn("second", F.floor(F.col("delay") / 1_000_000))
    ordered = Window.partitionBy("producer").orderBy("second")
    seconds = (
        counts.groupBy("producer", "second").agg(F.sum("c").alias("c"))
        .withColumn("upto", F.sum("c").over(ordered)).withColumn("total", F.sum("c").over(Window.partitionBy("producer")))
        .withColumn("target", F.ceil(F.col("total") * percent / 100))
        .where("upto >= target AND upto - c < target")
        .select(F.col("producer").alias("p"), F.col("second").alias("s"), (F.col("target") - F.col("upto") + F.col("c")).alias("rest"))
    )
    inside = counts.join(seconds, F.col("producer").eqNullSafe(F.col("p")) & (F.col("second") == F.col("s")))
    upto = F.sum("c").over(Window.partitionBy("producer").orderBy("delay"))
    return inside.withColumn("upto", upto).where("upto >= rest").groupBy("producer").agg(F.min("delay").alias("quantile"))


def producer_quality(recs: DataFrame, deliveries: DataFrame, late_us: int = 5_000_000) -> DataFrame:
    """Per producer: records, late ones, 99 % delay, rejects, raw and escaped payloads."""
    bytes_text = F.decode("value", "ISO-8859-1")
    judged = with_json(recs).select(
        "partition", "offset", "timestamp", F.col("_obj").isNull().alias("rejected"),
        F.coalesce(bytes_text.rlike("[\\x80-\\xFF]"), F.lit(False)).alias("raw"),
        F.coalesce(bytes_text.rlike(r"\\u[0-9a-fA-F]{4}"), F.lit(False)).alias("escaped"),
    )
    sent = deliveries.select("partition", "offset", "producer", "appended_at").dropDuplicates(["partition", "offset"])
    state_root(recs.sparkSession)
    joined = judged.join(sent, ["partition", "offset"], "left").select(
        "producer", (F.unix_micros("appended_at") - F.unix_micros("timestamp")).alias("delay"), "rejected", "raw", "escaped"
    ).checkpoint()
    totals = joined.groupBy("producer").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("delay") > late_us).alias("late_records"),
        *(F.count_if(F.col(c)).alias(f"{c}_records") for c in ("rejected", "raw", "escaped")))
    quantile = delay_quantile(joined).withColumnRenamed("producer", "p")
    return totals.join(quantile, F.col("producer").eqNullSafe(F.col("p")), "left").select(
        "producer", "records", "late_records", F.col("quantile").alias("p99_delay_us"),
        "rejected_records", "raw_records", "escaped_records")


def headline_spread(fetch_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Headlines of two or more publishers: who had them when, and how far behind the first."""
    publishers = catalog.where("publisher IS NOT NULL").select("entry_no", "publisher")
    first = (
        fetch_items.where("title IS NOT NULL").join(publishers, "entry_no")
        .groupBy("title", "publisher").agg(F.min("fetched_at").alias("first_seen"))
    )
    same = Window.partitionBy("title")
    behind = F.unix_micros("first_seen") - F.unix_micros(F.min("first_seen").over(same))
    return (
        first.select("*", F.count(F.lit(1)).over(same).alias("carriers"),
                     F.rank().over(same.orderBy("first_seen")).cast("bigint").alias("position"),
                     (behind / 1e6).alias("lag_seconds"))
        .where("carriers >= 2").drop("carriers")
    )


def _header(name: str) -> Column:
    named = F.filter("headers", lambda h: (F.lower(h["name"]) == name) & h["value"].isNotNull())
    return F.get(named, 0)["value"]


def refetch_requests(catalog: DataFrame, polls: DataFrame) -> DataFrame:
    """Per catalog URL: validators for the next conditional request, and since when its content stands.

    Bodies are compared by SHA-256. The last response with other content is found first;
    the content stands since the earliest response after it.
    """
    state_root(polls.sparkSession)
    responses = polls.where("http_status = 200 AND body IS NOT NULL").select(
        "url", F.struct("polled_at", "poll_id").alias("at"), F.sha2("body", 256).alias("content"),
        _header("etag").alias("if_none_match"), _header("last-modified").alias("if_modified_since")).checkpoint()
    latest = responses.groupBy("url").agg(F.max_by(F.struct("content", "if_none_match", "if_modified_since"), "at").alias("latest"))
    other = (responses.join(latest, "url").where(F.col("content") != F.col("latest.content"))
             .groupBy("url").agg(F.max("at").alias("other")))
    since = (responses.join(other, "url", "left").where(F.col("other").isNull() | (F.col("at") > F.col("other")))
             .groupBy("url").agg(F.min("at")["polled_at"].alias("unchanged_since")))
    return (catalog.where("url IS NOT NULL").select("url").distinct().join(latest, "url", "left").join(since, "url", "left")
            .select("url", "latest.if_none_match", "latest.if_modified_since", "unchanged_since"))
