"""What changed in a feed from one response to the next.

Polls return the same few bodies over and over, so items are compared once for each pair of
different bodies that follow each other, not once per poll. To find the response before, all
responses are numbered in the order of feed and time and joined to the number before theirs:
a feed with a third of all polls is as spread out as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators import feeds
from feedlens.operators.ordering import number_in_order

#: An item is the same as before when these are equal, nulls included.
CONTENT = ["title", "date", "description"]


def _followed(polls: DataFrame, nodes: DataFrame) -> DataFrame:
    """``poll_id, url, body_id, earlier``: each RSS response and the body before it (null for a feed's first)."""
    rss = nodes.where((F.col("kind") == "document") & F.col("well_formed")).where("is_rss").select("body_id")
    responses = feeds.with_body_id(polls).select("poll_id", "url", "polled_at", "body_id").join(rss, "body_id")
    numbered = number_in_order(responses, ["url", "polled_at", "poll_id"])
    before = numbered.select((F.col("seq") + 1).alias("seq"), F.col("url").alias("from_url"), F.col("body_id").alias("earlier"))
    earlier = F.when(F.col("url") == F.col("from_url"), F.col("earlier"))
    return numbered.join(before, "seq", "left").select("poll_id", "url", "body_id", earlier.alias("earlier"))


def polling_review(polls: DataFrame, nodes: DataFrame) -> DataFrame:
    """``url, polls, unchanged, changed, failed, gaps``: how well each feed's polls are timed.

    A poll is unchanged if the server says so (status 304) or the response holds the items of
    the one before, and failed if it brought no RSS document. A gap is a response that shares no
    item with the one before although both have some: items in between may have been missed.
    """
    unmodified = F.col("http_status").eqNullSafe(304)
    followed = _followed(polls.where(~unmodified), nodes).groupBy("url", "body_id", "earlier").agg(F.count(F.lit(1)).alias("times")).checkpoint()
    items = feeds.item_nodes(nodes).where("has_title").select("body_id", *CONTENT).distinct()
    pairs = followed.where("body_id <> earlier").select("body_id", "earlier").distinct()
    now = pairs.join(items, "body_id").select("body_id", "earlier", *CONTENT, F.lit(1).alias("side"))
    then = pairs.join(items.withColumnRenamed("body_id", "earlier"), "earlier").select("body_id", "earlier", *CONTENT, F.lit(2).alias("side"))
    held = now.union(then).groupBy("body_id", "earlier", *CONTENT).agg(F.sum("side").alias("held"))
    compared = held.groupBy("body_id", "earlier").agg(*(F.count_if(F.col("held") == i).alias(c) for i, c in ((1, "came"), (2, "went"), (3, "stayed"))))
    first = F.col("earlier").isNull()
    differs = first | (F.coalesce(F.col("came") + F.col("went"), F.lit(0)) > 0)
    gap = F.coalesce((F.col("stayed") == 0) & (F.col("came") > 0) & (F.col("went") > 0), F.lit(False))
    judged = followed.join(compared, ["body_id", "earlier"], "left").groupBy("url").agg(
        F.sum("times").alias("responses"), *(F.sum(F.when(c, F.col("times")).otherwise(0)).alias(name) for c, name in ((differs, "changed"), (gap, "gaps"))))
    sent = polls.groupBy("url").agg(F.count(F.lit(1)).alias("polls"), F.count_if(unmodified).alias("unmodified"))
    responses, changed, gaps = (F.coalesce(c, F.lit(0)) for c in ("responses", "changed", "gaps"))
    return sent.join(judged, "url", "left").select(
        "url", "polls", (F.col("unmodified") + responses - changed).alias("unchanged"), changed.alias("changed"),
        (F.col("polls") - F.col("unmodified") - responses).alias("failed"), gaps.alias("gaps"))


def item_changes(polls: DataFrame, nodes: DataFrame) -> DataFrame:
    """``poll_id, url, change, title, date, description, value`` for each item that came or went.

    ``nodes`` are the parsed bodies of ``polls``. ``change`` is ``added`` or ``removed``, and
    ``value`` the item as a JSON message. A feed's first response adds all its items; items that
    a response repeats count once. Responses that are not RSS are passed over.
    """
    followed = _followed(polls, nodes).where(~F.col("body_id").eqNullSafe(F.col("earlier"))).checkpoint()
    place = F.struct("channel_pos", "item_pos")
    items = feeds.item_nodes(nodes).where("has_title").groupBy("body_id", *CONTENT).agg(F.min_by(feeds.item_payload(), place).alias("value"))

    pairs = followed.select("body_id", "earlier").distinct()
    added = pairs.join(items, "body_id").select("body_id", "earlier", *CONTENT, "value", F.lit(1).alias("side"))
    removed = pairs.join(items.withColumnRenamed("body_id", "earlier"), "earlier").select(
        "body_id", "earlier", *CONTENT, "value", F.lit(-1).alias("side"))
    sides = added.unionByName(removed).groupBy("body_id", "earlier", *CONTENT).agg(F.sum("side").alias("side"), F.max("value").alias("value"))
    changed = sides.where("side <> 0").select(
        F.col("body_id").alias("now"), F.col("earlier").alias("then"), F.when(F.col("side") > 0, "added").otherwise("removed").alias("change"),
        *CONTENT, "value")
    same = (F.col("body_id") == F.col("now")) & F.col("earlier").eqNullSafe(F.col("then"))
    return followed.join(changed, same).select("poll_id", "url", "change", *CONTENT, "value")
