"""Topic records and decoded items.

The topic may deliver a record twice (a replay repeats every column, including
``partition`` and ``offset``); ``records`` keeps one row per (partition, offset).
``decode_items`` turns records into typed items and ``message_rejects`` lists the rest,
so a bad payload is set aside instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.payload import (
    ITEM_FIELDS,
    reject_reason,
    string_array_member,
    string_member,
    with_json,
)
from feedlens.sources.tables import shuffle_tasks

RECORD_KEY = ["partition", "offset"]
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def records(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset): later replays of a record are dropped.

    Replays are identical in every column, so which copy survives does not matter and
    ``timestamp`` can join the key, which keeps event-time filters pushed down to the
    scan. Rows are shuffled once, which also lets a small table use every core; the number
    of partitions of a larger one grows with it. Replays are few, so rows are not combined
    before the shuffle: that would sort all payloads of a split in one task.
    """
    key = [*RECORD_KEY, "timestamp"]
    # Splits are small until there are about as many as cores.
    small = 2 * messages.rdd.getNumPartitions() < messages.sparkSession.sparkContext.defaultParallelism
    spread = messages.repartition(*key) if small else messages.repartition(shuffle_tasks(messages), *key)
    return spread.dropDuplicates(key)


def decode_items(recs: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Typed items of the records whose payload is one JSON object in valid UTF-8.

    Fields are string members (else null); ``categories`` is an array member with
    non-string elements as null. Unknown members are ignored.
    """
    parsed = with_json(recs).where(F.col("_obj").isNotNull())
    fields = [string_member(F.col("_obj"), name).alias(name) for name in ITEM_FIELDS]
    return parsed.select(*keep, *fields, string_array_member(F.col("_obj"), "categories").alias("categories"))


def item_titles(recs: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Every record with ``title``: its string title member, null for rejected records."""
    return with_json(recs).select(*keep, string_member(F.col("_obj"), "title").alias("title"))


def item_descriptions(recs: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Every record with ``description``: its string member, null for rejected records."""
    return with_json(recs).select(*keep, string_member(F.col("_obj"), "description").alias("description"))


def message_rejects(recs: DataFrame) -> DataFrame:
    """Records whose payload is not one JSON object in valid UTF-8, with a reason."""
    return (
        with_json(recs, objects=False)
        .select("partition", "offset", "timestamp", reject_reason(F.col("value"), F.col("_obj")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def quarantine(recs: DataFrame) -> DataFrame:
    """Rejected records with their raw payload, for a quarantine table."""
    return (
        with_json(recs, objects=False)
        .select("partition", "offset", "timestamp", "value", reject_reason(F.col("value"), F.col("_obj")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def message_fields(recs: DataFrame) -> DataFrame:
    """Title and description of every record by JSON path; null where unavailable."""
    obj = F.col("_obj")
    return with_json(recs).select(
        "partition", "offset", "timestamp",
        string_member(obj, "title").alias("title"),
        string_member(obj, "description").alias("description"),
    )


def encode_items(items: DataFrame) -> DataFrame:
    """Canonical JSON of each item's five fields; absent (null) fields are left out."""
    body = F.struct(*[F.col(c) for c in (*ITEM_FIELDS, "categories")])
    return items.select("partition", "offset", F.to_json(body, {"ignoreNullFields": "true"}).alias("value"))


def message_totals(messages: DataFrame) -> DataFrame:
    """Rows, distinct records, items, rejects and titled items, in one row."""
    per_record = messages.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.first("value").alias("value")
    )
    obj = F.col("_obj")
    return (
        with_json(per_record).select(
            "_copies",
            obj.isNotNull().alias("_item"),
            string_member(obj, "title").isNotNull().alias("_titled"),
        )
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("_item")).alias("items"),
            F.count_if(F.col("_titled")).alias("titled"),
        )
        .select("rows", "records", "items", (F.col("records") - F.col("items")).alias("rejected"), "titled")
    )


def resent_payloads(recs: DataFrame) -> DataFrame:
    """Payloads held by two or more records: count and earliest place by arrival order.

    Grouped by the SHA-256 of the bytes, so the shuffle carries 32 bytes per record, not
    the payload. The minimum of the arrival struct picks the first place in one pass.
    """
    hashed = recs.where(F.col("value").isNotNull()).select(
        F.sha2(F.col("value"), 256).alias("value_sha256"),
        F.struct("timestamp", "partition", "offset").alias("_at"),
    )
    return (
        hashed.groupBy("value_sha256")
        .agg(F.count(F.lit(1)).alias("records"), F.min("_at").alias("_first"))
        .where(F.col("records") >= 2)
        .select(
            "value_sha256",
            "records",
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
        )
    )
