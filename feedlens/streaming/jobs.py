"""Structured Streaming jobs over the item topic and the archive.

Every job takes a streaming DataFrame (``feedlens.sources.topic``), an output folder and
a checkpoint folder of its own, and returns the started ``StreamingQuery``. Outputs are
exactly once across stops and restarts: ``foreachBatch`` writes ``batch=<id>`` folders
with overwrite, so a retried batch replaces its own rows instead of adding them, and a
delivery ledger (``feedlens.operators.ledger``) passes each record to one batch only,
however late a replay of it arrives. ``trigger`` defaults to running every few seconds; pass
``{"availableNow": True}`` to drain a backlog and stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import records, tfidf, tokens, windows
from feedlens.operators.lateness import watermark_met
from feedlens.sources.archive import checked_line
from feedlens.operators.ledger import DeliveryLedger

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def batch_path(out: str, table: str, batch_id: int) -> str:
    return os.path.join(out, table, f"batch={batch_id}")


def write_batch(df: DataFrame, out: str, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent per-batch write: a retried batch overwrites its own folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(out, table, batch_id))


def read_batches(spark: SparkSession, out: str, table: str, schema: str | None = None) -> DataFrame:
    """All committed batches of ``table`` under ``out`` (``batch`` column dropped)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch BIGINT")
    return reader.parquet(os.path.join(out, table)).drop("batch")


def _ledger(out: str) -> DeliveryLedger:
    from pyspark.sql import SparkSession

    return DeliveryLedger(SparkSession.getActiveSession(), os.path.join(out, "_delivered"))


def exactly_once(handle: Callable[[DataFrame, int], None], out: str) -> Callable[[DataFrame, int], None]:
    """Wrap a batch handler so it sees each record once across batches and restarts.

    The handler gets only records no earlier batch delivered; the ledger is committed
    after the handler's writes, and a retried batch recomputes the same records.
    """
    ledger = _ledger(out)

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.new_records(batch, batch_id).persist()
        handle(fresh, batch_id)
        ledger.commit(fresh, batch_id)
        fresh.unpersist()

    return run


def _start(stream: DataFrame, handle, out: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    query = stream.writeStream.foreachBatch(exactly_once(handle, out)).option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start()


def topic_records(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Every record once, all seven columns, appended to the ``records`` table."""
    columns = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*columns), out, "records", batch_id)

    return _start(stream, handle, out, checkpoint, trigger)


def item_tokens(stream: DataFrame, stopwords: list[str] | DataFrame, out: str, checkpoint: str,
                trigger: dict | None = None, explode: bool = False) -> StreamingQuery:
    """Cleaned tokens of every item (``tokens`` table, or one row per token with
    ``explode``); rejected records go to the ``quarantine`` table."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        toks = tokens.item_tokens(records.decode_items(batch), stopwords)
        if explode:
            toks = tokens.explode_tokens(toks)
        write_batch(toks, out, "words" if explode else "tokens", batch_id)
        write_batch(records.quarantine(batch), out, "quarantine", batch_id)

    return _start(stream, handle, out, checkpoint, trigger)


def keyword_routes(stream: DataFrame, stopwords: list[str] | DataFrame, keyword: str, out: str, checkpoint: str,
                   trigger: dict | None = None, merged: bool = False) -> StreamingQuery:
    """Items with tokens and ``matched``, written apart by ``matched`` (``routes`` table).

    With ``merged``, route A (matches) and route B (the rest) are built as separate
    DataFrames and recombined with a union into the one output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        toks = tokens.item_tokens(records.decode_items(batch), stopwords)
        routed = tokens.route_by_keyword(toks, keyword)
        if merged:
            routed = tokens.merge_routes(routed.where("matched"), routed.where("NOT matched"))
        write_batch(routed.select("partition", "offset", "timestamp", "tokens", "matched"), out, "routes", batch_id,
                    partition_by=["matched"])

    return _start(stream, handle, out, checkpoint, trigger)


def window_word_counts(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None,
                       size: str = windows.WINDOW, delay_seconds: int = 5) -> StreamingQuery:
    """Raw description words per window, each window emitted once.

    ``stream`` has ``row_order``. A record is late, and dropped, when its window had ended
    ``delay_seconds`` before the latest time of any record ahead of it in the topic, so the
    result does not depend on how records fall into batches. Each batch adds the open
    windows of the one before it and writes all of them to ``counts`` with ``closed``;
    closed windows never change again (see ``closed_windows``).
    """
    spark, delay = stream.sparkSession, delay_seconds * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        met, carried = F.col("watermark"), None
        if batch_id:
            before = spark.read.parquet(batch_path(out, "latest", batch_id - 1)).first()["latest"]
            carried = spark.read.parquet(batch_path(out, "counts", batch_id - 1)).where("NOT closed").drop("closed")
            if before is not None:
                latest = max(before, latest or before)
                met = F.greatest(met, F.timestamp_micros(F.lit(before - delay)))
        late = F.coalesce(F.window("timestamp", size).end <= met, F.lit(False))
        on_time = watermark_met(batch, delay_seconds).withColumn("late", late).where("NOT late")
        counts = windows.windowed_word_counts(records.item_descriptions(on_time))
        if carried is not None:
            counts = counts.unionByName(carried).groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))
        closed = F.unix_micros("window_end") <= F.lit(latest).cast("long") - delay
        write_batch(counts.withColumn("closed", F.coalesce(closed, F.lit(False))), out, "counts", batch_id)
        write_batch(spark.createDataFrame([(latest,)], "latest BIGINT").coalesce(1), out, "latest", batch_id)

    return _start(stream, handle, out, checkpoint, trigger)


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows that ``window_word_counts`` has emitted so far."""
    return read_batches(spark, out, "counts").where("closed").drop("closed")


class TitleTable:
    """Title counts per window on shared storage, brought up to date one batch at a time.

    Each UTC day has a few slots, and ``versions/batch=B`` names the slot that holds each day
    after batch B (one row per day). A batch rewrites only the days that it touches, into the
    next slot of each, so a reader of an earlier version is not disturbed, old counts are
    overwritten in turn, and a retried batch rewrites its own slots.
    """

    SLOTS = 4

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _slots(self, before: int | None = None) -> dict[str, int]:
        """The slot of each day in the newest version (before a batch)."""
        try:
            versions = self.spark.read.parquet(os.path.join(self.folder, "versions"))
        except AnalysisException:
            return {}
        versions = versions if before is None else versions.where(F.col("batch") < before)
        newest = versions.agg(F.max("batch")).first()[0]
        return {r.day: r.slot for r in versions.where(F.col("batch") == newest).where("day IS NOT NULL").collect()}

    def _counts(self, slots: dict[str, int]) -> DataFrame:
        schema = "window_start TIMESTAMP, window_end TIMESTAMP, title STRING, count BIGINT"
        paths = [os.path.join(self.folder, "titles", f"day={day}", f"slot={slot}") for day, slot in slots.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self) -> DataFrame:
        """The newest finished version."""
        return self._counts(self._slots())

    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Add the counts of one batch."""
        day = F.date_format("window_start", "yyyy-MM-dd")
        held = self._slots(batch_id)
        touched = {r.day: (held.get(r.day, -1) + 1) % self.SLOTS for r in counts.select(day.alias("day")).distinct().collect()}
        if touched:
            stored = self._counts({d: s for d, s in held.items() if d in touched})
            slot = F.create_map(*(F.lit(x) for pair in touched.items() for x in pair))[F.col("day")]
            merged = counts.unionByName(stored).groupBy("window_start", "window_end", "title").agg(F.sum("count").alias("count"))
            merged.withColumn("day", day).withColumn("slot", slot).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("day", "slot").parquet(os.path.join(self.folder, "titles"))
        rows = list({**held, **touched}.items()) or [(None, None)]
        self.spark.createDataFrame(rows, "day STRING, slot INT").coalesce(1).write.mode("overwrite").parquet(
            batch_path(self.folder, "versions", batch_id))


def window_title_counts(stream: DataFrame, table_name: str, out: str, checkpoint: str, trigger: dict | None = None,
                        size: str = windows.WINDOW,
                        view: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> StreamingQuery:
    """Identical titles per window, kept whole as a live table that SQL can query.

    Each batch adds its counts to the stored table (``TitleTable``), and only then points the
    views ``table_name`` and ``global_temp.table_name`` (for other sessions) at ``view`` of
    it, so a reader sees one finished version. ``live_table`` finds it after a restart. The
    stream itself keeps no state.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        TitleTable(spark, out).add(windows.windowed_title_counts(records.item_titles(batch), size), batch_id)
        live_table(spark, out, table_name, view)

    return _start(stream, handle, out, checkpoint, trigger)


def live_table(spark: SparkSession, out: str, table_name: str,
               view: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """The newest finished version of a live title table, registered under its name."""
    table = view(TitleTable(spark, out).read())
    table.createOrReplaceTempView(table_name)
    table.createOrReplaceGlobalTempView(table_name)
    return table


def running_tfidf(stream: DataFrame, stopwords: list[str] | DataFrame, out: str, state: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Arrival-time TF-IDF carried across batches by a versioned registry.

    For batch ``b``: read the registry version before ``b`` (the empty registry at
    first), number the batch's items after its ``n_docs`` in arrival order, score them,
    write the rows to ``batch=b`` and then registry version ``b``. A retry of ``b`` reads
    the same earlier version, so it rewrites identical rows; rejected records go to the
    quarantine table and do not count.
    """
    store = tfidf.RegistryStore(stream.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        base = store.latest_before(batch_id)
        items = records.decode_items(batch, keep=("partition", "offset", "timestamp", "row_order"))
        toks = tokens.item_tokens(items, stopwords, keep=("partition", "offset", "timestamp", "row_order"))
        scores, added = tfidf.extend_scores(toks, base, order_by=("row_order",))
        write_batch(scores.select("seq", "partition", "offset", "term", "tfidf"), out, "scores", batch_id)
        write_batch(records.quarantine(batch), out, "quarantine", batch_id)
        store.add(added, batch_id)

    return _start(stream, handle, out, checkpoint, trigger)


def corpus_registry(stream: DataFrame, stopwords: list[str] | DataFrame, state: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Upsert the term registry once per batch; every version stays readable."""
    store = tfidf.RegistryStore(stream.sparkSession, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        toks = tokens.item_tokens(records.decode_items(batch), stopwords)
        store.add(tfidf.build_registry(toks), batch_id)

    return _start(stream, handle, state, checkpoint, trigger)


def items_to_table(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Typed item table plus a quarantine of rejected records with their raw payload."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(records.decode_items(batch), out, "items", batch_id)
        write_batch(records.quarantine(batch), out, "quarantine", batch_id)

    return _start(stream, handle, out, checkpoint, trigger)


def archive_lines(stream: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive lines unchanged; a line over the size limit fails the stream."""
    checked = stream.select("line_no", checked_line(F.col("line")).alias("line"))
    query = checked.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _trigger(query, trigger).start(out)


def to_console(stream: DataFrame, checkpoint: str, output_mode: str = "append", trigger: dict | None = None,
               rows: int = 20) -> StreamingQuery:
    """Print each micro-batch's result to the driver log (for watching a job)."""
    query = (
        stream.writeStream.format("console").outputMode(output_mode).option("numRows", str(rows))
        .option("truncate", "false").option("checkpointLocation", checkpoint)
    )
    return _trigger(query, trigger).start()
