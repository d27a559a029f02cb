"""Arrival-time TF-IDF and the term registry.

For the n-th item (in arrival order) and each distinct token t of it::

    tf(n, t)    = occurrences of t in item n / tokens of item n
    df(n, t)    = items 1..n whose tokens contain t
    tfidf(n, t) = tf(n, t) * log10(n / df(n, t))

The registry counts the item itself before scoring, so the first item scores 0, zero
scores are kept, and items without tokens still raise n. Later items never revise a
score, which is what lets the same computation run incrementally (``extend_scores``).

The registry (``Registry``) is ``n_docs`` plus a table ``term, df``; the item count is
stored apart from the terms because a batch can have items but no terms.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from feedlens.operators.ledger import DeliveryLedger
from feedlens.operators.ordering import BLOCK, number_in_order, running_count
from feedlens.session import state_root

ITEM = ["partition", "offset"]


def term_frequency(tokens: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per item and distinct token: ``term, count, tf``. Token-less items give none.

    Sorts each list and measures runs of equal neighbours inside the row, so term
    frequencies need no shuffle and stay linear-logarithmic in the item length.
    """
    staged = tokens.select(*keep, F.array_sort("tokens").alias("_sorted"))
    ordered = F.col("_sorted")
    n = F.size(ordered)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.try_element_at(ordered, i) != F.try_element_at(ordered, F.greatest(i - 1, F.lit(1))))),
    )
    with_starts = staged.select(*keep, "_sorted", starts.alias("_starts"))
    s_col = F.col("_starts")
    runs = F.transform(
        s_col,
        lambda s, j: F.struct(
            F.try_element_at(ordered, s).alias("term"),
            (F.coalesce(F.try_element_at(s_col, j + 2), n + 1) - s).cast("bigint").alias("count"),
        ),
    )
    return with_starts.select(*keep, n.alias("_n"), F.explode(runs).alias("_r")).select(
        *keep,
        F.col("_r.term").alias("term"),
        F.col("_r.count").alias("count"),
        (F.col("_r.count") / F.col("_n")).alias("tf"),
    )


def term_presence(tokens: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each distinct token once per item."""
    return tokens.select(*keep, F.explode(F.array_distinct("tokens")).alias("term"))


def sequence_items(tokens: DataFrame, order_by=("timestamp", "partition", "offset")) -> DataFrame:
    """Add ``seq`` (1, 2, ... in ``order_by``) and ``seq_block`` to every item."""
    return number_in_order(tokens, list(order_by), "seq")


def running_scores(numbered: DataFrame, keep: tuple[str, ...] = ("seq", "partition", "offset"),
                   base: "Registry | None" = None) -> DataFrame:
    """``seq, ..., term, count, tf, df, tfidf`` for numbered items.

    ``df`` counts items up to and including this one; with ``base``, the stored
    registry's df is added for every term (the numbering must then continue after
    ``base.n_docs``).
    """
    tf = term_frequency(numbered, keep=(*keep, BLOCK))
    scored = running_count(tf, ["term"], order_col="seq", block_col=BLOCK, out_col="df").drop(BLOCK)
    if base is not None:
        stored = base.terms.select("term", F.col("df").alias("_stored_df"))
        scored = scored.join(stored, "term", "left").withColumn(
            "df", F.col("df") + F.coalesce(F.col("_stored_df"), F.lit(0))
        ).drop("_stored_df")
    return scored.withColumn("tfidf", F.col("tf") * F.log10(F.col("seq") / F.col("df")))


def running_tfidf(tokens: DataFrame, order_by=("timestamp", "partition", "offset")) -> DataFrame:
    """Batch arrival-time TF-IDF: ``seq, partition, offset, term, tf, df, tfidf``."""
    scored = running_scores(sequence_items(tokens, order_by))
    return scored.select("seq", "partition", "offset", "term", "tf", "df", "tfidf")


def top_terms(scores: DataFrame, k: int = 5, item: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each item's ``k`` highest-scoring terms, ``rank`` 1 = highest, ties by term."""
    w = Window.partitionBy(*item).orderBy(F.col("tfidf").desc(), F.col("term").asc())
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(*item, "term", "tfidf", "rank")
    )


@dataclass
class Registry:
    """Items seen (``n_docs``) and, per term, the items containing it (``terms``)."""

    terms: DataFrame
    n_docs: int

    def as_table(self) -> DataFrame:
        """``term, df, n_docs`` with the item count on every row."""
        return self.terms.select("term", "df", F.lit(self.n_docs).cast("bigint").alias("n_docs"))


def empty_registry(spark: SparkSession) -> Registry:
    return Registry(spark.createDataFrame([], "term STRING, df BIGINT"), 0)


def build_registry(tokens: DataFrame) -> Registry:
    """Registry of a set of items (token-less items count in ``n_docs``).

    One pass: every item adds its distinct tokens plus one null term, so a single
    aggregation gives each term's df and, under the null term, the item count. The
    aggregate (one row per term) is checkpointed into the shared state folder and the
    count read back from it, so the items are not computed a second time for a count.
    The null key gets a row from every item; map-side partial aggregation collapses it
    inside each task before the exchange.
    """
    spark = tokens.sparkSession
    present = F.coalesce(F.array_distinct("tokens"), F.array().cast("array<string>"))
    marked = F.concat(present, F.array(F.lit(None).cast("string")))
    counted = tokens.select(F.explode(marked).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    state_root(spark)
    counted = counted.checkpoint(eager=True)
    items = counted.where(F.col("term").isNull()).first()
    return Registry(counted.where(F.col("term").isNotNull()), int(items["df"]) if items else 0)


def merge_registries(a: Registry, b: Registry) -> Registry:
    """Registry of the union of two disjoint item sets. Associative; empty is neutral."""
    terms = a.terms.select("term", "df").unionByName(b.terms.select("term", "df"))
    merged = terms.groupBy("term").agg(F.sum("df").cast("bigint").alias("df"))
    return Registry(merged, a.n_docs + b.n_docs)


def score_against_registry(tokens: DataFrame, registry: Registry,
                           keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Score items against a fixed registry: ``tf * log10(N / df)``; unknown terms omitted.

    Both sides are shuffled by term, and AQE splits a hot term on the item side. Spark's size
    estimates do not know how many terms a token list holds, so left to them it would collect
    the terms of all items on the driver for a broadcast.
    """
    tf = term_frequency(tokens, keep=keep).hint("merge")
    return (
        tf.join(registry.terms.select("term", "df").where(F.col("df") > 0), "term", "inner")
        .withColumn("tfidf", F.col("tf") * F.log10(F.lit(float(registry.n_docs)) / F.col("df")))
        .select(*keep, "term", "tfidf")
    )


def extend_scores(new_tokens: DataFrame, base: Registry,
                  order_by=("timestamp", "partition", "offset")) -> tuple[DataFrame, Registry]:
    """Score newly arrived items, continuing the item count and registry of ``base``.

    Returns the rows for the new items (equal to a full recomputation's) and the
    registry of the new items alone. Used for incremental appends and for every stream batch.
    """
    numbered = sequence_items(new_tokens, order_by).withColumn("seq", F.col("seq") + F.lit(base.n_docs))
    scored = running_scores(numbered, base=base)
    # The numbered items are stored with their tokens; counting them avoids decoding and
    # tokenizing the new items a second time.
    return scored, build_registry(numbered)


class RegistryStore:
    """Versioned registry on shared storage, kept as a log of changes.

    ``terms/version=V`` holds what version V added, and ``items/version=V`` the item count up
    to it and the version that its terms start from: a version in ``whole`` holds all terms so
    far, and is written at every ``COMPACT``-th one. So each version writes little more than its
    own terms, and reading one adds up a bounded number of parts. The row in ``items`` is
    written last and marks a version complete; writing a version again (a retried batch)
    replaces it with the same rows.
    """

    COMPACT = 16

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _path(self, table: str, version: int) -> str:
        return os.path.join(self.folder, table, f"version={version}")

    def _finish(self, version: int, start: int, n_docs: int) -> None:
        self.spark.createDataFrame([(start, n_docs)], "start BIGINT, n_docs BIGINT").coalesce(1).write.mode("overwrite").parquet(
            self._path("items", version))

    def write(self, registry: Registry, version: int) -> Registry:
        """Store ``registry`` whole as ``version``."""
        registry.terms.select("term", "df").write.mode("overwrite").parquet(self._path("whole", version))
        self._finish(version, version, int(registry.n_docs))
        return self.read(version)

    def add(self, added: Registry, version: int) -> Registry:
        """Store as ``version`` the newest version before it together with ``added``."""
        last = self._newest(version)
        added.terms.select("term", "df").write.mode("overwrite").parquet(self._path("terms", version))
        added = Registry(self.spark.read.parquet(self._path("terms", version)), added.n_docs)
        if last is None or version - last["start"] >= self.COMPACT:
            return self.write(merge_registries(self.latest_before(version), added), version)
        self._finish(version, last["start"], last["n_docs"] + int(added.n_docs))
        return self.read(version)

    def _item_counts(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(os.path.join(self.folder, "items"))
        except AnalysisException:
            return None

    def _newest(self, before: int):
        """The item row of the newest complete version before one, if any."""
        counts = self._item_counts()
        return None if counts is None else counts.where(F.col("version") < before).orderBy(F.col("version").desc()).first()

    def versions(self) -> list[int]:
        counts = self._item_counts()
        if counts is None:
            return []
        return sorted(r.version for r in counts.select("version").distinct().collect())

    def read(self, version: int) -> Registry:
        row = self.spark.read.parquet(self._path("items", version)).first()
        terms = self.spark.read.parquet(self._path("whole", row["start"]))
        later = [v for v in self.versions() if row["start"] < v <= version]
        if later:
            added = self.spark.read.parquet(*(self._path("terms", v) for v in later))
            terms = merge_registries(Registry(terms, 0), Registry(added, 0)).terms
        return Registry(terms, int(row["n_docs"]))

    def latest_before(self, version: int) -> Registry:
        """The newest complete version strictly before ``version``, or the empty registry."""
        row = self._newest(version)
        return self.read(int(row["version"])) if row else empty_registry(self.spark)


class ScoreTable:
    """Arrival-time TF-IDF rows on shared storage, extended by each batch of new items.

    ``scores/version=V`` holds the rows of the V-th append and the registry of the same
    version all items up to it. A ledger of stored items keeps items that are given again from
    being added twice. The registry is written last, so an append that was cut short is not
    counted, and its rows are overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.scores = os.path.join(folder, "scores")
        self.registry = RegistryStore(spark, os.path.join(folder, "registry"))
        self.stored = DeliveryLedger(spark, os.path.join(folder, "stored"))

    def version(self) -> int:
        """Number of finished appends."""
        return max(self.registry.versions(), default=0)

    def append(self, tokens: DataFrame) -> DataFrame:
        """Score the items that are not stored yet, which arrived after all stored ones; returns their rows."""
        version = self.version() + 1
        fresh = self.stored.new_records(tokens, version).checkpoint()
        scores, added = extend_scores(fresh, self.registry.latest_before(version))
        path = os.path.join(self.scores, f"version={version}")
        scores.select("seq", "partition", "offset", "term", "tfidf").write.mode("overwrite").parquet(path)
        self.stored.commit(fresh, version)
        self.registry.add(added, version)
        return self.spark.read.parquet(path)

    def read(self) -> DataFrame:
        """The rows of all finished appends."""
        return self.spark.read.parquet(self.scores).where(F.col("version") <= self.version()).drop("version")
