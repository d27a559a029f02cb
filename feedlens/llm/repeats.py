"""Finding windows of text that occur at more than one place in a corpus.

A window is a fixed number of consecutive units (bytes or words) of one text. Looking at
every window of every text would shuffle many times the corpus, so windows are narrowed
down first:

1. Each window is represented by an *anchor* inside it, a run of units chosen by content
   alone. Equal windows have equal anchors at the same place, so a window whose anchor occurs
   once is unique. Neighbouring windows share anchors: there is one for dozens of windows.
2. An anchor's *surroundings* reach as far as any window around it. Where two anchors have
   equal surroundings, all their windows are repeated.
3. Only where equal anchors have different surroundings, at the ends of repeated passages, the
   texts around one anchor of each kind are fetched, and a ``resolve`` function finds
   out which of their windows are equal.

An anchor with more kinds of surroundings than one task should hold has its windows counted
by a distributed aggregation instead, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name, split_by_keys
from feedlens.llm.units import Sequence, Slice, anchors, byte_table, byte_units, mix, slices, words
from feedlens.session import run_folder, ship_package

_WORDS = byte_table()
#: Stands for a null id; such rows come after all others.
_LAST = (1 << 63) - 1
#: Surroundings whose windows are compared at once; the arrays for it take some 20 KB for each.
_SOLVED = 2_000


@dataclass(frozen=True)
class Windows:
    """What a window is, and whether only repeats of texts with a smaller id count."""

    size: int
    anchor: int
    of_words: bool
    earlier_only: bool

    def units(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Unit hashes of a slice, and the row limits in units."""
        if self.of_words:
            found = words(part, _WORDS)
            return found.hash, found.bounds
        return byte_units()[part.data], part.starts


def _text_key(id_col: str, text_col: str) -> list[Column]:
    """Id and checksum of a text: rows that share an id but not the text stay apart."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"),
            F.crc32(F.coalesce(F.col(text_col).cast("string"), F.lit(""))).alias("tag")]


def _find_anchors(docs: DataFrame, kind: Windows, id_col: str, text_col: str) -> DataFrame:
    """A row per anchor: its hash, that of its surroundings, its text and unit number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = kind.size - kind.anchor
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for part in slices(batch.column(2)):
                units, bounds = kind.units(part)
                runs = Sequence(units)
                grams = runs.grams(kind.anchor)
                at = anchors(grams, bounds, kind.size, kind.anchor)
                if not len(at):
                    continue
                row = np.searchsorted(bounds, at, side="right") - 1
                first, last = np.maximum(bounds[row], at - reach), np.minimum(bounds[row + 1], at + kind.size)
                shape = ((at - first) * (kind.size + 1) + (last - at)).astype(np.uint64)
                around = mix(runs.runs(first, last) ^ mix(shape + np.uint64(1)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[at].view(np.int64)), pa.array(around.view(np.int64)), pa.array(ids[part.first + row]),
                     pa.array(tags[part.first + row]), pa.array((at - bounds[row]).astype(np.int32))],
                    names=["anchor", "around", "id", "tag", "place"])

    rows = docs.select(*_text_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(find, "anchor long, around long, id long, tag long, place int")


def _surroundings(docs: DataFrame, kinds: DataFrame, kind: Windows, id_col: str, text_col: str) -> DataFrame:
    """The text around one anchor of each kind, with the number of units before the anchor."""
    wanted = kinds.groupBy("at.id", "at.tag").agg(
        F.collect_list(F.struct("anchor", "around", "first", F.col("at.place").alias("place"))).alias("wanted"))
    texts = docs.select(*_text_key(id_col, text_col), F.col(text_col).cast("string").alias("text"))
    texts, _ = split_by_keys(texts, [F.col("id"), F.col("tag")], kinds.select("at.id", "at.tag").distinct())
    joined = wanted.join(texts, ["id", "tag"]).select("text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = kind.size - kind.anchor
        for batch in batches:
            lists = batch.column(1)
            fields, ends = lists.values, lists.offsets.to_numpy()
            columns = [fields.field(i).to_numpy(zero_copy_only=False) for i in range(4)]
            for part in slices(batch.column(0)):
                if kind.of_words:
                    found = words(part, _WORDS)
                    start, end, bounds = found.start, found.end, found.bounds
                else:
                    start, bounds = np.arange(len(part.data)), part.starts
                    end = start + 1
                a, b = ends[part.first], ends[part.first + part.rows]
                row = np.repeat(np.arange(part.rows), np.diff(ends[part.first:part.first + part.rows + 1]))
                at = columns[3][a:b] + bounds[row]
                first, last = np.maximum(bounds[row], at - reach), np.minimum(bounds[row + 1], at + kind.size)
                raw = part.data.tobytes()
                texts = [raw[i:j] for i, j in zip(start[first].tolist(), end[last - 1].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c[a:b]) for c in columns[:3]), pa.array((at - first).astype(np.int32)),
                     pa.array(texts, pa.binary())], names=["anchor", "around", "first", "before", "text"])

    return joined.mapInArrow(cut, "anchor long, around long, first long, before int, text binary")


@dataclass
class Surroundings:
    """Surroundings of many anchors, as unit hashes in one array.

    Surroundings i has the units ``bounds[i]:bounds[i + 1]``; its anchor starts ``before[i]``
    units after its first one. ``first`` is the smallest id of a text that has them.
    """

    anchor: np.ndarray
    first: np.ndarray
    before: np.ndarray
    units: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every window: its surroundings, first unit, and units before the anchor."""
        count = np.maximum(np.diff(self.bounds) - size + 1, 0)
        owner = np.repeat(np.arange(len(count)), count)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        return owner, self.bounds[owner] + inner, self.before[owner] - inner


def _load(table: pa.Table, kind: Windows) -> Surroundings:
    texts = table["text"].combine_chunks().cast(pa.large_binary())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    units, bounds = kind.units(Slice(0, data, offsets - offsets[0]))
    return Surroundings(*(table[c].to_numpy() for c in ("anchor", "first", "before")), units, bounds)


def _by_anchor(table: pa.Table, rows: int = _SOLVED) -> Iterator[pa.Table]:
    """The table in parts of at most ``rows`` rows (or one anchor), each with all rows of its anchors."""
    table = table.sort_by("anchor")
    anchor = table["anchor"].to_numpy()
    ends = np.flatnonzero(np.r_[anchor[1:] != anchor[:-1], True]) + 1
    first = 0
    while first < len(anchor):
        whole, one = np.searchsorted(ends, [first + rows, first], side="right")
        last = int(ends[max(whole - 1, one)])
        yield table.slice(first, last - first)
        first = last


#: Gives each surroundings the most and the least units before the anchor of a repeated
#: window, or (-1, -1) if none is.
Resolver = Callable[[Surroundings, Windows], tuple[np.ndarray, np.ndarray]]


def _resolve(texts: DataFrame, kind: Windows, resolver: Resolver, task_rows: int) -> DataFrame:
    """Repeated windows of each kind of surroundings: how far they begin before the anchor."""
    spark = texts.sparkSession
    sizes = texts.groupBy("anchor").count()
    large = sizes.where(F.col("count") > task_rows).select("anchor")
    total = texts.count()
    parts = max(1, -(-total // task_rows), spark.sparkContext.defaultParallelism if total > 1000 else 1)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            for table in _by_anchor(pa.Table.from_batches(held)):
                most, least = resolver(_load(table, kind), kind)
                yield from table.select(["anchor", "around"]).append_column("most", pa.array(most.astype(np.int32))).append_column(
                    "least", pa.array(least.astype(np.int32))).combine_chunks().to_batches()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                table = pa.Table.from_batches([batch.slice(first, 1000)])
                held = _load(table, kind)
                owner, start, lead = held.windows(kind.size)
                key = mix(Sequence(held.units).runs(start, start + kind.size)).view(np.int64)
                taken = table.select(["anchor", "around", "first"]).take(pa.array(owner)).combine_chunks()
                yield from taken.append_column("lead", pa.array(lead.astype(np.int32))).append_column(
                    "key", pa.array(key)).to_batches()

    result = "anchor long, around long, most int, least int"
    small = texts.join(large, "anchor", "left_anti").repartition(parts, "anchor").mapInArrow(solve, result)
    spelled = texts.join(large, "anchor", "left_semi").mapInArrow(spell, "anchor long, around long, first long, lead int, key long")
    window = ["anchor", "lead", "key"]
    counted = spelled.groupBy(*window).agg(F.count("*").alias("n"), F.min("first").alias("earliest")).where("n > 1")
    repeated = spelled.join(counted, window)
    if kind.earlier_only:
        repeated = repeated.where("earliest < first")
    return small.unionByName(repeated.groupBy("anchor", "around").agg(F.max("lead").alias("most"), F.min("lead").alias("least")))


def repeated_spans(docs: DataFrame, kind: Windows, resolver: Resolver, id_col: str, text_col: str,
                   task_rows: int = 20_000) -> DataFrame:
    """Per text (id, tag) with repeated windows: places of anchors and the units covered around.

    ``spans`` holds structs of the anchor's unit number and the most and least units that a
    repeated window begins before it; null where all windows around the anchor are repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = run_folder(spark, "repeats")
    _find_anchors(docs, kind, id_col, text_col).write.parquet(f"{store}/anchors")
    found = spark.read.parquet(f"{store}/anchors")
    shared = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"),
                                          F.min("id").alias("first"), F.max("id").alias("last")).where("n > 1"))
    if kind.earlier_only:
        shared = shared.where("first < last")
    found.join(shared.select("anchor", "first", (F.col("a") != F.col("b")).alias("mixed")), "anchor").write.parquet(f"{store}/shared")
    members = spark.read.parquet(f"{store}/shared")
    mixed = members.where("mixed").drop("first", "mixed")
    kinds = (mixed.groupBy("anchor", "around")
             .agg(F.count("*").alias("n"), F.min("id").alias("first"), F.min(F.struct("id", "tag", "place")).alias("at")))
    kinds.write.parquet(f"{store}/kinds")
    kinds = spark.read.parquet(f"{store}/kinds")
    _surroundings(docs, kinds, kind, id_col, text_col).write.parquet(f"{store}/surroundings")
    _resolve(spark.read.parquet(f"{store}/surroundings"), kind, resolver, task_rows).write.parquet(f"{store}/resolved")
    known = kinds.drop("at").join(spark.read.parquet(f"{store}/resolved"), ["anchor", "around"], "left")
    whole = F.col("id") > F.col("first") if kind.earlier_only else F.col("n") > 1
    ends = mixed.join(known, ["anchor", "around"]).where(whole | (F.col("most") >= 0)).select(
        "id", "tag", "place", F.when(~whole, F.col("most")).alias("most"), F.when(~whole, F.col("least")).alias("least"))
    inner = members.where(~F.col("mixed"))
    inner = inner.where("id > first") if kind.earlier_only else inner
    none = F.lit(None).cast("int")
    (ends.unionByName(inner.select("id", "tag", "place", none.alias("most"), none.alias("least")))
     .groupBy("id", "tag").agg(F.collect_list(F.struct("place", "most", "least")).alias("spans")).write.parquet(f"{store}/spans"))
    return spark.read.parquet(f"{store}/spans")


def covered_units(spans: pa.StructArray, n: int, kind: Windows) -> np.ndarray:
    """Which of a text's ``n`` units lie in a repeated window, from its row of spans."""
    place = spans.field(0).to_numpy(zero_copy_only=False).astype(np.int64)
    reach = kind.size - kind.anchor
    most, least = (spans.field(i).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64) for i in (1, 2))
    whole = most < 0
    start = np.where(whole, np.maximum(place - reach, 0), place - most)
    end = np.where(whole, np.minimum(place + kind.size, n), place - least + kind.size)
    steps = np.bincount(start, minlength=n + 1) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def apply_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str, fields: list[T.StructField],
                function: Callable[[bytes, pa.StructArray | None], tuple]) -> DataFrame:
    """``docs`` with the values of ``function`` for each text and its repeated spans, if any.

    Only texts that may have spans are shuffled.
    """
    key, name, other = (free_name(docs, c) for c in ("text_key", "spans", "found"))
    likely, others = split_by_keys(docs, _text_key(id_col, text_col), spans.select("id", "tag"))
    held = likely.withColumn(key, F.struct(*_text_key(id_col, text_col)))
    found = spans.select(F.struct("id", "tag").alias(other), F.col("spans").alias(name))
    joined = held.join(found, F.col(key) == F.col(other), "left").select(*docs.columns, name)
    joined = joined.union(others.withColumn(name, F.lit(None).cast(found.schema[name].dataType)))
    at = docs.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        lists = batch.column(len(batch.columns) - 1)
        rows = [function((text.as_py() or "").encode(), spans.values if spans.is_valid else None)
                for text, spans in zip(batch.column(at), lists, strict=True)]
        return [pa.array([r[i] for r in rows], _ARROW[f.dataType.typeName()]) for i, f in enumerate(fields)]

    return append_columns(joined, fields, run).select(*docs.columns, *(f.name for f in fields))


_ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
