"""Finding and removing benchmark passages in training texts.

Items and texts are cut into lower-case words. Every run of ``window`` words of an item (the
whole item if it is shorter) is a test n-gram. The hashes of the n-grams are broadcast; a
scan looks up the hash of each window of a text, compares the words of every hit with the
item's, and marks them. The texts stay where they are: there is no shuffle.

A benchmark of any size works: items are taken in blocks of at most ``block_bytes`` of text,
each broadcast and scanned on its own, and marks add up over the blocks.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name
from feedlens.llm.units import Sequence, Slice, Words, byte_table, mix, slices, words

#: Every ASCII byte but digits and letters ends a word.
_TABLE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
_FILTER_BITS = 20

MARKS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("hits", T.ArrayType(T.IntegerType())),
])


class TestGrams:
    """The n-grams of a block of items, by length, with the items that hold each."""

    __test__ = False

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes = defaultdict(list)
        for part in slices(texts):
            found = words(part, _TABLE)
            for r in range(part.rows):
                a, b = int(found.bounds[r]), int(found.bounds[r + 1])
                size = min(window, b - a)
                for i in range(a, b - size + 1 if size else a):
                    holders, name = self.items[spelled(part, found, i, size)], ids[part.first + r]
                    if name is not None:
                        holders.add(name)
                    hashes[size].append(found.hash[i:i + size])
        for size, rows in hashes.items():
            flat = np.concatenate(rows)
            keys = np.unique(mix(Sequence(flat).runs(np.arange(len(rows)) * size, np.arange(1, len(rows) + 1) * size)))
            bitmap = np.zeros(1 << _FILTER_BITS, dtype=bool)
            bitmap[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.lengths[size] = keys, bitmap

    def scan(self, column: pa.Array) -> tuple[list[int], list[set[str]], list[np.ndarray]]:
        """Per text: its number of words, the items found and the numbers of the words hit."""
        n_words, items, hits = [], [], []
        for part in slices(column):
            found = words(part, _TABLE)
            runs = Sequence(found.hash)
            covered = np.zeros(len(found.hash) + 1, dtype=np.int64)
            here = defaultdict(set)
            for size, (keys, bitmap) in self.lengths.items():
                grams = runs.grams(size)
                likely = np.flatnonzero(bitmap[grams >> np.uint64(64 - _FILTER_BITS)])
                likely = likely[np.isin(grams[likely], keys)]
                row = np.searchsorted(found.bounds, likely, side="right") - 1
                inside = likely + size <= found.bounds[row + 1]
                for i, r in zip(likely[inside].tolist(), row[inside].tolist(), strict=True):
                    holders = self.items.get(spelled(part, found, i, size))
                    if holders is not None:
                        here[r] |= holders
                        covered[i] += 1
                        covered[i + size] -= 1
            hit = np.flatnonzero(np.cumsum(covered[:-1]) > 0)
            edges = np.searchsorted(hit, found.bounds)
            for r in range(part.rows):
                n_words.append(int(found.bounds[r + 1] - found.bounds[r]))
                items.append(here.get(r, set()))
                hits.append(hit[edges[r]:edges[r + 1]] - found.bounds[r])
        return n_words, items, hits


def spelled(part: Slice, found: Words, first: int, size: int) -> bytes:
    """The lower-case words ``first`` to ``first + size``, joined by blanks."""
    a, b = int(found.start[first]), int(found.end[first + size - 1])
    return b" ".join(_TABLE[part.data[a:b]].tobytes().split())


def _item_blocks(items: DataFrame, item_id: str, item_text: str, block_bytes: int):
    """Ids and texts of the items, in blocks whose size is checked before each is fetched."""
    rows = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).cast("string").alias("text"))
    rows = rows.where(F.col("text").isNotNull()).distinct()
    total = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-total // block_bytes) if total > block_bytes else 1
    for b in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).toArrow()
        yield block["id"].to_pylist(), block["text"].combine_chunks()


def mark_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = 10, into: str = "contamination",
                       block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with a struct: words, words hit, ids of the items found, and the hit words.

    ``hits`` holds the numbers (from 0) of the words inside an occurrence of a test n-gram.
    A null or empty text has no words and no hits. Words of an item without an id are marked
    too, only ``items`` leaves it out. Items without words are never found; repeated items
    count once per id; an empty item table marks nothing.
    """
    at = docs.columns.index(text_col)
    marked, earlier = docs, []
    for ids, texts in _item_blocks(items, item_id, item_text, block_bytes):
        grams = docs.sparkSession.sparkContext.broadcast(TestGrams(ids, texts, window))
        name = free_name(marked, into)

        def scan(batch: pa.RecordBatch, grams=grams) -> list[pa.Array]:
            n_words, found, hits = grams.value.scan(batch.column(at))
            return [pa.StructArray.from_arrays(
                [pa.array(n_words, pa.int64()), pa.array([len(h) for h in hits], pa.int64()),
                 pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                 pa.array([h.tolist() for h in hits], pa.list_(pa.int32()))], names=MARKS.names)]

        marked = append_columns(marked, [T.StructField(name, MARKS)], scan)
        earlier.append(name)
    if len(earlier) == 1:
        return marked
    hits = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n).hits for n in earlier)))))
    found = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(n)["items"] for n in earlier)))))
    joined = F.struct(F.col(earlier[0]).n_words.alias("n_words"), F.size(hits).cast("long").alias("n_hit"),
                      found.alias("items"), hits.alias("hits"))
    return marked.withColumn(earlier[0], joined).drop(*earlier[1:])


def cut_words(text: str | None, hits: list[int]) -> str | None:
    """``text`` without the bytes from the first to the last word of each run in ``hits``."""
    if not hits:
        return text
    part = next(slices(pa.array([text])))
    found = words(part, _TABLE)
    numbers = np.asarray(hits)
    breaks = np.flatnonzero(np.diff(numbers) > 1)
    keep = np.ones(len(part.data), dtype=bool)
    for a, b in zip(numbers[np.r_[0, breaks + 1]], numbers[np.r_[breaks, len(numbers) - 1]], strict=True):
        keep[found.start[a]:found.end[b]] = False
    return part.data[keep].tobytes().decode()


def remove_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every hit passage cut out of its text; texts left without words go.

    Texts without a hit, empty and null ones included, stay as they are. Takes the options
    of ``mark_contamination``.
    """
    into = free_name(docs, "contamination")
    marked = mark_contamination(docs, items, text_col, into=into, **options)
    at, marks = marked.columns.index(text_col), marked.columns.index(into)
    name = free_name(marked, "cleaned")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        hits = pc.struct_field(batch.column(marks), "hits")
        touched = pc.greater(pc.list_value_length(hits), 0).to_numpy(zero_copy_only=False)
        texts = batch.column(at)
        return [pa.array([cut_words(texts[i].as_py(), hits[i].as_py()) if touched[i] else texts[i].as_py()
                          for i in range(len(texts))], pa.string())]

    emptied = (F.col(into).n_hit > 0) & (F.col(into).n_hit == F.col(into).n_words)
    cleaned = append_columns(marked.where(~emptied), [T.StructField(name, T.StringType())], cut)
    return cleaned.select(*(F.col(name).alias(c) if c == text_col else F.col(c) for c in docs.columns))
