"""Packing the tokens of documents into training sequences of one size with little padding.

A document longer than a sequence fills whole sequences, and its rest is packed with others.
What matters for that is only how many pieces have each length: a table with at most one row
per length, whatever the size of the corpus. The lengths are placed longest first, each into
the shortest packs with room for it, all packs of one pattern at a time. The finished patterns
then say for the first, second, ... piece of every length which sequence it belongs to and
where; pieces are numbered within their length, and joined to the patterns by that rank.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import run_folder, ship_package

_ID_BYTES = 4
_PIECES = "start long, length long, doc_tokens long, ids binary, part int, nth long"


class WordEncoder:
    """Token ids of texts as little-endian 32-bit values.

    Where a tokenizer drops white space, each word is encoded once and remembered, up to
    ``memory`` bytes of words and ids; other tokenizers encode whole texts.
    """

    def __init__(self, path: str, memory: int = 24 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = re.compile("|".join(re.escape(t.content) for t in added.values()) or r"(?!)")
        #: An added token that is found between any two words, and its id.
        self.mark = next(((t.content, i) for i, t in added.items() if t.special and not (t.single_word or t.normalized)), None)
        self.known: dict[bytes, bytes] = {}
        self.memory, self.held = memory, 0
        once, apart = self._encode([" a  b\n", "a", "b"])[0], self._encode(["a", "b"])
        self.by_word = once == b"".join(apart)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """As ``_encode`` for words, as texts of many words with an added token between them."""
        plain = [w for w in words if not self.added.search(w)]
        if self.mark is None or len(plain) < len(words):
            held = dict(zip(plain, self._encode_words(plain), strict=True)) if self.mark else {}
            others = [w for w in words if w not in held]
            held.update(zip(others, self._encode(others), strict=True))
            return [held[w] for w in words]
        out, (name, number) = [], self.mark
        for first in range(0, len(words), 20_000):
            ids = self._encode([name.join(words[first:first + 20_000])])[0]
            ends = np.flatnonzero(np.frombuffer(ids, np.uint32) == number) * _ID_BYTES
            out += [ids[i:j] for i, j in zip([0, *(ends + _ID_BYTES).tolist()], [*ends.tolist(), len(ids)], strict=True)]
        return out

    def encode(self, texts: pa.Array | list[bytes | None]) -> list[bytes]:
        """Ids of each UTF-8 text; none for null and empty ones."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary()).cast(pa.string())
        if not self.by_word:
            return self._encode([text or "" for text in texts.to_pylist()])
        if self.held > self.memory:
            self.known, self.held = {}, 0
        cut = pc.ascii_split_whitespace(texts)
        words = cut.values.dictionary_encode()
        distinct = words.dictionary.cast(pa.binary()).to_pylist()
        fresh = [word for word in distinct if word and word not in self.known]
        ids = self._encode_words([word.decode() for word in fresh])
        self.known.update(zip(fresh, ids, strict=True))
        self.held += sum(map(len, fresh)) + sum(map(len, ids))
        found = pa.array([self.known.get(word, b"") for word in distinct], pa.large_binary()).take(words.indices)
        _, ends, data = found.buffers()
        ends = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [bytes(data[i:j]) for i, j in zip(ends[:-1], ends[1:], strict=True)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _token_pieces(path: str, size: int, end_id: int):
    """Cut each document's ids into pieces, numbered within their length in each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(path), TaskContext.get().partitionId()
        end, seen = array("I", [end_id]).tobytes(), np.zeros(size + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                owner, start, ids, total, nth = [], [], [], [], []
                for i, held in enumerate(encoder.encode(rows.column(1))):
                    held += end
                    for at in range(0, len(held), size * _ID_BYTES):
                        piece = held[at:at + size * _ID_BYTES]
                        owner.append(i)
                        start.append(at // _ID_BYTES)
                        ids.append(piece)
                        total.append(len(held) // _ID_BYTES)
                        nth.append(int(seen[len(piece) // _ID_BYTES]))
                        seen[len(piece) // _ID_BYTES] += 1
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                     pa.array([len(p) // _ID_BYTES for p in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary()),
                     pa.array([part] * len(ids), pa.int32()), pa.array(nth, pa.int64())],
                    names=["id", "start", "length", "doc_tokens", "ids", "part", "nth"])

    return run


def pack_lengths(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Patterns of lengths that fit into ``size``, with the number of sequences of each.

    Lengths are placed longest first into the shortest packs, those with the most room. Packs
    of one pattern are filled together, so the work depends on the lengths, not on the counts.
    """
    packed, by_room = [], defaultdict(list)

    def keep(packs: int, pattern: list[int], room: int) -> None:
        (by_room[room] if room else packed).append((packs, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max(by_room, default=0)
            if room < length:
                # None has room: new packs take as many of this length as they can.
                each = min(size // length, left)
                keep(left // each, [length] * each, size - each * length)
                left %= each
                continue
            packs, pattern = by_room[room].pop()
            if packs > left:
                by_room[room].append((packs - left, pattern))
            elif not by_room[room]:
                del by_room[room]
            keep(min(packs, left), [*pattern, length], room - length)
            left -= min(packs, left)
    return packed + [pack for packs in by_room.values() for pack in packs]


def _slots(patterns: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each length go where: length, first and last rank, first sequence, offset."""
    out, used, sequence = [], defaultdict(int), 0
    for packs, pattern in patterns:
        offset = 0
        for length in pattern:
            out.append((length, used[length], used[length] + packs - 1, sequence, offset))
            used[length] += packs
            offset += length
        sequence += packs
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """A row per piece of a document: the id, start, length, doc_tokens, ids, sequence_id and offset.

    ``ids`` holds the piece's token ids as little-endian 32-bit values; ``end_id`` follows each
    document, so null and empty texts are one token. Each token is in exactly one piece, and the
    pieces of a sequence follow each other from offset 0. Only texts longer than ``size`` tokens
    are cut. Repeated rows and rows without an id are packed like others. An empty table packs
    nothing. The tokens are stored once, in the shared folder, and never sorted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = run_folder(spark, "packing")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    texts.mapInArrow(_token_pieces(tokenizer_path, size, end_id), f"id {kind}, {_PIECES}").write.option(
        "compression", "zstd").parquet(f"{store}/pieces")
    pieces = spark.read.parquet(f"{store}/pieces")

    pieces.groupBy("part", "length").count().write.parquet(f"{store}/lengths")
    held = spark.read.parquet(f"{store}/lengths")
    counts = {r.length: r.n for r in held.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most ``size`` rows
    slots = spark.createDataFrame(_slots(pack_lengths(counts, size)), "of long, first long, last long, sequence long, offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = held.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))

    rank = F.col("before") + F.col("nth")
    # The number of slots depends on the sequence size alone, so they fit in every task.
    return (pieces.join(begins, ["part", "length"])
            .join(F.broadcast(slots), (F.col("length") == F.col("of")) & rank.between(F.col("first"), F.col("last")))
            .select(F.col("id").alias(id_col), "start", "length", "doc_tokens", "ids",
                    (F.col("sequence") + rank - F.col("first")).alias("sequence_id"), "offset"))
