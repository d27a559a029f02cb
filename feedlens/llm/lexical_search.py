"""Ranked search for many queries at once through bit-sliced Bloom signatures.

Each document has a Bloom signature of its terms. Signatures of documents of similar size are
stored together and turned on their side: one row of bits per place in the signature, one bit
per document. The rows of a term, combined, say which documents may hold it; they may name too
many documents but never miss one. A term that a document holds 2, 4, 8, ... times is entered
again for each of these counts, so the signature also bounds how often it occurs. Summing the
weights of the query's terms over these rows bounds the score of every document from above.

The documents with the highest bounds are scored exactly first. The last of the best scores
found then excludes every document whose bound lies below it, and all others are scored from
their texts. Nothing is left out by chance: the result equals that of scoring every document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from feedlens.llm.units import byte_table, mix, slices, words
from feedlens.session import run_folder, ship_package

#: Every ASCII byte but digits and letters ends a term.
_TABLE = byte_table(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
_BITS_PER_ENTRY = 10
#: Documents, and bits of signatures, that are stored together at most.
_BLOCK_ROWS, _BLOCK_BITS = 512, 1 << 23
#: Three places of an entry come from one 64-bit hash.
_PLACE_BITS = 21
#: Bytes of query texts that are answered together.
_QUERY_BYTES = 1 << 18


def _places(terms: np.ndarray, level: np.ndarray | int, width: int) -> list[np.ndarray]:
    """Where a term that occurs ``2 ** level`` times or more sets its bits."""
    entry = mix(terms + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level + 1, np.uint64))
    return [(entry >> np.uint64(_PLACE_BITS * k) & np.uint64(width - 1)).astype(np.int64) for k in range(3)]


class _Pending:
    """Documents of one signature width that wait for a full block."""

    def __init__(self, width: int):
        self.width, self.rows = width, min(_BLOCK_ROWS, max(8, _BLOCK_BITS // width))
        self.ids, self.sizes, self.entries = [], [], []

    def block(self) -> dict:
        bits = np.zeros((self.width, len(self.ids)), bool)
        for row, (terms, levels) in enumerate(self.entries):
            for places in _places(terms, levels, self.width):
                bits[places, row] = True
        return {"ids": self.ids, "sizes": self.sizes, "width": self.width, "bits": np.packbits(bits, axis=1).tobytes()}


def _signatures(kind: pa.DataType):
    """Index rows of a partition's documents; those without terms have none."""
    schema = pa.schema([("ids", pa.list_(kind)), ("sizes", pa.list_(pa.int64())), ("width", pa.int32()), ("bits", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, _Pending] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for part in slices(batch.column(1)):
                found = words(part, _TABLE)
                for r, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True)):
                    if a == b:
                        continue
                    terms, counts = np.unique(found.hash[a:b], return_counts=True)
                    levels = np.zeros(len(terms), np.int64)
                    more, level = counts >= 2, 1
                    held = [(terms, levels)]
                    while more.any():
                        held.append((terms[more], np.full(more.sum(), level)))
                        level += 1
                        more = counts >= 1 << level
                    terms, levels = (np.concatenate(x) for x in zip(*held, strict=True))
                    width = 1 << min(_PLACE_BITS, max(6, int(_BITS_PER_ENTRY * len(terms) - 1).bit_length()))
                    into = waiting.setdefault(width, _Pending(width))
                    into.ids.append(names[part.first + r])
                    into.sizes.append(b - a)
                    into.entries.append((terms, levels))
                    if len(into.ids) == into.rows:
                        yield pa.RecordBatch.from_pylist([waiting.pop(width).block()], schema)
        for left in waiting.values():
            yield pa.RecordBatch.from_pylist([left.block()], schema)

    return run


def write_index(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Store the signatures of all texts of ``docs`` in ``folder``, a new folder that all executors can reach."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    schema = f"ids array<{kind.simpleString()}>, sizes array<long>, width int, bits binary"
    rows.mapInArrow(_signatures(to_arrow_type(kind)), schema).write.parquet(folder)


def query_terms(text: str | bytes) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    raw = text.encode() if isinstance(text, str) else text
    return raw.translate(_TABLE.tobytes()).split()


class Queries:
    """Some queries, their distinct terms and, once these are counted, the terms' weights."""

    def __init__(self, texts: list[str]):
        held = [Counter(query_terms(text)) for text in texts]
        self.terms = sorted(set().union(*held)) if held else []
        number = {term: i for i, term in enumerate(self.terms)}
        #: Of each query, the numbers of its terms and how often it holds them.
        self.parts = [(np.array([number[t] for t in h], np.int64), np.array(list(h.values()), np.int64)) for h in held]
        self.hashes = words(next(slices(pa.array([b" ".join(self.terms).decode()]))), _TABLE).hash
        self.order = np.argsort(self.hashes)
        self.sorted = self.hashes[self.order]

    def weigh(self, holders: dict[int, int], documents: int, total: int) -> None:
        """Set the terms' weights, given the number of documents that hold each."""
        self.documents, self.total = documents, max(1, total)
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1)))
                                 for i in range(len(self.terms))], np.int64)

    def length_factor(self, sizes: np.ndarray) -> np.ndarray:
        return 75 + 25 * sizes * self.documents // self.total

    def bounds(self, width: int, sizes: np.ndarray, bits: bytes) -> np.ndarray:
        """Upper bound of each query's score (rows) for each document of an index row."""
        table, n = np.frombuffer(bits, np.uint8).reshape(width, -1), len(sizes)
        factor = 12.0 * self.length_factor(sizes)
        out, before, held = np.zeros((len(self.parts), n)), np.zeros(n), None
        for level in range(int(sizes.max()).bit_length()):
            one, two, three = _places(self.hashes, level, width)
            rows = table[one] & table[two] & table[three]
            held = rows if held is None else held & rows
            if not held.any():
                break
            present = np.unpackbits(held, axis=1, count=n).astype(np.float64)
            # With this bit and not the next, a term occurs less than twice as often.
            most = 2.0 ** (level + 1) - 1
            share = 1e9 * most / (1000 * most + factor)
            for q, (terms, times) in enumerate(self.parts):
                out[q] += (times * self.weights[terms]) @ present[terms] * (share - before)
            before = share
        return out * (1 + 1e-9)

    def scores(self, text: bytes, queries: list[int]) -> list[int]:
        """Exact scores of one text."""
        held = query_terms(text)
        counts = Counter(held)
        factor = 12 * int(self.length_factor(np.array([len(held)]))[0])
        out = []
        for q in queries:
            score = 0
            for term, times in zip(*(x.tolist() for x in self.parts[q]), strict=True):
                tf = counts.get(self.terms[term], 0)
                if tf:
                    score += times * int(self.weights[term]) * (1_000_000_000 * tf // (1000 * tf + factor))
            out.append(score)
        return out


def _count_holders(queries):
    """Of each query term, the documents of a partition that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        counts = np.zeros(len(q.terms), np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                found = words(part, _TABLE)
                at = np.minimum(np.searchsorted(q.sorted, found.hash), len(q.sorted) - 1)
                hit = np.flatnonzero(q.sorted[at] == found.hash)
                row = np.searchsorted(found.bounds, hit, side="right") - 1
                once = np.unique(row * len(q.terms) + q.order[at[hit]])
                counts += np.bincount(once % len(q.terms), minlength=len(q.terms))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(counts[held])], names=["term", "holders"])

    return run


def _likely(queries, least: np.ndarray | None, k: int, kind: pa.DataType):
    """Documents whose bound reaches ``least`` of a query, or, without it, the ``k`` highest bounds of each partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        floor = np.full(len(q.parts), 0.0) if least is None else least
        query, bound, name = np.zeros(0, np.int64), np.zeros(0), []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(name, kind), pa.array(bound)], names=["query", "id", "bound"])

        for batch in batches:
            for row in batch.to_pylist():
                reach = q.bounds(row["width"], np.array(row["sizes"], np.int64), row["bits"])
                a, b = np.nonzero((reach >= floor[:, None]) & (reach > 0))
                query, bound = np.r_[query, a], np.r_[bound, reach[a, b]]
                name += [row["ids"][i] for i in b.tolist()]
                if least is not None:
                    yield packed()
                    query, bound, name = query[:0], bound[:0], []
                elif len(query) > 4 * k * len(q.parts):
                    order = np.lexsort((-bound, query))
                    first = np.searchsorted(query[order], query[order])
                    kept = order[np.arange(len(order)) - first < k]
                    query, bound, name = query[kept], bound[kept], [name[i] for i in kept.tolist()]
                    for i in np.flatnonzero(np.bincount(query, minlength=len(q.parts)) == k):
                        floor[i] = bound[query == i].min()
        yield packed()

    return run


def _exact(queries):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = queries.value
        for batch in batches:
            wanted = batch.column(1).to_pylist()
            texts = batch.column(2).cast(pa.binary())
            scores = [s for i, held in enumerate(wanted) for s in q.scores(texts[i].as_py() or b"", held)]
            owner = pa.array(np.repeat(np.arange(len(wanted)), list(map(len, wanted))))
            yield pa.RecordBatch.from_arrays([pa.array([x for held in wanted for x in held], pa.int32()), batch.column(0).take(owner),
                                              pa.array(scores, pa.int64())], names=["query", "id", "score"])

    return run


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     item_id: str = "item_id", item_text: str = "text", index: str | None = None) -> DataFrame:
    """The ``k`` best documents of each item: item id, rank, document id and score.

    ``index`` is a folder that ``write_index`` filled for the same documents; without it one is
    built. Scores weigh rare terms and short texts up; those of 0 are no match. Equal scores
    are ranked by ascending id, null ids first. Null and empty texts match nothing, repeated
    items are answered once, and repeated documents each have a rank.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = run_folder(spark, "search")
    if index is None:
        index = f"{store}/index"
        write_index(docs, index, id_col, text_col)
    signatures = spark.read.parquet(index)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType
    sizes = signatures.select(F.size("ids").alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("terms"))
    documents, total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def scored(pairs: DataFrame, queries, name: str) -> DataFrame:
        """Exact scores of (query, id) pairs. Stored first, so that a small table is sent to the texts."""
        pairs.groupBy("id").agg(F.collect_set("query").alias("queries")).write.parquet(f"{store}/{name}")
        wanted = spark.read.parquet(f"{store}/{name}").withColumnRenamed("id", "wanted")
        found = texts.join(wanted, F.col("id").eqNullSafe(F.col("wanted"))).select("id", "queries", "text")
        return found.mapInArrow(_exact(queries), f"query int, id {kind.simpleString()}, score long").where("score > 0")

    asked = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text")).where("text is not null").distinct()
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = -(-size // _QUERY_BYTES) or 1
    best = None
    for b in range(blocks):
        held = asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()  # about _QUERY_BYTES of text
        queries = Queries([r.text for r in held])
        if not queries.terms:
            held, queries = held[:0], Queries([])
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(held)],
                                      T.StructType([T.StructField("query", T.IntegerType()), T.StructField(item_id, asked.schema["item"].dataType)]))
        if held:
            sent = spark.sparkContext.broadcast(queries)
            counts = texts.select("text").mapInArrow(_count_holders(sent), "term int, holders long").groupBy("term").agg(F.sum("holders").alias("n"))
            queries.weigh({r.term: r.n for r in counts.collect()}, documents, total)
            sent = spark.sparkContext.broadcast(queries)
            arrow, schema = to_arrow_type(kind), f"query int, id {kind.simpleString()}, bound double"
            first = signatures.mapInArrow(_likely(sent, None, k, arrow), schema)
            top = Window.partitionBy("query").orderBy(F.desc("bound"))
            first = first.withColumn("place", F.row_number().over(top)).where(F.col("place") <= k)
            last = Window.partitionBy("query").orderBy(F.desc("score"))
            known = scored(first, sent, f"first-{b}").withColumn("place", F.row_number().over(last)).where(F.col("place") == k)
            least = np.zeros(len(held))
            for r in known.collect():
                least[r["query"]] = r.score
            found = scored(signatures.mapInArrow(_likely(sent, least, k, arrow), schema), sent, f"all-{b}")
            order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        else:
            ranked = spark.createDataFrame([], f"query int, id {kind.simpleString()}, score long, rank int")
        part = ranked.join(F.broadcast(names), "query").select(item_id, "rank", F.col("id").alias(id_col), "score")
        best = part if best is None else best.union(part)
    return best
