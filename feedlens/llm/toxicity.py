"""Toxicity scores from a character n-gram classifier with naive Bayes feature scales.

A text's features are the distinct runs of five letters or digits (or the blanks between
words) it contains, hashed into buckets. From labelled texts Spark counts, per bucket, the
toxic and the other texts that hold it. The log ratio of the two rates scales the feature;
the buckets whose rates differ most clearly take part in a logistic regression. Scoring is
one pass over the texts with the weights in hand.

Bound: at most ``max_labelled`` labelled rows are learnt from, chosen by a hash of their id.
The model then has a fixed size, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.llm.rows import append_columns, free_name
from feedlens.llm.units import Slice, slices
from feedlens.session import ship_package

GRAM = 5
BUCKET_BITS = 18


def _letters() -> np.ndarray:
    table = np.full(256, 0x20, dtype=np.uint8)
    for low, high in ((0x30, 0x3A), (0x61, 0x7B), (0x80, 0x100)):
        table[low:high] = np.arange(low, high)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


_LETTERS = _letters()


def gram_buckets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every character run of ``part``; each text counts as set in blanks."""
    lengths = np.diff(part.starts)
    spaced = np.full(len(part.data) + 2 * part.rows, 0x20, dtype=np.uint8)
    row_of = np.repeat(np.arange(part.rows), lengths)
    spaced[np.arange(len(part.data)) + 2 * row_of + 1] = _LETTERS[part.data]
    n = len(spaced) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    packed = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        packed <<= np.uint64(8)
        packed |= spaced[i:n + i]
    packed *= np.uint64(0x9E3779B97F4A7C15)
    buckets = (packed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    rows = np.repeat(np.arange(part.rows), lengths + 2)
    inside = rows[:n] == rows[GRAM - 1:]
    return rows[:n][inside], buckets[inside]


@dataclass
class ToxicityModel:
    """Per bucket the weight of a text's having it (0 for most), and the constant term."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        out = np.full(len(column), self.bias)
        for part in slices(column):
            rows, buckets = gram_buckets(part)
            used = np.flatnonzero(self.weights[buckets])
            pairs = np.unique((rows[used] << BUCKET_BITS) | buckets[used])
            np.add.at(out, part.first + (pairs >> BUCKET_BITS), self.weights[pairs & ((1 << BUCKET_BITS) - 1)])
        return 1.0 / (1.0 + np.exp(-np.clip(out, -500, 500)))


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for part in slices(batch.column(0)):
            rows, buckets = gram_buckets(part)
            pairs = np.unique((rows << BUCKET_BITS) | buckets)
            np.add.at(counts, (labels[part.first + (pairs >> BUCKET_BITS)], pairs & ((1 << BUCKET_BITS) - 1)), 1)
    seen = np.flatnonzero(counts.sum(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
                                     names=["bucket", "others", "toxic"])


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient steps on dense features."""
    x = np.c_[x, np.ones(len(x), x.dtype)]  # single precision throughout: the matrix is read twice a step
    y = y.astype(x.dtype)
    gram = x.T @ x
    v = np.ones(len(gram), x.dtype)
    for _ in range(30):
        v = gram @ v
        v /= np.linalg.norm(v)
    size = float(v @ gram @ v) * 1.05 / 4 / len(x) + ridge
    weights = np.zeros(x.shape[1], x.dtype)
    ahead, momentum = weights, 1.0
    for _ in range(steps):
        error = 1.0 / (1.0 + np.exp(-np.clip(x @ ahead, -500, 500))) - y
        slope = x.T @ error / len(x) + ridge * np.r_[ahead[:-1], np.zeros(1, x.dtype)]
        stepped = (ahead - slope / size).astype(x.dtype)
        after = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = (stepped + (momentum - 1) / after * (stepped - weights)).astype(x.dtype)
        weights, momentum = stepped, after
    return weights[:-1], float(weights[-1])


def fit_toxicity(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_labelled: int = 20_000, features: int = 512) -> ToxicityModel:
    """Learn from the texts that ``labels`` marks with 0 or 1.

    Labels that are null, other than 0 or 1, or without a text row are left out; an id
    labelled more than once takes its largest label. With no toxic or no other text to
    learn from, the model scores every text with the smoothed share of toxic labels.
    """
    spark = texts.sparkSession
    ship_package(spark)
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("id").isNotNull())
              .groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    learnt = (texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(chosen), "id").select("text", "label"))
    counted = (learnt.mapInArrow(_bucket_counts, "bucket long, others long, toxic long")
               .groupBy("bucket").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic")).toArrow())
    sizes = {r["label"]: r["count"] for r in learnt.groupBy("label").count().collect()}
    toxic, others = sizes.get(1, 0), sizes.get(0, 0)
    weights = np.zeros(1 << BUCKET_BITS)
    prior = float(np.log((toxic + 0.5) / (others + 0.5)))
    if not toxic or not others:
        return ToxicityModel(weights, prior)
    bucket, in_others, in_toxic = (counted[c].to_numpy() for c in ("bucket", "others", "toxic"))
    rate, base = (in_toxic + 1) / (toxic + 2), (in_others + 1) / (others + 2)
    ratio = np.log(rate / base)
    shared = (in_toxic + in_others + 2) / (toxic + others + 4)
    clear = np.abs(rate - base) / np.sqrt(shared * (1 - shared) * (1 / toxic + 1 / others))
    best = np.lexsort((bucket, -clear))[:features]
    place = np.full(1 << BUCKET_BITS, -1)
    place[bucket[best]] = np.arange(len(best))

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.zeros((batch.num_rows, len(best)), dtype=bool)
            for part in slices(batch.column(0)):
                rows, buckets = gram_buckets(part)
                at = place[buckets]
                bits[part.first + rows[at >= 0], at[at >= 0]] = True
            packed = np.packbits(bits, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in packed], pa.binary()), batch.column(1)],
                                             names=["bits", "label"])

    rows = learnt.mapInArrow(selected, "bits binary, label int").toArrow()
    bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
    x = np.unpackbits(bits, axis=1, count=len(best)).astype(np.float32) * ratio[best].astype(np.float32)
    fitted, bias = _fit_logistic(x, rows["label"].to_numpy())
    weights[bucket[best]] = fitted * ratio[best]
    return ToxicityModel(weights, bias)


def score_toxicity(df: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the probability that each text is toxic; a null text scores as empty."""
    at = df.columns.index(text_col)
    shared = df.sparkSession.sparkContext.broadcast(model)
    return append_columns(df, [T.StructField(free_name(df, into), T.DoubleType())],
                          lambda batch: [pa.array(shared.value.score(batch.column(at)))])
