"""Scoring texts with a log-bilinear neural model trained by noise-contrastive estimation.

Words are counted over the whole training corpus. The most frequent ones are units of the
network; every other word belongs to a unit by its last two letters, and takes its share of
that unit by its count. The network predicts a unit from the two before it: the sum of two
context vectors meets each unit's output vector. It learns to tell true units from noise
drawn by frequency; every task passes over its part of the corpus and the weights are
averaged. For scoring, matrix products over all pairs of context units give log-probabilities
that sum to one, so a token costs one lookup.

Counts of the most frequent words travel to the tasks (at most ``FREQUENT`` of them). The
rest stay in a table, which is joined with the rare words of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.units import Slice, byte_table, slices, words
from feedlens.session import run_folder, ship_package

_TABLE = byte_table(lower=True)
FREQUENT = 1 << 18
UNITS, ENDINGS, WIDTH = 256, 64, 16
#: The end of a text counts as a word with this hash, and is the unit after the listed words.
END, END_UNIT = 1, UNITS - ENDINGS - 1
#: Added to every word's count, as if one more unseen word existed.
PRIOR = 0.1


@dataclass
class Tokens:
    """Words of a slice with an end token after each row's."""

    word: np.ndarray
    ending: np.ndarray
    row: np.ndarray
    first: np.ndarray


def tokens(part: Slice) -> Tokens:
    found = words(part, _TABLE)
    n = len(found.hash)
    row = np.repeat(np.arange(part.rows), np.diff(found.bounds))
    place = np.arange(n) + row
    word, ending = np.full(n + part.rows, np.uint64(END)), np.zeros(n + part.rows, np.uint8)
    word[place] = found.hash
    if n:
        last = _TABLE[part.data[found.end - 1]].astype(np.uint32)
        before = np.where(found.end - found.start > 1, _TABLE[part.data[np.maximum(found.end - 2, 0)]], 0)
        ending[place] = ((before * np.uint32(31) + last) * np.uint32(2654435761) >> np.uint32(26)).astype(np.uint8)
    first = found.bounds[:-1] + np.arange(part.rows)
    return Tokens(word, ending, np.repeat(np.arange(part.rows), np.diff(found.bounds) + 1), first)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        word, ending = (np.concatenate([getattr(t, k) for t in held]) for k in ("word", "ending"))
        word, first, count = np.unique(word, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending[first].astype(np.int32)),
                                           pa.array(count)], names=["word", "ending", "n"])

    for batch in batches:
        for part in slices(batch.column(0)):
            held.append(tokens(part))
            size += len(held[-1].word)
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
    if held:
        yield counted()


@dataclass
class LanguageModel:
    """Word counts and network weights. ``counts`` is a stored table of (word, ending, n)."""

    counts: str
    total: int
    distinct: int
    word: np.ndarray
    count: np.ndarray
    unit: np.ndarray
    share: np.ndarray
    noise: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_table"}

    def units(self, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Unit and count of each token; the count is -1 where only the stored table has it."""
        if not len(self.word):
            at = known = np.zeros(len(t.word), np.int64)
        else:
            at = np.minimum(np.searchsorted(self.word, t.word), len(self.word) - 1)
            known = self.word[at] == t.word
        count = np.where(known, self.count[at] if len(self.count) else 0, -1)
        listed = known & (self.unit[at] < END_UNIT) if len(self.unit) else np.zeros(len(at), bool)
        unit = np.where(listed, self.unit[at] if len(self.unit) else 0, END_UNIT + 1 + t.ending)
        return np.where(t.word == END, END_UNIT, unit), count

    def log_probabilities(self) -> np.ndarray:
        """Natural log-probability of each unit after each pair of units, as one matrix."""
        if "_table" not in self.__dict__:
            before, nearer, target, bias = _parts(self.weights)
            self._table = np.empty((UNITS * UNITS, UNITS), np.float32)
            for a in range(UNITS):
                logits = (before[a] + nearer) @ target.T + bias
                top = logits.max(axis=1, keepdims=True)
                self._table[a * UNITS:(a + 1) * UNITS] = logits - top - np.log(np.exp(logits - top).sum(1, keepdims=True))
        return self._table


def _parts(weights: np.ndarray) -> tuple[np.ndarray, ...]:
    size = UNITS * WIDTH
    return (*(weights[i * size:(i + 1) * size].reshape(UNITS, WIDTH) for i in range(3)), weights[3 * size:])


def _contexts(unit: np.ndarray, t: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The unit two before and the unit before each token; END_UNIT before a text."""
    nearer, before = np.r_[END_UNIT, unit[:-1]], np.r_[END_UNIT, END_UNIT, unit[:-2]][:len(unit)]
    second = t.first + 1
    before[second[second < len(unit)]] = END_UNIT
    before[t.first] = nearer[t.first] = END_UNIT
    return before, nearer


def train_noise_contrastive(weights: np.ndarray, noise: np.ndarray, batches: Iterator[tuple[np.ndarray, ...]],
                            seed: int, samples: int = 32, rate: float = 0.05) -> tuple[np.ndarray, int]:
    """One pass of Adagrad steps; returns the new weights and the number of tokens seen."""
    weights = weights.astype(np.float32).copy()
    before, nearer, target, bias = _parts(weights)
    speed = np.full(len(weights), 1e-8, np.float32)
    random, seen, span = np.random.default_rng(seed), 0, np.arange(WIDTH)
    log_noise = np.log(noise * samples).astype(np.float32)

    def gather(index: np.ndarray, slope: np.ndarray) -> np.ndarray:
        return np.bincount((index[:, None] * WIDTH + span).ravel(), slope.ravel(), UNITS * WIDTH)

    for a, b, unit in batches:
        drawn = random.choice(UNITS, samples, p=noise)
        state = before[a] + nearer[b]
        true = 1 / (1 + np.exp(np.einsum("ij,ij->i", state, target[unit]) + bias[unit] - log_noise[unit]))
        false = -1 / (1 + np.exp(-(state @ target[drawn].T + bias[drawn] - log_noise[drawn])))
        slope = true[:, None] * target[unit] + false @ target[drawn]
        step = np.concatenate([gather(a, slope), gather(b, slope),
                               gather(unit, true[:, None] * state) + gather(drawn, false.T @ state),
                               np.bincount(unit, true, UNITS) + np.bincount(drawn, false.sum(0), UNITS)]) / len(unit)
        speed += (step * step).astype(np.float32)
        weights += (rate * step / np.sqrt(speed)).astype(np.float32)
        seen += len(unit)
    return weights, seen


def fit_language_model(docs: DataFrame, text_col: str = "text", passes: int = 1, batch: int = 512) -> LanguageModel:
    """Count the words of all texts and train the network on all their tokens.

    Null texts count as empty ones, which hold an end token only. Without any row the model
    gives every unit the same probability.
    """
    spark = docs.sparkSession
    ship_package(spark)
    store = run_folder(spark, "language-model")
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    (texts.mapInArrow(_count_words, "word long, ending int, n long").groupBy("word")
     .agg(F.first("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{store}/counts"))
    counts = spark.read.parquet(f"{store}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    word, ending, count = (top[c].to_numpy() for c in ("word", "ending", "n"))
    place = np.cumsum(word != END) - 1
    unit = np.where(place < END_UNIT, place, END_UNIT + 1 + ending)
    unit[word == END] = END_UNIT
    listed = unit <= END_UNIT
    sizes = {r["ending"]: (r["n"], r["v"]) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    mass, kinds = np.zeros(UNITS), np.zeros(UNITS)
    np.add.at(mass, unit[listed], count[listed])
    for e in range(ENDINGS):
        n, v = sizes.get(e, (0, 0))
        inside = listed & (ending == e)
        mass[END_UNIT + 1 + e], kinds[END_UNIT + 1 + e] = n - count[inside].sum(), v - inside.sum()
    share = np.where(np.arange(UNITS) > END_UNIT, np.log10(mass + PRIOR * (kinds + 1)), 0.0)
    noise = (mass + 1) / (mass + 1).sum()
    order = np.argsort(word.view(np.uint64))
    model = LanguageModel(f"{store}/counts", total, distinct, word.view(np.uint64)[order], count[order], unit[order], share, noise)
    start = np.random.default_rng(0).normal(0, 0.1, 3 * UNITS * WIDTH)
    model.weights = np.r_[start, np.log(noise)].astype(np.float32)

    def examples(batches: Iterator[pa.RecordBatch], held: LanguageModel) -> Iterator[tuple[np.ndarray, ...]]:
        for rows in batches:
            for part in slices(rows.column(0)):
                t = tokens(part)
                units, _ = held.units(t)
                before, nearer = _contexts(units, t)
                order = np.random.default_rng(len(units)).permutation(len(units))
                for i in range(0, len(order), batch):
                    some = order[i:i + batch]
                    yield before[some], nearer[some], units[some]

    for number in range(passes):
        shared = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared=shared, number=number) -> Iterator[pa.RecordBatch]:
            held = shared.value
            weights, seen = train_noise_contrastive(held.weights, held.noise, examples(batches, held), number)
            yield pa.RecordBatch.from_arrays([pa.array([seen % 64], pa.int32()), pa.array([seen], pa.int64()),
                                              pa.array([weights.tobytes()], pa.binary())], names=["part", "seen", "weights"])

        def average(rows: pa.Table) -> pa.Table:
            seen = rows["seen"].to_numpy()
            every = np.array([np.frombuffer(w, np.float32) for w in rows["weights"].to_pylist()])
            mean = (every * (seen / seen.sum())[:, None]).sum(0).astype(np.float32)
            return pa.table({"seen": [int(seen.sum())], "weights": pa.array([mean.tobytes()], pa.binary())})

        trained = texts.mapInArrow(train, "part int, seen long, weights binary").where("seen > 0")
        means = trained.groupBy("part").applyInArrow(average, "seen long, weights binary").toArrow()
        if len(means):
            model.weights = np.frombuffer(average(means)["weights"][0].as_py(), np.float32)
    return model


def score_texts(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``lm`` per row: n_tokens, n_known, base_score and score.

    ``score`` is the log10 probability of the whole text, its end included; ``base_score``
    that under word frequencies alone. Null and empty texts consist of their end. Any column
    of ``docs`` named ``lm`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("lm")
    store = run_folder(spark, "scores")
    shared = spark.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)
    names = [*(c for c in docs.columns if c != text_col), "lm"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        table = held.log_probabilities()
        for batch in batches:
            out = np.zeros((5, batch.num_rows))
            rare, ends = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for part in slices(batch.column(at)):
                t = tokens(part)
                unit, count = held.units(t)
                before, nearer = _contexts(unit, t)
                seen = np.log10(np.maximum(count, 0) + PRIOR)
                known, classed = count >= 0, unit > END_UNIT
                rows = slice(part.first, part.first + part.rows)
                neural = table[before * UNITS + nearer, unit] / np.log(10) - held.share[unit]
                for i, value in enumerate((None, known & (count > 0), np.where(known, seen, 0), np.where(known & classed, seen, 0), neural)):
                    out[i, rows] = np.bincount(t.row, value, part.rows)
                rare.append(t.word[~known].view(np.int64))
                ends.append(ends[-1][-1] + np.cumsum(np.bincount(t.row[~known], minlength=part.rows)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate(rare)))
            kept = [c for i, c in enumerate(batch.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*kept, pa.StructArray.from_arrays(
                [pa.array(out[0].astype(np.int64)), pa.array(out[1].astype(np.int64)), *(pa.array(x) for x in out[2:]), lists],
                names=["n", "known", "seen", "classed", "neural", "rare"])],
                names=names)

    held = docs.drop(text_col)
    kind = "n long, known long, seen double, classed double, neural double, rare array<long>"
    schema = held.withColumn("lm", F.lit(None).cast(f"struct<{kind.replace(' ', ':')}>".replace(",:", ","))).schema
    # Row numbers are drawn once, as the rows are stored.
    docs.mapInArrow(score, schema).select(F.struct(*held.columns).alias("kept"), "lm", F.monotonically_increasing_id().alias("row")).write.parquet(store)
    rows = spark.read.parquet(store)
    counts = spark.read.parquet(model.counts).select("word", F.col("n").alias("count"))
    found = (rows.select("row", F.explode("lm.rare").alias("word")).join(counts, "word", "left")
             .groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + PRIOR)).alias("log_counts"), F.count("count").alias("met")))
    rest, size = F.coalesce("log_counts", F.lit(0.0)), float(np.log10(model.total + PRIOR * (model.distinct + 1)))
    lm = F.struct(F.col("lm.n").alias("n_tokens"), (F.col("lm.known") + F.coalesce("met", F.lit(0))).alias("n_known"),
                  (F.col("lm.seen") + rest - F.col("lm.n") * size).alias("base_score"),
                  (F.col("lm.neural") + F.col("lm.classed") + rest).alias("score"))
    return rows.join(found, "row", "left").select("kept.*", lm.alias("lm"))
