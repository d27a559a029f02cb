"""Quality rules whose cutoffs follow the corpus, per language and source.

Each text is measured with array functions inside its own row, so nothing is shuffled for
it. The spread of each measure is then summarised in quantile sketches per language and
source. Sketches merge: a group with few texts takes the merged sketches of its language,
and a language with few texts those of the corpus. A cutoff lies a number of upper spreads
beyond the median, so a group of odd but normal texts keeps them, and only outliers go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.rows import free_name
from feedlens.session import run_folder

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Measures judged by adaptive cutoffs, with the least distance from the median that counts as odd.
ADAPTIVE = {"symbol_share": 0.05, "dup_line_share": 0.5, "repeat_share": 0.3, "word_length": 4.0}


def measure_quality(df: DataFrame, text_col: str = "text") -> tuple[DataFrame, str]:
    """``df`` with a struct of counts per text, and the struct's name.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier
    line) and n_repeat_words (words inside a run of three words that the text has twice or
    more). All are 0 for null and empty texts.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    names = {k: free_name(df, f"q_{k}") for k in ("words", "lines", "runs", "places", "measures")}
    words, lines, runs, places = (F.col(names[k]) for k in ("words", "lines", "runs", "places"))
    n = F.size(words)
    hashed = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.struct(
        F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1)).alias("h"), i.alias("i")))
    repeated = F.filter(runs, lambda x, k: (x.h == F.get(runs, k - 1).h) | (x.h == F.get(runs, k + 1).h))
    covered = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
    out = (
        df.withColumn(names["words"], F.array_remove(F.split(text, r"[ \t-\r]+"), ""))
        .withColumn(names["lines"], F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")))
        .withColumn(names["runs"], F.when(n >= 3, F.sort_array(hashed)).otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
        .withColumn(names["places"], F.sort_array(F.transform(repeated, lambda x: x.i)))
    )
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.char_length(F.translate(text, WHITE, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0), lambda a, b: a + b).cast("long").alias("n_repeat_words"),
        F.size(lines).cast("long").alias("n_lines"),
    )
    return out.select(*df.columns, measures.alias(names["measures"])), names["measures"]


def _shares(measures: Column) -> dict[str, Column]:
    """The adaptive measures of a text with words, as doubles."""
    m = measures
    return {
        "symbol_share": F.try_divide(m.n_symbols, m.word_chars),
        "dup_line_share": F.try_divide(m.n_dup_lines, m.n_lines),
        "repeat_share": F.try_divide(m.n_repeat_words, m.n_words),
        "word_length": F.try_divide(m.word_chars, m.n_words),
    }


def adaptive_cutoffs(measured: DataFrame, measures: str, groups: tuple[str, str] = ("lang", "source"),
                     min_rows: int = 200, spreads: float = 5.0) -> DataFrame:
    """Upper cutoff of each adaptive measure per (language, source).

    A cutoff is the median plus ``spreads`` times the distance from the median to the 75 %
    quantile, at least the measure's own least distance. Null languages and sources form
    their own groups; a group whose texts have no words has no cutoffs.
    """
    lang, source = groups
    shares = _shares(F.col(measures))
    small = (measured.where(F.col(measures).n_words > 0).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
             .agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(k) for k, c in shares.items())))

    def merged(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(k).alias(k) for k in shares))

    joined = small.alias("s").join(merged(small, "lang").alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    overall = merged(small).first()  # one row: a sketch of a few kilobytes per measure
    cutoffs = []
    for k, least in ADAPTIVE.items():
        sketch = (F.when(F.col("s.n") >= min_rows, F.col(f"s.{k}")).when(F.col("l.n") >= min_rows, F.col(f"l.{k}"))
                  .otherwise(F.lit(overall[k])))
        middle, upper = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75))
        cutoffs.append((middle + F.greatest(F.lit(least), spreads * (upper - middle))).alias(k))
    return joined.select("s.lang", "s.source", *cutoffs)


def judge_quality(df: DataFrame, text_col: str = "text", groups: tuple[str, str] = ("lang", "source"),
                  min_words: int = 50, max_repeat_percent: int = 50, min_rows: int = 200,
                  spreads: float = 5.0, carry: list[str] | None = None) -> tuple[DataFrame, str]:
    """The columns ``carry`` of ``df`` (default: all) with a struct of measures, ``base_failed`` and ``kept`` per row, and its name.

    Base rules: at least ``min_words`` words, and at most ``max_repeat_percent`` of them in
    repeated runs. A text that passes them is kept unless one of its measures lies beyond
    the cutoff of its language and source. Rows are stored once in the shared folder, so the
    texts are measured once and never shuffled. Repeated rows are judged alike.
    """
    spark = df.sparkSession
    carry = carry or df.columns
    measured, name = measure_quality(df, text_col)
    store = run_folder(spark, "quality")
    measured.select(*dict.fromkeys([*carry, *groups]), name).write.parquet(f"{store}/measured")
    measured = spark.read.parquet(f"{store}/measured")
    adaptive_cutoffs(measured, name, groups, min_rows, spreads).write.parquet(f"{store}/cutoffs")
    cutoffs = spark.read.parquet(f"{store}/cutoffs").select(
        F.struct("*").alias(free_name(measured, "cutoffs")))
    cut, m = F.col(cutoffs.columns[0]), F.col(name)
    joined = measured.join(cutoffs, F.col(groups[0]).eqNullSafe(cut.lang) & F.col(groups[1]).eqNullSafe(cut.source), "left")
    failed = (m.n_words < min_words) | (100 * m.n_repeat_words > max_repeat_percent * m.n_words)
    odd = F.lit(False)
    for k, share in _shares(m).items():
        odd = odd | F.coalesce(share > cut[k], F.lit(False))
    judged = F.struct(f"{name}.*", failed.alias("base_failed"), (~failed & ~odd).alias("kept"))
    return joined.select(*carry, judged.alias(name)), name


def keep_good_texts(df: DataFrame, **options) -> DataFrame:
    """The rows of ``df`` that ``judge_quality`` keeps, unchanged."""
    judged, name = judge_quality(df, **options)
    return judged.where(F.col(name).kept).select(*df.columns)
