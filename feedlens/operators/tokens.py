"""Token lists of items, keyword routing and duplicate runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import clean_tokens, item_text, word_runs
from feedlens.sources.stopwords import load_stopwords, stopword_list

KEY = ["partition", "offset"]


def item_tokens(items: DataFrame, stopwords: DataFrame | list[str], min_length: int = 4,
                keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Each item's cleaned tokens, in order with repeats (possibly empty).

    A stop-word list of bounded size is inlined as a hash set inside the expression; a
    larger one is applied with an anti join on exploded tokens, then regrouped.
    """
    words = stopwords if isinstance(stopwords, list) else stopword_list(stopwords)
    if words is not None:
        return item_tokens_from_list(items, words, min_length, keep)
    text = item_text(F.col("description"), F.col("title"), absent="")
    return _tokens_by_join(items.select(*keep, word_runs(text, min_length).alias("_runs")), stopwords, keep)


def item_tokens_from_list(items: DataFrame, stopwords: list[str], min_length: int = 4,
                          keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """``item_tokens`` with the stop words given as a (bounded) Python list."""
    text = item_text(F.col("description"), F.col("title"), absent="")
    return items.select(*keep, clean_tokens(text, stopwords, min_length).alias("tokens"))


def _tokens_by_join(df: DataFrame, stopwords: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    runs = df.select(*keep, F.posexplode_outer("_runs").alias("pos", "word"))
    marked = runs.join(load_stopwords(stopwords).withColumn("_stop", F.lit(True)), "word", "left")
    stays = F.col("_stop").isNull() & F.col("word").isNotNull() & ~F.col("word").contains("http")
    return marked.groupBy(*keep).agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(stays, F.struct("pos", "word")))),
            lambda s: s["word"],
        ).alias("tokens")
    )


def explode_tokens(tokens: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One row per token, with its 0-based place in the item's list."""
    return tokens.select(*keep, F.posexplode("tokens").alias("pos", "word")).withColumn("pos", F.col("pos").cast("int"))


def route_by_keyword(tokens: DataFrame, keyword: str) -> DataFrame:
    """Add ``matched``: the keyword equals one of the item's tokens (whole-token match)."""
    return tokens.withColumn("matched", F.array_contains("tokens", F.lit(keyword)))


def filter_by_keyword(tokens: DataFrame, keyword: str) -> DataFrame:
    """Items one of whose tokens equals the keyword, with their full token lists."""
    return tokens.where(F.array_contains("tokens", F.lit(keyword)))


def merge_routes(*routes: DataFrame) -> DataFrame:
    """Union of routes by column name; repeats kept, no order promised."""
    merged = routes[0]
    for other in routes[1:]:
        merged = merged.unionByName(other)
    return merged


def keyword_routes(tokens: DataFrame, keyword: str) -> tuple[DataFrame, DataFrame]:
    """Route A (tokens contain the keyword) and route B (the others)."""
    routed = route_by_keyword(tokens, keyword)
    return routed.where("matched").drop("matched"), routed.where("NOT matched").drop("matched")


def duplicate_runs(words: DataFrame, partition_by: list[str], order_col: str = "pos",
                   word_col: str = "word", final_runs: bool = False) -> DataFrame:
    """Runs of two or more equal adjacent words within each ``partition_by`` group.

    A run counts only when a different word follows it, unless ``final_runs`` is set.
    ``lag`` marks where a run starts; a running sum of the marks numbers the runs.
    Windows are partitioned by the group (one item's tokens), never globally.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_col)
    marked = words.withColumn(
        "_start", (F.lag(word_col).over(w).isNull() | (F.lag(word_col).over(w) != F.col(word_col))).cast("int")
    ).withColumn("_has_next", F.lead(word_col).over(w).isNotNull())
    numbered = marked.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(*partition_by, "_run").agg(
        F.first(word_col).alias("term"),
        F.min(order_col).cast("int").alias("start_pos"),
        F.count(F.lit(1)).cast("int").alias("run_length"),
        F.max(F.when(~F.col("_has_next"), F.lit(1)).otherwise(F.lit(0))).alias("_is_last"),
    )
    runs = runs.where(F.col("run_length") >= 2)
    if not final_runs:
        runs = runs.where(F.col("_is_last") == 0)
    return runs.select(*partition_by, "term", "start_pos", "run_length")


def duplicate_runs_in_lists(tokens: DataFrame, key: tuple[str, ...] = ("partition", "offset"),
                            final_runs: bool = False) -> DataFrame:
    """``duplicate_runs`` over token lists, computed inside each row with array functions.

    No shuffle: run starts are the positions whose token differs from the previous one,
    and each run's length is the distance to the next start.
    """
    t = F.col("tokens")
    n = F.size(t)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.try_element_at(t, i) != F.try_element_at(t, F.greatest(i - 1, F.lit(1))))),
    )
    with_starts = tokens.select(*key, "tokens", starts.alias("_starts"))
    s_col = F.col("_starts")
    runs = F.transform(
        s_col,
        lambda s, j: F.struct(
            F.try_element_at(t, s).alias("term"),
            (s - 1).cast("int").alias("start_pos"),
            (F.coalesce(F.try_element_at(s_col, j + 2), n + 1) - s).cast("int").alias("run_length"),
            (j + 1 == F.size(s_col)).alias("last"),
        ),
    )
    keep = F.filter(runs, lambda r: (r["run_length"] >= 2) & (F.lit(final_runs) | ~r["last"]))
    return with_starts.select(*key, F.explode(keep).alias("r")).select(
        *key, "r.term", "r.start_pos", "r.run_length"
    )
