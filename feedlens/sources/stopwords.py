"""The stop-word list: one exact word per line.

No trimming and no case folding: a word with a trailing space or carriage return is a
different word, and an empty line is the empty word. Tokens only ever hold a-z0-9, so
such entries match nothing, exactly as in the file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Above this many distinct words, token filtering switches from an in-expression hash set
# to a broadcast-free anti join.
MAX_INLINE_STOPWORDS = 200_000


def load_stopwords(df: DataFrame, col: str = "word") -> DataFrame:
    """Distinct stop words, compared exactly."""
    return df.select(df[col].alias("word")).where("word IS NOT NULL").distinct()


def read_stopword_file(spark: SparkSession, path: str) -> DataFrame:
    """A text file with one stop word per line, as ``load_stopwords`` expects.

    Lines are split at line feeds only, so a carriage return stays part of its word.
    """
    return load_stopwords(spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "word"))


def stopword_list(stopwords: DataFrame) -> list[str] | None:
    """The words as a Python list when there are at most ``MAX_INLINE_STOPWORDS``.

    Returns None for a larger list; callers then filter with a join instead.
    """
    words = load_stopwords(stopwords).limit(MAX_INLINE_STOPWORDS + 1).collect()
    if len(words) > MAX_INLINE_STOPWORDS:
        return None
    return [r.word for r in words]
