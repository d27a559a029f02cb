"""From raw documents to training pieces: quality, duplicates, benchmark leaks, encoding.

``STAGES`` lists the steps. Each takes (spark, docs, folder of tables) and returns documents;
``run`` applies them in turn and stores the documents between them in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.contamination import remove_contamination
from feedlens.llm.jaccard_join import keep_one_of_each
from feedlens.llm.pieces import encode_pieces
from feedlens.llm.quality import keep_good_texts
from feedlens.llm.queries import tokenizer_file
from feedlens.llm.suffix_dedup import remove_repeated_bytes
from feedlens.session import run_folder
from feedlens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars set to the length of the text as it is now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return keep_good_texts(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur at more than one place."""
    return _measured(remove_repeated_bytes(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _measured(remove_contamination(docs, read_table(spark, folder, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's SentencePiece ids."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs, store = read_table(spark, sf_dir, "documents"), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
