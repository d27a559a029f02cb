"""Jobs over the corpus tables: each is a function of (spark, folder of <table>.parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (contamination, jaccard_join, language_model, lexical_search, manifest, packing, pieces, quality,
                          substring_dedup, suffix_dedup, token_counts, toxicity, url_rules)
from feedlens.sources.tables import read_table

#: Hosts and paths a crawl keeps or leaves out.
CRAWL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
               ("net/es/", "block"), ("net/fr/", "block")]


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> F.Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged, name = url_rules.judge_urls(pages, url_rules.rule_table(spark, CRAWL_RULES))
    return judged.select("page_id", f"{name}.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark item, and the items found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = contamination.mark_contamination(docs, read_table(spark, folder, "benchmark"))
    m = F.col("contamination")
    return marked.select("doc_id", m.n_words.alias("n_words"), m.n_hit.alias("n_hit"),
                         F.size(m["items"]).cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort(m["items"]), ","), 256).alias("items_sha256"),
                         (m.n_hit > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_remainder(3) != 1)
    model = toxicity.fit_toxicity(docs, labels)
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (_remainder(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and in tokens of a 50,000-token byte-level BPE."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids with merge-dropout, checked by decoding it again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"), "piece_ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents")
    measured, name = quality.judge_quality(docs, carry=["doc_id"])
    m = F.col(name)
    return measured.select("doc_id", *(m[c].alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing 200-byte passages that occur elsewhere."""
    return suffix_dedup.digest_repeated_bytes(read_table(spark, folder, "documents"))


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after removing 50-word passages of earlier documents."""
    return substring_dedup.digest_repeated_words(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by five-word shingles."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a tenth of them is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = language_model.fit_language_model(docs.where(_remainder(10) != 0))
    lm = F.col("lm")
    return language_model.score_texts(docs, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), lm.n_tokens.alias("n_tokens"), lm.n_known.alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"), lm.base_score.alias("base_score"), lm.score.alias("score"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, checked for half of them against a copy that lost its line ends."""
    docs = read_table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = (_remainder(2) == 0) & F.contains("text", F.lit("\n"))
    copy = manifest.row_digest([F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")) if f == "text" else F.col(f)
                                for f in fields])
    checked = manifest.check_rows(docs, fields, claims=copy)
    text = {name: F.lower(F.hex(name)).alias(name) for name in ("subroot", "root")}
    return checked.select(F.col("id").alias("doc_id"), F.lower(F.hex("digest")).alias("leaf"), *text.values(),
                          F.sha2(F.lower(F.hex("siblings")).cast("binary"), 256).alias("proof_sha256"),
                          F.lower(F.hex("folded")).alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    packed = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item, by the terms they share."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lexical_search.search_documents(docs, read_table(spark, folder, "benchmark"))
