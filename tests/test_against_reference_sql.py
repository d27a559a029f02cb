"""Every topic job equals its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from feedlens.plans import feed_jobs, stream_jobs, topic_jobs
from feedlens.plans import topic_sql as sql

from oracle import assert_same

CASES = [
    ("message_totals", topic_jobs.message_totals, sql.MESSAGE_TOTALS),
    ("message_fields", topic_jobs.message_fields, sql.MESSAGE_FIELDS),
    ("decode_messages", topic_jobs.decode_messages, sql.DECODED_ITEMS),
    ("item_text", topic_jobs.item_text_job, sql.ITEM_TEXT),
    ("strip_tags", topic_jobs.strip_tags_job, sql.STRIPPED_TEXT),
    ("normalize_text", topic_jobs.normalize_text_job, sql.NORMALIZED_TEXT),
    ("clean_tokens", topic_jobs.clean_tokens, sql.ITEM_TOKENS),
    ("term_frequency", topic_jobs.term_frequency, sql.TERM_FREQUENCY),
    ("term_presence", topic_jobs.term_presence, sql.TERM_PRESENCE),
    ("raw_words", topic_jobs.raw_words, sql.RAW_WORDS),
    ("windowed_word_counts", topic_jobs.windowed_word_counts, sql.WINDOWED_WORD_COUNTS),
    ("windowed_title_counts", topic_jobs.windowed_title_counts, sql.WINDOWED_TITLE_COUNTS),
    ("distinct_titles", topic_jobs.distinct_titles, sql.DISTINCT_TITLES),
    ("title_tokens", topic_jobs.title_tokens, sql.TITLE_TOKENS),
    ("load_stopwords", topic_jobs.load_stopwords_job, sql.STOPWORD_SET),
    ("item_sequence", topic_jobs.item_sequence, sql.ITEM_SEQUENCE),
    ("preview_items", topic_jobs.preview_items, sql.PREVIEW_ITEMS),
    ("corpus_registry", topic_jobs.corpus_registry, sql.CORPUS_REGISTRY),
    ("merge_registries", topic_jobs.merge_registries, sql.CORPUS_REGISTRY),
    ("running_doc_frequency", topic_jobs.running_doc_frequency, sql.RUNNING_DOC_FREQUENCY),
    ("running_tfidf", topic_jobs.running_tfidf, sql.RUNNING_TFIDF),
    ("align_with_registry", topic_jobs.align_with_registry, sql.ALIGNED_REGISTRY),
    ("append_running_tfidf", topic_jobs.append_running_tfidf, sql.APPENDED_TFIDF),
    ("top_terms_per_item", topic_jobs.top_terms_per_item, sql.TOP_TERMS_PER_ITEM),
    ("score_against_registry", topic_jobs.score_against_registry, sql.SCORES_AGAINST_REGISTRY),
    ("route_by_keyword", topic_jobs.route_by_keyword, sql.KEYWORD_ROUTES),
    ("filter_by_keyword", topic_jobs.filter_by_keyword, sql.KEYWORD_MATCHES),
    ("merge_routes", topic_jobs.merge_routes, sql.MERGED_ROUTES),
    ("keyword_window_counts", topic_jobs.keyword_window_counts, sql.KEYWORD_WINDOW_COUNTS),
    ("top_words_per_window", topic_jobs.top_words_per_window, sql.TOP_WORDS_PER_WINDOW),
    ("hourly_term_presence", topic_jobs.hourly_term_presence, sql.HOURLY_TERM_PRESENCE),
    ("trending_terms", topic_jobs.trending_terms, sql.TRENDING_TERMS),
    ("vocabulary_growth", topic_jobs.vocabulary_growth, sql.VOCABULARY_GROWTH),
    ("approx_frequent_words", topic_jobs.approx_frequent_words, sql.FREQUENT_TOKENS),
    ("resent_payloads", topic_jobs.resent_payloads, sql.RESENT_PAYLOADS),
    ("catalog_fetch_targets", feed_jobs.catalog_fetch_targets, sql.CATALOG_FETCH_TARGETS),
    ("stream_items_to_table", stream_jobs.stream_items_to_table, sql.DECODED_ITEMS),
    ("stream_item_tokens", stream_jobs.stream_item_tokens, sql.ITEM_TOKENS),
    ("stream_item_words", stream_jobs.stream_item_words, sql.ITEM_WORDS),
    ("stream_keyword_routes", stream_jobs.stream_keyword_routes, sql.KEYWORD_ROUTES_WITH_TOKENS),
    ("stream_keyword_matches", stream_jobs.stream_keyword_matches, sql.KEYWORD_MATCHES),
    ("stream_window_title_counts", stream_jobs.stream_window_title_counts, sql.WINDOWED_TITLE_COUNTS),
    ("stream_corpus_registry", stream_jobs.stream_corpus_registry, sql.CORPUS_REGISTRY),
    ("topic_records", stream_jobs.topic_records, sql.TOPIC_RECORDS),
    ("stream_archive_lines", stream_jobs.stream_archive_lines, sql.ARCHIVE_LINES),
    ("category_terms", topic_jobs.category_terms, sql.CATEGORY_TERMS),
    ("search_items", topic_jobs.search_items, sql.SEARCH_ITEMS),
    ("producer_quality", topic_jobs.producer_quality, sql.PRODUCER_QUALITY),
    ("refetch_requests", feed_jobs.refetch_requests, sql.REFETCH_REQUESTS),
    ("live_headline_trends", stream_jobs.live_headline_trends, sql.HEADLINE_TRENDS),
]


@pytest.mark.parametrize("name,job,body", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, job, body):
    assert_same(job(spark, sf001), sf001, sql.full_sql(body))


ODD_CASES = {"decode_messages", "message_fields", "clean_tokens", "running_tfidf", "windowed_title_counts",
             "top_words_per_window", "message_totals", "title_tokens", "resent_payloads", "vocabulary_growth", "trending_terms",
             "search_items", "producer_quality", "refetch_requests", "live_headline_trends"}


@pytest.mark.parametrize("name,job,body", [c for c in CASES if c[0] in ODD_CASES],
                         ids=[c[0] for c in CASES if c[0] in ODD_CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, name, job, body):
    folder = os.path.join(data_dir, "odd")
    assert_same(job(spark, folder), folder, sql.full_sql(body))
