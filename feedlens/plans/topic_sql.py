"""Reference SQL (DuckDB) for the topic jobs of ``topic_jobs`` and their streaming forms.

Each constant states, over the raw tables registered as views (``messages``,
``stopwords``, ``feed_catalog``, ``archive_lines``), what a job returns. They are written
independently of the Spark code, straight from the rules: a record is one distinct row
of ``messages``; an item is a record whose payload is valid UTF-8 and one JSON object;
fields are string members; tokens follow the cleaning rules of ``functions.text``.

DuckDB's ``lower`` maps U+0130 to a plain ``i``, where the full Unicode mapping (used by
Spark) gives ``i`` plus U+0307; the token CTE applies that mapping first.
"""

from __future__ import annotations

# Records, items and tokens, shared by the queries below.
ITEMS_CTE = r"""
records AS (SELECT DISTINCT * FROM messages),
decoded AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, value, try(decode(value)) AS txt
  FROM records
),
parsed AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS is_item
  FROM decoded
),
items AS (
  SELECT "partition", "offset", ts,
    CASE WHEN json_type(txt, '$.title') = 'VARCHAR' THEN json_extract_string(txt, '$.title') END AS title,
    CASE WHEN json_type(txt, '$.date') = 'VARCHAR' THEN json_extract_string(txt, '$.date') END AS date,
    CASE WHEN json_type(txt, '$.description') = 'VARCHAR' THEN json_extract_string(txt, '$.description') END AS description,
    CASE WHEN json_type(txt, '$.author') = 'VARCHAR' THEN json_extract_string(txt, '$.author') END AS author,
    CASE WHEN json_type(txt, '$.categories') = 'ARRAY' THEN
      list_transform(CAST(json_extract(txt, '$.categories') AS JSON[]),
                     lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END)
    END AS categories
  FROM (SELECT "partition", "offset", ts, CAST(txt AS JSON) AS txt FROM parsed WHERE is_item)
),
sw AS (SELECT coalesce(list(DISTINCT word), []) AS words FROM stopwords WHERE word IS NOT NULL),
tok AS (
  SELECT i."partition", i."offset", i.ts,
    list_filter(
      regexp_extract_all(
        regexp_replace(
          lower(replace(regexp_replace(coalesce(description, '') || ' ' || coalesce(title, ''), '<[^>]*>', ' ', 'g'),
                        chr(304), 'i' || chr(775))),
          '\\[tnr]', ' ', 'g'),
        '[a-z0-9]{4,}'),
      lambda t: NOT list_contains(sw.words, t) AND strpos(t, 'http') = 0) AS tokens
  FROM items i, sw
),
seqd AS (SELECT *, row_number() OVER (ORDER BY ts, "partition", "offset") AS seq FROM tok),
tf AS (
  SELECT seq, "partition", "offset", ts, term, count(*) AS cnt, count(*) / any_value(len(tokens)) AS tf
  FROM (SELECT seq, "partition", "offset", ts, tokens, unnest(tokens) AS term FROM seqd)
  GROUP BY seq, "partition", "offset", ts, term
),
run AS (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY seq) AS df FROM tf
)
"""

MESSAGE_TOTALS = r"""
SELECT (SELECT count(*) FROM messages) AS "rows",
       (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM messages)) AS records,
       (SELECT count(*) FROM items) AS items,
       (SELECT count(*) FROM (SELECT DISTINCT "partition", "offset" FROM messages)) - (SELECT count(*) FROM items) AS rejected,
       (SELECT count(*) FROM items WHERE title IS NOT NULL) AS titled
"""

MESSAGE_FIELDS = r"""
SELECT d."partition", d."offset", d.ts AS "timestamp", i.title, i.description
FROM decoded d LEFT JOIN items i USING ("partition", "offset")
"""

DECODED_ITEMS = r"""
SELECT "partition", "offset", ts AS "timestamp", title, date, description, author, categories FROM items
"""

ITEM_TEXT = r"""
SELECT "partition", "offset", coalesce(description, ' ') || ' ' || coalesce(title, ' ') AS text FROM items
"""

STRIPPED_TEXT = r"""
SELECT "partition", "offset",
       regexp_replace(coalesce(description, ' ') || ' ' || coalesce(title, ' '), '<[^>]*>', ' ', 'g') AS text
FROM items
"""

NORMALIZED_TEXT = r"""
SELECT "partition", "offset",
  regexp_replace(
    regexp_replace(
      lower(replace(regexp_replace(coalesce(description, ' ') || ' ' || coalesce(title, ' '), '<[^>]*>', ' ', 'g'),
                    chr(304), 'i' || chr(775))),
      '\\[tnr]', ' ', 'g'),
    '[^a-z0-9]', ' ', 'g') AS text
FROM items
"""

ITEM_TOKENS = r"""
SELECT "partition", "offset", ts AS "timestamp", tokens FROM tok
"""

ITEM_WORDS = r"""
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, word
FROM (SELECT "partition", "offset", unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM tok)
"""

TERM_FREQUENCY = r"""
SELECT "partition", "offset", term, cnt AS "count", tf FROM tf
"""

TERM_PRESENCE = r"""
SELECT DISTINCT "partition", "offset", term FROM tf
"""

RAW_WORDS = r"""
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT "partition", "offset", unnest(w) AS word, unnest(range(len(w))) AS pos
  FROM (SELECT "partition", "offset", regexp_split_to_array(description, '[ \t\n\x0B\f\r]+') AS w
        FROM items WHERE description IS NOT NULL)
)
"""

WINDOWED_WORD_COUNTS = r"""
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000) AS window_end,
       word, count(*) AS "count"
FROM (SELECT ts, unnest(regexp_split_to_array(description, '[ \t\n\x0B\f\r]+')) AS word
      FROM items WHERE description IS NOT NULL)
GROUP BY ALL
"""

WINDOWED_TITLE_COUNTS = r"""
SELECT make_timestamp((epoch_us(d.ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(d.ts) // 5000000) * 5000000 + 5000000) AS window_end,
       i.title, count(*) AS "count"
FROM decoded d LEFT JOIN items i USING ("partition", "offset")
GROUP BY ALL
"""

DISTINCT_TITLES = r"""
SELECT DISTINCT title FROM items WHERE title IS NOT NULL
"""

TITLE_TOKENS = r"""
SELECT title,
  CASE WHEN len(a) = 1 THEN a
       ELSE a[1:coalesce(list_max(list_transform(range(1, len(a) + 1), lambda k: CASE WHEN a[k] <> '' THEN k END)), 0)]
  END AS words
FROM (SELECT title, regexp_split_to_array(lower(replace(title, chr(304), 'i' || chr(775))), '[ \t\n\x0B\f\r]') AS a
      FROM (SELECT DISTINCT title FROM items WHERE title IS NOT NULL))
"""

STOPWORD_SET = r"""
SELECT DISTINCT word FROM stopwords WHERE word IS NOT NULL
"""

ITEM_SEQUENCE = r"""
SELECT "partition", "offset", ts AS "timestamp", seq FROM seqd
"""

PREVIEW_ITEMS = r"""
SELECT s.seq, s."partition", s."offset", i.title, i.description
FROM seqd s JOIN items i USING ("partition", "offset") WHERE s.seq <= 20
"""

CORPUS_REGISTRY = r"""
SELECT term, count(*) AS df, (SELECT count(*) FROM tok) AS n_docs FROM tf GROUP BY term
"""

RUNNING_DOC_FREQUENCY = r"""
SELECT seq, "partition", "offset", term, df FROM run
"""

RUNNING_TFIDF = r"""
SELECT seq, "partition", "offset", term, tf, df, tf * log10(seq / df) AS tfidf FROM run
"""

ALIGNED_REGISTRY = r"""
SELECT seq, "partition", "offset", term, tf, df, seq AS n_docs FROM run
"""

APPENDED_TFIDF = r"""
SELECT seq, "partition", "offset", term, tf * log10(seq / df) AS tfidf FROM run
WHERE ts >= TIMESTAMP '2026-03-08 00:00:00'
"""

TOP_TERMS_PER_ITEM = r"""
SELECT "partition", "offset", term, tfidf, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY tfidf DESC, term) AS rnk
  FROM (SELECT "partition", "offset", term, tf * log10(seq / df) AS tfidf FROM run)
) WHERE rnk <= 5
"""

SCORES_AGAINST_REGISTRY = r"""
SELECT a."partition", a."offset", a.term, a.tf * log10(r.n / r.df) AS tfidf
FROM tf a
JOIN (SELECT term, count(*) AS df,
             (SELECT count(*) FROM tok WHERE ts < TIMESTAMP '2026-03-08 00:00:00') AS n
      FROM tf WHERE ts < TIMESTAMP '2026-03-08 00:00:00' GROUP BY term) r USING (term)
WHERE a.ts >= TIMESTAMP '2026-03-08 00:00:00'
"""

KEYWORD_ROUTES = r"""
SELECT "partition", "offset", list_contains(tokens, 'markets') AS matched FROM tok
"""

KEYWORD_ROUTES_WITH_TOKENS = r"""
SELECT "partition", "offset", tokens, list_contains(tokens, 'markets') AS matched FROM tok
"""

KEYWORD_MATCHES = r"""
SELECT "partition", "offset", ts AS "timestamp", tokens FROM tok WHERE list_contains(tokens, 'markets')
"""

MERGED_ROUTES = r"""
SELECT "partition", "offset", tokens, CASE WHEN list_contains(tokens, 'markets') THEN 'A' ELSE 'B' END AS route
FROM tok
"""

KEYWORD_WINDOW_COUNTS = r"""
SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000) * 5000000 + 5000000) AS window_end,
       count(*) AS items, sum(len(list_filter(tokens, lambda t: t = 'markets'))) AS occurrences
FROM tok WHERE list_contains(tokens, 'markets')
GROUP BY ALL
"""

TOP_WORDS_PER_WINDOW = r"""
SELECT window_start, token, "count", CAST(rnk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "count" DESC, token) AS rnk FROM (
    SELECT make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start, token, count(*) AS "count"
    FROM (SELECT ts, unnest(tokens) AS token FROM tok) GROUP BY ALL
  )
) WHERE rnk <= 10
"""

HOURLY_TERM_PRESENCE = r"""
WITH per_hour AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n FROM tok GROUP BY 1)
SELECT p.hour_start, p.term, p.items, p.items / h.n AS share
FROM (SELECT date_trunc('hour', ts) AS hour_start, term, count(*) AS items FROM tf GROUP BY 1, 2) p
JOIN per_hour h USING (hour_start)
"""

TRENDING_TERMS = r"""
WITH per_hour AS (SELECT date_trunc('hour', ts) AS h, count(*) AS n FROM tok GROUP BY 1),
term_hours AS (SELECT date_trunc('hour', ts) AS h, term, count(*) AS a FROM tf GROUP BY 1, 2),
totals AS (
  SELECT now.h, any_value(now.n) AS n, sum(old.n) AS m
  FROM per_hour now JOIN per_hour old ON old.h < now.h AND old.h >= now.h - INTERVAL 24 HOUR GROUP BY 1
),
compared AS (
  SELECT now.h, now.term, any_value(now.a) AS a, coalesce(sum(old.a), 0) AS b
  FROM term_hours now LEFT JOIN term_hours old ON old.term = now.term AND old.h < now.h AND old.h >= now.h - INTERVAL 24 HOUR
  GROUP BY 1, 2
),
scored AS (
  SELECT h, term, a, b, (a / n - b / m) / sqrt((a + b) / (n + m) * (1 - (a + b) / (n + m)) * (1 / n + 1 / m)) AS z
  FROM compared JOIN totals USING (h) WHERE a * m > b * n
)
SELECT h AS hour_start, CAST(row_number() OVER (PARTITION BY h ORDER BY z DESC, term) AS INT) AS rank, term, a AS items,
  CAST(b AS BIGINT) AS before, z
FROM scored QUALIFY rank <= 10
"""

VOCABULARY_GROWTH = r"""
WITH hours AS (
  SELECT unnest(generate_series(min(date_trunc('hour', ts)), max(date_trunc('hour', ts)), INTERVAL 1 HOUR)) AS hour_start
  FROM tok
),
per_hour AS (SELECT date_trunc('hour', ts) AS hour_start, count(*) AS items FROM tok GROUP BY 1),
firsts AS (
  SELECT date_trunc('hour', first_ts) AS hour_start, count(*) AS new_terms
  FROM (SELECT term, min(ts) AS first_ts FROM tf GROUP BY term) GROUP BY 1
)
SELECT h.hour_start, coalesce(p.items, 0) AS items, coalesce(f.new_terms, 0) AS new_terms,
       sum(coalesce(f.new_terms, 0)) OVER (ORDER BY h.hour_start) AS vocabulary
FROM hours h LEFT JOIN per_hour p USING (hour_start) LEFT JOIN firsts f USING (hour_start)
"""

FREQUENT_TOKENS = r"""
SELECT token, count(*) AS "count" FROM (SELECT unnest(tokens) AS token FROM tok)
GROUP BY token
HAVING count(*) * 1000 >= (SELECT sum(len(tokens)) FROM tok)
"""

RESENT_PAYLOADS = r"""
SELECT value_sha256, records, first_partition, first_offset FROM (
  SELECT lower(sha256(value)) AS value_sha256, count(*) OVER (PARTITION BY value) AS records,
         "partition" AS first_partition, "offset" AS first_offset,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM records WHERE value IS NOT NULL
) WHERE rn = 1 AND records >= 2
"""

TOPIC_RECORDS = r"""
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM records
"""

CATALOG_FETCH_TARGETS = r"""
SELECT url, list_sort(list(entry_no)) AS entry_nos, min(entry_no) AS first_entry_no,
       list_sort(coalesce(list(DISTINCT publisher) FILTER (WHERE publisher IS NOT NULL), [])) AS publishers
FROM feed_catalog WHERE url IS NOT NULL GROUP BY url
"""

ARCHIVE_LINES = r"""
SELECT line_no, line FROM archive_lines
"""

CATEGORY_TERMS = r"""
WITH it AS (
  SELECT t."partition", t."offset", list_distinct(t.tokens) AS terms,
         list_distinct(list_filter(coalesce(i.categories, []), lambda c: c <> '')) AS cats
  FROM tok t JOIN items i USING ("partition", "offset")
),
r AS (SELECT term, count(*) AS r FROM (SELECT unnest(terms) AS term FROM it) GROUP BY term),
s AS (SELECT category, count(*) AS s FROM (SELECT unnest(cats) AS category FROM it) GROUP BY category),
a AS (SELECT category, term, count(*) AS a
      FROM (SELECT category, unnest(terms) AS term FROM (SELECT unnest(cats) AS category, terms FROM it)) GROUP BY category, term),
scored AS (
  SELECT category, term, a AS items, n * pow(CAST(a * n - r * s AS DOUBLE), 2.0)
         / (CAST(r AS DOUBLE) * s * (n - r) * (n - s)) AS chi2
  FROM a JOIN r USING (term) JOIN s USING (category), (SELECT count(*) AS n FROM it) WHERE a * n > r * s
)
SELECT category, term, items, chi2, row_number() OVER (PARTITION BY category ORDER BY chi2 DESC, term) AS rank
FROM scored QUALIFY rank <= 20
"""

SEARCH_ITEMS = r"""
WITH w AS (SELECT word, (SELECT count(*) FROM tok) AS n, (SELECT count(*) FROM tok WHERE list_contains(tokens, word)) AS df
           FROM (VALUES ('storm'), ('flood')) v(word)),
hits AS (SELECT "partition", "offset", sum(len(list_filter(tokens, lambda t: t = word)) / len(tokens) * log10(n / df)) AS score
         FROM tok, w WHERE list_contains(tokens, word) GROUP BY "partition", "offset")
SELECT row_number() OVER (ORDER BY score DESC, h."partition", h."offset") AS rank, h."partition", h."offset", i.title, score
FROM hits h JOIN items i USING ("partition", "offset") QUALIFY rank <= 20
"""

PRODUCER_QUALITY = r"""
WITH d AS (
  SELECT v.producer, date_diff('microsecond', p.ts, timezone('UTC', v.appended_at)) AS delay, NOT is_item AS rejected,
         regexp_matches(hex(value), '^(..)*[89A-F].') AS raw,
         regexp_matches(hex(value), '^(..)*5C75(3[0-9]|[46][1-6]){4}') AS escaped
  FROM parsed p LEFT JOIN deliveries v USING ("partition", "offset")
)
SELECT producer, count(*) AS records, count(*) FILTER (WHERE delay > 5000000) AS late_records,
       quantile_disc(delay, 0.99) AS p99_delay_us, count(*) FILTER (WHERE rejected) AS rejected_records,
       count(*) FILTER (WHERE raw) AS raw_records, count(*) FILTER (WHERE escaped) AS escaped_records
FROM d GROUP BY producer
"""

REFETCH_REQUESTS = r"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY polled_at, poll_id) AS n FROM polls
           WHERE http_status = 200 AND body IS NOT NULL),
last AS (SELECT * FROM r QUALIFY n = max(n) OVER (PARTITION BY url)),
since AS (SELECT r.url, min(r.polled_at) AS at FROM r JOIN last l USING (url)
          WHERE r.n > coalesce((SELECT max(o.n) FROM r o WHERE o.url = r.url AND o.body <> l.body), 0) GROUP BY r.url)
SELECT c.url, list_filter(l.headers, lambda h: lower(h.name) = 'etag' AND h.value IS NOT NULL)[1].value AS if_none_match,
       list_filter(l.headers, lambda h: lower(h.name) = 'last-modified' AND h.value IS NOT NULL)[1].value AS if_modified_since,
       timezone('UTC', s.at) AS unchanged_since
FROM (SELECT DISTINCT url FROM feed_catalog WHERE url IS NOT NULL) c LEFT JOIN last l USING (url) LEFT JOIN since s USING (url)
"""

HEADLINE_TRENDS = r"""
WITH h AS (SELECT date_trunc('hour', ts) AS hour_start, title, count(*) AS count FROM items WHERE title IS NOT NULL GROUP BY ALL)
SELECT h.hour_start, h.title, h.count, coalesce(p.count, 0) AS previous, h.count - coalesce(p.count, 0) AS change
FROM h LEFT JOIN h p ON p.title = h.title AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
"""


def full_sql(body: str) -> str:
    """A reference query with the shared CTEs in front (unused CTEs cost nothing)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + ITEMS_CTE.strip() + ",\n" + body[5:]
    return "WITH " + ITEMS_CTE.strip() + "\n" + body
