"""Brute-force DuckDB reference queries that define the expected output of the exact jobs."""

_LOWER_CASE = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_CASE} AS content FROM documents)
WINDOW equals AS (PARTITION BY content)
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place,
           phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
WITH docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i : i + size - 1], ' ')
                            FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), doc_windows AS (
    SELECT doc_id, place, size, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM items WHERE size > 0) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS hit
    FROM doc_windows JOIN item_windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
