"""DuckDB reference queries for cross-checking the corpus jobs that can be expressed in SQL."""

_LOWERCASED_TEXT = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                           'abcdefghijklmnopqrstuvwxyz')"""
_WORDS = rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item, words[start:start + 9] AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
          FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0)
), phrases AS (
    SELECT doc_id, unnest([{{'start': i, 'phrase': words[i:i + width - 1]}}
                           FOR i IN range(1, len(words) - width + 2)]) AS found
    FROM worded, (SELECT DISTINCT len(phrase) AS width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item, found.start + unnest(range(len(phrase))) AS word
          FROM phrases JOIN windows ON found.phrase = phrase)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
"""
