"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM compared
WINDOW best_first AS (PARTITION BY content ORDER BY n_code_points DESC, doc_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[start : start + width - 1] AS run
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)
    WHERE width > 0
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
),
runs AS (
    SELECT doc_id, start, word, list(word) OVER onward AS following
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM runs JOIN windows ON word = run[1] AND following[1 : width] = run
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list(DISTINCT item_id::VARCHAR) AS names
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
       coalesce(list_count(names), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(names), ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
