"""DuckDB reference implementations of the corpus queries, to verify them independently of Spark.

They read the tables by name, and favour readability over performance.
"""

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY bare ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       doc_id = keep_id AS kept,
       sha256(bare) AS text_sha256
FROM texts
"""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, count(*) OVER next = 13 AS is_whole,
           string_agg(word, ' ') OVER next AS passage
    FROM words
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_repeat
    FROM windows),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, words[start + 1 : start + 10] AS passage
    FROM (SELECT *, unnest(range(greatest(len(words) - 9, 1))) AS start FROM items)
    WHERE len(words) > 0),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
places AS (
    SELECT doc_id, place, list(word) OVER next AS ahead
    FROM words
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(passage))) AS hit
    FROM places JOIN windows ON ahead[1] = passage[1] AND ahead[1 : len(passage)] = passage),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

BASE_LICENSE_MATCHES = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
places AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER along = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER along = 'public'
                     AND lead(word, 2) OVER along = 'license' THEN 'gpl' END AS label
    FROM words
    WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word,
       max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
