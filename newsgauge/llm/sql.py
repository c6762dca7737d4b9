"""DuckDB versions of the corpus queries expressible in SQL, run on views named after the input tables."""

_NORMALISED_DOCUMENTS = r"""
SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
"""

EXACT_COPIES = f"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM ({_NORMALISED_DOCUMENTS}) WINDOW copies AS (PARTITION BY text)
"""

REPEATED_PASSAGES = f"""
WITH lists AS (SELECT doc_id, [word FOR word IN string_split(text, ' ') IF word <> ''] AS words FROM ({_NORMALISED_DOCUMENTS})),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lists),
windows AS (
    SELECT *, CASE WHEN count(*) OVER twenty = 20 THEN string_agg(word, ' ') OVER twenty END AS phrase
    FROM words WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
repeats AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS seen
    FROM windows),
judged AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
