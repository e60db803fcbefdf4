"""DuckDB reference implementations of the corpus queries that are fully expressible in SQL, used by the tests."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM words WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT overlap.doc_id, other
    FROM overlap JOIN sizes a ON a.doc_id = overlap.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, min(target) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
