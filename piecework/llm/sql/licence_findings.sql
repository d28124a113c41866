WITH docs AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs
), places AS (
    SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
        ) AS phrase,
        CASE
            WHEN phrase = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN phrase[:2] = ['apache', 'license'] THEN 'apache'
            WHEN phrase[:2] = ['cc', 'by'] THEN 'cc-by'
            WHEN phrase[:2] = ['mit', 'license'] THEN 'mit'
        END AS label
    FROM placed
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, len(words)
