WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
)
SELECT fragment_name || '_' || column_group AS piece_name,
       count(*) FILTER (is_old) AS archived_count, count(*) FILTER (NOT is_old) AS live_count,
       max(ts) FILTER (is_old) AS last_archived_ts, min(ts) FILTER (NOT is_old) AS first_live_ts
FROM (SELECT *, ts < TIMESTAMP '2025-03-17' AS is_old FROM halves) GROUP BY ALL
