WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
timed AS (
    SELECT *, date_trunc('hour', ts) AS hour_start,
           stored_at >= hour_start + INTERVAL 2 HOUR AS is_late
    FROM halves
)
SELECT fragment_name, hour_start,
       count(*) FILTER (NOT is_late AND column_group = 'Operational') AS operational_count,
       count(*) FILTER (NOT is_late AND column_group = 'Diagnostic') AS diagnostic_count,
       count(*) FILTER (is_late) AS late_count,
       if(operational_count = diagnostic_count, 'PASS', 'FAIL') AS validation_result
FROM timed GROUP BY fragment_name, hour_start
