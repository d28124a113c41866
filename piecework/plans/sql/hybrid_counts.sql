WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
expected AS (
    SELECT home || unnest(['_Operational', '_Diagnostic']) AS piece_name FROM ranges
),
found AS (
    SELECT fragment_name || '_' || column_group AS piece_name, count(*) AS n
    FROM halves GROUP BY ALL
)
SELECT piece_name, coalesce(n, 0) AS record_count FROM expected FULL JOIN found USING (piece_name)
