WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
strays AS (
    SELECT column_group, sibling, fragment_name, vin, ts, home AS home_fragment,
           count(*) AS row_count
    FROM halves LEFT JOIN ranges ON vin BETWEEN low AND high
    WHERE home IS DISTINCT FROM fragment_name GROUP BY ALL
)
SELECT * EXCLUDE (sibling), EXISTS (
    FROM halves p
    WHERE p.column_group = s.sibling AND p.fragment_name = s.home_fragment
      AND p.vin = s.vin AND p.ts = s.ts
) AS partner_at_home
FROM strays s
