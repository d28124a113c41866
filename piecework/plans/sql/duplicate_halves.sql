WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
sides AS (
    SELECT column_group, fragment_name, vin, ts, count(*) AS copies,
           count(DISTINCT (speed, fuel_level, location_name, engine_temp)) AS versions
    FROM halves GROUP BY ALL
)
SELECT fragment_name, vin, ts,
       coalesce(max(copies) FILTER (column_group = 'Operational'), 0) AS operational_rows,
       coalesce(max(copies) FILTER (column_group = 'Diagnostic'), 0) AS diagnostic_rows,
       operational_rows * diagnostic_rows AS rebuilt_rows, max(versions) > 1 AS has_conflict
FROM sides GROUP BY fragment_name, vin, ts HAVING max(copies) > 1
