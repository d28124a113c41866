WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
)
SELECT column_group, home AS fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
FROM halves JOIN ranges ON vin BETWEEN low AND high
QUALIFY row_number() OVER (
    PARTITION BY column_group, vin, ts
    ORDER BY stored_at DESC, speed DESC NULLS LAST, fuel_level DESC NULLS LAST,
             location_name DESC NULLS LAST, engine_temp DESC NULLS LAST
) = 1
