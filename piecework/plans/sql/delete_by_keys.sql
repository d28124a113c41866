WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
remaining AS (
    SELECT * FROM halves
    ANTI JOIN (FROM delete_requests WHERE request_kind = 'reading')
    USING (column_group, fragment_name, vin, ts)
)
SELECT column_group, fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
FROM remaining
