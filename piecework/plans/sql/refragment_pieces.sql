WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
)
SELECT column_group, h.fragment_name AS old_fragment,
       coalesce(r.fragment_name, 'unplaced') AS new_fragment,
       count(*) AS record_count, count(DISTINCT vin) AS vehicle_count
FROM halves h
LEFT JOIN (FROM fragment_ranges WHERE layout_name = 'next') r ON vin BETWEEN vin_low AND vin_high
GROUP BY ALL
