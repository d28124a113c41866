WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
orphans AS (
    SELECT h.*, h.fragment_name || '_' || h.sibling AS missing_fragment
    FROM halves h ANTI JOIN halves p
      ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
     AND p.vin = h.vin AND p.ts = h.ts
)
SELECT *, 'complete' AS completeness, NULL::INT AS last_known_temp FROM pairs
UNION ALL
SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp,
       lower(column_group) || '_only', (
    SELECT d.engine_temp FROM diagnostic_pieces d
    WHERE o.column_group = 'Operational' AND d.fragment_name = o.fragment_name AND d.vin = o.vin
      AND d.engine_temp IS NOT NULL AND d.ts < o.ts AND d.ts >= o.ts - INTERVAL 10 MINUTE
    ORDER BY d.ts DESC, d.engine_temp DESC LIMIT 1
)
FROM orphans o
