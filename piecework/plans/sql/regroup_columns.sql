WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
single AS (
    SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY fragment_name, vin, ts) = 1
)
SELECT 'Motion' AS column_group, * REPLACE (NULL::INT AS fuel_level, NULL::INT AS engine_temp)
FROM single
UNION ALL
SELECT 'Engine', * REPLACE (NULL AS speed, NULL AS location_name) FROM single
