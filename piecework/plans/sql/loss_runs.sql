WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
marked AS (
    SELECT l.*, NOT EXISTS (FROM pairs p WHERE p.vin = l.vin AND p.ts = l.ts) AS is_lost
    FROM vehicle_logs l
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_lost) OVER (PARTITION BY vin ORDER BY ts) AS survivors
    FROM marked
)
SELECT vin, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS lost_count
FROM numbered WHERE is_lost GROUP BY vin, survivors
