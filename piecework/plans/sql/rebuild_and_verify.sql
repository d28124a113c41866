WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
sizes AS (
    SELECT (SELECT count(*) FROM vehicle_logs) AS original_count, count(*) AS rebuilt_count
    FROM pairs
)
SELECT *, if(original_count = rebuilt_count, 'PASS', 'FAIL') AS validation_result FROM sizes
