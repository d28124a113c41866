WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
)
SELECT ts, vin, speed, fuel_level, location_name, engine_temp,
       count(*) - count(fragment_name) AS source_count, count(fragment_name) AS rebuilt_count
FROM (FROM vehicle_logs UNION ALL BY NAME FROM pairs)
GROUP BY ALL HAVING source_count <> rebuilt_count
