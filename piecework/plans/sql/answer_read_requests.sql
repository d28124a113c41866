WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
matches AS (
    SELECT read_id, p.* FROM read_requests JOIN pairs p ON vin BETWEEN vin_low AND vin_high
    WHERE coalesce(ts >= ts_from, true) AND coalesce(ts < ts_to, true)
)
SELECT read_id, count(vin) AS record_count, avg(speed) AS mean_speed,
       max(engine_temp) AS max_engine_temp
FROM read_requests LEFT JOIN matches USING (read_id) GROUP BY read_id
