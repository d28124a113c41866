WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
marked AS (
    SELECT l.*, NOT EXISTS (FROM pairs p WHERE p.vin = l.vin AND p.ts = l.ts) AS is_lost
    FROM vehicle_logs l
)
SELECT location_name,
       count(*) FILTER (NOT is_lost) AS kept_count,
       count(*) FILTER (is_lost) AS lost_count,
       avg(speed) FILTER (NOT is_lost) AS kept_mean_speed,
       avg(speed) FILTER (is_lost) AS lost_mean_speed,
       avg(engine_temp) FILTER (NOT is_lost) AS kept_mean_temp,
       avg(engine_temp) FILTER (is_lost) AS lost_mean_temp
FROM marked GROUP BY ALL
