WITH checked AS (
    SELECT *, coalesce(
        ts IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL AND engine_temp IS NOT NULL
        AND length(vin) <= 20 AND length(location_name) <= 100, false) AS is_valid
    FROM reading_feed
),
winners AS (
    SELECT ts, vin, speed, fuel_level, location_name, engine_temp FROM checked WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY vin, ts ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT l.*, 'unchanged' AS merge_action FROM vehicle_logs l ANTI JOIN winners USING (vin, ts)
UNION ALL
SELECT w.*, CASE
    WHEN l.speed IS NULL THEN 'inserted'
    WHEN (w.speed, w.fuel_level, w.location_name, w.engine_temp)
       = (l.speed, l.fuel_level, l.location_name, l.engine_temp) THEN 'unchanged'
    ELSE 'updated'
END
FROM winners w LEFT JOIN vehicle_logs l USING (vin, ts)
