WITH checked AS (
    SELECT *, coalesce(
        ts IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL AND engine_temp IS NOT NULL
        AND length(vin) <= 20 AND length(location_name) <= 100, false) AS is_valid
    FROM reading_feed
)
SELECT message_id, ts, vin, speed, fuel_level, location_name, engine_temp
FROM checked ANTI JOIN vehicle_logs USING (vin, ts) WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY vin, ts ORDER BY received_at, message_id) = 1
