WITH counts AS (
    SELECT count(*) - count(ts) AS not_null_ts,
           count(*) - count(vin) AS not_null_vin,
           count(*) - count(speed) AS not_null_speed,
           count(*) - count(fuel_level) AS not_null_fuel_level,
           count(*) - count(location_name) AS not_null_location_name,
           count(*) - count(engine_temp) AS not_null_engine_temp,
           count(*) FILTER (length(vin) > 20) AS length_vin,
           count(*) FILTER (length(location_name) > 100) AS length_location_name,
           count(vin || ts) - count(DISTINCT ts || '|' || vin) AS repeated_key,
           (SELECT count(*) FROM reading_feed SEMI JOIN vehicle_logs USING (vin, ts)) AS stored_key
    FROM reading_feed
)
UNPIVOT counts ON COLUMNS(*) INTO NAME constraint_name VALUE violation_count
