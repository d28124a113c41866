WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
)
SELECT * EXCLUDE (fragment_name) FROM pairs
