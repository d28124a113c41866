WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
checked AS (
    SELECT *, coalesce(
        ts IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL AND engine_temp IS NOT NULL
        AND length(vin) <= 20 AND length(location_name) <= 100, false) AS is_valid
    FROM reading_feed
)
SELECT DISTINCT message_id, if(is_valid, coalesce(home, 'uncovered'), 'invalid') AS destination,
       ts, vin, speed, fuel_level, location_name, engine_temp
FROM checked LEFT JOIN ranges ON vin BETWEEN low AND high
