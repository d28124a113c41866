WITH checked AS (
    SELECT *, coalesce(
        ts IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL AND engine_temp IS NOT NULL
        AND length(vin) <= 20 AND length(location_name) <= 100, false) AS is_valid
    FROM reading_feed
),
messages AS (
    SELECT DISTINCT message_id, received_at, vin, ts, CASE
        WHEN ts IS NULL OR vin IS NULL OR speed IS NULL OR fuel_level IS NULL
          OR location_name IS NULL OR engine_temp IS NULL THEN 'null_value'
        WHEN NOT is_valid THEN 'too_long'
        WHEN EXISTS (FROM vehicle_logs l WHERE l.vin = c.vin AND l.ts = c.ts) THEN 'stored_key'
    END AS fault
    FROM checked c
)
SELECT message_id, vin, ts, coalesce(fault, if(
    row_number() OVER (PARTITION BY fault, vin, ts ORDER BY received_at, message_id) > 1,
    'repeated_key', 'loaded')) AS outcome
FROM messages
