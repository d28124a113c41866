WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
checked AS (
    SELECT *, coalesce(
        ts IS NOT NULL AND speed IS NOT NULL AND fuel_level IS NOT NULL AND engine_temp IS NOT NULL
        AND length(vin) <= 20 AND length(location_name) <= 100, false) AS is_valid
    FROM reading_feed
),
added AS (
    SELECT home, received_at::DATE AS day
    FROM checked ANTI JOIN vehicle_logs USING (vin, ts) JOIN ranges ON vin BETWEEN low AND high
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY vin, ts ORDER BY received_at, message_id) = 1
)
SELECT received_day, r.home AS fragment_name,
       (SELECT count(*) FROM added a WHERE a.home = r.home AND a.day = received_day) AS added_count,
       (SELECT count(*) FROM added a WHERE a.home = r.home AND a.day <= received_day)
       + (SELECT count(*) FROM placed p WHERE p.fragment_name = r.home) AS total_count
FROM (SELECT DISTINCT received_at::DATE AS received_day FROM reading_feed), ranges r
