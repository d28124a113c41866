WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
source AS (
    SELECT coalesce(home, 'none') AS fragment_name, vin, ts
    FROM vehicle_logs LEFT JOIN ranges ON vin BETWEEN low AND high
),
counts AS (
    SELECT fragment_name, vin, count(*) FILTER (kind = 'source') AS source_count,
           count(*) FILTER (kind = 'rebuilt') AS rebuilt_count,
           count(*) FILTER (kind = 'lost') AS lost_count
    FROM (
        SELECT fragment_name, vin, 'source' AS kind FROM source
        UNION ALL
        SELECT fragment_name, vin, 'rebuilt' FROM pairs
        UNION ALL
        SELECT fragment_name, vin, 'lost' FROM source ANTI JOIN pairs USING (fragment_name, vin, ts)
    ) GROUP BY ALL
)
SELECT *, rebuilt_count - source_count + lost_count AS surplus_count,
       if(source_count = rebuilt_count, 'PASS', 'FAIL') AS validation_result
FROM counts
