WITH measures AS (
    SELECT received_at::DATE AS received_day,
           unnest(['speed', 'fuel_level', 'engine_temp']) AS measure_name,
           unnest([speed, fuel_level, engine_temp]) AS v,
           unnest([0, 5, 70]) AS low, unnest([120, 100, 120]) AS high
    FROM (SELECT DISTINCT * FROM reading_feed)
)
SELECT received_day, measure_name, count(*) AS message_count, count(*) - count(v) AS null_count,
       count(*) FILTER (v < low) AS below_count, count(*) FILTER (v > high) AS above_count,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM measures GROUP BY ALL
