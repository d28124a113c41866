WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
presence AS (
    SELECT p.*, o.vin IS NOT NULL AS has_operational, d.vin IS NOT NULL AS has_diagnostic
    FROM placed p
    LEFT JOIN (SELECT DISTINCT fragment_name, vin, ts FROM operational_pieces) o
        USING (fragment_name, vin, ts)
    LEFT JOIN (SELECT DISTINCT fragment_name, vin, ts FROM diagnostic_pieces) d
        USING (fragment_name, vin, ts)
),
down AS (
    SELECT piece_name, hour, count(*) AS expected, count(*) FILTER (NOT is_there) AS missing
    FROM (
        SELECT fragment_name || unnest(['_Operational', '_Diagnostic']) AS piece_name,
               unnest([has_operational, has_diagnostic]) AS is_there, date_trunc('hour', ts) AS hour
        FROM presence
    ) GROUP BY ALL HAVING 2 * missing > expected
)
SELECT piece_name, min(hour) AS window_start, max(hour) + INTERVAL 1 HOUR AS window_end,
       sum(expected)::BIGINT AS expected_count, sum(missing)::BIGINT AS missing_count
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY piece_name ORDER BY hour)) AS stretch
    FROM down
) GROUP BY piece_name, stretch
