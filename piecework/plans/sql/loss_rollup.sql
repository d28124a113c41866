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
)
SELECT (3 - grouping(fragment_name) - grouping(reading_day) - grouping(location_name))::INT
           AS detail_level,
       fragment_name, reading_day, location_name, count(*) AS source_count,
       count(*) FILTER (has_operational AND has_diagnostic) AS complete_count,
       count(*) FILTER (has_operational AND NOT has_diagnostic) AS operational_only_count,
       count(*) FILTER (has_diagnostic AND NOT has_operational) AS diagnostic_only_count,
       count(*) FILTER (NOT has_operational AND NOT has_diagnostic) AS neither_count
FROM (SELECT *, ts::DATE AS reading_day FROM presence)
GROUP BY ROLLUP (fragment_name, reading_day, location_name) HAVING count(*) > 0
