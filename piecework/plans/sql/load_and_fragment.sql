WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
sizes AS (
    SELECT home, count(vin) AS n
    FROM ranges LEFT JOIN vehicle_logs ON vin BETWEEN low AND high GROUP BY home
)
SELECT 'Source' AS table_name, count(*) AS record_count FROM vehicle_logs
UNION ALL
SELECT home || unnest(['', '_Operational', '_Diagnostic']), n FROM sizes
