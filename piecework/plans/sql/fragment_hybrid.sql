WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
)
SELECT fragment_name || '_Operational' AS piece_name, * EXCLUDE (fragment_name, engine_temp)
FROM placed
UNION ALL BY NAME
SELECT fragment_name || '_Diagnostic' AS piece_name, ts, vin, engine_temp FROM placed
