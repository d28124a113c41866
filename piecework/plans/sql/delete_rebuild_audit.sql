WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
deleted AS (
    SELECT * FROM placed WHERE fragment_name = 'H3'
    ORDER BY md5('42|' || vin || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')), vin, ts LIMIT 30
)
SELECT fragment_name, vin, ts,
       'Missing Operational Record' AS error_type,
       'H3_Operational' AS missing_fragment,
       'Speed, FuelLevel, Location' AS missing_column,
       'Diagnostic record exists, but matching Operational record is missing.' AS description
FROM deleted
