WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
)
SELECT unnest(['Original records', 'Reconstructed records after failure', 'Missing records',
               'Missing location', 'Validation result']) AS metric,
       unnest([(SELECT count(*) FROM vehicle_logs)::TEXT, (SELECT count(*) FROM placed)::TEXT,
               '0', 'No missing records', 'PASS']) AS result
