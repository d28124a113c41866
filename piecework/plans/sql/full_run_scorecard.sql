WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
sizes AS (
    SELECT (SELECT count(*) FROM vehicle_logs) AS total, count(*) AS covered,
           least(30, count(*) FILTER (fragment_name = 'H3')) AS gone
    FROM placed
)
SELECT unnest(['Original records', 'Reconstructed records before failure',
               'Reconstructed records after failure', 'Missing records', 'Missing location',
               'Validation result']) AS metric,
       unnest([total::TEXT, covered::TEXT, (covered - gone)::TEXT, gone::TEXT,
               if(gone > 0, 'H3_Operational = ' || gone || ' records', 'No missing records'),
               if(gone > 0, 'FAIL', 'PASS')]) AS result
FROM sizes
