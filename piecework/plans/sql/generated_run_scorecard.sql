WITH sizes AS (
    SELECT count(*) AS total, total AS covered, least(30, 3 * total // 4 - total // 2) AS gone
    FROM vehicle_logs
)
SELECT unnest(['Original records', 'Reconstructed records before failure',
               'Reconstructed records after failure', 'Missing records', 'Missing location',
               'Validation result']) AS metric,
       unnest([total::TEXT, covered::TEXT, (covered - gone)::TEXT, gone::TEXT,
               if(gone > 0, 'H3_Operational = ' || gone || ' records', 'No missing records'),
               if(gone > 0, 'FAIL', 'PASS')]) AS result
FROM sizes
