WITH pairs AS (
    SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp
    FROM operational_pieces JOIN diagnostic_pieces USING (fragment_name, vin, ts)
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
orphans AS (
    SELECT h.*, h.fragment_name || '_' || h.sibling AS missing_fragment
    FROM halves h ANTI JOIN halves p
      ON p.column_group = h.sibling AND p.fragment_name = h.fragment_name
     AND p.vin = h.vin AND p.ts = h.ts
),
losses AS (
    SELECT missing_fragment AS piece, count(*) AS n FROM orphans GROUP BY ALL
),
findings AS (
    SELECT coalesce(sum(n), 0) AS missing,
           coalesce(string_agg(piece || ' = ' || n || ' records', '; ' ORDER BY piece),
                    'No missing records') AS locations
    FROM losses
)
SELECT unnest(['Original records', 'Reconstructed records after failure', 'Missing records',
               'Missing location', 'Validation result']) AS metric,
       unnest([(SELECT count(*) FROM vehicle_logs)::TEXT, (SELECT count(*) FROM pairs)::TEXT,
               missing::TEXT, locations, if(missing > 0, 'FAIL', 'PASS')]) AS result
FROM findings
