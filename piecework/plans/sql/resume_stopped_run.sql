WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
sizes AS (
    SELECT count(*) AS covered, least(30, count(*) FILTER (fragment_name = 'H3')) AS gone
    FROM placed
)
SELECT unnest(['Diagnostic', 'RebuiltBefore', 'Deleted', 'Operational', 'RebuiltAfter', 'Report',
               'Summary']) AS table_name,
       unnest([covered, covered, gone, covered - gone, covered - gone, gone,
               least(gone, 1)]) AS record_count,
       unnest([1, 1, 1, 2, 2, 2, 2]) AS attempt
FROM sizes
