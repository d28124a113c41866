WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
needs AS (
    SELECT *,
           list_has_any(column_names, ['speed', 'fuel_level', 'location_name']) AS operational,
           list_has_any(column_names, ['engine_temp']) AS diagnostic,
           CASE WHEN operational AND NOT diagnostic THEN ['Operational']
                WHEN diagnostic AND NOT operational THEN ['Diagnostic']
                ELSE ['Operational', 'Diagnostic'] END AS groups
    FROM read_requests
)
SELECT read_id, home || '_' || unnest(groups) AS piece_name, len(groups) = 2 AS needs_rebuild
FROM needs JOIN ranges ON greatest(vin_low, low) <= least(vin_high, high)
