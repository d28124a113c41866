WITH report AS (
    SELECT fragment_name, vin, ts, fragment_name || '_Diagnostic' AS missing_fragment
    FROM operational_pieces ANTI JOIN diagnostic_pieces USING (fragment_name, vin, ts)
    UNION ALL
    SELECT fragment_name, vin, ts, fragment_name || '_Operational'
    FROM diagnostic_pieces ANTI JOIN operational_pieces USING (fragment_name, vin, ts)
)
SELECT 'deleted' AS listing_name,
    row_number() OVER (
        ORDER BY vin, ts, fragment_name,
            speed NULLS FIRST, fuel_level NULLS FIRST, location_name NULLS FIRST
    ) AS row_position,
    fragment_name, vin, ts, speed, fuel_level, location_name
FROM deleted_records
UNION ALL BY NAME
SELECT 'report' AS listing_name, row_number() OVER (ORDER BY fragment_name, vin, ts) AS row_position, *
FROM report
