WITH compared AS (
    SELECT fragment_name || '_Operational' AS piece_name, vin, ts,
           unnest(['speed', 'fuel_level', 'location_name']) AS column_name,
           unnest([l.speed::TEXT, l.fuel_level::TEXT, l.location_name]) AS source_value,
           unnest([o.speed::TEXT, o.fuel_level::TEXT, o.location_name]) AS stored_value
    FROM operational_pieces o JOIN vehicle_logs l USING (vin, ts)
    UNION ALL
    SELECT fragment_name || '_Diagnostic', vin, ts, 'engine_temp',
           l.engine_temp::TEXT, d.engine_temp::TEXT
    FROM diagnostic_pieces d JOIN vehicle_logs l USING (vin, ts)
)
SELECT * FROM compared WHERE source_value IS DISTINCT FROM stored_value
