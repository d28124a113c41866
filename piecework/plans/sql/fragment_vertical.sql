SELECT 'Operational' AS column_group, * EXCLUDE (engine_temp) FROM vehicle_logs
UNION ALL BY NAME
SELECT 'Diagnostic' AS column_group, ts, vin, engine_temp FROM vehicle_logs
