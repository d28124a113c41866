WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
),
halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
expected AS (
    SELECT fragment_name || '_Operational' AS piece_name, * EXCLUDE (engine_temp) FROM placed
    UNION ALL BY NAME
    SELECT fragment_name || '_Diagnostic' AS piece_name, ts, vin, engine_temp FROM placed
),
stored AS (
    SELECT fragment_name || '_' || column_group AS piece_name, * FROM halves
)
SELECT piece_name, vin, ts, count(s.piece_name) AS stored_rows, CASE
    WHEN stored_rows = 0 THEN 'insert'
    WHEN count(e.piece_name) = 0 THEN 'delete'
    WHEN stored_rows > 1 OR bool_or(
        (s.speed, s.fuel_level, s.location_name, s.engine_temp)
        IS DISTINCT FROM (e.speed, e.fuel_level, e.location_name, e.engine_temp)) THEN 'replace'
END AS repair_action
FROM expected e FULL JOIN stored s USING (piece_name, vin, ts)
GROUP BY 1, 2, 3 HAVING repair_action IS NOT NULL
