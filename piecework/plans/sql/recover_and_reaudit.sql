WITH found AS (
    SELECT fragment_name, vin, ts, true AS operational FROM operational_pieces
    UNION ALL SELECT fragment_name, vin, ts, false FROM diagnostic_pieces
), restored AS (
    FROM found
    UNION ALL SELECT DISTINCT fragment_name, vin, ts, true
    FROM deleted_records ANTI JOIN operational_pieces USING (fragment_name, vin, ts)
), respelt AS (
    SELECT * REPLACE (
        translate(trim(vin, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin
    ) FROM restored
), ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
        ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
), moved AS (
    SELECT home AS fragment_name, vin, ts, operational
    FROM respelt JOIN ranges ON vin BETWEEN low AND high
), orphans AS (
    SELECT vin, ts, min(operational) AS operational FROM moved
    GROUP BY vin, ts HAVING count(DISTINCT moved.operational) = 1
), shifts AS (
    SELECT d.vin, d.ts, o.ts AS new_ts
    FROM orphans d JOIN orphans o
        ON d.vin = o.vin AND abs(epoch_us(d.ts) - epoch_us(o.ts)) <= 1000000
    WHERE o.operational AND NOT d.operational
    QUALIFY count(*) OVER (PARTITION BY d.vin, d.ts) = 1
        AND count(*) OVER (PARTITION BY o.vin, o.ts) = 1
), retimed AS (
    SELECT fragment_name, vin, coalesce(new_ts, ts) AS ts, operational
    FROM moved LEFT JOIN shifts USING (vin, ts)
), keys AS (
    SELECT stage_name, count_if(operational) AS o, count_if(NOT operational) AS d
    FROM (
        SELECT 'found' AS stage_name, * FROM found
        UNION ALL SELECT 'restored', * FROM restored
        UNION ALL SELECT 'respelt', * FROM respelt
        UNION ALL SELECT 'moved', * FROM moved
        UNION ALL SELECT 'retimed', * FROM retimed
        UNION ALL SELECT DISTINCT 'deduplicated', * FROM retimed
    )
    GROUP BY stage_name, fragment_name, vin, ts
), stages (stage_name) AS (
    VALUES ('found'), ('restored'), ('respelt'), ('moved'), ('retimed'), ('deduplicated')
)
SELECT stage_name, coalesce(sum(o), 0)::BIGINT AS operational_count,
    coalesce(sum(d), 0)::BIGINT AS diagnostic_count,
    coalesce(sum(o + d) FILTER (o * d = 0), 0)::BIGINT AS orphan_count,
    coalesce(sum(o * d), 0)::BIGINT AS rebuilt_count,
    if(orphan_count = 0, 'PASS', 'FAIL') AS validation_result
FROM stages LEFT JOIN keys USING (stage_name)
GROUP BY stage_name
