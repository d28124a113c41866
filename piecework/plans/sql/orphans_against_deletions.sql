WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
stored AS (
    SELECT fragment_name, vin, ts, bool_or(column_group = 'Operational') AS in_operational,
           bool_or(column_group = 'Diagnostic') AS in_diagnostic
    FROM halves GROUP BY ALL
),
logged AS (
    SELECT fragment_name, vin, ts, max(deleted_at) AS last_deleted_at
    FROM deleted_records GROUP BY ALL
)
SELECT fragment_name, vin, ts, CASE
    WHEN last_deleted_at IS NULL THEN 'unlogged_loss'
    WHEN in_operational THEN 'still_present'
    WHEN in_diagnostic THEN 'logged_loss'
    ELSE 'both_gone'
END AS loss_status, last_deleted_at
FROM stored FULL JOIN logged USING (fragment_name, vin, ts)
WHERE last_deleted_at IS NOT NULL OR NOT in_operational
