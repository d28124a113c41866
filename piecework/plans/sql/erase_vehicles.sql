WITH mentions AS (
    SELECT vin AS raw, 'request' AS origin FROM delete_requests WHERE request_kind = 'vehicle'
    UNION ALL SELECT vin, 'source' FROM vehicle_logs
    UNION ALL SELECT vin, 'operational' FROM operational_pieces
    UNION ALL SELECT vin, 'diagnostic' FROM diagnostic_pieces
    UNION ALL SELECT vin, 'copy' FROM deleted_records
)
SELECT translate(trim(raw, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vin,
       count(*) FILTER (origin = 'source') AS source_rows,
       count(*) FILTER (origin = 'operational') AS operational_rows,
       count(*) FILTER (origin = 'diagnostic') AS diagnostic_rows,
       count(*) FILTER (origin = 'copy') AS copy_rows
FROM mentions WHERE raw IS NOT NULL GROUP BY 1 HAVING bool_or(origin = 'request')
