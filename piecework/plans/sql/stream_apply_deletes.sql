WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY column_group, fragment_name, vin, ts) AS i FROM halves
),
hits AS (
    SELECT i, n.column_group AS hit_group, requested_at, request_id
    FROM numbered n JOIN delete_requests USING (column_group, fragment_name, vin, ts)
    WHERE request_kind = 'reading'
    UNION ALL
    SELECT i, n.column_group, requested_at, request_id
    FROM numbered n JOIN delete_requests USING (vin) WHERE request_kind = 'vehicle'
),
first_hits AS (
    FROM hits QUALIFY row_number() OVER (PARTITION BY i ORDER BY requested_at, request_id) = 1
)
SELECT request_id,
       count(*) FILTER (hit_group = 'Operational') AS operational_rows,
       count(*) FILTER (hit_group = 'Diagnostic') AS diagnostic_rows
FROM delete_requests LEFT JOIN first_hits USING (request_id) GROUP BY request_id
