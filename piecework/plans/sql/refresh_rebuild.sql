WITH halves AS (
    SELECT 'Operational' AS column_group, 'Diagnostic' AS sibling, * FROM operational_pieces
    UNION ALL BY NAME
    SELECT 'Diagnostic' AS column_group, 'Operational' AS sibling, * FROM diagnostic_pieces
),
steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS round_number
),
arrivals AS (
    SELECT *, 1 + (stored_at >= DATE '2025-03-10')::INT + (stored_at >= DATE '2025-03-17')::INT
                + (stored_at >= DATE '2025-03-24')::INT + (stored_at >= DATE '2025-03-31')::INT
        AS step
    FROM halves
),
keys AS (
    SELECT round_number, count(*) FILTER (step = round_number) AS arrived,
           count(*) FILTER (column_group = 'Operational') AS operational,
           count(*) FILTER (column_group = 'Diagnostic') AS diagnostic,
           count(DISTINCT column_group) AS sides,
           count(DISTINCT column_group) FILTER (step < round_number) AS sides_before
    FROM steps JOIN arrivals ON step <= round_number GROUP BY round_number, fragment_name, vin, ts
)
SELECT round_number,
       coalesce(sum(arrived), 0)::BIGINT AS arrived_count,
       coalesce(sum(operational * diagnostic), 0)::BIGINT AS rebuilt_count,
       coalesce(sum(operational + diagnostic) FILTER (sides = 1), 0)::BIGINT AS orphan_count,
       coalesce(sum(operational + diagnostic - arrived) FILTER (sides = 2 AND sides_before = 1),
                0)::BIGINT AS healed_count
FROM steps LEFT JOIN keys USING (round_number) GROUP BY ALL
