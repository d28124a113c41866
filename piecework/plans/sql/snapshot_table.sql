WITH totals AS (
    SELECT fragment_name, count(*) AS record_count, sum(speed)::BIGINT AS speed_sum
    FROM operational_pieces GROUP BY ALL
)
SELECT 'snapshot' AS table_name, * FROM totals
UNION ALL
SELECT 'working', * FROM totals WHERE fragment_name <> 'H3'
