SELECT CASE WHEN o_orderkey IS NULL THEN 'unplaced'
            ELSE coalesce('Y' || year(o_orderdate), 'undated') END AS fragment_name,
       count(DISTINCT o_orderkey) AS order_count, count(l_orderkey) AS line_count,
       count(*) - count(l_orderkey) AS childless_count
FROM orders FULL JOIN lineitem ON o_orderkey = l_orderkey GROUP BY ALL
