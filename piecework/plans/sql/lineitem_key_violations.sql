SELECT l_orderkey, l_linenumber, if(l_linenumber IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count, count(DISTINCT line) AS version_count
FROM lineitem line GROUP BY l_orderkey, l_linenumber HAVING l_linenumber IS NULL OR count(*) > 1
