WITH bounds AS (
    SELECT min(o_orderkey)::HUGEINT AS low, max(o_orderkey)::HUGEINT AS high FROM orders
)
SELECT 'H' || (1 + 4 * (o_orderkey - low) // (high - low + 1)) AS fragment_name, orders.*
FROM orders, bounds
