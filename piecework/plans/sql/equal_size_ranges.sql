WITH numbered AS (
    SELECT vin, ts, row_number() OVER (ORDER BY vin, ts) AS i, count(*) OVER () AS n
    FROM vehicle_logs
)
SELECT k::INT AS fragment_number, arg_min(vin, i) AS low_vin, arg_min(ts, i) AS low_ts,
       arg_max(vin, i) AS high_vin, arg_max(ts, i) AS high_ts, count(*) AS record_count
FROM numbered JOIN generate_series(1, 16) parts (k) ON i > (k - 1) * n // 16 AND i <= k * n // 16
GROUP BY k
