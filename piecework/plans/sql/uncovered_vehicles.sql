WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
)
SELECT vin, count(*) AS reading_count, min(ts) AS first_ts, max(ts) AS last_ts,
       (SELECT arg_max(home, high) FROM ranges WHERE high < vin) AS after_fragment
FROM vehicle_logs ANTI JOIN ranges ON vin BETWEEN low AND high
GROUP BY vin
