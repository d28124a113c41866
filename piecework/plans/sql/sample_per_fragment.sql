WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
)
SELECT * FROM placed
QUALIFY row_number() OVER (
    PARTITION BY fragment_name
    ORDER BY md5('42|' || vin || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')), vin, ts
) <= ceil(count(*) OVER (PARTITION BY fragment_name) / 100)
