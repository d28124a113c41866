WITH ranges (home, low, high) AS (
    VALUES ('H1', 'VIN000001', 'VIN002500'), ('H2', 'VIN002501', 'VIN005000'),
           ('H3', 'VIN005001', 'VIN007500'), ('H4', 'VIN007501', 'VIN010000')
),
placed AS (
    SELECT home AS fragment_name, l.* FROM vehicle_logs l JOIN ranges ON vin BETWEEN low AND high
)
SELECT least(count(*), 30) AS deleted_count, count(*) - deleted_count AS remaining_count
FROM placed WHERE fragment_name = 'H3'
