SELECT row_number() OVER (ORDER BY vin, ts) AS row_position, * FROM vehicle_logs ORDER BY 1
