SELECT * FROM vehicle_logs
ORDER BY md5('42|' || vin || '|' || strftime(ts, '%Y-%m-%d %H:%M:%S.%f')), vin, ts LIMIT 30
