SELECT count(*) AS original_record_count FROM vehicle_logs
