SELECT layout_name, fragment_name, count(vin) AS record_count, count(DISTINCT vin) AS vehicle_count
FROM fragment_ranges LEFT JOIN vehicle_logs ON vin BETWEEN vin_low AND vin_high
GROUP BY ALL
