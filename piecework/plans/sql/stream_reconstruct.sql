SELECT fragment_name, ts, vin, speed, fuel_level, location_name, engine_temp,
       greatest(o.stored_at, d.stored_at) AS completed_at
FROM operational_pieces o JOIN diagnostic_pieces d USING (fragment_name, vin, ts)
WHERE abs(epoch_us(o.stored_at) - epoch_us(d.stored_at)) <= 600000000
