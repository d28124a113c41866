WITH records AS (
    SELECT file_name, [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || raw_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] AS f
    FROM export_lines
    WHERE regexp_full_match(',' || raw_text, '(,("([^"]|"")*"|[^",]*)){6}')
),
typed AS (
    SELECT file_name, try_strptime(f[1], '%Y-%m-%d %H:%M:%S.%g') AS ts, f[2] AS vin,
           try_cast(f[3] AS INT) AS speed, try_cast(f[4] AS INT) AS fuel_level,
           f[5] AS location_name, try_cast(f[6] AS INT) AS engine_temp
    FROM records
    WHERE regexp_full_match(f[1], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
      AND regexp_full_match(f[3] || ',' || f[4] || ',' || f[6] || ',', '([+-]?\d+,){3}')
)
SELECT * FROM typed
WHERE COLUMNS(*) IS NOT NULL AND year(ts) > 0
  AND length(vin) BETWEEN 1 AND 20 AND length(location_name) BETWEEN 1 AND 100
