WITH held AS (
    SELECT layout_name, fragment_name, vin, ts
    FROM fragment_ranges JOIN vehicle_logs ON vin BETWEEN vin_low AND vin_high
),
per_row AS (
    SELECT layout_name AS layout, count(*) AS n FROM held GROUP BY layout_name, vin, ts
),
per_range AS (
    SELECT layout_name AS layout, count(*) AS n FROM held GROUP BY layout_name, fragment_name
),
clashes AS (
    SELECT layout_name AS layout FROM fragment_ranges a JOIN fragment_ranges b USING (layout_name)
    WHERE a.fragment_name < b.fragment_name
      AND greatest(a.vin_low, b.vin_low) <= least(a.vin_high, b.vin_high)
),
figures AS (
    SELECT layout_name, count(*) AS range_count,
           count(*) FILTER (vin_low > vin_high) AS inverted_count,
           (SELECT count(*) FROM clashes WHERE layout = layout_name) AS overlap_count,
           (SELECT count(*) FROM vehicle_logs)
           - (SELECT count(*) FROM per_row WHERE layout = layout_name) AS uncovered_rows,
           (SELECT count(*) FROM per_row WHERE layout = layout_name AND n > 1) AS copied_rows,
           (SELECT coalesce(max(n), 0) FROM per_range WHERE layout = layout_name) AS largest_rows
    FROM fragment_ranges GROUP BY layout_name
)
SELECT *, if(inverted_count + overlap_count + uncovered_rows = 0, 'PASS', 'FAIL')
    AS validation_result
FROM figures
