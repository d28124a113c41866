WITH splits (first_group, second_group) AS (
    VALUES ('engine_temp', 'fuel_level,location_name,speed'),
           ('engine_temp,fuel_level', 'location_name,speed'),
           ('engine_temp,location_name', 'fuel_level,speed'),
           ('engine_temp,speed', 'fuel_level,location_name'),
           ('engine_temp,fuel_level,location_name', 'speed'),
           ('engine_temp,fuel_level,speed', 'location_name'),
           ('engine_temp,location_name,speed', 'fuel_level')
),
wishes AS (
    SELECT list_intersect(column_names, ['engine_temp', 'fuel_level', 'location_name', 'speed'])
        AS wanted
    FROM read_requests WHERE len(wanted) > 0
),
counts AS (
    SELECT first_group, second_group,
           (SELECT count(*) FROM wishes WHERE list_has_all(split(first_group, ','), wanted))
               AS first_only_count,
           (SELECT count(*) FROM wishes WHERE list_has_all(split(second_group, ','), wanted))
               AS second_only_count,
           (SELECT count(*) FROM read_requests) AS total
    FROM splits
)
SELECT * EXCLUDE (total), total - first_only_count - second_only_count AS both_count,
       first_only_count * second_only_count - both_count * both_count AS split_score
FROM counts
