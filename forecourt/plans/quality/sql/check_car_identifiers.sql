SELECT id AS car_id, 'vin' AS column_name, vin AS bad_value
FROM cars WHERE NOT regexp_full_match(left(vin, 17) || rtrim(substr(vin, 18), ' '), '[A-HJ-NPR-Z0-9]{17}')
UNION ALL
SELECT id AS car_id, 'pts' AS column_name, pts AS bad_value
FROM cars WHERE NOT regexp_full_match(left(pts, 15) || rtrim(substr(pts, 16), ' '), '[0-9]{15}')
