SELECT car_id, 'category' AS column_name, category AS bad_value
FROM car_profiles WHERE category NOT IN ('new', 'used')
UNION ALL
SELECT car_id, 'bodywork' AS column_name, bodywork AS bad_value
FROM car_profiles WHERE bodywork NOT IN ('coupe', 'wagon', 'sedan', 'suv', 'hatchback', 'convertible')
UNION ALL
SELECT car_id, 'transmission' AS column_name, transmission AS bad_value
FROM car_profiles WHERE transmission NOT IN ('automatic', 'manual', 'robot', 'DSG')
UNION ALL
SELECT car_id, 'engine' AS column_name, engine AS bad_value
FROM car_profiles WHERE engine NOT IN ('petrol', 'diesel', 'hybrid', 'electric')
