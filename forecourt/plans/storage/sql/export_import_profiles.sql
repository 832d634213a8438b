SELECT 'csv' AS file_format, * FROM car_profiles
UNION ALL
SELECT 'json', * FROM car_profiles
