WITH cells (table_name, column_name, row_id, scope, value) AS (
    SELECT 'cars', 'vin', id, '', left(vin, 17) || rtrim(substr(vin, 18), ' ') FROM cars
    UNION SELECT 'cars', 'pts', id, '', left(pts, 15) || rtrim(substr(pts, 16), ' ') FROM cars
    UNION SELECT 'dealers', 'dealer_name', dealer_id, '', left(dealer_name, 50) || rtrim(substr(dealer_name, 51), ' ')
        FROM dealers
    UNION SELECT 'lookups', 'name', id, kind, left(name, 255) || rtrim(substr(name, 256), ' ') FROM lookups
    UNION SELECT 'car_sales', 'car_id', id, '', CAST(car_id AS VARCHAR) FROM car_sales
)
SELECT table_name, column_name, row_id, min(row_id) OVER holders AS first_id, count(*) OVER holders AS group_size
FROM cells
WHERE value IS NOT NULL
WINDOW holders AS (PARTITION BY table_name, column_name, scope, value)
QUALIFY group_size > 1
