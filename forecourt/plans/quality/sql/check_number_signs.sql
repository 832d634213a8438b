WITH cells (table_name, column_name, row_id, value) AS (
    SELECT 'car_profiles', 'price', car_id, price FROM car_profiles
    UNION ALL SELECT 'car_profiles', 'engine_volume', car_id, engine_volume FROM car_profiles
    UNION ALL SELECT 'car_sales', 'sale_price', id, sale_price FROM car_sales
)
SELECT DISTINCT table_name, column_name, row_id, CAST(value AS DECIMAL(12, 2)) AS bad_value
FROM cells
WHERE value < 0 OR (value = 0 AND column_name = 'engine_volume')
