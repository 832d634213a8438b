WITH sales AS (SELECT DISTINCT * FROM car_sales),
links AS (SELECT DISTINCT * FROM car_links),
keyed (table_name, key_column, key_value, car_id) AS (
    SELECT 'car_sales', 'dealer_id', dealer_id, car_id FROM sales
    UNION ALL SELECT 'car_sales', 'client_id', client_id, car_id FROM sales
    UNION ALL SELECT DISTINCT 'cars_dealers', 'dealer_id', dealer_id, car_id FROM cars_dealers
    UNION ALL SELECT 'car_links', 'client_id', client_id, car_id FROM links
    UNION ALL SELECT 'car_links', 'service_id', service_id, car_id FROM links
    UNION ALL SELECT 'car_links', 'feature_id', feature_id, car_id FROM links
    UNION ALL SELECT 'media', 'media_type_id', media_type_id, car_id
    FROM (SELECT DISTINCT * FROM media)
    UNION ALL SELECT 'album_media', 'media_id', media_id, car_id
    FROM (SELECT DISTINCT * FROM album_media)
)
SELECT table_name, key_column, key_value,
    count(*) AS row_count, count(DISTINCT car_id) AS cars_count
FROM keyed
WHERE key_value IS NOT NULL
GROUP BY ALL
