WITH orphans (table_name, column_name, missing_id) AS (
    SELECT 'car_profiles', 'car_id', car_id FROM car_profiles
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'cars_dealers', 'car_id', car_id FROM cars_dealers
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'car_sales', 'car_id', car_id FROM car_sales
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'car_links', 'car_id', car_id FROM car_links
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'media', 'car_id', car_id FROM media
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'photo_albums', 'car_id', car_id FROM photo_albums
        WHERE car_id NOT IN (SELECT id FROM cars)
    UNION ALL SELECT 'cars_dealers', 'dealer_id', dealer_id FROM cars_dealers
        WHERE dealer_id NOT IN (SELECT dealer_id FROM dealers)
    UNION ALL SELECT 'car_sales', 'dealer_id', dealer_id FROM car_sales
        WHERE dealer_id NOT IN (SELECT dealer_id FROM dealers)
    UNION ALL SELECT 'car_sales', 'client_id', client_id FROM car_sales
        WHERE client_id NOT IN (SELECT id FROM client_records)
    UNION ALL SELECT 'car_links', 'client_id', client_id FROM car_links
        WHERE client_id NOT IN (SELECT id FROM client_records)
    UNION ALL SELECT 'car_links', 'service_id', service_id FROM car_links
        WHERE service_id NOT IN (SELECT id FROM lookups WHERE kind = 'services')
    UNION ALL SELECT 'car_links', 'feature_id', feature_id FROM car_links
        WHERE feature_id NOT IN (SELECT id FROM lookups WHERE kind = 'features')
    UNION ALL SELECT 'media', 'media_type_id', media_type_id FROM media
        WHERE media_type_id NOT IN (SELECT id FROM lookups WHERE kind = 'media_types')
)
SELECT *, count(*) AS orphan_rows
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
