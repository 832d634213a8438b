WITH published (table_name, row_count) AS (
    SELECT 'cars', count(*) FROM (SELECT DISTINCT * FROM cars)
    UNION ALL SELECT 'dealers', count(*) FROM (SELECT DISTINCT * FROM dealers)
    UNION ALL SELECT 'client_records', count(*) FROM (SELECT DISTINCT * FROM client_records)
    UNION ALL SELECT 'car_profiles', count(*) FROM (SELECT DISTINCT * FROM car_profiles)
    UNION ALL SELECT 'cars_dealers', count(*) FROM (SELECT DISTINCT * FROM cars_dealers)
    UNION ALL SELECT 'car_sales', count(*) FROM (SELECT DISTINCT * FROM car_sales)
    UNION ALL SELECT 'media', count(*) FROM (SELECT DISTINCT * FROM media)
    UNION ALL SELECT 'photo_albums', count(*) FROM (SELECT DISTINCT * FROM photo_albums)
    UNION ALL SELECT 'album_media', count(*) FROM (SELECT DISTINCT * FROM album_media)
    UNION ALL SELECT 'services', count(*) FROM lookups WHERE kind = 'services'
    UNION ALL SELECT 'features', count(*) FROM lookups WHERE kind = 'features'
    UNION ALL SELECT 'media_types', count(*) FROM lookups WHERE kind = 'media_types'
    UNION ALL SELECT 'cars_services', count(service_id) FROM (SELECT DISTINCT * FROM car_links)
    UNION ALL SELECT 'cars_features', count(feature_id) FROM (SELECT DISTINCT * FROM car_links)
    UNION ALL SELECT 'cars_clients', count(client_id) FROM (SELECT DISTINCT * FROM car_links)
)
SELECT * FROM published
