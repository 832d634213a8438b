WITH held AS (
    SELECT dealer_id, car_id FROM cars_dealers UNION SELECT dealer_id, car_id FROM car_sales
),
links AS (SELECT DISTINCT * FROM car_links JOIN held USING (car_id)),
files AS (SELECT DISTINCT dealer_id, id AS media_id FROM media JOIN held USING (car_id)),
albums AS (SELECT dealer_id, id AS album_id FROM photo_albums JOIN held USING (car_id)),
named AS (SELECT dealer_id, client_id FROM car_sales UNION SELECT dealer_id, client_id FROM links),
exported (dealer_id, table_name) AS (
    SELECT dealer_id, 'dealers' FROM dealers
    UNION ALL SELECT dealer_id, 'lookups' FROM dealers, lookups
    UNION ALL SELECT dealer_id, 'cars_dealers' FROM (SELECT DISTINCT * FROM cars_dealers)
    UNION ALL SELECT dealer_id, 'car_sales' FROM (SELECT DISTINCT * FROM car_sales)
    UNION ALL SELECT dealer_id, 'cars' FROM held JOIN cars ON id = car_id
    UNION ALL SELECT dealer_id, 'car_profiles' FROM held JOIN car_profiles USING (car_id)
    UNION ALL SELECT dealer_id, 'car_links' FROM links
    UNION ALL SELECT dealer_id, 'media' FROM files
    UNION ALL SELECT dealer_id, 'photo_albums' FROM albums
    UNION ALL SELECT dealer_id, 'client_records' FROM named JOIN client_records ON id = client_id
    UNION ALL SELECT dealer_id, 'album_media'
    FROM (SELECT DISTINCT * FROM album_media)
    JOIN held USING (car_id)
    JOIN albums USING (dealer_id, album_id)
    JOIN files USING (dealer_id, media_id)
),
wanted AS (
    SELECT dealer_id, unnest([
        'cars', 'dealers', 'client_records', 'lookups', 'car_profiles', 'cars_dealers',
        'car_sales', 'car_links', 'media', 'photo_albums', 'album_media'
    ]) AS table_name
    FROM dealers
)
SELECT w.dealer_id, w.table_name, count(e.dealer_id) AS row_count
FROM wanted w
LEFT JOIN exported e ON e.dealer_id = w.dealer_id AND e.table_name = w.table_name
GROUP BY ALL
