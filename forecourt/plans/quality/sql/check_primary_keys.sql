WITH different_rows (table_name, row_key, copies) AS (
    SELECT 'car_sales', concat(id), count(*)
    FROM car_sales t GROUP BY t, id
    UNION ALL
    SELECT 'media', concat(id), count(*)
    FROM media t GROUP BY t, id
    UNION ALL
    SELECT 'cars_dealers', concat(car_id, ':', dealer_id), count(*)
    FROM cars_dealers t GROUP BY t, car_id, dealer_id
    UNION ALL
    SELECT 'album_media', concat(album_id, ':', media_id), count(*)
    FROM album_media t GROUP BY t, album_id, media_id
    UNION ALL
    SELECT 'car_links', concat(car_id, ':', service_id, ':', feature_id, ':', client_id), count(*)
    FROM car_links t GROUP BY t, car_id, service_id, feature_id, client_id
)
SELECT table_name, row_key, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM different_rows
GROUP BY ALL
HAVING row_count > 1
