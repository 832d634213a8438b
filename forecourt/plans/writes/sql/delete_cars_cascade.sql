WITH requests AS (
    SELECT batch_id, car_id, car_id IN (SELECT id FROM cars) AS found
    FROM write_requests
    WHERE table_name = 'cars' AND verb = 'delete' AND car_id IS NOT NULL
),
refused AS (
    SELECT batch_id FROM requests
    WHERE found AND car_id IN (SELECT car_id FROM car_profiles UNION SELECT car_id FROM car_sales)
),
deleted AS (SELECT DISTINCT car_id FROM requests ANTI JOIN refused USING (batch_id) WHERE found),
counts (table_name, rows_deleted, row_count) AS (
    SELECT 'cars', count(*) FILTER (id IN (FROM deleted)), count(*) FROM cars
    UNION ALL SELECT 'cars_dealers', count(*) FILTER (car_id IN (FROM deleted)), count(*) FROM cars_dealers
    UNION ALL SELECT 'car_links', count(*) FILTER (car_id IN (FROM deleted)), count(*) FROM car_links
    UNION ALL SELECT 'media', count(*) FILTER (car_id IN (FROM deleted)), count(*) FROM media
    UNION ALL SELECT 'photo_albums', count(*) FILTER (car_id IN (FROM deleted)), count(*) FROM photo_albums
    UNION ALL SELECT 'album_media', count(*) FILTER (car_id IN (FROM deleted) AND (
        EXISTS (FROM photo_albums a WHERE a.id = e.album_id AND a.car_id = e.car_id)
        OR EXISTS (FROM media m WHERE m.id = e.media_id AND m.car_id = e.car_id)
    )), count(*) FROM album_media e
)
SELECT table_name, rows_deleted, row_count - rows_deleted AS rows_left
FROM counts
