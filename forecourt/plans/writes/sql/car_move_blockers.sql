WITH moves AS (
    SELECT DISTINCT request_id, table_name, IF(table_name = 'media', media_id, album_id) AS row_id, car_id AS new_car_id
    FROM write_requests
    WHERE verb = 'update' AND car_id IS NOT NULL AND table_name IN ('media', 'photo_albums')
),
entries AS (SELECT DISTINCT * FROM album_media),
stored (table_name, row_id, car_id, entries) AS (
    SELECT 'media', id, car_id, (SELECT count(*) FROM entries e WHERE media_id = t.id AND e.car_id = t.car_id)
    FROM media t
    UNION
    SELECT 'photo_albums', id, car_id, (SELECT count(*) FROM entries e WHERE album_id = t.id AND e.car_id = t.car_id)
    FROM photo_albums t
)
SELECT request_id, table_name, row_id, new_car_id, coalesce(entries, 0) AS entry_count,
    CASE
        WHEN entries IS NULL THEN 'not_found'
        WHEN car_id = new_car_id THEN 'unchanged'
        WHEN new_car_id NOT IN (SELECT id FROM cars) THEN 'unknown_car'
        WHEN entries > 0 THEN 'blocked'
        ELSE 'allowed'
    END AS status
FROM moves LEFT JOIN stored USING (table_name, row_id)
