WITH files AS (
    SELECT id AS media_id, car_id FROM media
    WHERE id IN (SELECT media_id FROM write_requests WHERE table_name = 'media' AND verb = 'delete')
),
albums AS (
    SELECT id AS album_id, car_id FROM photo_albums
    WHERE id IN (SELECT album_id FROM write_requests WHERE table_name = 'photo_albums' AND verb = 'delete')
)
SELECT DISTINCT album_id, car_id, media_id
FROM album_media ANTI JOIN files USING (media_id, car_id) ANTI JOIN albums USING (album_id, car_id)
