SELECT DISTINCT e.album_id, e.car_id, e.media_id,
    CASE WHEN a.car_id = e.car_id THEN 'ok' WHEN a.id IS NULL THEN 'missing' ELSE 'other_car' END AS album_state,
    CASE WHEN m.car_id = e.car_id THEN 'ok' WHEN m.id IS NULL THEN 'missing' ELSE 'other_car' END AS media_state
FROM album_media e
LEFT JOIN photo_albums a ON a.id = e.album_id
LEFT JOIN media m ON m.id = e.media_id
WHERE album_state <> 'ok' OR media_state <> 'ok'
