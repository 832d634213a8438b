SELECT id AS car_id,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM cars_dealers) t WHERE t.car_id = c.id) AS dealer_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM car_links) t WHERE t.car_id = c.id) AS link_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM media) t WHERE t.car_id = c.id) AS media_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM photo_albums) t WHERE t.car_id = c.id) AS album_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM album_media) t WHERE t.car_id = c.id) AS album_entry_rows
FROM cars c
