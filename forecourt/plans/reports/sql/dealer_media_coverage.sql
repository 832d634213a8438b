WITH sound AS (
    SELECT e.*
    FROM album_media e
    JOIN photo_albums a ON a.id = e.album_id AND a.car_id = e.car_id
    JOIN media m ON m.id = e.media_id AND m.car_id = e.car_id
),
stock AS (
    SELECT dealer_id,
        (SELECT count(DISTINCT id) FROM media WHERE car_id = l.car_id) AS files,
        (SELECT count(DISTINCT id) FROM media WHERE car_id = l.car_id AND id NOT IN (SELECT media_id FROM sound)) AS loose,
        (SELECT count(*) FROM photo_albums WHERE car_id = l.car_id AND id NOT IN (SELECT album_id FROM sound)) AS unused
    FROM (SELECT DISTINCT * FROM cars_dealers) l SEMI JOIN dealers USING (dealer_id)
)
SELECT dealer_id, count(*) AS cars_count, count(*) FILTER (files = 0) AS cars_without_media,
    CAST(sum(files) AS BIGINT) AS media_count,
    CAST(sum(loose) AS BIGINT) AS loose_files,
    CAST(sum(unused) AS BIGINT) AS empty_albums
FROM stock
GROUP BY dealer_id
